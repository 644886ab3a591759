"""Tests for PII replacement. All names, numbers, addresses and credentials are synthetic."""

import random
import re
import unicodedata

import pytest

from tests.helpers import to_multiset, make_df, get_physical_plan
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tradequay.llm.entities import GIVEN_NAMES, HAN_SURNAMES
from tradequay.llm.queries import personal_data_surrogates, read_table
from tradequay.llm.surrogates import assign_surrogates, replace_personal_data

PII_MENTIONS = {
    "Jo.Doé42@mail7.example.com": "email",
    "jo.doé42@MAIL7.example.com": "email",
    "+1 (984) 555-0127": "phone",
    "984.555.0127": "phone",
    "+49 30 5550 1234": "phone",
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "203.0.113.57": "ipv4",
    "2001:db8::8a2e:370": "ipv6",
    "900-12-3456": "ssn",
    "AKIA" + "EXAMPLE0" * 2: "secret",
}
TEXTS_WITH_NAMES = [
    "Maria Schmidt met Mr. Okafor. Later Schmidt, or Maria, thanked Okafor and Peter Schmidt.",
    "Ольга Петрова и Иван Петров",
    "请联系王先生，电话13812345678。",
    'token = "0123456789abcdef0123456789abcdef" and password: hunter2hunter2',
]
HAN_NAMES_AFTER_LATIN = ["CEO王先生", "CEO王先生和王女士"]
QUOTED_SECRETS = [
    'password = "correcthorse battery"',
    "secret: 'Correcthorse, battery'",
]
# Braces mark the expected PII spans.
ANNOTATED_TEXTS = [
    "Mr. {Kevin} {Brown} called. {Brown} left.",
    "{Maria} {Garcia} {Lopez}",
    "Prof. Dr. {Anna} van der {Berg}-{Okafor} and Herr von {Trapp}",
    "{Kevin} {Brown} met {John} {F}. {Kennedy} In The Park",
    "{王}{小明}先生",
    "Signed by {Thandiwe} {Nkosi}. Then {Oluwaseun} {Adeyemi} said no. My name is {Zoltan}.",
    'password = "{correcthorse} {battery} {staple}"',
    "token: {abc123def456}.{ghi789jkl012}.{mno345pqr678}, please",
    "password: {P@ssw0rd123}.",
]
NAME_WITH_EMAIL = "Maria Schmidt <maria.schmidt@mail.example>"
PII_FREE_TEXTS = [
    *EDGE_CASE_TEXTS,
    "Version 1.2.3.4.5 of 2026-01-02 at 10:20:30 costs 1,234.56. Maria sings. The token is valid.",
    "Ask Dr. Watson2000 about it.",
    'The sign says "everything must go". 这位先生',
]


def jumble(seed: int) -> str:
    rng = random.Random(seed)
    parts = rng.choices(
        [*ANNOTATED_TEXTS, *(f"{{{mention}}}" for mention in PII_MENTIONS)], k=5
    )
    return "".join(
        f"{part}{rng.choice(' \n')}{generate_text(rng.randrange(99), 3)} "
        for part in parts
    )


FUZZED_TEXTS = list(map(jumble, range(40)))


def unmarked(text: str) -> str:
    return re.sub("[{}]", "", text)


def shape(text: str) -> list[str]:
    """Map each letter to its script and case and each digit to "9", leaving other characters unchanged."""
    return [
        (
            f"{unicodedata.name(c).split()[0]} {c.isupper()}"
            if c.isalpha()
            else "9" if c.isdigit() else c
        )
        for c in text
    ]


@pytest.fixture(scope="module")
def rewritten(spark) -> dict:
    texts = [
        *PII_MENTIONS,
        *TEXTS_WITH_NAMES,
        *HAN_NAMES_AFTER_LATIN,
        *QUOTED_SECRETS,
        *map(unmarked, ANNOTATED_TEXTS + FUZZED_TEXTS),
        NAME_WITH_EMAIL,
    ]
    texts += [*PII_FREE_TEXTS, f"{generate_text(0, 40_000)} (984) 555-0127."]
    rows = collect_by_doc_id(
        replace_personal_data(documents(spark, texts), "first key")
    )
    return {text: rows[doc_id] for doc_id, text in enumerate(texts)}


@pytest.mark.parametrize("mention", PII_MENTIONS)
def test_surrogate_preserves_entity_type_and_format(rewritten, mention):
    row = rewritten[mention]
    assert (row.kinds, row.n_entities, shape(row.text)) == (
        PII_MENTIONS[mention],
        1,
        shape(mention),
    )
    assert row.text != mention


def test_surrogate_is_consistent_across_formats_and_documents(rewritten):
    def get_normalized_output(text: str) -> str:
        return re.sub(r"\W", "", rewritten[text].text.lower())

    assert get_normalized_output("Jo.Doé42@mail7.example.com") == get_normalized_output(
        "jo.doé42@MAIL7.example.com"
    )
    assert get_normalized_output("4111 1111 1111 1111") == get_normalized_output(
        "4111111111111111"
    )
    assert (
        get_normalized_output("+1 (984) 555-0127")
        == "1" + get_normalized_output("984.555.0127")
        == "1" + get_normalized_output(list(rewritten)[-1])[-10:]
    )


def test_check_digits_and_ranges_are_valid(rewritten):
    card = list(map(int, rewritten["4111111111111111"].text))
    assert (
        card[0] == 4
        and (sum(card[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in card[::2]))
        % 10
        == 0
    )
    iban = rewritten["DE89 3704 0044 0532 0130 00"].text.replace(" ", "")
    assert (
        iban[:2] == "DE"
        and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    )
    assert max(map(int, rewritten["203.0.113.57"].text.split("."))) < 256


def test_name_surrogates_preserve_gender_script_and_coreference(rewritten):
    latin, cyrillic, han = (rewritten[text].text for text in TEXTS_WITH_NAMES[:3])
    names = re.fullmatch(
        r"(\w+) (\w+) met Mr\. (\w+)\. Later \2, or \1, thanked \3 and (\w+) \2\.",
        latin,
    )
    assert (
        names[1] in GIVEN_NAMES["latin", "female"].split()
        and names[4] in GIVEN_NAMES["latin", "male"].split()
    )
    assert len({*names.groups(), "Maria", "Schmidt", "Okafor", "Peter"}) == 8
    female_name, female_surname, _, male_name, male_surname = cyrillic.split()
    assert (
        female_name in GIVEN_NAMES["cyrillic", "female"].split()
        and male_name in GIVEN_NAMES["cyrillic", "male"].split()
    )
    assert (
        re.fullmatch("[А-Я][а-я]+ова [А-Я][а-я]+ов", f"{female_surname} {male_surname}")
        and "Петров" not in cyrillic
    )
    assert re.fullmatch(
        f"请联系[{HAN_SURNAMES.replace('王', '')}]先生，电话(?!13812345678)1[0-9]{{10}}。",
        han,
    )


def test_replaces_chinese_surname_directly_after_latin_letter(rewritten):
    surname = rewritten[TEXTS_WITH_NAMES[2]].text[3]
    expected = [
        (text.replace("王", surname), text.count("王"), "name")
        for text in HAN_NAMES_AFTER_LATIN
    ]
    assert [rewritten[text][1:] for text in HAN_NAMES_AFTER_LATIN] == expected


@pytest.mark.parametrize("text", QUOTED_SECRETS)
def test_replaces_quoted_secret_starting_with_plain_word(rewritten, text):
    row = rewritten[text]
    assert (row.kinds, row.n_entities, shape(row.text)) == ("secret", 1, shape(text))
    assert "correcthorse" not in row.text.lower()


def test_replaces_all_pii_spans_consistently_and_preserves_other_text(rewritten):
    pairs = set()
    for text in ANNOTATED_TEXTS + FUZZED_TEXTS:
        segments = re.split("[{}]", text)
        capture_groups = [
            r"([^\W\d]+?)" if segment.isalpha() else f"(.{{{len(segment)}}})"
            for segment in segments[1::2]
        ]
        pattern = "".join(
            re.escape(literal) + group
            for literal, group in zip(segments[::2], [*capture_groups, ""])
        )
        pairs.update(
            zip(
                segments[1::2],
                re.fullmatch(pattern, rewritten[unmarked(text)].text).groups(),
            )
        )
    originals, surrogates = map(set, zip(*pairs))
    assert (
        len(originals) == len(surrogates) == len(pairs) and not originals & surrogates
    )


def test_name_surrogates_are_consistent_across_emails_and_gendered_surnames(rewritten):
    assert re.fullmatch(
        r"(?!maria)(\w+) (?!schmidt)(\w+) <\1\.\2@\w+\.example>",
        rewritten[NAME_WITH_EMAIL].text.lower(),
    )
    _, female_surname, _, _, male_surname = rewritten[TEXTS_WITH_NAMES[1]].text.split()
    assert female_surname == f"{male_surname}а"


def test_replaces_secret_values_and_preserves_labels(rewritten):
    pattern = r'token = "(?!0123)[0-9a-f]{32}" and password: (?!hunter)\w{14}'
    assert re.fullmatch(pattern, rewritten[TEXTS_WITH_NAMES[3]].text)


def test_texts_without_pii_are_unchanged(rewritten):
    assert [rewritten[text][1:] for text in PII_FREE_TEXTS] == [
        (text, 0, "") for text in PII_FREE_TEXTS
    ]


def test_surrogates_depend_on_key_but_not_on_ids_or_duplicates(spark, rewritten):
    docs = documents(
        spark, [(None, "900-12-3456"), (1, "900-12-3456"), (1, "900-12-3456")]
    )
    same_key_df = replace_personal_data(docs, "first key")
    assert to_multiset(same_key_df.select("text")) == to_multiset(
        [(rewritten["900-12-3456"].text,)] * 3
    )
    assert (
        replace_personal_data(docs, "second key").first().text
        != rewritten["900-12-3456"].text
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(same_key_df))


def test_surrogates_are_unique_and_disjoint_from_originals_when_value_space_is_exhausted(
    spark,
):
    names = {consonant + vowel for consonant in "bcdfghklmnprst" for vowel in "aeiou"}
    entities = make_df(
        spark, "kind string, value string", [("name", name) for name in names]
    )
    assigned = assign_surrogates(entities, "key").collect()
    assert sorted(row.value for row in assigned) == sorted(names)
    assert len({row.surrogate for row in assigned} - names) == len(names)


def test_replaces_pii_in_sample_data_and_preserves_other_documents(spark, sample_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{16}|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|[0-9a-f]{40}"
    )
    before = collect_by_doc_id(read_table(spark, sample_dir, "documents"))
    with pytest.warns(UserWarning, match="public"):
        after = collect_by_doc_id(personal_data_surrogates(spark, sample_dir))
    assert before.keys() == after.keys() and any(
        row.n_entities for row in after.values()
    )
    for doc_id, row in before.items():
        pii_values = pii_pattern.findall(row.text)
        assert not any(value in after[doc_id].text for value in pii_values)
        assert len(after[doc_id].text) == len(row.text) and (
            pii_values or after[doc_id].text == row.text
        )
