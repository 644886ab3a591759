import random
import re

import pytest

from tests.helpers import get_physical_plan
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    write_table,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tradequay.llm.licence_templates import TEMPLATES, Template
from tradequay.llm.licences import LicenceScanConfig, build_licence_index, scan_licences
from tradequay.llm.queries import licence_notices

LICENCE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def plain_scan(text: str | None) -> tuple:
    words = re.findall(
        "[0-9a-z\x80-\U0010ffff]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    matches = {
        pos: label
        for phrase, label in LICENCE_PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def test_finds_every_occurrence_of_base_phrases(spark, tmp_path):
    rng = random.Random(4)
    parts = [
        "Under the ",
        "MIT License",
        "Apache_License, ",
        "version 2",
        "CC-BY-",
        "nc",
        "é",
        " ",
        " ",
        ".0\n",
    ]
    fuzzed_texts = ["".join(rng.choices(parts, k=120)) for _ in range(60)]
    long_text = generate_text(0, 30_000) + " cc by nc" * 3_000
    texts = [
        *EDGE_CASE_TEXTS,
        *LICENCE_PHRASES,
        *fuzzed_texts,
        "mit license",
        "under the MİT license",
        long_text,
    ]
    result = licence_notices(spark, write_table(documents(spark, texts), tmp_path))
    rows = collect_by_doc_id(result)
    assert [rows[doc_id][1:6] for doc_id in range(len(texts))] == list(
        map(plain_scan, texts)
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows.values()
    )
    assert all(row.score == bool(row.labels) for row in rows.values())
    assert not re.search("Exchange|Python|Arrow|from_json", get_physical_plan(result))


def test_every_template_matches_its_own_wording(spark):
    rows = collect_by_doc_id(
        scan_licences(
            documents(spark, [f"See: {template.wording}" for template in TEMPLATES])
        )
    )
    for template_id in range(len(TEMPLATES)):
        assert (template_id, 1.0) in [
            (notice.template, notice.score) for notice in rows[template_id].notices
        ]


def test_fuzzy_matching_requires_exact_key_phrases(spark):
    template = Template(
        "open", "You may [freely copy] this fine work provided that [credit is given]"
    )
    texts = [
        "you may freely copy this very fine work provided that credit is given",
        "you may freely copy this good work provided that credit is given",
        "you may freely copy this fine work provided that credit is not given",
        f"you may freely copy this fine work provided that {generate_text(0, 9)} credit is given",
    ]
    rows = collect_by_doc_id(
        scan_licences(documents(spark, texts), LicenceScanConfig([template]))
    )
    (shifted,), (reworded,) = rows[0].notices, rows[1].notices
    assert (shifted.word, shifted.score) == (2, 1.0) and 0.5 < reworded.score < 1
    assert rows[2].notices == rows[3].notices == []


def test_distinguishes_licence_variants(spark):
    expected = {
        "under the GNU General Public License, version 3.": {"gpl-3"},
        "the GNU Lesser General Public License version 3": {"lgpl-3"},
        "GNU General Public License as published by the Free Software Foundation; version 2": {
            "gpl-2"
        },
        "CC BY-SA 4.0": {"cc-by-sa"},
        "CC BY-SA 2.0": {"cc-by-sa"},
        "GNU General Public License v3.0": {"gpl-3"},
        "Licensed under GPLv3": {"gpl-3"},
        "LGPLv2.1 or AGPL v3": {"lgpl-2.1", "agpl-3"},
        "BSD 3-Clause License": {"bsd"},
        "https://creativecommons.org/licenses/by-nc/4.0/": {"cc-by-nc"},
        "https://creativecommons.org/licenses/by-nc-sa/2.5/": {"cc-by-nc-sa"},
        "the general public needs a license, in version 3": set(),
    }
    rows = collect_by_doc_id(scan_licences(documents(spark, list(expected))))
    assert [
        {notice.label for notice in rows[n].notices} for n in range(len(expected))
    ] == list(expected.values())


def test_template_requires_a_key_phrase():
    with pytest.raises(ValueError, match="key phrase"):
        Template("vague", "use it as you like")


def test_indexes_words_with_lowest_corpus_frequency(spark):
    config = LicenceScanConfig([Template("open", "[freely copy] this work")])
    for common, rare in [
        ("freely this", {"copy", "work"}),
        ("copy work", {"freely", "this"}),
    ]:
        assert (
            build_licence_index(documents(spark, [common] * 3), config).posted_words()
            == rare
        )


def test_indexed_scan_matches_brute_force(spark):
    def matches_at(words: list[str], start: int, template: Template) -> bool:
        (first_pos, first_phrase), *other_phrases = template.key_phrases
        return words[start : start + len(first_phrase)] == first_phrase and all(
            any(
                words[start + pos - first_pos + shift :][: len(phrase)] == phrase
                for shift in range(-2, 3)
            )
            for pos, phrase in other_phrases
        )

    rng = random.Random(5)
    noisy_notices = [
        [word for word in template.words if rng.random() < 0.93]
        for template in rng.choices(TEMPLATES, k=300)
    ]
    texts = [
        [word for words in noisy_notices[start::20] for word in words]
        for start in range(20)
    ]
    rows = collect_by_doc_id(
        scan_licences(
            documents(spark, list(map(" ".join, texts))), LicenceScanConfig(min_score=0)
        )
    )
    first_words = [template.key_phrases[0][1][0] for template in TEMPLATES]
    for doc_id, words in enumerate(texts):
        candidates = (
            (pos, n)
            for pos, word in enumerate(words)
            for n, first_word in enumerate(first_words)
            if word == first_word
        )
        expected = [
            (pos, n) for pos, n in candidates if matches_at(words, pos, TEMPLATES[n])
        ]
        assert [
            (notice.word, notice.template) for notice in rows[doc_id].notices
        ] == expected
