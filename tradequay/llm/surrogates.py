"""Replacing personal data with made-up values of the same kind, with built-in functions only.

A mention is reduced to its *entity*: a phone number without its punctuation, an address without case. Each entity
draws a surrogate from a keyed hash. Digits stay digits, vowels and consonants stay such within their script, check
digits are valid, and a given name becomes another of the same script and gender. The surrogate is then written in the
format of each mention, so an entity reads the same throughout the corpus. A surname is one entity in both its genders,
and a name within an e-mail address gets the name's own first draw.

A draw that equals a real value of the corpus, or another entity's surrogate, is drawn again, so different entities
stay different. Where a format has too few values for that, later draws are longer. Listed names and initials are
permuted among themselves, which keeps them apart without a check.

The key is part of the query plan: whoever can read the plan or the event log can test guesses of the real values.
"""

from __future__ import annotations

import hashlib
import hmac
from functools import partial, reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradequay.errors import WarehouseError
from tradequay.llm.documents import (
    nested_literal,
    doc_id,
    document_key,
    bind_once,
    total,
    text_or_empty,
    with_expensive_column,
)
from tradequay.llm.entities import (
    GIVEN_NAMES,
    HAN_SURNAMES,
    has_mention,
    mention_pattern,
    mentions,
)
from tradequay.llm.hot_joins import salted_join
from tradequay.sources.scratch import materialize, materialize_with_metrics

MAX_DRAWS = 24
FORMAT_PRESERVING_DRAWS = 6

# The characters of each class, as a pattern, and those that may take their place.
_DIGIT_CLASSES = {"[0-9]": digits}
_HEX_CLASSES = {**_DIGIT_CLASSES, "[a-f]": "abcdef", "[A-F]": "ABCDEF"}
_ALPHANUMERIC_CLASSES = {
    **_DIGIT_CLASSES,
    "[a-z]": ascii_lowercase,
    "[A-Z]": ascii_uppercase,
    r"\p{L}": ascii_lowercase,
}
_PHONETIC_CLASSES = {
    **_DIGIT_CLASSES,
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"[\p{IsGreek}&&[^ς]]": "βγδκλμνπρτ",
    "[aeiouyà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghklmnprstvz",
    r"\p{IsHan}": "安晨春丹凡海华嘉佳乐宁平青思文晓欣新雨子",
}
_NUMBER_KINDS = ("card", "iban", "phone", "ssn")
_COUNTRY_CODE = r"^\+(?:[17]|\d{1,3}(?=\D)|\d\d)"
# The feminine endings of Russian, Greek and Polish surnames, and their masculine forms.
_FEMININE_TO_MASCULINE = {
    "ова": "ов",
    "ева": "ев",
    "ина": "ин",
    "ская": "ский",
    "ου": "ος",
    "ska": "ski",
}
_GENDERED_ENDING = f"(?<=..)(?:{'|'.join([*_FEMININE_TO_MASCULINE, *_FEMININE_TO_MASCULINE.values()])})$"
_NAME_POOLS = (
    *(names.lower().split() for names in GIVEN_NAMES.values()),
    HAN_SURNAMES,
    ascii_lowercase,
)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Each row's ``doc_id``, rewritten ``text``, ``n_entities`` replaced, and their sorted, distinct ``kinds``.

    A text without personal data, be it null or empty, comes back as it is and is never shuffled.
    """
    docs = docs.select(doc_id(), "text")
    found = with_expensive_column(
        docs.where(has_mention(text_or_empty())),
        "pattern",
        mention_pattern(F.col("text")),
    )
    text, pattern = F.col("text"), F.col("pattern")
    split = found.select(
        "doc_id",
        document_key().alias("key"),
        F.split(text, pattern).alias("between"),
        mentions(text, pattern).alias("mentions"),
    )
    split = materialize(split, "mentions")
    placed = split.select("key", F.posexplode("mentions")).select("key", "pos", "col.*")
    placed = placed.withColumn(
        "value", _normalize_entity(F.col("kind"), F.col("mention"))
    )
    entities = materialize(placed.groupBy("kind", "value").count(), "entity-counts")
    written = _apply_mention_format(F.col("kind"), F.col("mention"), F.col("surrogate"))
    replacements = (
        salted_join(
            placed,
            assign_surrogates(entities, key),
            ["kind", "value"],
            ["key", "pos"],
            sizes=entities,
        )
        .groupBy("key")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("pos", written.alias("text")))
            ).text.alias("replacements")
        )
    )
    # A text can look as if it named someone and yet have no whole mention.
    parts = F.zip_with(
        "between",
        F.coalesce("replacements", F.array()),
        lambda kept, new: F.concat_ws("", kept, new),
    )
    rewritten = split.join(replacements, "key", "left").select(
        "doc_id",
        F.concat_ws("", parts).alias("text"),
        F.size("mentions").alias("n_entities"),
        F.concat_ws(",", F.sort_array(F.array_distinct("mentions.kind"))).alias(
            "kinds"
        ),
    )
    untouched = docs.where(~has_mention(text_or_empty())).withColumns(
        {"n_entities": F.lit(0), "kinds": F.lit("")}
    )
    return untouched.unionByName(rewritten)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A ``surrogate`` of its own for each distinct ``kind`` and ``value``. The least entity wins a contested draw."""
    entities = materialize(entities.select("kind", "value").distinct(), "entities")
    is_listed = (F.col("kind") == "name") & _is_known_name(F.col("value"))
    settled = entities.where(is_listed).withColumn(
        "surrogate", _permute_name(F.col("value"), key)
    )
    pending = entities.where(~is_listed)
    is_first = (
        F.row_number().over(Window.partitionBy("surrogate").orderBy("kind", "value"))
        == 1
    )
    wins = is_first & F.col("taken").isNull() & ~_is_known_name(F.col("surrogate"))
    for draw in range(MAX_DRAWS):
        seeded = with_expensive_column(
            pending, "seed", _derive_seed(key, draw, F.col("kind"), F.col("value"))
        )
        drawn = with_expensive_column(
            seeded,
            "surrogate",
            _draw_surrogate(F.col("kind"), F.col("value"), F.col("seed"), key, draw),
        )
        taken = (
            entities.selectExpr("value AS surrogate")
            .union(settled.select("surrogate"))
            .distinct()
        )
        claims = drawn.join(taken.withColumn("taken", F.lit(True)), "surrogate", "left")
        claims = claims.select("kind", "value", "surrogate", wins.alias("wins"))
        claims, tally = materialize_with_metrics(
            claims, "surrogates", lost="count_if(NOT wins)"
        )
        settled = settled.unionByName(claims.where("wins").drop("wins"))
        pending = claims.where("NOT wins").select("kind", "value")
        if not tally.lost:
            return settled
    raise WarehouseError(
        f"{tally.lost} entities found no surrogate of their own in {MAX_DRAWS} draws"
    )


def _is_known_name(name: Column) -> Column:
    return F.array_contains(
        nested_literal(
            [listed for pool in _NAME_POOLS for listed in pool], "array<string>"
        ),
        name,
    )


def _permute_name(name: Column, key: str) -> Column:
    """A listed name's successor in a keyed cycle through the names of its script and gender; else null."""
    swaps = {}
    for pool in _NAME_POOLS:
        cycle = sorted(
            pool,
            key=lambda listed: hmac.digest(key.encode(), listed.encode(), "sha256"),
        )
        swaps.update(zip(cycle, [*cycle[1:], cycle[0]]))
    return nested_literal(swaps, "map<string, string>")[name]


def _derive_seed(key: str, draw: int, kind: Column, value: Column) -> Column:
    return _hmac(key, F.concat_ws("|", F.lit(draw), kind, value))


def _hmac(key: str, message: Column) -> Column:
    """HMAC-SHA256 under the SHA-512 of the key, which is exactly one block long."""
    inner, outer = (
        bytes(byte ^ pad for byte in hashlib.sha512(key.encode()).digest())
        for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            F.lit(outer),
            F.unhex(F.sha2(F.concat(F.lit(inner), message.cast("binary")), 256)),
        ),
        256,
    )


def _characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _strip_formatting(number: Column) -> Column:
    return F.regexp_replace(number, "[^0-9A-Z]", "")


def _normalize_entity(kind: Column, mention: Column) -> Column:
    number = _strip_formatting(F.regexp_replace(mention, _COUNTRY_CODE, ""))
    word = F.lower(mention)
    masculine = _replace_gendered_ending(
        word,
        F.nvl(
            nested_literal(_FEMININE_TO_MASCULINE, "map<string, string>")[
                _gendered_ending(word)
            ],
            _gendered_ending(word),
        ),
    )
    return (
        F.when(kind.isin(*_NUMBER_KINDS), number)
        .when(kind == "secret", mention)
        .when(_is_gendered_surname(kind, word), masculine)
        .otherwise(word)
    )


def _is_gendered_surname(kind: Column, word: Column) -> Column:
    return (kind == "name") & word.rlike(_GENDERED_ENDING) & ~_is_known_name(word)


def _gendered_ending(name: Column) -> Column:
    return F.regexp_extract(name, _GENDERED_ENDING, 0)


def _replace_gendered_ending(name: Column, ending: Column) -> Column:
    return F.concat(F.regexp_replace(name, _GENDERED_ENDING, ""), ending)


def _apply_mention_format(kind: Column, mention: Column, surrogate: Column) -> Column:
    """The surrogate with the country code and punctuation of a number, or the capitals of any other mention."""

    def punctuated(number: Column) -> Column:
        def character(original: Column, at: Column) -> Column:
            place = F.length(_strip_formatting(F.left(number, at + 1)))
            return F.when(
                _strip_formatting(original) != "", F.substring(surrogate, place, 1)
            ).otherwise(original)

        surplus = F.substr(surrogate, F.length(_strip_formatting(number)) + 1)
        code = F.regexp_extract(mention, _COUNTRY_CODE, 0)
        return F.concat_ws(
            "", code, F.transform(_characters(number), character), surplus
        )

    def cased(letter: Column, at: Column) -> Column:
        return F.when(
            F.substring(mention, at + 1, 1).rlike(r"\p{Lu}"), F.upper(letter)
        ).otherwise(letter)

    word = F.lower(mention)
    gendered = F.when(
        _is_gendered_surname(kind, word),
        _replace_gendered_ending(surrogate, _gendered_ending(word)),
    ).otherwise(surrogate)
    return (
        F.when(
            kind.isin(*_NUMBER_KINDS),
            bind_once(F.regexp_replace(mention, _COUNTRY_CODE, ""), punctuated),
        )
        .when(kind == "secret", surrogate)
        .otherwise(F.concat_ws("", F.transform(_characters(gendered), cased)))
    )


def _randomize_characters(
    value: Column,
    seed: Column,
    growth: int,
    classes: dict,
    head: str = "^",
    tail: str = "$",
    filler: str = "0",
) -> Column:
    """The value with new characters between a head and a tail that stay."""
    middle = F.concat(
        F.regexp_replace(value, f"{head}|{tail}", ""), F.lit(filler * growth)
    )
    drawn = F.transform(
        _characters(middle),
        lambda character, at: _draw_character(character, classes, seed, at),
    )
    return F.concat_ws(
        "", F.regexp_extract(value, head, 0), drawn, F.regexp_extract(value, tail, 0)
    )


def _draw_email(address: Column, seed: Column, key: str, growth: int) -> Column:
    def part(text: Column, at: Column) -> Column:
        def drawn(own_seed: Column) -> Column:
            return _randomize_characters(
                text, own_seed, 0, _PHONETIC_CLASSES, tail=_GENDERED_ENDING
            )

        as_name = F.when(
            text.rlike(r"\p{L}"), _derive_seed(key, 0, F.lit("name"), text)
        )
        return F.coalesce(
            _permute_name(text, key),
            bind_once(as_name.otherwise(F.concat(seed, at.cast("string"))), drawn),
        )

    parts = F.regexp_extract_all(
        F.substring_index(address, "@", 1), F.lit(r"\p{L}+|\P{L}+"), 0
    )
    domain = _randomize_characters(
        F.substring_index(address, "@", -1),
        seed,
        growth,
        _PHONETIC_CLASSES,
        tail=r"\.[a-z]+$",
    )
    return F.concat_ws("", F.transform(parts, part), F.lit("@"), domain)


def _draw_surrogate(
    kind: Column, value: Column, seed: Column, key: str, draw: int
) -> Column:
    growth = max(draw - FORMAT_PRESERVING_DRAWS + 1, 0)
    redrawn = partial(_randomize_characters, value, seed, growth)
    by_kind = {
        "email": _draw_email(value, seed, key, growth),
        "secret": F.when(
            value.rlike("^[0-9A-Fa-f-]+$"), redrawn(_HEX_CLASSES)
        ).otherwise(redrawn(_ALPHANUMERIC_CLASSES, "^(?:AKIA|gh._|sk-)")),
        "iban": bind_once(
            redrawn(_ALPHANUMERIC_CLASSES, head="^.."), _with_iban_check_digits
        ),
        "card": bind_once(redrawn(_DIGIT_CLASSES, head="^."), _with_luhn_check_digit),
        "ipv4": _draw_ip_address(value, seed, keep_lengths=not growth),
        "ipv6": redrawn(_HEX_CLASSES),
        "ssn": redrawn(_DIGIT_CLASSES),
        "phone": redrawn({"[2-9]": "23456789", **_DIGIT_CLASSES}, head="^[01]"),
        "name": redrawn(_PHONETIC_CLASSES, tail=_GENDERED_ENDING, filler="an"),
    }
    return reduce(
        lambda rest, entry: F.when(kind == entry[0], entry[1]).otherwise(rest),
        by_kind.items(),
        F.lit(None),
    )


def _draw_character(
    character: Column, classes: dict[str, str], seed: Column, at: Column
) -> Column:
    choices = F.coalesce(
        *(F.when(character.rlike(members), pool) for members, pool in classes.items()),
        character,
    )
    return bind_once(
        choices,
        lambda pool: F.substring(
            pool, F.pmod(F.xxhash64(seed, at), F.length(pool)).cast("int") + 1, 1
        ),
    )


def _draw_ip_address(address: Column, seed: Column, keep_lengths: bool) -> Column:
    def octet(original: Column, at: Column) -> Column:
        width = F.length(original) - 1
        least, count = (
            (F.lit([1, 10, 100])[width], F.lit([9, 90, 155])[width])
            if keep_lengths
            else (0, F.lit(256))
        )
        return (F.pmod(F.xxhash64(seed, at), count) + least).cast("string")

    return F.concat_ws(".", F.transform(F.split(address, r"\."), octet))


def _with_luhn_check_digit(number: Column) -> Column:
    def weighted(digit: Column, at: Column) -> Column:
        return (
            F.when(at % 2 == 0, F.translate(digit, digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    body = F.left(number, F.length(number) - 1)
    return F.concat(
        body,
        F.pmod(-total(F.transform(_characters(F.reverse(body)), weighted)), 10).cast(
            "string"
        ),
    )


def _with_iban_check_digits(iban: Column) -> Column:
    def carry(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    country = F.substring(iban, 1, 2)
    account = F.substr(iban, F.lit(5))
    remainder = F.aggregate(
        _characters(F.concat(account, country, F.lit("00"))), F.lit(0), carry
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)
