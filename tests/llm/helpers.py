"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import make_df

# Synthetic texts covering nulls, blanks, unusual whitespace, control characters, non-Latin scripts and case mapping.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "no break em\x85next\x1cfile \x00 \x01x a\n\n a\na\na\r\n",
    "İstanbul Kelvin ΟΔΟΣ Straße é 😀😀 汉字 <|endoftext|> it's #1 & <b>|$%*",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, consonants: str = "bdfgklmnprst") -> str:
    """Generate a text of random pseudo-words. Texts from different seeds share almost no word n-grams."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(
            rng.choice(consonants) + rng.choice("aeiou")
            for _ in range(rng.randint(2, 3))
        )

    return " ".join(generate_word() for _ in range(num_words))


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` pairs or from plain texts, which get their index as ID."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return make_df(spark, "doc_id bigint, text string", pairs).repartition(3)


def collect_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def write_table(df: DataFrame, folder, name: str = "documents") -> str:
    df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
