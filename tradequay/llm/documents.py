"""Column helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"
KEY_TYPE = "struct<id: bigint, digest: bigint>"

_MAX_ID = 2**63 - 1


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(doc_id(), text_or_empty().alias("text"))


def document_key() -> Column:
    """Return a composite key that distinguishes documents even with null or duplicate ids. It sorts by id, nulls last."""
    return F.struct(
        F.coalesce(doc_id(), F.lit(_MAX_ID)), F.xxhash64(text_or_empty())
    ).cast(KEY_TYPE)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("key", document_key())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_expensive_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator, so the optimizer does not inline it into every filter that uses it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def nested_literal(value: list | dict, dtype: str) -> Column:
    """Convert a nested Python value to a single literal column."""
    return F.from_json(F.lit(json.dumps(value)), dtype)


def total(numbers: Column, zero: int | float = 0) -> Column:
    """Sum an array column whose elements have the same type as ``zero``."""
    return F.aggregate(numbers, F.lit(zero), lambda acc, x: acc + x)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Join ``docs`` to a sample of at most ``max_examples`` label rows, keeping the label columns.

    Rows are sampled by a hash of the id, so every run trains on the same examples. The limit keeps the sample small
    enough to broadcast, which avoids shuffling the texts.
    """
    sampled_labels = (
        labels.where("doc_id IS NOT NULL")
        .orderBy(F.xxhash64("doc_id"), *labels.columns)
        .limit(max_examples)
    )
    return docs.join(F.broadcast(sampled_labels), "doc_id")
