"""Content digests for detecting which daily partitions have changed, regardless of their age."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tradequay.functions.columns import ColumnNames
from tradequay.functions.payloads import to_json_with_nulls
from tradequay.operators.aggregates import summarize

Digests = dict[str, list[int]]
"""Row count and checksum for each non-empty day. Independent of row order, but sensitive to duplicates and nulls."""


def row_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a null-aware row hash. Spark's hash skips nulls, so it would miss a value moving to an adjacent null column."""
    hash_inputs = (
        (
            F.col(name)
            if isinstance(df.schema[name].dataType, AtomicType)
            else to_json_with_nulls(name)
        )
        for name in columns
    )
    return F.xxhash64(*hash_inputs, *map(F.isnull, columns))


def compute_partial_digests(hashed_df: DataFrame, group_cols: ColumnNames) -> DataFrame:
    """Return each group's ``row_cnt`` and the ``checksum`` of its ``hash`` column. Both are additive across groups."""
    return summarize(
        hashed_df,
        group_cols,
        row_cnt="count(*)",
        checksum="sum(CAST(hash AS decimal(28)))",
    )


def sum_digests(partial_digests_df: DataFrame) -> Digests:
    """Sum :func:`compute_partial_digests` output by non-null ``ds``. Collects one row per partition, regardless of data size."""
    daily_df = summarize(
        partial_digests_df.where("ds IS NOT NULL"),
        "ds",
        row_cnt="sum(row_cnt)",
        checksum="sum(checksum)",
    )
    return {
        ds: [row_cnt, int(checksum)] for ds, row_cnt, checksum in daily_df.collect()
    }


def compute_daily_digests(df: DataFrame) -> Digests:
    return sum_digests(
        compute_partial_digests(
            df.select("ds", row_hash(df, df.columns).alias("hash")), "ds"
        )
    )


def changed_days(previous: Digests, current: Digests) -> set[str]:
    return {
        ds
        for ds in previous.keys() | current.keys()
        if previous.get(ds) != current.get(ds)
    }
