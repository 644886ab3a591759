"""Approximate heavy-hitter detection in a single pass, without shuffling by value."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tradequay.operators.aggregates import summarize
from tradequay.operators.shaping import select_columns, extend

_COUNTERS_PER_SHARE = 15
_MAX_COUNTERS = 1_000_000
MAX_SHARE_DENOMINATOR = _MAX_COUNTERS // _COUNTERS_PER_SHARE

# Sketches with up to this many counters are merged in a single task. Larger ones are merged in two stages.
_COUNTERS_PER_MERGE = 4_096


def heavy_hitters(df: DataFrame, column: str, share_denominator: int) -> dict:
    """Return counts for strings or numbers that exceed ``1 / share_denominator`` of a column's non-null values.

    Each task builds a fixed-size Misra-Gries sketch, and only the sketches are shuffled. Counts are never
    underestimated, and are overestimated by at most a fifth of the threshold. There are therefore no false negatives,
    but values just below the threshold may be included. Results are exact for low-cardinality columns.
    """
    return heavy_hitters_with_total(df, column, share_denominator)[1]


def heavy_hitters_with_total(
    df: DataFrame, column: str, share_denominator: int
) -> tuple[int, dict]:
    """Return a column's non-null count and its :func:`heavy_hitters`, computed in a single pass."""
    num_counters = _COUNTERS_PER_SHARE * share_denominator
    top_k = 2 * share_denominator
    values = select_columns(df, value=column).where("value IS NOT NULL")
    if num_counters <= _COUNTERS_PER_MERGE:
        merged = summarize(
            values,
            [],
            rows="count(*)",
            top=f"approx_top_k(value, {top_k}, {num_counters})",
        )
    else:
        grouped = extend(
            values, merger=f"spark_partition_id() % {math.isqrt(num_counters)}"
        )
        sketches = summarize(
            grouped,
            "merger",
            rows="count(*)",
            sketch=f"approx_top_k_accumulate(value, {num_counters})",
        )
        top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
        # Spark fails when combining zero sketches, which an empty task would do without a grouping key.
        merged = summarize(
            extend(sketches, has_rows="rows > 0"),
            "has_rows",
            rows="sum(rows)",
            top=top_k_expr,
        )
    results = merged.collect()
    total_count = sum(row.rows for row in results)
    return total_count, {
        value: count
        for row in results
        for value, count in row.top
        if count * share_denominator > total_count
    }
