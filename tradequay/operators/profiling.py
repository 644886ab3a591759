"""Data quality metrics. Most are returned in long format (``metric``, ``n``) so they can be unioned."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradequay.errors import ControlTotalError
from tradequay.functions.columns import (
    ColumnOrName,
    ColumnNames,
    as_column,
    to_name_list,
)
from tradequay.functions.defaults import number_or_zero, total_or_zero
from tradequay.functions.numbers import safe_divide
from tradequay.functions.text import is_blank
from tradequay.functions.times import parse_strict_timestamp
from tradequay.operators.aggregates import (
    has_conflicting_values,
    percentiles,
    summarize,
)
from tradequay.operators.shaping import (
    select_columns,
    extend,
    union_by_name,
    union_with_source_tag,
)

_MAX_MISMATCHES_SHOWN = 5


def metrics(
    df: DataFrame, /, by: ColumnNames = (), **measures: ColumnOrName
) -> DataFrame:
    """Aggregate the table, or each group, in one pass and unpivot to one row per metric. Null results become 0."""
    totals = summarize(
        df,
        by,
        **{
            name: number_or_zero(measure).cast("bigint")
            for name, measure in measures.items()
        },
    )
    return totals.unpivot(to_name_list(by), list(measures), "metric", "n")


def profile(
    df: DataFrame,
    by: ColumnNames,
    distinct_exprs: Mapping[str, ColumnOrName],
    predicates: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Compute exact profile metrics in a single scan, returning one row per ``by`` group.

    The metrics are ``row_cnt``; the non-null distinct count of each of ``distinct_exprs`` (pass a struct to count
    combinations); the number of rows matching each of ``predicates``; and, for full-row duplicates,
    ``duplicate_groups``, ``duplicate_rows`` and ``surplus_rows``.

    Rows are deduplicated first, so expressions are evaluated once per distinct row. Grouping sets then produce one
    row per distinct value. Both shuffles also partition by the values, which spreads a large group across all tasks.
    """
    by, predicates = to_name_list(by), predicates or {}
    weights = {
        "row_cnt": "_copies",
        **{
            name: F.when(as_column(predicate), F.col("_copies"))
            for name, predicate in predicates.items()
        },
        "duplicate_groups": "if(_copies > 1, 1, 0)",
        "duplicate_rows": "if(_copies > 1, _copies, 0)",
        "surplus_rows": "_copies - 1",
    }
    deduplicated = select_columns(
        summarize(df, df.columns, _copies="count(*)"), *by, **distinct_exprs, **weights
    )
    grouped = deduplicated.groupingSets(
        [[*by, name] for name in distinct_exprs], *by, *distinct_exprs
    )
    # Each grouping set covers every row exactly once, so the totals can be taken from the first set.
    value_counts = grouped.agg(
        F.grouping(next(iter(distinct_exprs))).alias("_other"),
        *(F.sum(name).alias(name) for name in weights),
    )
    totals = {
        name: number_or_zero(f"sum(`{name}`) FILTER (WHERE _other = 0)")
        for name in weights
    }
    cardinalities = {name: F.count(name) for name in distinct_exprs}
    return summarize(
        value_counts, by, row_cnt=totals.pop("row_cnt"), **cardinalities, **totals
    )


def profile_cardinality(
    df: DataFrame, /, by: ColumnNames = (), **exprs: ColumnOrName
) -> DataFrame:
    """Count the distinct non-null values of each expression per group. Pass a struct to count combinations."""
    profiled = profile(
        select_columns(df, *to_name_list(by), **exprs),
        by,
        {name: F.col(name) for name in exprs},
    )
    return profiled.unpivot(to_name_list(by), list(exprs), "metric", "n")


def profile_blanks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's blank values as ``blank_<column>``, with the percentage of all rows in ``pct``."""
    blank_aggs = {f"blank_{name}": F.count_if(is_blank(name)) for name in columns}
    counts = summarize(df, [], total="count(*)", **blank_aggs).unpivot(
        "total", list(blank_aggs), "metric", "n"
    )
    return select_columns(
        counts, "metric", "n", pct=safe_divide("n * 100BD", "total", 4)
    )


def profile_duplicates(
    df: DataFrame, identity: ColumnNames, by: ColumnNames = ()
) -> DataFrame:
    """Count the duplicate groups, duplicate rows and surplus rows on the ``identity`` columns, per ``by`` group."""
    return metrics(
        summarize(df, [*to_name_list(by), *to_name_list(identity)], copies="count(*)"),
        by,
        duplicate_groups="count_if(copies > 1)",
        duplicate_rows="sum(copies) FILTER (WHERE copies > 1)",
        surplus_rows="sum(copies - 1)",
    )


def profile_times(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Count all rows, and those with a valid or invalid timestamp string."""
    timestamps = select_columns(df, parsed=parse_strict_timestamp(timestamp_col))
    return metrics(
        timestamps,
        rows="count(*)",
        valid_times="count(parsed)",
        invalid_times="count(*) - count(parsed)",
    )


def profile_group_sizes(df: DataFrame, key: str, by: ColumnNames) -> DataFrame:
    """Return the number of keys and the distribution of rows per key for each ``by`` group."""
    sizes = summarize(df, [*to_name_list(by), key], size="count(*)")
    percentile_aggs = percentiles("size", p50_rows=0.5, p90_rows=0.9, p99_rows=0.99)
    return summarize(
        sizes,
        by,
        key_cnt="count(*)",
        min_rows="min(size)",
        **percentile_aggs,
        max_rows="max(size)",
    )


def profile_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return each key's ``row_cnt``, a ``<column>_conflict`` flag for differing values, and ``any_conflict``."""
    flags = {
        f"{name}_conflict": has_conflicting_values(name)
        for name in df.columns
        if name != key
    }
    return extend(
        summarize(df, key, row_cnt="count(*)", **flags),
        any_conflict=F.greatest(F.lit(0), *flags),
    )


def profile_join_key(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return one row of join statistics for two single-column tables, from key counts alone. Nulls count as missing."""
    all_keys = union_by_name(
        extend(child_keys.toDF("key"), is_child="true"),
        extend(parent_keys.toDF("key").dropna(), is_child="false"),
    )
    key_counts = summarize(
        all_keys, "key", children="count_if(is_child)", parents="count_if(NOT is_child)"
    )
    join_metrics = {
        "child_rows": "sum(children)",
        "missing_rows": "sum(children) FILTER (WHERE key IS NULL)",
        "orphan_rows": "sum(children) FILTER (WHERE key IS NOT NULL AND parents = 0)",
        "single_rows": "sum(children) FILTER (WHERE parents = 1)",
        "fanout_rows": "sum(children) FILTER (WHERE parents > 1)",
        "joined_rows": "sum(children * parents)",
    }
    return summarize(
        key_counts,
        [],
        **{name: number_or_zero(expr) for name, expr in join_metrics.items()},
    )


def check_sequence(df: DataFrame, key: str, seq_col: str) -> DataFrame:
    """Count, as ``broken_sequences``, the keys whose sequence numbers are not exactly 1 to their row count."""
    is_contiguous = f"min({seq_col}) = 1 AND max({seq_col}) = count(*) AND count(DISTINCT {seq_col}) = count(*)"
    return metrics(
        summarize(df, key, intact=is_contiguous),
        broken_sequences="count_if(intact IS NOT TRUE)",
    )


def check_redaction(
    df: DataFrame, text_col: ColumnOrName, patterns: Mapping[str, str]
) -> DataFrame:
    """Count the rows whose text still matches each named pattern."""
    return metrics(
        df,
        **{
            name: F.count_if(as_column(text_col).rlike(pattern))
            for name, pattern in patterns.items()
        },
    )


def control_totals(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Return each named table's ``row_cnt`` and the sum of its given column as ``control_total``."""
    totals = {
        name: summarize(
            df, [], row_cnt="count(*)", control_total=total_or_zero(F.sum(column))
        )
        for name, (df, column) in tables.items()
    }
    return union_with_source_tag(totals, "table_name")


def count_rows_by(df: DataFrame, by: str) -> dict:
    """Collect the row count for each value of a low-cardinality column, such as a date."""
    return dict(df.groupBy(by).count().collect())


def validate_row_counts(
    expected: Mapping[str, int], written_df: DataFrame, by: str
) -> None:
    """Raise ``ControlTotalError`` unless the row count for every value of ``by`` matches ``expected``."""
    actual = count_rows_by(written_df, by)
    mismatches = sorted({value for value, _ in expected.items() ^ actual.items()})[
        :_MAX_MISMATCHES_SHOWN
    ]
    if mismatches:
        details = (
            f"{value}: {expected.get(value, 0)} read, {actual.get(value, 0)} written"
            for value in mismatches
        )
        raise ControlTotalError(f"row counts differ for {by} {'; '.join(details)}")
