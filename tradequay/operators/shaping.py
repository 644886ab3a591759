"""Narrow transformations for reshaping DataFrames. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradequay.functions.choices import any_of, flag
from tradequay.functions.columns import ColumnOrName, alias_columns, as_column
from tradequay.functions.defaults import MONEY_TYPE


def select_columns(
    df: DataFrame, /, *kept: str | Column, **columns: ColumnOrName
) -> DataFrame:
    """Select the ``kept`` columns followed by the aliased ``columns``. Columns resolve by name, never by position."""
    return df.select(*kept, *alias_columns(columns))


def extend(df: DataFrame, /, **columns: ColumnOrName) -> DataFrame:
    """Add or replace the named columns, keeping all others."""
    return df.withColumns({name: as_column(value) for name, value in columns.items()})


def prefix_columns(df: DataFrame, prefix: str, *exclude: str) -> DataFrame:
    """Prefix every column name, except those in ``exclude`` and those that already have the prefix."""
    return df.toDF(
        *(
            name if name in exclude or name.startswith(prefix) else prefix + name
            for name in df.columns
        )
    )


def explode_entries(df: DataFrame, array_col: str, *kept: str | Column) -> DataFrame:
    """Explode an array into one row per element, with the ``kept`` columns, a 1-based ``entry_no`` and ``entry``."""
    exploded = df.select(*kept, F.posexplode(array_col).alias("entry_no", "entry"))
    return extend(exploded, entry_no="entry_no + 1L")


def override_columns(
    df: DataFrame, condition: ColumnOrName, /, **overrides: ColumnOrName
) -> DataFrame:
    """Overwrite all the named columns where ``condition`` is true, even if the new values are null."""
    condition = as_column(condition)
    return df.withColumns(
        {
            name: F.when(condition, as_column(value)).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


def flag_and_zero_measures(
    df: DataFrame, flag_col: str, rules: list[ColumnOrName], /, **measures: ColumnOrName
) -> DataFrame:
    """Flag rows that match any rule and zero their measures. In other rows, set null and negative measures to 0."""
    flagged = df.withColumn(flag_col, flag(any_of(rules)))
    is_unflagged = F.col(flag_col) == 0
    return flagged.withColumns(
        {
            name: F.greatest(F.when(is_unflagged, as_column(value)), F.lit(0)).cast(
                MONEY_TYPE
            )
            for name, value in measures.items()
        }
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_tag(tables: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union the tables with :func:`union_by_name`, adding each table's name in a leading ``tag_col`` column."""
    return union_by_name(
        *(df.select(F.lit(name).alias(tag_col), "*") for name, df in tables.items())
    )
