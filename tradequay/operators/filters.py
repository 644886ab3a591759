"""Row filters. Time range filters compare raw columns with literals to allow predicate pushdown into the file scan."""

from __future__ import annotations

import calendar
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradequay.days import DayRange
from tradequay.functions.choices import all_of, any_of
from tradequay.functions.columns import ColumnOrName, as_column
from tradequay.functions.defaults import number_or_zero
from tradequay.functions.text import contains_any, is_valid_key
from tradequay.functions.times import timestamp_in_range


def filter_valid_rows(
    df: DataFrame, *keys: str, deleted: str | None = None
) -> DataFrame:
    """Drop rows that have a blank or placeholder key, or whose ``deleted`` flag is set."""
    conditions = [is_valid_key(key) for key in keys]
    if deleted:
        conditions.append(number_or_zero(deleted) == 0)
    return df.where(all_of(conditions))


def filter_by_days(
    df: DataFrame, day_range: DayRange, *time_cols: ColumnOrName
) -> DataFrame:
    """Keep rows where any of ``time_cols`` falls within ``day_range``."""
    return df.where(
        any_of(timestamp_in_range(time_col, day_range) for time_col in time_cols)
    )


def filter_trailing_days(
    df: DataFrame, time_col: str, end_date: date, days: int
) -> DataFrame:
    """Keep rows from ``days`` days before ``end_date`` through ``end_date``, inclusive."""
    return filter_by_days(
        df, DayRange(end_date - timedelta(days=days), end_date), time_col
    )


def filter_trailing_months(
    df: DataFrame, time_col: str, as_of: date, months: int
) -> DataFrame:
    """Keep rows on or after the date ``months`` calendar months before ``as_of``, clamped to that month's last day."""
    year, month_index = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
    day = min(as_of.day, calendar.monthrange(year, month_index + 1)[1])
    return filter_by_days(
        df, DayRange(first=date(year, month_index + 1, day)), time_col
    )


def apply_deny_list(
    df: DataFrame,
    column: str,
    denied_values: Collection[str] = (),
    containing: Collection[str] = (),
    among: ColumnOrName = "true",
) -> DataFrame:
    """Apply a deny list to rows where ``among`` is true. Nulls cannot be checked against it, so they are dropped too."""
    value = F.col(column)
    is_allowed = (
        value.isNotNull()
        & ~value.isin(list(denied_values))
        & ~contains_any(value, containing)
    )
    return df.where(is_allowed | ~as_column(among).eqNullSafe(True))
