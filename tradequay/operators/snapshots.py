"""Accumulating snapshots: each day's changes are upserted into the previous snapshot, and absent keys are retained."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradequay.days import DayRange
from tradequay.functions.columns import ColumnNames, to_name_list
from tradequay.functions.times import timestamp_in_range
from tradequay.operators.aggregates import summarize
from tradequay.operators.joins import split_by_key_filter, anti_join
from tradequay.operators.ranking import deduplicate_by_key
from tradequay.operators.shaping import select_columns, extend, union_by_name

CHANGE_TIME = "coalesce(update_time, create_time)"


def merge_snapshot(
    previous: DataFrame,
    delta: DataFrame,
    key: str,
    keys: DataFrame | None = None,
    voided: DataFrame | None = None,
) -> DataFrame:
    """Apply :func:`upsert_non_null`, passing unaffected rows through without a shuffle.

    ``keys`` is an optional table that is cheaper to read and contains every key in ``delta`` and ``voided``.
    """
    if keys is None:
        keys = delta if voided is None else union_by_name(delta.select(key), voided)
    affected, unaffected = split_by_key_filter(
        align_to_schema(previous, delta), keys, key
    )
    return union_by_name(upsert_non_null(affected, delta, key, voided), unaffected)


def upsert_non_null(
    previous: DataFrame, delta: DataFrame, key: str, voided: DataFrame | None = None
) -> DataFrame:
    """Upsert ``delta`` into ``previous``, keeping the previous value of a column where the delta's is null.

    The delta defines the schema, so a newly added column is null for earlier rows. Previous rows for ``voided`` keys
    are dropped first. A snapshot bucketed by the key is not shuffled, and the result stays partitioned by bucket.
    """
    previous = align_to_schema(
        previous if voided is None else previous.join(voided, key, "left_anti"), delta
    )
    columns = {
        name: f"coalesce(delta.`{name}`, previous.`{name}`)"
        for name in delta.columns
        if name != key
    }
    return select_columns(
        previous.alias("previous").join(delta.alias("delta"), key, "full"),
        key,
        **columns,
    )


def replace_rows_by_key(
    previous: DataFrame, replacements: DataFrame, key: ColumnNames, keys: DataFrame
) -> DataFrame:
    """Replace all rows of ``previous`` that match ``keys`` with ``replacements``, without shuffling the rest."""
    affected, unaffected = split_by_key_filter(
        align_to_schema(previous, replacements), keys, key
    )
    return union_by_name(replacements, anti_join(affected, keys, key), unaffected)


def keep_greatest(df: DataFrame, key: ColumnNames) -> DataFrame:
    """Return one row per key, with the maximum of every other column."""
    return summarize(
        df,
        key,
        **{
            name: f"max(`{name}`)"
            for name in df.columns
            if name not in to_name_list(key)
        },
    )


def align_to_schema(df: DataFrame, target: DataFrame) -> DataFrame:
    """Project ``df`` onto the columns of ``target``, filling missing columns with nulls."""
    if df.columns == target.columns:
        return df
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in target.dtypes
        if name not in df.columns
    }
    return df.withColumns(missing_columns).select(target.columns)


def latest_daily_changes(feed: DataFrame, key: str, days: DayRange) -> DataFrame:
    """Return the latest row image per key and day from a CDC feed of full row images, adding ``change_day``.

    ``change_day`` is the date of ``update_time``, or of ``create_time`` if the row was never updated.
    """
    changes = feed.where(
        timestamp_in_range("update_time", days)
        | (F.isnull("update_time") & timestamp_in_range("create_time", days))
    )
    changes = extend(changes, change_day=f"to_date({CHANGE_TIME})")
    # For a single day, shuffle by the key alone so that the merge can reuse the partitioning.
    return deduplicate_by_key(
        changes,
        key if _is_single_day(days) else [key, "change_day"],
        F.desc("change_id"),
    )


def collapse_daily_changes(changes: DataFrame, key: str, days: DayRange) -> DataFrame:
    """Take each column's latest non-null value per key, equivalent to merging :func:`latest_daily_changes` by day."""
    if _is_single_day(days):
        return changes.drop("change_day")
    latest_values = {
        name: f"max_by(`{name}`, change_day) FILTER (WHERE `{name}` IS NOT NULL)"
        for name in changes.columns
        if name not in (key, "change_day")
    }
    return summarize(changes, key, **latest_values)


def _is_single_day(days: DayRange) -> bool:
    return days.bounded and days.first == days.last
