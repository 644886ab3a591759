"""Aggregate child rows to their parent's grain, with map-side partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradequay.functions.choices import flag
from tradequay.functions.columns import (
    ColumnOrName,
    ColumnNames,
    alias_columns,
    as_column,
    to_name_list,
)
from tradequay.operators.joins import match

# Limits a percentile's relative rank error to 0.1% and keeps each group's sketch at a fixed size.
PERCENTILE_ACCURACY = 1_000


def summarize(
    df: DataFrame, keys: ColumnNames, /, **measures: ColumnOrName
) -> DataFrame:
    """Return one row per key with the named aggregates, or a single row if there are no keys."""
    return df.groupBy(to_name_list(keys)).agg(*alias_columns(measures))


def summarize_via_bridge(
    bridge_df: DataFrame,
    facts_df: DataFrame,
    key: str,
    join_key: str,
    /,
    **measures: ColumnOrName,
) -> DataFrame:
    """Aggregate facts by ``key`` through a bridge table. Links are deduplicated, so a fact counts once per key."""
    return summarize(
        match(bridge_df.select(key, join_key).distinct(), facts_df, join_key),
        key,
        **measures,
    )


def concat_values(
    text: ColumnOrName, separator: str, repeat_count: ColumnOrName = "1"
) -> Column:
    """Return an aggregate that concatenates non-null texts in code point order, each ``repeat_count`` times.

    Pre-aggregate duplicate rows into counts to reduce the shuffle. The result is a single value that grows with its
    group, so filter to the required groups first.
    """

    def repeat_text(entry: Column) -> Column:
        suffix = F.repeat(
            F.concat(F.lit(separator), entry["text"]), (entry["copies"] - 1).cast("int")
        )
        return F.concat(entry["text"], suffix)

    entries = F.sort_array(
        F.collect_list(F.struct(*alias_columns({"text": text, "copies": repeat_count})))
    )
    return F.array_join(F.transform(entries, repeat_text), separator)


def milestone_times(
    label_col: str, time_col: str, milestones: Mapping[str, Sequence[str]]
) -> dict[str, Column]:
    """Return aggregates that pivot events into one column per milestone, holding the latest time for any of its labels."""
    label_col, time_col = F.col(label_col), F.col(time_col)
    return {
        name: F.max(F.when(label_col.isin(*labels), time_col))
        for name, labels in milestones.items()
    }


def pivot_milestones(
    events_df: DataFrame,
    key: str,
    label_col: str,
    time_col: str,
    milestones: Mapping[str, str],
) -> DataFrame:
    """Compute :func:`milestone_times` per key, optimized for many milestones with one label each.

    :func:`milestone_times` tests every event against every milestone. This looks up each event once and pivots only
    each key's latest timestamps into columns.
    """
    labels = list(milestones.values())
    label_index = F.array_position(
        F.lit(labels).cast("array<string>"), F.col(label_col)
    )
    indexed_df = events_df.select(
        key, F.coalesce(label_index, F.lit(0)).alias("_slot"), time_col
    ).repartition(key)
    latest_df = summarize(indexed_df, [key, "_slot"], _time=F.max(time_col))
    time_map_df = summarize(
        latest_df, key, _times="map_from_entries(collect_list(struct(_slot, _time)))"
    )
    time_exprs = {
        name: f"try_element_at(_times, {labels.index(label) + 1}L)"
        for name, label in milestones.items()
    }
    return time_map_df.select(key, *alias_columns(time_exprs))


def percentiles(value: ColumnOrName, **fractions: float) -> dict[str, Column]:
    """Return approximate percentile aggregates, without interpolation. They share one sketch, so they are monotonic."""
    sketch = F.percentile_approx(
        as_column(value), list(fractions.values()), PERCENTILE_ACCURACY
    )
    return {name: F.get(sketch, i) for i, name in enumerate(fractions)}


def has_conflicting_values(value: ColumnOrName) -> Column:
    """Return an aggregate that is 1 if a group has multiple distinct non-null values. Cheaper than a distinct count."""
    value = as_column(value)
    return flag(F.min(value) != F.max(value))
