"""Operators on ordered events per key: deduplication, sequencing, running totals, as-of joins and interval merging."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tradequay.functions.columns import ColumnOrName, ColumnNames
from tradequay.operators.aggregates import summarize
from tradequay.operators.joins import enrich
from tradequay.operators.shaping import select_columns, extend, union_by_name
from tradequay.sources.scratch import materialize


def dedupe_events(
    events: DataFrame, identity: ColumnNames, stored_at: str
) -> DataFrame:
    """Deduplicate on ``identity`` (null-safe), returning ``copy_cnt`` and the earliest ``stored_at`` (nulls first)."""
    earliest_stored_at = f"if(count({stored_at}) = count(*), min({stored_at}), NULL)"
    return summarize(
        events, identity, **{stored_at: earliest_stored_at}, copy_cnt="count(*)"
    )


def sequence_events(
    events: DataFrame, key: str, order: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Add a 1-based ``event_seq`` per key, plus ``prev_`` (lag) and ``next_`` (lead) values of the ``carry`` columns.

    ``order`` is ascending with nulls first. All events of a key are processed in one task, so use
    :func:`sequence_in_blocks` for hot keys (see ``skew.HotKeySplit``).
    """
    return _with_neighbours(_number_events(events, [key], order, carry), carry)


def sequence_in_blocks(
    events: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    tasks: int | None = None,
) -> DataFrame:
    """Skew-tolerant version of :func:`sequence_events` for keys with any number of events.

    Events are range-partitioned into blocks, numbered within each, and linked using one summary row per block.
    ``tasks`` sets the number of blocks, each processed by its own task; if omitted, Spark decides.
    """
    partitioned = (
        events.repartitionByRange(tasks, key, *order)
        if tasks
        else events.repartitionByRange(key, *order)
    )
    partitioned = partitioned.withColumn("_block", F.spark_partition_id())
    # Range partition boundaries vary between evaluations, and both uses below must see the same blocks.
    blocks = materialize(partitioned, "event-blocks")
    payload = F.struct(*carry)
    sort_key = F.struct(*order)
    block_summaries = summarize(
        blocks,
        [key, "_block"],
        size="count(*)",
        head=F.min_by(payload, sort_key),
        tail=F.max_by(payload, sort_key),
    )
    block_window = Window.partitionBy(key).orderBy("_block")
    block_boundaries = select_columns(
        block_summaries,
        key,
        "_block",
        _offset=F.sum("size").over(block_window) - F.col("size"),
        _before=F.lag("tail").over(block_window),
        _after=F.lead("head").over(block_window),
    )
    if tasks:
        # Small enough to broadcast: at most one row per block plus one per key.
        blocks = blocks.repartitionById(tasks, "_block")
        block_boundaries = F.broadcast(block_boundaries)
    sequenced = extend(
        _number_events(blocks, [key, "_block"], order, carry).join(
            block_boundaries, [key, "_block"]
        ),
        event_seq="event_seq + _offset",
        _prev="coalesce(_prev, _before)",
        _next="coalesce(_next, _after)",
    )
    return _with_neighbours(
        sequenced.drop("_block", "_offset", "_before", "_after"), carry
    )


def _number_events(
    events: DataFrame,
    partition_cols: list[str],
    order: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(partition_cols).orderBy(*order)
    return extend(
        events,
        event_seq=F.row_number().over(window).cast("bigint"),
        _prev=F.lag(F.struct(*carry)).over(window),
        _next=F.lead(F.struct(*carry)).over(window),
    )


def _with_neighbours(numbered_events: DataFrame, carry: Sequence[str]) -> DataFrame:
    lag_lead_cols = {
        f"{direction}_{name}": f"_{direction}.{name}"
        for name in carry
        for direction in ("prev", "next")
    }
    return extend(numbered_events, **lag_lead_cols).drop("_prev", "_next")


def running_totals(
    events: DataFrame, key: str, time: str, /, **combine: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per key and timestamp, with the cumulative aggregate of each named column up to that time.

    Each function must be ``F.sum``, ``F.min`` or ``F.max``. One window runs over a key's days and another over each
    day's distinct timestamps, so at one-second precision both are bounded regardless of the number of events.
    """

    def build_aggs(window: WindowSpec | None = None) -> dict[str, Column]:
        measures = {name: agg_func(F.col(name)) for name, agg_func in combine.items()}
        return {
            name: measure.over(window) if window else measure
            for name, measure in measures.items()
        }

    timestamp_totals = extend(
        summarize(events, [key, time], **build_aggs()), _day=F.to_date(time)
    )
    prior_days_window = (
        Window.partitionBy(key)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Seed each day with the aggregate of all prior days, as a row with a null timestamp that sorts first.
    opening_totals = extend(
        summarize(timestamp_totals, [key, "_day"], **build_aggs()),
        **build_aggs(prior_days_window),
    )
    totals = extend(
        union_by_name(timestamp_totals, opening_totals),
        **build_aggs(Window.partitionBy(key, "_day").orderBy(time)),
    )
    return totals.where(F.isnotnull(time)).drop("_day")


def lookup_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    value_col: str,
    row_key: str,
) -> DataFrame:
    """As-of join: add the maximum ``value_col`` among the key's ``versions`` at or before each row's time.

    Lead the value with a version number to get the version in effect. Rows and versions are sorted together by
    :func:`running_totals` rather than joined pairwise, so a key may have any number of both. Rows with a null key or
    time get null, and are salted across tasks by ``row_key``.
    """
    timeline = union_by_name(
        versions.select(key, time, value_col), df.select(key, time)
    ).dropna(subset=[key, time])
    effective_values = running_totals(timeline, key, time, **{value_col: F.max}).where(
        F.isnotnull(value_col)
    )
    return enrich(df, effective_values, [key, time], spread_nulls_by=row_key)


def merge_intervals(
    intervals: DataFrame, key: str, gap_seconds: int, /, **measures: ColumnOrName
) -> DataFrame:
    """Merge each key's ``start_time`` to ``end_time`` intervals that overlap or are at most ``gap_seconds`` apart.

    Pre-aggregate events to one interval per key and time bucket, so that the rows per key are bounded by the number
    of buckets rather than the number of events.
    """
    window = Window.partitionBy(key).orderBy("start_time")
    prev_max_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.col("start_time") <= prev_max_end + F.expr(
        f"INTERVAL {gap_seconds:d} SECONDS"
    )
    flagged = intervals.withColumn("_opens", F.when(is_within_gap, 0).otherwise(1))
    islands = flagged.withColumn("_run", F.sum("_opens").over(window))
    return summarize(
        islands,
        [key, "_run"],
        start_time="min(start_time)",
        end_time="max(end_time)",
        **measures,
    ).drop("_run")
