"""The order line operation log and the milestone timestamps derived from it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.days import DayRange
from tradequay.functions.choices import decode
from tradequay.functions.defaults import id_or_default, key_or_default, as_label
from tradequay.functions.text import extract_first_chinese_sequence
from tradequay.functions.times import day_key, ds_in_range
from tradequay.milestones import ALL_MILESTONES, RETURN_MILESTONES
from tradequay.operators.aggregates import pivot_milestones, milestone_times, summarize
from tradequay.operators.filters import filter_by_days
from tradequay.operators.shaping import select_columns, extend, union_by_name
from tradequay.operators.snapshots import keep_greatest
from tradequay.plans.incremental import (
    AccumulatingSnapshot,
    DailyIncrementalJob,
    RestatedSnapshot,
)
from tradequay.plans.runs import Run, StandaloneRun
from tradequay.sources import raw
from tradequay.sources.intake import ChangeTrackingSpec


def build_operation_log(operations: DataFrame, days: DayRange) -> DataFrame:
    """Conform operations and extract the Chinese label from ``op_type``, which often contains other text."""
    return select_columns(
        extend(
            filter_by_days(operations, days, "create_time"),
            label=extract_first_chinese_sequence("op_type"),
        ),
        opt_id="id",
        ord_line_no=key_or_default("item_id"),
        crt_usr=as_label("create_by"),
        op_type_cd=as_label("op_type"),
        op_type_cn=as_label("label"),
        has_label="label IS NOT NULL",
        cmpny_id=id_or_default("company_id"),
        crt_time="create_time",
        ds=day_key("create_time"),
    )


OPERATION_LOG = DailyIncrementalJob(
    "operation_log_daily",
    build_operation_log,
    watch=ChangeTrackingSpec(["create_time"]),
    operations=raw.ORDER_OPERATIONS,
)


def operation_log_daily(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish all timestamped operations with cleaned labels, partitioned by day."""
    return (
        StandaloneRun(spark, source_dir, config)
        .publish(OPERATION_LOG)
        .drop("has_label")
    )


def _filter_log_by_days(log: DataFrame, days: DayRange) -> DataFrame:
    """Filter on ``ds`` to prune a stored log's partitions, and on the timestamp to prune raw source files."""
    return filter_by_days(log, days, "crt_time").where(ds_in_range("ds", days))


def _pivot_milestones(
    log: DataFrame, milestones: Mapping[str, Sequence[str]]
) -> DataFrame:
    return summarize(
        log, "ord_line_no", **milestone_times("op_type_cn", "crt_time", milestones)
    )


def build_line_milestones(
    log: DataFrame, days: DayRange, config: RunConfig
) -> DataFrame:
    """Return the latest timestamp of each configured milestone for every line with an operation in ``days``."""
    return _pivot_milestones(_filter_log_by_days(log, days), config.milestones)


def build_gate_milestones(
    log: DataFrame, days: DayRange, config: RunConfig
) -> DataFrame:
    """Pivot only the milestones used in mart conditions, for lines that reached at least one of them."""
    gate_milestones = {
        name: config.milestones[name]
        for name in ("wh_stock_in_time", *RETURN_MILESTONES)
    }
    labels = [label for labels in gate_milestones.values() for label in labels]
    return _pivot_milestones(
        _filter_log_by_days(log.where(F.col("op_type_cn").isin(labels)), days),
        gate_milestones,
    )


def _get_milestone_merge_options(*extra_keys: str) -> dict:
    """Return incremental merge options. New operations can only advance a timestamp, so no history is needed."""
    return {
        "key": "ord_line_no",
        "combine": partial(keep_greatest, key=["ord_line_no", *extra_keys]),
        "log": OPERATION_LOG,
    }


LINE_MILESTONES = AccumulatingSnapshot(
    "line_milestones_daily",
    build_line_milestones,
    time="crt_time",
    settings="milestones",
    **_get_milestone_merge_options(),
)
GATE_MILESTONES = RestatedSnapshot(
    "gate_milestones",
    build_gate_milestones,
    settings="milestones",
    **_get_milestone_merge_options(),
)


def line_milestones_daily(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish each order line's milestone timestamps as of the run date, using an initial load and daily merges."""
    return StandaloneRun(spark, source_dir, config).publish(LINE_MILESTONES)


def line_milestones_full_width(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish the lifecycle table, merged daily, with a column for every operation the order system logs."""
    return line_milestones_daily(
        spark, source_dir, replace(config, milestones=ALL_MILESTONES)
    )


def _with_milestone(log: DataFrame) -> DataFrame:
    """Filter to labelled operations and add a ``milestone`` column, mapping synonyms to one canonical label."""
    synonyms = {
        label: labels[0] for labels in ALL_MILESTONES.values() for label in labels[1:]
    }
    milestone = F.coalesce(decode("op_type_cn", synonyms, default=None), "op_type_cn")
    return extend(log.where("has_label"), milestone=milestone)


def _get_initial_milestone_labels(config: RunConfig) -> dict[str, str]:
    return {name: labels[0] for name, labels in config.initial_milestones.items()}


def build_initial_lifecycle(
    log: DataFrame, days: DayRange, config: RunConfig
) -> DataFrame:
    """Pivot to one column per configured milestone. The schema is fixed regardless of which milestones occur."""
    operations = _with_milestone(_filter_log_by_days(log, days))
    return pivot_milestones(
        operations,
        "ord_line_no",
        "milestone",
        "crt_time",
        _get_initial_milestone_labels(config),
    )


def build_unlisted_milestones(
    log: DataFrame, days: DayRange, config: RunConfig
) -> DataFrame:
    """Return the latest timestamp per line for each milestone that has no column in the lifecycle table."""
    unlisted = _with_milestone(_filter_log_by_days(log, days)).where(
        ~F.col("milestone").isin(*_get_initial_milestone_labels(config).values())
    )
    return summarize(
        unlisted, ["ord_line_no", "milestone"], milestone_time="max(crt_time)"
    )


INITIAL_LIFECYCLE = RestatedSnapshot(
    "line_lifecycle",
    build_initial_lifecycle,
    settings="initial_milestones",
    **_get_milestone_merge_options(),
)
UNLISTED_MILESTONES = RestatedSnapshot(
    "unlisted_milestones",
    build_unlisted_milestones,
    settings="initial_milestones",
    **_get_milestone_merge_options("milestone"),
)


def refresh_lifecycle(run: Run) -> None:
    """Refresh the operation log and both lifecycle tables from the current source files."""
    run.write_all([OPERATION_LOG, INITIAL_LIFECYCLE, UNLISTED_MILESTONES])


def read_stored_milestones(run: Run) -> DataFrame:
    """Unpivot non-null lifecycle timestamps and union the unlisted milestones, with one row per line and milestone."""
    columns_by_label = {
        label: name for name, label in _get_initial_milestone_labels(run.config).items()
    }
    # Spark only uses codegen for the unpivot if the values are in one column. Most are null, so add labels last.
    lines = select_columns(
        run.table(INITIAL_LIFECYCLE),
        "ord_line_no",
        times=F.array(*columns_by_label.values()),
    )
    unpivoted = lines.select(
        "ord_line_no", F.posexplode_outer("times").alias("cell", "time")
    ).where("time IS NOT NULL")
    listed = select_columns(
        unpivoted,
        "ord_line_no",
        milestone=F.get(F.lit(list(columns_by_label)), "cell"),
        milestone_time="time",
    )
    return listed.unionByName(run.table(UNLISTED_MILESTONES))


def count_milestones_by_day(run: Run) -> DataFrame:
    """For each day and milestone, count logged operations and lines whose stored timestamp falls on that day."""
    operations = select_columns(
        _with_milestone(run.table(OPERATION_LOG)), "ds", "milestone", is_line="false"
    )
    line_milestones = select_columns(
        read_stored_milestones(run),
        "milestone",
        ds=day_key("milestone_time"),
        is_line="true",
    )
    counts = {"op_cnt": "count_if(NOT is_line)", "line_cnt": "count_if(is_line)"}
    return summarize(
        union_by_name(operations, line_milestones), ["ds", "milestone"], **counts
    )


def line_milestones_initial(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Load the lifecycle table from the full history and return its non-null timestamps plus unlisted milestones."""
    run = StandaloneRun(spark, source_dir, config)
    refresh_lifecycle(run)
    return read_stored_milestones(run)
