"""Streaming upserts of the current order state and order line milestones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.defaults import as_label
from tradequay.functions.text import extract_first_chinese_sequence
from tradequay.milestones import KEY_MILESTONES
from tradequay.operators.aggregates import summarize
from tradequay.operators.shaping import select_columns, extend
from tradequay.plans.jobs import View
from tradequay.plans.orders.site import build_current_orders
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw
from tradequay.streaming.streams import UpsertStream

LIVE_MILESTONES = (
    "ord_pay_time",
    "wh_stock_in_time",
    "snd_ovs_time",
    "rcv_time",
    "ord_ref_time",
)


def _select_replica_columns(changes: DataFrame) -> DataFrame:
    return changes.select(
        "order_no",
        "change_id",
        "user_id",
        "order_status",
        "del_flag",
        "pay_no",
        "destination",
        "create_time",
        "pay_time",
        "update_time",
    )


ORDER_REPLICA = UpsertStream(
    "stream_order_replica",
    raw.SITE_ORDERS,
    "order_no",
    _select_replica_columns,
    build_current_orders,
)


def stream_order_replica(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the latest version of each site order. Duplicate or out-of-order changes never overwrite it."""
    return ORDER_REPLICA.process(StandaloneRun(spark, source_dir, config))


def _operations_to_line_states(operations: DataFrame) -> DataFrame:
    """Convert each operation into a partial aggregation state for its order line."""
    labelled = extend(
        operations.where("create_time IS NOT NULL AND item_id != ''"),
        label=as_label(extract_first_chinese_sequence("op_type")),
    )
    milestone_times = {
        name: F.when(F.col("label").isin(*KEY_MILESTONES[name]), F.col("create_time"))
        for name in LIVE_MILESTONES
    }
    return select_columns(
        labelled,
        "item_id",
        op_cnt="1L",
        latest="struct(create_time, id, label)",
        **milestone_times,
    )


def _merge_line_states(states: DataFrame) -> DataFrame:
    return summarize(
        states,
        "item_id",
        op_cnt="sum(op_cnt)",
        **{name: F.max(name) for name in ("latest", *LIVE_MILESTONES)},
    )


def _format_line_states(states: DataFrame) -> DataFrame:
    latest_exprs = ["latest.label AS last_label", "latest.create_time AS last_time"]
    return states.selectExpr("item_id", "op_cnt", *latest_exprs, *LIVE_MILESTONES)


LINE_STATES = UpsertStream(
    "stream_line_milestones",
    raw.ORDER_OPERATIONS,
    "item_id",
    _operations_to_line_states,
    _merge_line_states,
    View(_format_line_states),
)


def stream_line_milestones(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the operation count, latest operation and key milestone timestamps for each order line."""
    return LINE_STATES.process(StandaloneRun(spark, source_dir, config))
