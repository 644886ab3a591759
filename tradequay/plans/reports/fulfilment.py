"""Lead times between fulfilment milestones for each warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.defaults import id_or_default
from tradequay.functions.times import hours_between
from tradequay.operators.aggregates import percentiles, summarize
from tradequay.operators.joins import enrich
from tradequay.operators.shaping import select_columns
from tradequay.plans.jobs import Snapshot, View
from tradequay.plans.orders.operations import LINE_MILESTONES
from tradequay.plans.orders.site import CURRENT_SITE_ORDERS, SITE_LINES
from tradequay.plans.runs import StandaloneRun

# Start and end milestone columns for each fulfilment stage.
STAGES = {
    "PURCHASE": ("ord_pay_time", "pur_time"),
    "INBOUND": ("pur_time", "wh_stock_in_time"),
    "OUTBOUND": ("wh_stock_in_time", "snd_ovs_time"),
    "DELIVERY": ("snd_ovs_time", "rcv_time"),
}


def build_warehouse_lines(
    lines: DataFrame, milestones: DataFrame, orders: DataFrame
) -> DataFrame:
    """Inner-join order lines to their milestones and add each order's current warehouse."""
    warehouse_lines = enrich(
        lines.select("item_no", "order_no", "nums"),
        orders.select("order_no", "storage_no"),
        "order_no",
    )
    warehouse_lines = select_columns(
        warehouse_lines, "item_no", "nums", wh_id=id_or_default("storage_no")
    )
    return warehouse_lines.join(
        milestones.withColumnRenamed("ord_line_no", "item_no"), "item_no"
    )


WAREHOUSE_LINES = View(
    build_warehouse_lines,
    lines=SITE_LINES,
    milestones=LINE_MILESTONES,
    orders=CURRENT_SITE_ORDERS,
)


def build_lead_times(lines: DataFrame) -> DataFrame:
    """Aggregate lead times per warehouse and stage, skipping durations with missing or out-of-order milestones."""
    stage_hours = {
        stage: F.when(F.expr(f"{start} <= {end}"), hours_between(start, end))
        for stage, (start, end) in STAGES.items()
    }
    durations = select_columns(lines, "wh_id", **stage_hours).unpivot(
        "wh_id", list(STAGES), "stage", "hours"
    )
    return summarize(
        durations.where("hours IS NOT NULL"),
        ["wh_id", "stage"],
        line_cnt="count(*)",
        **percentiles("hours", p50_hours=0.5, p90_hours=0.9, p99_hours=0.99),
        max_hours="max(hours)",
    )


LEAD_TIMES = Snapshot("fulfilment_lead_times", build_lead_times, lines=WAREHOUSE_LINES)


def fulfilment_lead_times(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return purchase, inbound, outbound and delivery lead time percentiles, in hours, per warehouse."""
    return StandaloneRun(spark, source_dir, config).table(LEAD_TIMES)
