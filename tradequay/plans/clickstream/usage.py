"""Site and app usage metrics. A crawler can heavily skew the data, so events are never collected per device."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.defaults import as_label, number_or_zero
from tradequay.functions.payloads import param
from tradequay.functions.times import day_key, from_epoch_micros
from tradequay.operators.aggregates import summarize
from tradequay.operators.joins import match
from tradequay.operators.shaping import select_columns, extend
from tradequay.plans.clickstream.behavior import NUMBER_PARAMS
from tradequay.plans.jobs import Snapshot, FullRefreshJob
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw
from tradequay.sources.scratch import materialize

DEVICE_KEY = "user_pseudo_id"

# Funnel stage -> qualifying event, in funnel order.
FUNNEL_STAGES = {
    "viewed": "view_item",
    "carted": "add_to_cart",
    "checked_out": "begin_checkout",
    "purchased": "purchase",
}

ACTIVE_WINDOWS = (1, 7, 30)

# A sketch keeps 2^14 hashes: exact up to that many devices, and with a standard error of 0.8% beyond.
SKETCH_SIZE_LOG2 = 14


def build_sessions(events: DataFrame) -> DataFrame:
    """Aggregate events into sessions, first deduplicating retried uploads by device, session, timestamp and name."""
    dedup_keys = [DEVICE_KEY, "sess_id", "event_timestamp", "event_name"]
    session_events_df = extend(
        events.where(f"{DEVICE_KEY} != ''"),
        **{
            name: param("event_params", NUMBER_PARAMS[name], "int_value")
            for name in ("sess_id", "engage_time_ms")
        },
    )
    deduplicated_df = summarize(
        session_events_df.dropna(subset=dedup_keys),
        dedup_keys,
        engaged="max(engage_time_ms)",
        usd="max(event_value_in_usd)",
    )
    return summarize(
        deduplicated_df,
        [DEVICE_KEY, "sess_id"],
        event_cnt="count(*)",
        start_time=from_epoch_micros("min(event_timestamp)"),
        end_time=from_epoch_micros("max(event_timestamp)"),
        first_event="min(struct(event_timestamp, event_name)).event_name",
        last_event="max(struct(event_timestamp, event_name)).event_name",
        engage_time_ms=number_or_zero("sum(engaged)"),
        purchase_cnt="count_if(event_name = 'purchase')",
        purchase_usd=number_or_zero("sum(usd) FILTER (WHERE event_name = 'purchase')"),
    )


SESSIONS = Snapshot("session_summary", build_sessions, events=raw.VALID_EVENTS)


def session_summary(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per device and session ID, with its time range, entry and exit event, engagement and purchases."""
    return StandaloneRun(spark, source_dir, config).table(SESSIONS)


def build_purchase_funnel(events: DataFrame) -> DataFrame:
    """Count the devices that reach each funnel stage in order, grouped by their first known traffic source.

    Events are scanned once and reduced to each device's distinct funnel steps, plus one row for all its other events.
    """
    is_step = F.col("event_name").isin(*FUNNEL_STAGES.values())
    projected_df = select_columns(
        events.where(f"{DEVICE_KEY} != '' AND event_timestamp IS NOT NULL"),
        DEVICE_KEY,
        event_name=F.when(is_step, F.col("event_name")),
        step_time=F.when(is_step, F.col("event_timestamp")),
        origin="if(traffic_source.source IS NULL, NULL, struct(event_timestamp, traffic_source.source AS source))",
    )
    steps_df = materialize(
        summarize(
            projected_df, [DEVICE_KEY, "event_name", "step_time"], origin="min(origin)"
        ),
        "funnel-steps",
    )
    devices_df = summarize(
        steps_df, DEVICE_KEY, trfc_src_nm=as_label("min(origin).source")
    )
    reached_df = None
    for stage, event_name in FUNNEL_STAGES.items():
        stage_events_df = steps_df.where(F.col("event_name") == event_name)
        if reached_df is not None:
            stage_events_df = match(stage_events_df, reached_df, DEVICE_KEY).where(
                "step_time > reached_at"
            )
        reached_df = summarize(stage_events_df, DEVICE_KEY, reached_at="min(step_time)")
        devices_df = devices_df.join(
            reached_df.withColumnRenamed("reached_at", stage), DEVICE_KEY, "left"
        )
    return summarize(
        devices_df,
        "trfc_src_nm",
        device_cnt="count(*)",
        **{stage: F.count(stage) for stage in FUNNEL_STAGES},
    )


PURCHASE_FUNNEL = Snapshot(
    "purchase_funnel", build_purchase_funnel, events=raw.VALID_EVENTS
)


def purchase_funnel(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return device counts per traffic source for the product view, add to cart, checkout and purchase stages."""
    return StandaloneRun(spark, source_dir, config).table(PURCHASE_FUNNEL)


def build_active_devices(events: DataFrame) -> DataFrame:
    """Estimate active devices by building daily sketches in a single scan and unioning them over rolling windows.

    Theta sketches are used because their estimate depends only on the set of devices, not on row order.
    """
    device_dates_df = select_columns(
        events.where(f"{DEVICE_KEY} != '' AND event_timestamp > 0"),
        DEVICE_KEY,
        day=F.to_date(from_epoch_micros("event_timestamp")),
    )
    daily_sketches_df = summarize(
        device_dates_df,
        "day",
        event_cnt="count(*)",
        devices=F.theta_sketch_agg(DEVICE_KEY, SKETCH_SIZE_LOG2),
    )
    exploded_df = extend(
        daily_sketches_df, age=F.explode(F.lit(list(range(max(ACTIVE_WINDOWS)))))
    )

    def estimate_devices(window_days: int) -> Column:
        sketch_in_window = F.expr(f"if(age < {window_days}, devices, NULL)")
        return F.theta_sketch_estimate(
            F.theta_union_agg(sketch_in_window, SKETCH_SIZE_LOG2)
        )

    estimates_df = summarize(
        extend(exploded_df, ds=day_key("date_add(day, age)")),
        "ds",
        event_cnt="sum(event_cnt) FILTER (WHERE age = 0)",
        **{
            f"devices_{window_days}d": estimate_devices(window_days)
            for window_days in ACTIVE_WINDOWS
        },
    )
    return estimates_df.where("event_cnt > 0")


ACTIVE_DEVICES = FullRefreshJob(
    "active_devices_estimate", build_active_devices, events=raw.VALID_EVENTS
)


def active_devices_estimate(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return estimated daily, weekly and monthly active devices for each day with events."""
    return StandaloneRun(spark, source_dir, config).table(ACTIVE_DEVICES)
