"""Streaming jobs for clickstream analytics events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.choices import case_when, flag
from tradequay.functions.defaults import code_or_default, number_or_zero
from tradequay.functions.times import SECONDS_PER_HOUR, from_epoch_micros
from tradequay.operators.aggregates import summarize
from tradequay.operators.ranking import deduplicate_by_key
from tradequay.operators.sequences import merge_intervals
from tradequay.operators.shaping import select_columns, extend, union_with_source_tag
from tradequay.plans.clickstream.behavior import flatten_events
from tradequay.plans.runs import Run, StandaloneRun
from tradequay.sources import raw
from tradequay.streaming.sinks import BucketedTable
from tradequay.streaming.streams import Stream, UpsertStream

VISIT_IDLE_SECONDS = 30 * 60

_HOUR_KEY = ["hour_start", "platform"]

# Conditions for rejecting an event, keyed by reason; the first match is recorded.
REJECT_REASONS = {
    "NO_TIME": "coalesce(event_timestamp, 0) <= 0",
    "NO_NAME": "coalesce(event_name, '') = ''",
    "NO_DEVICE": "coalesce(user_pseudo_id, '') = ''",
}


class EventLandingStream(Stream):
    """Writes flattened valid events to ``landed`` and raw invalid ones to ``rejected``, partitioned by export date.

    Malformed lines in a JSON export are quarantined verbatim in ``damaged`` with their ``reason``. Every input line
    therefore ends up in exactly one of the three tables, and bad records never fail the stream.
    """

    def arriving(self, run: Run, files_per_batch: int) -> DataFrame:
        source = run.delivered(self.source)
        if source.may_be_damaged:
            return source.judged(
                source.line_stream(run.spark, run.source_dir, files_per_batch)
            )
        return super().arriving(run, files_per_batch)

    def no_rows(self, run: Run) -> DataFrame:
        source = run.delivered(self.source)
        if source.may_be_damaged:
            return source.judged(
                run.spark.createDataFrame([], "line string, ds string")
            )
        return super().no_rows(run)

    def outputs(self, run: Run, batch_df: DataFrame) -> dict[str, DataFrame]:
        source = run.delivered(self.source)
        events = batch_df
        quarantine_outputs = {}
        if source.may_be_damaged:
            events = source.whole_rows(batch_df)
            quarantine_outputs["damaged"] = batch_df.where("reason IS NOT NULL").select(
                "line", "reason", "ds"
            )
        validated_df = extend(
            events, ds="event_date", reject_reason=case_when(REJECT_REASONS)
        )
        return {
            "landed": flatten_events(
                validated_df.where("reject_reason IS NULL"), run.config
            ),
            "rejected": validated_df.where("reject_reason IS NOT NULL"),
            **quarantine_outputs,
        }

    def tables(self, run: Run) -> dict[str, BucketedTable]:
        return {
            name: BucketedTable(
                self.folder(run) / name,
                empty_df.schema,
                "ds",
                run.config.batches_per_compaction,
            )
            for name, empty_df in self.outputs(run, self.no_rows(run)).items()
        }

    def writers(self, run: Run, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "land": stream_df.writeStream.foreachBatch(partial(self._land_batch, run))
        }

    def _land_batch(self, run: Run, events: DataFrame, batch_id: int) -> None:
        tables = self.tables(run)
        events.persist()
        try:
            for name, output_df in self.outputs(run, events).items():
                tables[name].append(
                    output_df,
                    batch_id,
                    tables[name].buckets_of(output_df) if batch_id else [],
                )
        finally:
            events.unpersist()

    def written(self, run: Run) -> dict[str, DataFrame]:
        """Return the committed rows of each output table."""
        return {name: table.read() for name, table in self.tables(run).items()}

    def read(self, run: Run) -> DataFrame:
        return summarize(
            union_with_source_tag(self.written(run), "output"),
            "ds",
            landed_cnt="count_if(output = 'landed')",
            rejected_cnt="count_if(output = 'rejected')",
            session_cnt="count(DISTINCT user_pseudo_id, sess_id)",
        )


EVENT_LANDING = EventLandingStream("stream_event_landing", raw.VALID_EVENTS)


def stream_event_landing(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Ingest and flatten events, then return the landed, rejected and session counts per export date."""
    return EVENT_LANDING.process(StandaloneRun(spark, source_dir, config))


def _aggregate_hourly_totals(events: DataFrame) -> DataFrame:
    """Aggregate the stream by hour and platform. One row per group is small enough for Spark's state store."""
    events_with_hour = extend(
        events.where("event_timestamp > 0"),
        hour_start=from_epoch_micros(
            "event_timestamp", cut_to_seconds=SECONDS_PER_HOUR
        ),
        platform=code_or_default("platform"),
    )
    return summarize(
        events_with_hour,
        _HOUR_KEY,
        event_cnt="count(*)",
        view_cnt="count_if(event_name IN ('page_view', 'screen_view'))",
        purchase_cnt="count_if(event_name = 'purchase')",
        purchase_usd=number_or_zero(
            "sum(if(event_name = 'purchase', event_value_in_usd, NULL))"
        ),
    )


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    return deduplicate_by_key(totals, _HOUR_KEY, F.desc("event_cnt"))


HOURLY_TRAFFIC = UpsertStream(
    "stream_hourly_traffic",
    raw.VALID_EVENTS,
    _HOUR_KEY,
    _aggregate_hourly_totals,
    _get_latest_totals,
)


def stream_hourly_traffic(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return event, page view and purchase totals per hour and platform, including the latest hours and late data."""
    return HOURLY_TRAFFIC.process(StandaloneRun(spark, source_dir, config))


def _events_to_visits(events: DataFrame) -> DataFrame:
    """Convert each event to a single-event visit."""
    event_time = from_epoch_micros("event_timestamp")
    return select_columns(
        events.where("user_pseudo_id != '' AND event_timestamp > 0"),
        "user_pseudo_id",
        start_time=event_time,
        end_time=event_time,
        event_cnt="1L",
        purchase_cnt=flag("event_name = 'purchase'"),
    )


def _merge_visits(visits: DataFrame) -> DataFrame:
    """Sessionize visits per device. Those starting in the same timeout-sized bucket always merge, so pre-aggregate them."""
    count_aggs = {"event_cnt": "sum(event_cnt)", "purchase_cnt": "sum(purchase_cnt)"}
    time_bucket = f"(start_time - TIMESTAMP_NTZ '1970-01-01') div INTERVAL {VISIT_IDLE_SECONDS} SECONDS"
    preaggregated_df = summarize(
        extend(visits, slot=time_bucket),
        ["user_pseudo_id", "slot"],
        start_time="min(start_time)",
        end_time="max(end_time)",
        **count_aggs,
    )
    return merge_intervals(
        preaggregated_df, "user_pseudo_id", VISIT_IDLE_SECONDS, **count_aggs
    )


DEVICE_VISITS = UpsertStream(
    "stream_device_visits",
    raw.VALID_EVENTS,
    "user_pseudo_id",
    _events_to_visits,
    _merge_visits,
)


def stream_device_visits(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sessionize each device's events into visits with a 30-minute inactivity timeout. Open visits are included."""
    return DEVICE_VISITS.process(StandaloneRun(spark, source_dir, config))
