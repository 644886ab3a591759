"""Streaming deduplication and waybill status tracking for polled carrier scans."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradequay.codes import PARCEL_SHIPPED
from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.text import is_blank
from tradequay.functions.times import day_key, days_since, parse_strict_timestamp
from tradequay.operators.aggregates import summarize
from tradequay.operators.joins import match, split_by_key_filter, anti_join
from tradequay.operators.shaping import select_columns, extend
from tradequay.plans.jobs import View
from tradequay.plans.runs import Run, StandaloneRun
from tradequay.plans.tracking.archive import QUARANTINE_PARTITION
from tradequay.plans.tracking.scans import SCAN_DEDUP_KEY
from tradequay.sources import raw
from tradequay.streaming.sinks import BucketedTable
from tradequay.streaming.streams import Stream, UpsertStream

QUARANTINE_BUCKETS = 16


def _add_bucket_column(scans: DataFrame) -> DataFrame:
    """Bucket by event date to co-locate duplicates. Scans with no valid timestamp are quarantined by waybill hash."""
    parsed_scans = extend(
        scans.select(SCAN_DEDUP_KEY), event_time=parse_strict_timestamp("change_time")
    )
    quarantine_bucket = F.expr(
        f"'{QUARANTINE_PARTITION}-' || pmod(hash(express_no), {QUARANTINE_BUCKETS})"
    )
    return extend(parsed_scans, ds=F.coalesce(day_key("event_time"), quarantine_bucket))


def append_new_scans(table: BucketedTable, scans: DataFrame, batch_id: int) -> None:
    """Append scans not yet stored, reading only the batch's buckets and shuffling only their candidate duplicates."""
    buckets = table.buckets_of(_add_bucket_column(scans)) if batch_id else []
    new_scans = _add_bucket_column(scans.distinct())
    if buckets:
        candidate_duplicates, _ = split_by_key_filter(
            table.read(buckets, batch_id), scans, SCAN_DEDUP_KEY
        )
        new_scans = anti_join(
            new_scans, candidate_duplicates, SCAN_DEDUP_KEY, match_nulls=True
        )
    table.append(new_scans, batch_id, buckets)


class ScanDedupStream(Stream):
    def table(self, run: Run) -> BucketedTable:
        schema = _add_bucket_column(self.no_rows(run)).schema
        return BucketedTable(
            self.folder(run), schema, "ds", run.config.batches_per_compaction
        )

    def writers(self, run: Run, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        scans = stream_df.where(~is_blank("express_no")).select(SCAN_DEDUP_KEY)
        return {
            "append": scans.writeStream.foreachBatch(
                partial(append_new_scans, self.table(run))
            )
        }

    def read(self, run: Run) -> DataFrame:
        return self.table(run).read().drop("ds")


DISTINCT_SCANS = ScanDedupStream("stream_scan_dedup", raw.TRACK_POINTS)


def stream_scan_dedup(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Deduplicate scans across both feeds, no matter how late a duplicate arrives."""
    return DISTINCT_SCANS.process(StandaloneRun(spark, source_dir, config))


def _scans_to_waybill_states(scans: DataFrame) -> DataFrame:
    """Convert each scan with a valid timestamp into a partial aggregation state for its waybill."""
    valid_scans = extend(
        scans.where(~is_blank("express_no")), time=parse_strict_timestamp("change_time")
    ).where("time IS NOT NULL")
    return select_columns(
        valid_scans, "express_no", scan_cnt="1L", latest="struct(time, position)"
    )


def _merge_waybill_states(states: DataFrame) -> DataFrame:
    return summarize(
        states, "express_no", scan_cnt="sum(scan_cnt)", latest="max(latest)"
    )


def shipped_parcel_status(
    states: DataFrame, parcels: DataFrame, config: RunConfig
) -> DataFrame:
    """Join shipped parcels to waybill states at read time, so a parcel marked shipped late keeps its earlier scans."""
    return select_columns(
        match(parcels.where(f"status = {PARCEL_SHIPPED}"), states, "express_no"),
        "package_no",
        "express_no",
        "scan_cnt",
        last_trk_time="latest.time",
        last_trk_pos="latest.position",
        silent_days=days_since("latest.time", config.as_of),
    )


WAYBILL_STATUS = UpsertStream(
    "stream_waybill_status",
    raw.TRACK_POINTS,
    "express_no",
    _scans_to_waybill_states,
    _merge_waybill_states,
    View(shipped_parcel_status, parcels=raw.PARCELS),
)


def stream_waybill_status(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each shipped parcel's latest scan and the number of days since that scan."""
    return WAYBILL_STATUS.process(StandaloneRun(spark, source_dir, config))
