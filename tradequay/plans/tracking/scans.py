"""Transform raw carrier feeds into a deduplicated, masked and sequenced scan history per waybill."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.choices import flag
from tradequay.functions.text import is_blank
from tradequay.functions.times import hours_between, parse_strict_timestamp
from tradequay.operators.ranking import deduplicate_by_key
from tradequay.operators.redaction import redact
from tradequay.operators.sequences import (
    dedupe_events,
    sequence_events,
    sequence_in_blocks,
)
from tradequay.operators.shaping import select_columns, extend
from tradequay.operators.skew import HotKeySplit
from tradequay.plans.jobs import TableInput, FullRefreshJob
from tradequay.plans.parcels.facts import PARCEL_ROUTES
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw

ROUTE_KEY = ["exprs_nm", "line_nm", "rcv_cntry"]
WAYBILL_ATTRIBUTES = [*ROUTE_KEY, "pkg_stat"]

# The feeds are polled, so the same scan is ingested multiple times.
SCAN_DEDUP_KEY = ["express_no", "change_time", "position", "description"]

# Scans without a valid timestamp sort last.
SCAN_SORT_COLUMNS = [
    "invalid_event_time",
    "event_time",
    "create_time",
    "position",
    "description_masked",
]


def build_waybills(parcels: DataFrame) -> DataFrame:
    """Return one row per waybill from its most recently updated parcel, since repacked parcels share a waybill."""
    latest_parcels = deduplicate_by_key(
        parcels.where(~is_blank("express_no")),
        "express_no",
        F.desc("update_time"),
        F.desc("package_no"),
    )
    return select_columns(latest_parcels, "express_no", *ROUTE_KEY, pkg_stat="status")


WAYBILLS = FullRefreshJob(
    "waybills", build_waybills, parcels=TableInput(PARCEL_ROUTES, newest=True)
)


def create_tracking_run(
    spark: SparkSession, source_dir: str, config: RunConfig
) -> StandaloneRun:
    """Create a standalone run and materialize the waybills table, which tracking jobs read several times."""
    run = StandaloneRun(spark, source_dir, config)
    run.write(WAYBILLS)
    return run


def _split_hot_waybills(scans: DataFrame) -> HotKeySplit:
    """Split out hot waybill keys. A placeholder waybill number can account for a large share of all scans."""
    return HotKeySplit.of(scans.where(~is_blank("express_no")), "express_no")


def build_points(scans: DataFrame, waybills: DataFrame) -> DataFrame:
    points = _split_hot_waybills(scans).sized().matched(waybills).rows()
    return points.select(
        "express_no",
        *WAYBILL_ATTRIBUTES,
        "position",
        "description",
        "change_time",
        "create_time",
    )


POINTS = FullRefreshJob(
    "tracking_points", build_points, scans=raw.TRACK_POINTS, waybills=WAYBILLS
)


def tracking_points(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the scans from both feeds that match a parcel, with its carrier, route, country and status."""
    run = StandaloneRun(spark, source_dir, config)
    run.write(PARCEL_ROUTES)
    return run.publish(POINTS)


def build_redacted_texts(scans: DataFrame, config: RunConfig) -> DataFrame:
    return redact(
        scans.select("express_no", "change_time", "description"),
        "description",
        "description_masked",
        config.mask_rules,
    )


REDACTED_TEXTS = FullRefreshJob(
    "tracking_text_redaction", build_redacted_texts, scans=raw.TRACK_POINTS
)


def tracking_text_redaction(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each scan's text with e-mail addresses, phone numbers, labelled names and street addresses masked."""
    return StandaloneRun(spark, source_dir, config).table(REDACTED_TEXTS)


def deduplicate_scans(
    scans: DataFrame, waybills: DataFrame, config: RunConfig
) -> HotKeySplit:
    """Return each waybill's deduplicated and masked scans, without sequence numbers.

    Deduplication runs first because masking can make distinct scans identical. Waybill attributes are joined
    after the shuffle to reduce the amount of shuffled data.
    """

    def redact_and_parse_event_time(df: DataFrame) -> DataFrame:
        df = redact(df, "description", "description_masked", config.mask_rules)
        df = extend(df, event_time=parse_strict_timestamp("change_time")).drop(
            "change_time"
        )
        return extend(df, invalid_event_time=flag("event_time IS NULL"))

    return (
        _split_hot_waybills(scans)
        .partitioned()
        .spread(*SCAN_DEDUP_KEY)
        .transform(
            partial(dedupe_events, identity=SCAN_DEDUP_KEY, stored_at="create_time")
        )
        .matched(waybills)
        .transform(redact_and_parse_event_time)
    )


def build_clean_scans(
    scans: DataFrame, waybills: DataFrame, config: RunConfig
) -> DataFrame:
    sequence_kwargs = {
        "key": "express_no",
        "order": SCAN_SORT_COLUMNS,
        "carry": ["event_time", "description_masked"],
    }
    deduplicated = deduplicate_scans(scans, waybills, config)
    sequence_transforms = partial(sequence_events, **sequence_kwargs), partial(
        sequence_in_blocks, **sequence_kwargs, tasks=deduplicated.hot_tasks
    )
    return select_columns(
        deduplicated.transform(*sequence_transforms).rows(),
        "express_no",
        "event_seq",
        *WAYBILL_ATTRIBUTES,
        "position",
        "description_masked",
        "event_time",
        "invalid_event_time",
        "create_time",
        "prev_event_time",
        "next_event_time",
        "prev_description_masked",
        "next_description_masked",
        gap_hours=hours_between("prev_event_time", "event_time"),
        copy_cnt="copy_cnt",
    )


CLEAN_SCANS = FullRefreshJob(
    "tracking_clean",
    build_clean_scans,
    scans=TableInput(POINTS, otherwise=raw.TRACK_POINTS),
    waybills=WAYBILLS,
)


def tracking_clean(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each waybill's distinct scans, masked and sequenced, with lag/lead values and hours since the previous scan."""
    return (
        create_tracking_run(spark, source_dir, config)
        .publish(CLEAN_SCANS)
        .drop("copy_cnt")
    )
