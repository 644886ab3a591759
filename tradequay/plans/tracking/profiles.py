"""Data profiling of the carrier feeds before downstream processing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradequay.codes import PARCEL_STATUS
from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.choices import decode
from tradequay.functions.defaults import code_or_default
from tradequay.functions.numbers import safe_divide
from tradequay.functions.text import collapse_whitespace, is_blank, non_blank
from tradequay.functions.times import day_key, parse_strict_timestamp
from tradequay.operators.aggregates import summarize
from tradequay.operators.profiling import profile, profile_group_sizes
from tradequay.operators.shaping import select_columns, extend
from tradequay.plans.jobs import FullRefreshJob
from tradequay.plans.runs import StandaloneRun
from tradequay.plans.tracking.scans import (
    POINTS,
    ROUTE_KEY,
    SCAN_DEDUP_KEY,
    WAYBILLS,
    create_tracking_run,
)
from tradequay.sources import raw

# A text is frequent if it appears in at least 1 / FREQUENCY_THRESHOLD_DIVISOR of the scans with non-empty text.
FREQUENCY_THRESHOLD_DIVISOR = 1_000

_REQUIRED_COLUMNS = ("express_no", "description", "change_time")
_TEXT_EXPRESSIONS = {
    "descriptions": "description",
    "position_descriptions": "struct(position, description)",
}


def _get_quality_checks(*required_columns: str) -> dict[str, Column]:
    blank_checks = {f"blank_{name}": is_blank(name) for name in required_columns}
    return blank_checks | {
        "invalid_times": parse_strict_timestamp("change_time").isNull()
    }


def build_input_profile(points: DataFrame) -> DataFrame:
    """Profile the tracking points. Route columns are constant per waybill, so they don't affect duplicate counts."""
    carrier, line, country = map(non_blank, ROUTE_KEY)
    dimensions = {
        "waybills": non_blank("express_no"),
        "carriers": carrier,
        "routes": line,
        "countries": country,
    }
    distinct_exprs = (
        dimensions
        | {"route_combinations": F.struct(carrier, line, country)}
        | _TEXT_EXPRESSIONS
    )
    quality_checks = _get_quality_checks(*_REQUIRED_COLUMNS, *ROUTE_KEY)
    metrics = profile(
        points.select(*SCAN_DEDUP_KEY, *ROUTE_KEY), [], distinct_exprs, quality_checks
    )
    metrics = extend(metrics, rows="row_cnt", valid_times="row_cnt - invalid_times")
    blank_pct = F.when(
        F.col("metric").startswith("blank_"), safe_divide("n * 100BD", "row_cnt", 4)
    )
    return select_columns(
        metrics.unpivot("row_cnt", None, "metric", "n"), "metric", "n", pct=blank_pct
    )


INPUT_PROFILE = FullRefreshJob(
    "tracking_input_profile", build_input_profile, points=POINTS
)


def tracking_input_profile(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count distinct values, blanks, duplicates and invalid timestamps in the tracking input, exposing no raw text."""
    return create_tracking_run(spark, source_dir, config).table(INPUT_PROFILE)


def build_feed_day_profile(scans: DataFrame) -> DataFrame:
    dated_scans = select_columns(
        scans, "feed", *SCAN_DEDUP_KEY, ds=code_or_default(day_key("create_time"))
    )
    return profile(
        dated_scans,
        ["feed", "ds"],
        {"waybills": non_blank("express_no")} | _TEXT_EXPRESSIONS,
        _get_quality_checks(*_REQUIRED_COLUMNS),
    )


FEED_DAY_PROFILE = FullRefreshJob(
    "tracking_feed_day_profile", build_feed_day_profile, scans=raw.TRACK_POINTS
)


def tracking_feed_day_profile(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count distinct values, blanks, invalid timestamps and duplicates per feed and arrival date, exposing no raw text."""
    return StandaloneRun(spark, source_dir, config).table(FEED_DAY_PROFILE)


def build_status_distribution(scans: DataFrame, waybills: DataFrame) -> DataFrame:
    """Count waybills and scans per status. Scans are pre-aggregated so the join shuffles only one row per waybill."""
    scan_counts = summarize(scans, "express_no", node_cnt="count(*)").join(
        waybills, "express_no"
    )
    labelled_counts = extend(
        scan_counts, pkg_stat_nm=decode("pkg_stat", PARCEL_STATUS, keep_null=True)
    )
    status_counts = summarize(
        labelled_counts,
        "pkg_stat_nm",
        tracking_cnt="count(*)",
        node_cnt="sum(node_cnt)",
    )
    # The unpartitioned window is safe because there is only one row per status label.
    frequency_window = Window.orderBy(F.desc("tracking_cnt"), "pkg_stat_nm")
    return extend(
        status_counts, place=F.row_number().over(frequency_window).cast("bigint")
    )


STATUS_DISTRIBUTION = FullRefreshJob(
    "tracking_status_distribution",
    build_status_distribution,
    scans=raw.TRACK_POINTS,
    waybills=WAYBILLS,
)


def tracking_status_distribution(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return waybill and scan counts per parcel status, ranked by descending waybill count."""
    return StandaloneRun(spark, source_dir, config).table(STATUS_DISTRIBUTION)


def build_waybill_sizes(scans: DataFrame) -> DataFrame:
    size_stats = profile_group_sizes(
        scans.where(~is_blank("express_no")), "express_no", by="feed"
    )
    stat_columns = {
        f"{stat}_node_cnt": f"{stat}_rows"
        for stat in ("min", "p50", "p90", "p99", "max")
    }
    return select_columns(size_stats, "feed", waybill_cnt="key_cnt", **stat_columns)


WAYBILL_SIZES = FullRefreshJob(
    "scans_per_waybill_profile", build_waybill_sizes, scans=raw.TRACK_POINTS
)


def scans_per_waybill_profile(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure each feed's key skew as the minimum, percentiles and maximum of the scan count per waybill."""
    return StandaloneRun(spark, source_dir, config).table(WAYBILL_SIZES)


def build_frequent_texts(scans: DataFrame) -> DataFrame:
    """Return frequent scan texts with exact counts. Partial aggregation shuffles each text only once per task.

    Empty text is excluded with ``count_if``, because a filter would normalize every text a second time.
    """
    texts = select_columns(scans, scan_text=collapse_whitespace("description"))
    counts = summarize(texts, "scan_text", est_cnt="count_if(scan_text != '')")
    counts_with_total = extend(
        counts, total_cnt=counts.select(F.sum("est_cnt")).scalar()
    )
    return counts_with_total.where(
        f"est_cnt * {FREQUENCY_THRESHOLD_DIVISOR} >= greatest(total_cnt, 1)"
    )


FREQUENT_TEXTS = FullRefreshJob(
    "frequent_scan_texts", build_frequent_texts, scans=raw.TRACK_POINTS
)


def frequent_scan_texts(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the scan texts frequent enough to warrant a manual status mapping, with their counts."""
    return StandaloneRun(spark, source_dir, config).table(FREQUENT_TEXTS)
