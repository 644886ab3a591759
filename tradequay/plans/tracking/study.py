"""Tracking analysis: waybill and route summaries, a dictionary of masked descriptions, and a stratified sample."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay import masks
from tradequay.codes import PARCEL_RECEIVED, PARCEL_SHIPPED
from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.choices import case_when
from tradequay.functions.text import non_blank
from tradequay.functions.times import hours_between
from tradequay.operators.aggregates import (
    has_conflicting_values,
    percentiles,
    summarize,
)
from tradequay.operators.joins import exists, match
from tradequay.operators.profiling import check_redaction, check_sequence, metrics
from tradequay.operators.ranking import stratified_sample, top_k_per_group
from tradequay.operators.shaping import extend, union_by_name
from tradequay.operators.skew import HotKeySplit
from tradequay.plans.jobs import View, FullRefreshJob
from tradequay.plans.runs import StandaloneRun
from tradequay.plans.tracking.scans import (
    CLEAN_SCANS,
    POINTS,
    ROUTE_KEY,
    SCAN_SORT_COLUMNS,
    WAYBILL_ATTRIBUTES,
    WAYBILLS,
    deduplicate_scans,
    create_tracking_run,
)
from tradequay.sources import raw
from tradequay.sources.scratch import materialize

# Minimum waybill count per route for each sampling tier. Routes below the lowest threshold are SPARSE.
TIER_THRESHOLDS = {"HIGH": 100, "MEDIUM": 30, "LOW": 10}
TIERS = (*TIER_THRESHOLDS, "SPARSE")

# Number of waybills to sample per route, keyed by (route tier, parcel status).
SAMPLE_QUOTAS = {
    ("HIGH", PARCEL_RECEIVED): 3,
    ("HIGH", PARCEL_SHIPPED): 2,
    ("MEDIUM", PARCEL_RECEIVED): 2,
    ("MEDIUM", PARCEL_SHIPPED): 1,
    ("LOW", PARCEL_RECEIVED): 1,
    ("LOW", PARCEL_SHIPPED): 1,
    ("SPARSE", PARCEL_RECEIVED): 1,
    ("SPARSE", PARCEL_SHIPPED): 1,
}

# In these tiers, only the top routes by waybill count are sampled.
LOW_VOLUME_TIERS = ("LOW", "SPARSE")
ROUTES_PER_LOW_VOLUME_TIER = 3


def waybill_totals(scans: DataFrame) -> DataFrame:
    """Aggregate scans by waybill and attributes. The min and max sort keys include the first and last descriptions."""
    return summarize(
        extend(scans, place=F.struct(*SCAN_SORT_COLUMNS)),
        ["express_no", *WAYBILL_ATTRIBUTES],
        node_count="count(*)",
        first="min(place)",
        last="max(place)",
        last_event_time="max(event_time)",
        without_text="count_if(coalesce(description_masked, '') = '')",
        without_time="sum(invalid_event_time)",
        copy_cnt="sum(copy_cnt)",
    )


def build_shipments(totals: DataFrame) -> DataFrame:
    """Roll up totals to one row per waybill. A waybill has multiple input rows only if its attributes conflict."""
    return summarize(
        totals,
        "express_no",
        **{name: F.max(name) for name in WAYBILL_ATTRIBUTES},
        node_count="sum(node_count)",
        first_event_time="min(first).event_time",
        last_event_time="max(last_event_time)",
        total_elapsed_hours=hours_between(
            "min(first).event_time", "max(last_event_time)"
        ),
        first_description_masked="min(first).description_masked",
        last_description_masked="max(last).description_masked",
        missing_description_count="sum(without_text)",
        missing_event_time_count="sum(without_time)",
        exact_duplicate_count="sum(copy_cnt - node_count)",
        metadata_conflict_flag=F.greatest(
            has_conflicting_values("pkg_stat"),
            *(has_conflicting_values(non_blank(name)) for name in ROUTE_KEY),
        ),
    )


def _create_scan_summary_view(aggregate_fn: Callable[[HotKeySplit], DataFrame]) -> View:
    """Create a view that aggregates the stored clean scans.

    The aggregation must be additive across waybills. It sorts the scans, so its tasks are sized explicitly.
    """
    return View(
        lambda scans: aggregate_fn(HotKeySplit.of(scans, "express_no").sized()),
        scans=CLEAN_SCANS,
    )


def _totals(scans: HotKeySplit) -> DataFrame:
    return scans.reduced(waybill_totals)


SHIPMENTS = FullRefreshJob(
    "shipment_summary", build_shipments, totals=_create_scan_summary_view(_totals)
)


def _clean_scans_from_source(run: StandaloneRun) -> HotKeySplit:
    """Return clean scans without sequencing or storing them, for aggregations that are additive across waybills."""
    return deduplicate_scans(
        run.table(raw.TRACK_POINTS), run.table(WAYBILLS), run.config
    )


def shipment_summary(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize each waybill: scan count, time span, first and last descriptions, missing values and duplicates."""
    run = create_tracking_run(spark, source_dir, config)
    return run.publish(SHIPMENTS, totals=_totals(_clean_scans_from_source(run)))


def _classify_sample_tier() -> Column:
    """Return an aggregate expression that maps a route's waybill count to its sampling tier."""
    return case_when(
        {
            tier: f"count(*) >= {threshold}"
            for tier, threshold in TIER_THRESHOLDS.items()
        },
        TIERS[-1],
    )


def build_route_profile(shipments: DataFrame) -> DataFrame:
    return summarize(
        shipments,
        ROUTE_KEY,
        tracking_count="count(*)",
        confirmed_received_count=f"count_if(pkg_stat = {PARCEL_RECEIVED})",
        shipped_count=f"count_if(pkg_stat = {PARCEL_SHIPPED})",
        node_count="sum(node_count)",
        missing_description_count="sum(missing_description_count)",
        missing_event_time_count="sum(missing_event_time_count)",
        first_event_time="min(first_event_time)",
        last_event_time="max(last_event_time)",
        sample_level=_classify_sample_tier(),
        **percentiles(
            "CAST(node_count AS decimal(18,2))", nodes_p50=0.5, nodes_p90=0.9
        ),
        **percentiles(
            "total_elapsed_hours", hours_p50=0.5, hours_p80=0.8, hours_p95=0.95
        ),
    )


ROUTE_PROFILE = FullRefreshJob(
    "route_profile", build_route_profile, shipments=SHIPMENTS
)


def route_profile(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per carrier, route and country, with volumes, transit percentiles and a sampling tier."""
    run = create_tracking_run(spark, source_dir, config)
    return run.publish(
        ROUTE_PROFILE, shipments=build_shipments(_totals(_clean_scans_from_source(run)))
    )


def text_sightings(scans: DataFrame) -> DataFrame:
    """Count scans and waybills by description, route and position.

    Each waybill is assigned to one position per description and route, so the counts are additive.
    """
    by_waybill = summarize(
        scans,
        ["express_no", "description_masked", *ROUTE_KEY],
        node_count="count(*)",
        first_seen_time="min(event_time)",
        last_seen_time="max(event_time)",
        position="max(position)",
    )
    return summarize(
        by_waybill,
        ["description_masked", *ROUTE_KEY, "position"],
        node_count="sum(node_count)",
        tracking_count="count(*)",
        first_seen_time="min(first_seen_time)",
        last_seen_time="max(last_seen_time)",
    )


def build_description_dictionary(sightings: DataFrame) -> DataFrame:
    """Roll up occurrences to one row per masked description.

    Spark replicates the input for each distinct count, so these run only on pre-aggregated scans.
    """
    return summarize(
        sightings,
        "description_masked",
        node_count="sum(node_count)",
        tracking_count="sum(tracking_count)",
        carrier_count=F.count_distinct(non_blank("exprs_nm")),
        line_count=F.count_distinct(non_blank("line_nm")),
        country_count=F.count_distinct(non_blank("rcv_cntry")),
        first_seen_time="min(first_seen_time)",
        last_seen_time="max(last_seen_time)",
        **{f"sample_{name}": F.max(name) for name in ("position", *ROUTE_KEY)},
    )


def _aggregate_text_occurrences(scans: HotKeySplit) -> DataFrame:
    return scans.transform(text_sightings).rows()


DESCRIPTIONS = FullRefreshJob(
    "description_dictionary",
    build_description_dictionary,
    sightings=_create_scan_summary_view(_aggregate_text_occurrences),
)


def description_dictionary(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per masked description, with frequency, coverage, first and last seen times, and examples."""
    run = create_tracking_run(spark, source_dir, config)
    return run.publish(
        DESCRIPTIONS,
        sightings=_aggregate_text_occurrences(_clean_scans_from_source(run)),
    )


def choose_waybills(waybills: DataFrame) -> DataFrame:
    """Sample waybills and add their route's ``sample_level``. Picks the lowest waybill numbers for reproducibility."""
    routes = summarize(
        waybills, ROUTE_KEY, size="count(*)", sample_level=_classify_sample_tier()
    )
    is_low_volume = F.col("sample_level").isin(*LOW_VOLUME_TIERS)
    top_low_volume_routes = top_k_per_group(
        routes.where(is_low_volume),
        "sample_level",
        ROUTES_PER_LOW_VOLUME_TIER,
        F.desc("size"),
        *ROUTE_KEY,
    )
    sampled_routes = union_by_name(
        routes.where(~is_low_volume), top_low_volume_routes
    ).select(*ROUTE_KEY, "sample_level")
    candidates = match(
        waybills.select("express_no", *WAYBILL_ATTRIBUTES),
        sampled_routes,
        ROUTE_KEY,
        match_nulls=True,
    )
    return stratified_sample(
        candidates,
        WAYBILL_ATTRIBUTES,
        ["sample_level", "pkg_stat"],
        SAMPLE_QUOTAS,
        "express_no",
    )


def build_sample(scans: DataFrame, chosen: DataFrame) -> DataFrame:
    return match(
        scans, chosen.select("express_no", "sample_level"), "express_no"
    ).select(
        "express_no",
        "event_seq",
        "sample_level",
        *WAYBILL_ATTRIBUTES,
        "event_time",
        "position",
        "description_masked",
        "gap_hours",
    )


SAMPLE = FullRefreshJob(
    "shipment_sample",
    build_sample,
    scans=CLEAN_SCANS,
    chosen=View(choose_waybills, waybills=SHIPMENTS),
)


def shipment_sample(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the full scan history for a sample of waybills, stratified by route and status.

    This standalone entry point samples the waybills first and cleans only their scans.
    """
    run = StandaloneRun(spark, source_dir, config)
    scans = run.table(raw.TRACK_POINTS)
    scanned_waybills = materialize(
        exists(run.table(WAYBILLS), scans, "express_no"), "scanned-waybills"
    )
    sampled_waybills = materialize(choose_waybills(scanned_waybills), "chosen-waybills")
    clean_scans = CLEAN_SCANS.compute(
        run,
        scans=exists(scans, sampled_waybills, "express_no"),
        waybills=sampled_waybills,
    )
    return run.publish(SAMPLE, scans=clean_scans, chosen=sampled_waybills)


def build_study_validation(
    points: DataFrame,
    clean: DataFrame,
    shipments: DataFrame,
    routes: DataFrame,
    descriptions: DataFrame,
    sample: DataFrame,
) -> DataFrame:
    """Compute validation metrics. Residual PII checks use the default patterns, regardless of the configured masks."""
    sum_columns = (
        "node_count",
        "missing_description_count",
        "missing_event_time_count",
        "exact_duplicate_count",
    )
    pii_patterns = {
        "residual_email": masks.EMAIL_SEARCH,
        "residual_intl_phone": masks.INTERNATIONAL_PHONE,
        "residual_long_phone": masks.LONG_PHONE,
    }
    tier_counts = {
        f"routes_{tier.lower()}": f"count_if(sample_level = '{tier}')" for tier in TIERS
    }
    return union_by_name(
        metrics(points, rows_tracking_points="count(*)"),
        metrics(clean, rows_tracking_clean="count(*)"),
        metrics(
            shipments,
            rows_shipment_summary="count(*)",
            **{f"sum_{name}": F.sum(name) for name in sum_columns},
        ),
        metrics(routes, rows_route_profile="count(*)", **tier_counts),
        metrics(descriptions, rows_description_dictionary="count(*)"),
        metrics(
            sample,
            rows_shipment_sample="count(*)",
            sampled_waybills="count(DISTINCT express_no)",
        ),
        check_sequence(sample, "express_no", "event_seq"),
        check_redaction(clean, "description_masked", pii_patterns),
    )


STUDY_TABLES = {
    "points": POINTS,
    "clean": CLEAN_SCANS,
    "shipments": SHIPMENTS,
    "routes": ROUTE_PROFILE,
    "descriptions": DESCRIPTIONS,
    "sample": SAMPLE,
}
STUDY_VALIDATION = FullRefreshJob(
    "tracking_study_validation", build_study_validation, **STUDY_TABLES
)


def tracking_study_validation(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Write the six study tables, then report row counts, control totals, sequence checks and residual PII."""
    run = create_tracking_run(spark, source_dir, config)
    run.write_all(STUDY_TABLES.values())
    return run.table(STUDY_VALIDATION)
