"""Tracking jobs scale their task count with scan volume, regardless of the shuffle partition setting."""

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, get_physical_plan, session_settings
from tradequay.config import DEFAULT_CONFIG
from tradequay.operators.sizing import TASK_ROWS_SETTING
from tradequay.operators.skew import HOT_KEY_ROWS_SETTING
from tradequay.plans.models import scan_stages
from tradequay.plans.runs import StandaloneRun
from tradequay.plans.tracking import scans as tracking
from tradequay.plans.tracking import study
from tradequay.sources import raw
from tradequay.sources.scratch import materialize

SCANS, TASK_ROWS = 12_000, 500
FEW_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "2",
    HOT_KEY_ROWS_SETTING: "100",
    TASK_ROWS_SETTING: str(TASK_ROWS),
}


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with session_settings(spark, FEW_PARTITIONS_CONF):
        yield


@pytest.fixture(scope="module")
def feed(spark):
    """Return synthetic scans and their waybills, skewed so that one waybill has half the scans."""
    scans_df = spark.range(SCANS).selectExpr(
        "string(if(id % 2 = 0, -1, id div 8)) AS express_no",
        "string(TIMESTAMP_NTZ '2026-07-01 00:00:00' + make_dt_interval(0, 0, int(id))) AS change_time",
        "string(id % 7) AS position",
        "'Step ' || id % 4 AS description",
        "CAST(NULL AS timestamp_ntz) AS create_time",
    )
    attributes = dict.fromkeys(tracking.WAYBILL_ATTRIBUTES, F.lit(1))
    return scans_df, scans_df.select("express_no").distinct().withColumns(attributes)


@pytest.fixture(scope="module")
def clean(feed):
    """Return baseline clean scans, built with the default settings, under which the feed counts as small."""
    return materialize(tracking.build_clean_scans(*feed, DEFAULT_CONFIG), "clean")


def assert_partitions_sized_by_waybill(df):
    partition_counts = re.findall(
        r"hashpartitioning\(express_no#\d+, (\d+)\), REPARTITION_BY_NUM",
        get_physical_plan(df),
    )
    assert partition_counts and min(map(int, partition_counts)) * TASK_ROWS >= SCANS / 2


def test_scan_numbering_keeps_partitions_near_target_size(feed, clean):
    result = (
        tracking.build_clean_scans(*feed, DEFAULT_CONFIG)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert max(to_multiset(result.select(["task"])).values()) < 2 * TASK_ROWS
    assert to_multiset(result.drop("task")) == to_multiset(clean)


def test_scan_journey_join_uses_sized_partitions(clean):
    text_stats_df = scan_stages._aggregate_text_stats(clean)
    assert_partitions_sized_by_waybill(text_stats_df)
    assert to_multiset(
        text_stats_df.select("description_masked", "node_count")
    ) == to_multiset(clean.groupBy("description_masked").count())


def test_deduplication_uses_sized_partitions(feed, clean):
    scans_df, waybills_df = feed
    deduplicated_df = tracking.build_clean_scans(
        scans_df.union(scans_df), waybills_df, DEFAULT_CONFIG
    )
    assert_partitions_sized_by_waybill(deduplicated_df)
    assert to_multiset(deduplicated_df) == to_multiset(
        clean.withColumn("copy_cnt", F.lit(2))
    )


def test_scan_waybill_join_uses_sized_partitions(feed):
    points_df = tracking.build_points(*feed)
    assert_partitions_sized_by_waybill(points_df)
    assert points_df.count() == SCANS


@pytest.mark.parametrize(
    ("job", "summary"),
    [
        (study.SHIPMENTS, study.waybill_totals),
        (study.DESCRIPTIONS, study.text_sightings),
    ],
)
def test_stored_scan_aggregation_uses_sized_partitions(clean, job, summary):
    (view,) = job.inputs.values()
    result_df = job.build(view.build(clean))
    assert_partitions_sized_by_waybill(result_df)
    assert to_multiset(result_df) == to_multiset(job.build(summary(clean)))


def build_shipments_from_feed(feed):
    return study.build_shipments(
        tracking.deduplicate_scans(*feed, DEFAULT_CONFIG)
        .transform(study.waybill_totals)
        .rows()
    )


def test_route_profile_from_feed_uses_sized_partitions(feed):
    routes_df = study.build_route_profile(build_shipments_from_feed(feed))
    assert_partitions_sized_by_waybill(routes_df)
    assert routes_df.select("tracking_count", "node_count").collect() == [
        (SCANS // 8 + 1, SCANS)
    ]


def test_waybill_aggregation_from_feed_uses_sized_partitions(feed, clean):
    shipments_df = build_shipments_from_feed(feed)
    assert_partitions_sized_by_waybill(shipments_df)
    assert to_multiset(shipments_df) == to_multiset(
        study.build_shipments(study.waybill_totals(clean))
    )


def test_hot_key_deduplication_uses_sized_partitions(feed):
    scans_df, waybills_df = feed
    hot_df = tracking.deduplicate_scans(
        scans_df.union(scans_df), waybills_df, DEFAULT_CONFIG
    ).hot
    result = hot_df.select("copy_cnt", F.spark_partition_id().alias("task")).toArrow()
    assert max(to_multiset(result.select(["task"])).values()) < TASK_ROWS
    assert result["copy_cnt"].to_pylist() == [2] * (SCANS // 2)


@pytest.fixture
def given_to(spark, feed, monkeypatch):
    """Return a helper that runs a job function on the feed and captures the single input it passes to ``publish``."""
    tables = dict(zip([raw.TRACK_POINTS, tracking.WAYBILLS], feed, strict=True))
    monkeypatch.setattr(StandaloneRun, "write", lambda run, job: None)
    monkeypatch.setattr(StandaloneRun, "table", lambda run, source: tables[source])
    monkeypatch.setattr(
        StandaloneRun, "publish", lambda run, job, **inputs: inputs.popitem()[1]
    )
    return lambda job_function: job_function(spark, "")


def assert_few_waybills_per_task(shipments_df):
    partition_sizes = to_multiset(
        shipments_df.select(F.spark_partition_id(), "node_count")
        .toArrow()
        .drop("node_count")
    )
    assert partition_sizes.total() == SCANS // 8 + 1
    assert max(partition_sizes.values()) < TASK_ROWS


def test_route_profile_input_uses_sized_partitions(given_to):
    assert_few_waybills_per_task(given_to(study.route_profile))


def test_merging_waybill_totals_uses_sized_partitions(given_to, clean):
    for totals_df in (
        given_to(study.shipment_summary),
        study.SHIPMENTS.inputs["totals"].build(clean),
    ):
        assert_few_waybills_per_task(study.build_shipments(totals_df))
