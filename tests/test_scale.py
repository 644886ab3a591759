"""Scalability tests that inspect physical plans and the distribution of rows across tasks."""

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    to_multiset,
    get_physical_plan,
    session_settings,
    count_shuffled_rows,
)
from tradequay.config import DEFAULT_CONFIG
from tradequay.days import DayRange
from tradequay.operators import joins
from tradequay.operators.lookups import lookup_contained_name, find_name_candidates
from tradequay.operators.ranges import range_lookup
from tradequay.operators.ranking import deduplicate_by_key, stratified_sample
from tradequay.operators.sketches import heavy_hitters
from tradequay.operators.skew import HOT_KEY_ROWS_SETTING, SaltedGroups, find_hot_keys
from tradequay.operators.snapshots import merge_snapshot
from tradequay.plans.marts.gmv import SITE_GMV
from tradequay.plans.orders.operations import LINE_MILESTONES
from tradequay.plans.orders.site import SITE_ORDER_HEADERS
from tradequay.plans.parcels.allocation import FEE_ALLOCATION
from tradequay.plans.reports.sales import GMV_BY_COUNTRY_MONTH
from tradequay.plans.runs import StandaloneRun
from tradequay.plans.tracking.profiles import build_feed_day_profile
from tradequay.plans.tracking.scans import (
    CLEAN_SCANS,
    WAYBILL_ATTRIBUTES,
    WAYBILLS,
    build_clean_scans,
)
from tradequay.sources import raw

NUM_ROWS = 300_000

# Disable automatic broadcast joins to force shuffles, and scale the skew thresholds down to the test data size.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0, a third have a null key, and the rest form small groups."""
    return spark.range(0, NUM_ROWS, 1, 16).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id div 9 END AS k"
    )


@pytest.fixture
def standalone(spark, odd_dir):
    return StandaloneRun(spark, odd_dir, DEFAULT_CONFIG)


def max_task_row_fraction(df) -> float:
    rows_per_task = (
        df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .value_counts()
        .field("counts")
        .to_pylist()
    )
    return max(rows_per_task) / sum(rows_per_task)


def test_find_hot_keys_returns_only_the_skewed_key(skewed):
    assert find_hot_keys(skewed, "k") == [0]


@pytest.mark.parametrize(
    "join", [joins.enrich, joins.match, joins.exists, joins.reconcile]
)
def test_joins_split_hot_key_even_against_aggregated_lookup(skewed, join):
    lookup_df = skewed.groupBy("k").count()
    assert max_task_row_fraction(skewed.join(lookup_df, "k", "left")) > 0.3
    assert max_task_row_fraction(join(skewed, lookup_df, "k")) < 0.1


def test_find_hot_keys_returns_every_key_with_large_partition_share(spark):
    df = spark.range(60_000).selectExpr("if(id < 45000, id % 1500, id div 2) AS k")
    with session_settings(
        spark, {HOT_KEY_ROWS_SETTING: "1", "spark.sql.shuffle.partitions": "300"}
    ):
        assert sorted(find_hot_keys(df, "k")) == list(range(1_500))


def test_null_and_placeholder_keys_are_distributed_without_aqe(spark, skewed):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        enriched_df = joins.enrich(
            skewed,
            skewed.groupBy("k").count(),
            "k",
            spread_nulls_by="id",
            stand_in=F.col("k") == 0,
        )
        assert max_task_row_fraction(enriched_df) < 0.1
        assert enriched_df.select(F.count("*"), F.count("count")).first() == (
            NUM_ROWS,
            NUM_ROWS * 2 // 3,
        )
        null_skew_df = joins.enrich(
            skewed.where("id % 3 > 0"),
            skewed.groupBy("k").count(),
            "k",
            spread_nulls_by="id",
        )
        assert max_task_row_fraction(null_skew_df) < 0.1


def test_merge_shuffles_only_rows_affected_by_delta(spark):
    previous_df, delta_df = (
        spark.range(*bounds).selectExpr("id", f"{n} AS n")
        for n, bounds in enumerate([[NUM_ROWS], [-5, 5]])
    )
    merged_df = merge_snapshot(previous_df, delta_df, "id")
    assert to_multiset(merged_df.toArrow().select(["n"])) == {
        (0,): NUM_ROWS - 5,
        (1,): 10,
    }
    assert 0 < count_shuffled_rows(merged_df) < 100


def test_merge_reuses_deduplication_shuffle(standalone):
    delta_df = SITE_ORDER_HEADERS.compute(
        standalone, days=DayRange.single(standalone.day)
    )
    assert (
        get_physical_plan(delta_df.groupBy("order_no").count()).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_gmv_report_reuses_order_partitioning(standalone):
    assert (
        get_physical_plan(standalone.table(GMV_BY_COUNTRY_MONTH)).count(
            "Exchange hashpartitioning"
        )
        <= 19
    )


def test_salting_distributes_hot_and_null_keys_and_preserves_totals(skewed):
    groups = SaltedGroups.of(skewed, "k")
    totals_df = groups.with_totals(groups.salted(skewed, "id"), size="count(*)")
    assert max_task_row_fraction(totals_df) < 0.1
    assert [
        row["size"]
        for row in totals_df.where("k = 0").select("size").distinct().collect()
    ] == [NUM_ROWS // 3 + 3]


def test_scan_cleaning_distributes_hot_waybill_across_tasks(skewed):
    scans_df = skewed.selectExpr(
        "CAST(k AS string) AS express_no",
        "'pending' AS change_time",
        "CAST(id AS string) AS position",
        "'In transit' AS description",
        "CAST(NULL AS timestamp_ntz) AS create_time",
    )
    waybills_df = (
        scans_df.select("express_no")
        .distinct()
        .withColumns(dict.fromkeys(WAYBILL_ATTRIBUTES, F.lit(1)))
    )
    assert (
        max_task_row_fraction(build_clean_scans(scans_df, waybills_df, DEFAULT_CONFIG))
        < 0.1
    )


def test_window_group_limit_is_applied_before_shuffle(skewed):
    for top_n_df in (
        deduplicate_by_key(skewed, "k", "id"),
        stratified_sample(skewed, "k", "k", {(0,): 3}, "id"),
    ):
        assert re.search(
            r"Exchange.*\n.*WindowGroupLimit.*Partial", get_physical_plan(top_n_df)
        )


def test_allocation_shuffles_lines_and_parcels_once_each(standalone):
    assert get_physical_plan(standalone.table(FEE_ALLOCATION)).count("Exchange") == 2


def test_cleaning_shuffles_scans_and_waybills_once_each(standalone):
    standalone.write(WAYBILLS)
    assert get_physical_plan(standalone.table(CLEAN_SCANS)).count("Exchange") == 2


@pytest.mark.parametrize(
    "job", [SITE_ORDER_HEADERS, LINE_MILESTONES], ids=lambda job: job.name
)
def test_daily_merge_pushes_date_filter_down_to_source(spark, standalone, job):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(
            job.compute(standalone, days=DayRange.single(standalone.day))
        )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(create_time,2026-07-13", plan
    )


def test_report_prunes_unused_columns(spark, standalone):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        read_schemas = " ".join(
            re.findall(
                r"ReadSchema: (.*)", get_physical_plan(standalone.table(SITE_GMV))
            )
        )
    assert "write_price" in read_schemas
    assert not re.search(
        "extend_field|goods_name|links|packages|declarations|tracks", read_schemas
    )


@pytest.mark.parametrize("one_in", [64, 2_000])
def test_heavy_hitters_finds_all_frequent_keys_when_cardinality_exceeds_sketch_size(
    spark, one_in
):
    df = spark.range(0, 400_000, 1, 7).selectExpr(
        "string(if(id % 2 = 0, id, 400000 div id)) AS k"
    )
    exact_counts = dict(df.groupBy("k").count().where("count > 1").collect())
    estimated_counts = heavy_hitters(df, "k", one_in)
    threshold = 400_000 / one_in
    assert (
        estimated_counts.keys()
        >= {key for key, count in exact_counts.items() if count > threshold}
        != set()
    )
    assert all(
        exact_counts[key] <= count <= exact_counts[key] + threshold / 5
        for key, count in estimated_counts.items()
    )
    assert heavy_hitters(df.where("k = ''"), "k", one_in) == {}


def test_range_lookup_shuffle_stays_linear_for_nested_ranges(spark):
    num_ranges, center_ip = 100_000, 2**31 + 12_345
    ranges_df = spark.range(num_ranges).selectExpr(
        f"{center_ip} - 7 * id start_ip", f"{center_ip} + 3 * id end_ip", "id range_id"
    )
    addresses_df = spark.range(center_ip - 710_000, center_ip + 310_000, 51).toDF("ip")
    result_df = range_lookup(addresses_df, "ip", ranges_df).select("ip", "range_id")
    innermost_range_by_ip = {
        ip: max(-((ip - center_ip) // 7), -((center_ip - ip) // 3))
        for (ip,) in addresses_df.collect()
    }
    assert dict(result_df.collect()) == {
        ip: range_id if range_id < num_ranges else None
        for ip, range_id in innermost_range_by_ip.items()
    }
    assert count_shuffled_rows(result_df) < 40 * num_ranges


def test_names_with_common_prefix_yield_few_candidates_per_text(spark):
    names_df = spark.range(100_000).selectExpr(
        "'District of ' || left(md5(string(id)), 8) AS name", "id"
    )
    texts_df = names_df.where("id % 200 = 0").selectExpr(
        "'near ' || name || ' town' AS text", "id AS wanted"
    )
    assert find_name_candidates(texts_df, "text", names_df).count() < 15 * 500
    assert (
        lookup_contained_name(texts_df, "text", names_df, "id")
        .where("id = wanted")
        .count()
        == 500
    )


def test_profile_computes_all_metrics_in_single_scan(spark, odd_dir):
    profile_df = build_feed_day_profile(raw.TRACK_POINTS.read(spark, odd_dir))
    assert get_physical_plan(profile_df).count("FileScan") == 1
