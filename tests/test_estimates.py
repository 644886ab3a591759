"""Tests that approximate aggregates stay within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from tests.helpers import assert_tables_equal, to_multiset, run_duckdb_query
from tradequay.plans.clickstream.usage import (
    SKETCH_SIZE_LOG2,
    active_devices_estimate,
    build_active_devices,
)
from tradequay.plans.reports.fulfilment import fulfilment_lead_times
from tradequay.plans.statements import load_statement
from tradequay.plans.tracking.profiles import scans_per_waybill_profile
from tradequay.plans.tracking.study import route_profile

RANK_ERROR = 0.01


@pytest.fixture(params=["sample_dir", "odd_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def assert_percentile(estimate, quantile: float, values: list) -> None:
    values = [value for value in values if value is not None]
    if not values:
        assert estimate is None
        return
    assert estimate in values
    assert sum(value < estimate for value in values) <= (quantile + RANK_ERROR) * len(
        values
    )
    assert sum(value <= estimate for value in values) >= (quantile - RANK_ERROR) * len(
        values
    )


def test_route_profile_percentiles_are_within_rank_error(spark, source_dir):
    profile = route_profile(spark, source_dir).toArrow()
    expected_volumes = run_duckdb_query(load_statement("route_volumes"), source_dir)
    assert_tables_equal(profile.select(expected_volumes.column_names), expected_volumes)

    shipments_by_route = defaultdict(list)
    for row in run_duckdb_query(
        load_statement("shipment_summary"), source_dir
    ).to_pylist():
        shipments_by_route[row["exprs_nm"], row["line_nm"], row["rcv_cntry"]].append(
            row
        )
    for route in profile.to_pylist():
        shipments = shipments_by_route[
            route["exprs_nm"], route["line_nm"], route["rcv_cntry"]
        ]
        for percentile in (50, 90):
            assert_percentile(
                route[f"nodes_p{percentile}"],
                percentile / 100,
                [row["node_count"] for row in shipments],
            )
        for percentile in (50, 80, 95):
            assert_percentile(
                route[f"hours_p{percentile}"],
                percentile / 100,
                [row["total_elapsed_hours"] for row in shipments],
            )


def test_lead_time_percentiles_are_within_rank_error(spark, source_dir):
    durations = defaultdict(list)
    for row in run_duckdb_query(
        load_statement("fulfilment_durations"), source_dir
    ).to_pylist():
        durations[row["wh_id"], row["stage"]].append(row["hours"])
    lead_times = fulfilment_lead_times(spark, source_dir).collect()
    assert sorted((row.wh_id, row.stage) for row in lead_times) == sorted(durations)
    for row in lead_times:
        hours = durations[row.wh_id, row.stage]
        assert (row.line_cnt, row.max_hours) == (len(hours), max(hours))
        for percentile in (50, 90, 99):
            assert_percentile(row[f"p{percentile}_hours"], percentile / 100, hours)


def test_scans_per_waybill_percentiles_are_within_rank_error(spark, source_dir):
    scans_by_waybill = to_multiset(
        run_duckdb_query(
            "SELECT feed, express_no FROM track_points WHERE trim(express_no) <> ''",
            source_dir,
        )
    )
    feed_profiles = scans_per_waybill_profile(spark, source_dir).collect()
    assert sorted(row.feed for row in feed_profiles) == sorted(
        {feed for feed, _ in scans_by_waybill}
    )
    for row in feed_profiles:
        scan_counts = [
            count for (feed, _), count in scans_by_waybill.items() if feed == row.feed
        ]
        assert (row.waybill_cnt, row.min_node_cnt, row.max_node_cnt) == (
            len(scan_counts),
            min(scan_counts),
            max(scan_counts),
        )
        for percentile in (50, 90, 99):
            assert_percentile(
                row[f"p{percentile}_node_cnt"], percentile / 100, scan_counts
            )


def test_active_device_counts_are_exact_at_low_cardinality(spark, source_dir):
    valid_events_sql = "SELECT event_timestamp, user_pseudo_id FROM app_events WHERE user_pseudo_id <> '' AND event_timestamp > 0"
    events = [
        ((datetime(1970, 1, 1) + timedelta(microseconds=micros)).date(), device)
        for micros, device in to_multiset(
            run_duckdb_query(valid_events_sql, source_dir)
        ).elements()
    ]

    def count_active(end_date: date, window_days: int) -> int:
        return len(
            {
                device
                for day, device in events
                if 0 <= (end_date - day).days < window_days
            }
        )

    events_per_day = Counter(day for day, _ in events)
    expected = [
        (
            f"{day:%Y%m%d}",
            n,
            count_active(day, 1),
            count_active(day, 7),
            count_active(day, 30),
        )
        for day, n in events_per_day.items()
    ]
    assert to_multiset(active_devices_estimate(spark, source_dir)) == to_multiset(
        expected
    )


def test_active_device_estimates_above_sketch_size_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    devices_per_day = 4 * 2**SKETCH_SIZE_LOG2
    events_df = spark.range(3 * devices_per_day).selectExpr(
        "CAST(id AS string) AS user_pseudo_id",
        f"1 + id div {devices_per_day} * 5 * 86400000000 AS event_timestamp",
    )
    estimates = sorted(build_active_devices(events_df).drop("event_cnt").collect())
    for row, days_in_windows in zip(
        estimates, [(1, 1, 1), (1, 2, 2), (1, 2, 3)], strict=True
    ):
        assert list(row[1:]) == pytest.approx(
            [days * devices_per_day for days in days_in_windows], rel=0.05
        )
    assert (
        sorted(
            build_active_devices(events_df.union(events_df).repartition(5))
            .drop("event_cnt")
            .collect()
        )
        == estimates
    )
