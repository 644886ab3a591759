"""Tests for pivoting order operations into the lifecycle table's milestone columns."""

from tests.helpers import assert_tables_equal, at, make_df, get_physical_plan
from tradequay.config import DEFAULT_CONFIG
from tradequay.days import ALL_DAYS
from tradequay.operators import aggregates
from tradequay.plans.orders.operations import (
    build_initial_lifecycle,
    build_operation_log,
)
from tradequay.sources import raw


def test_lifecycle_pivot_uses_single_max_aggregate_and_exchange(spark, odd_dir):
    operation_log_df = build_operation_log(
        raw.ORDER_OPERATIONS.read(spark, odd_dir), ALL_DAYS
    )
    plan = get_physical_plan(
        build_initial_lifecycle(operation_log_df, ALL_DAYS, DEFAULT_CONFIG)
    )
    assert plan.count("partial_max(") == 1
    assert plan.count("Exchange") == 1


def test_pivot_milestones_matches_per_milestone_aggregates(spark):
    earlier = at("2026-07-01")
    later = at("2026-07-02")
    rows = [
        (1, "a", earlier),
        (1, "a", later),
        (1, "b", earlier),
        (2, "other", later),
        (2, None, later),
        (3, "b", None),
    ]
    events_df = make_df(
        spark,
        "k int, label string, time timestamp_ntz",
        [*rows, *rows, (None, "a", earlier)],
    )
    milestones = {"a": "a", "also_a": "a", "b": "b", "never": "c"}
    measures = aggregates.milestone_times(
        "label", "time", {name: [label] for name, label in milestones.items()}
    )
    assert_tables_equal(
        aggregates.pivot_milestones(
            events_df, "k", "label", "time", milestones
        ).toArrow(),
        aggregates.summarize(events_df, "k", **measures).toArrow(),
    )
