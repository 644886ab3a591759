"""Unit tests for the relational operators, with hand-computed expected results."""

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, to_multiset, make_df
from tradequay.days import DayRange
from tradequay.errors import ControlTotalError
from tradequay.operators import (
    aggregates,
    filters,
    joins,
    lookups,
    profiling,
    ranking,
    shaping,
    snapshots,
)


def test_flag_and_zero_measures_zeroes_flagged_rows_and_clamps_the_rest(spark):
    lines_df = make_df(
        spark,
        "status int, goods int, fee int",
        [(None, -2, 3), (24, 10, 3), (1, 5, None)],
    )
    flagged_df = shaping.flag_and_zero_measures(
        lines_df, "abnormal", ["status = 24"], goods="goods", fee="fee"
    )
    assert to_multiset(flagged_df) == to_multiset(
        [(None, 0, 3, 0), (24, 0, 0, 1), (1, 5, 0, 0)]
    )


def test_override_columns_replaces_all_columns_including_nulls(spark):
    df = make_df(
        spark,
        "curated boolean, a int, b int, new_a int, new_b int",
        [(True, 1, 2, 7, None), (None, 1, 2, 7, 8)],
    )
    assert to_multiset(
        shaping.override_columns(df, "curated", a="new_a", b="new_b").select("a", "b")
    ) == to_multiset([(7, None), (1, 2)])


def test_union_resolves_columns_by_name_and_fills_missing_with_null(spark):
    tables = {
        "x": make_df(spark, "a int, b int", [(1, 2)]),
        "y": make_df(spark, "b int", [(3,)]),
    }
    assert to_multiset(shaping.union_with_source_tag(tables, "origin")) == to_multiset(
        [("x", 1, 2), ("y", None, 3)]
    )


def test_deny_list_drops_matches_and_nulls_only_within_scope(spark):
    rows = [
        ("a", "ok"),
        ("a", "x@test"),
        ("a", "demo"),
        ("a", None),
        ("b", None),
        (None, "demo"),
    ]
    filtered_df = filters.apply_deny_list(
        make_df(spark, "kind string, v string", rows),
        "v",
        ["demo"],
        ["@test"],
        among="kind = 'a'",
    )
    assert to_multiset(filtered_df) == to_multiset(
        [("a", "ok"), ("b", None), (None, "demo")]
    )


def test_filter_valid_rows_drops_deleted_rows_and_invalid_keys(spark):
    df = make_df(
        spark,
        "k string, gone int",
        [("a", None), ("b", 1), (" ", 0), ("-99", 0), (None, 0)],
    )
    assert to_multiset(
        filters.filter_valid_rows(df, "k", deleted="gone")
    ) == to_multiset([("a", None)])


def test_filter_by_days_matches_on_any_timestamp_column(spark):
    df = make_df(
        spark,
        "id int, a timestamp_ntz, b timestamp_ntz",
        [(1, None, at("2024-01-02")), (2, at("2024-01-03"), None)],
    )
    assert [
        row.id
        for row in filters.filter_by_days(
            df, DayRange.single(date(2024, 1, 2)), "a", "b"
        ).collect()
    ] == [1]


def test_filter_trailing_months_clamps_start_to_end_of_shorter_month(spark):
    df = make_df(
        spark, "t timestamp_ntz", [(at("2024-02-28 23:59"),), (at("2024-02-29"),)]
    )
    assert to_multiset(
        filters.filter_trailing_months(df, "t", date(2024, 4, 30), 2)
    ) == to_multiset([(at("2024-02-29"),)])


@pytest.fixture
def facts(spark):
    return make_df(
        spark, "id int, k string", [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, "")]
    )


@pytest.fixture
def names(spark):
    return make_df(
        spark, "k string, name string", [("a", "A"), ("c", "C"), (None, "null")]
    )


@pytest.mark.parametrize("spread", [None, "id"])
def test_enrich_preserves_all_facts_and_never_matches_null_keys(facts, names, spread):
    enriched_df = joins.enrich(facts, names, "k", spread_nulls_by=spread).select(
        "id", "name"
    )
    assert to_multiset(enriched_df) == to_multiset(
        [(1, "A"), (2, "A"), (3, None), (4, None), (5, None)]
    )


def test_inner_semi_and_anti_joins(facts, names):
    def collect_ids(df):
        return sorted(row.id for row in df.collect())

    duplicated_df = names.union(names)
    assert collect_ids(joins.match(facts, names, "k")) == [1, 2]
    assert collect_ids(joins.match(facts, names, "k", match_nulls=True)) == [1, 2, 4]
    assert collect_ids(joins.exists(facts, duplicated_df, "k")) == [1, 2]
    assert collect_ids(joins.anti_join(facts, duplicated_df, "k")) == [3, 4, 5]
    assert collect_ids(
        joins.add_exists_flag(facts, duplicated_df, "k", "known").where("NOT known")
    ) == [3, 4, 5]


def test_reconcile_matches_full_outer_join(facts, names):
    reconciled_df = joins.reconcile(facts, names, "k")
    assert to_multiset(reconciled_df.select("id", "name")) == to_multiset(
        facts.join(names, "k", "full").select("id", "name")
    )
    assert reconciled_df.where(
        "in_many != (id IS NOT NULL) OR in_one != (name IS NOT NULL)"
    ).isEmpty()


def test_merge_snapshot_upserts_and_keeps_previous_values_where_delta_is_null(spark):
    previous_df = make_df(
        spark, "k string, n int, s string", [("A", 1, "x"), ("B", 2, "y")]
    )
    delta_df = make_df(
        spark,
        "k string, n int, s string, added int",
        [("A", 5, None, 9), ("C", 3, "z", None)],
    )
    expected = [("A", 5, "x", 9), ("B", 2, "y", None), ("C", 3, "z", None)]
    assert to_multiset(
        snapshots.merge_snapshot(previous_df, delta_df, "k")
    ) == to_multiset(expected)


def test_deduplication_prefers_source_priority_over_recency(spark):
    primary_df = make_df(spark, "k string, t int", [("a", None), ("a", 1)])
    secondary_df = make_df(spark, "k string, t int", [("a", 9), ("b", 2)])
    assert to_multiset(
        ranking.deduplicate_by_source_priority(
            [primary_df, secondary_df], "k", F.desc("t")
        )
    ) == to_multiset([("a", 1), ("b", 2)])


def test_stratified_sample_applies_quotas_per_stratum_without_redistribution(spark):
    rows = [
        (route, tier, n)
        for route, tier, size in [
            ("r", "big", 4),
            ("s", "big", 1),
            ("t", "small", 3),
            ("u", None, 2),
        ]
        for n in range(size)
    ]
    quotas = {("big",): 2, ("small",): 1}
    sample_df = ranking.stratified_sample(
        make_df(spark, "route string, tier string, n int", rows),
        "route",
        "tier",
        quotas,
        "n",
    )
    assert to_multiset(sample_df.select("route", "n")) == to_multiset(
        [("r", 0), ("r", 1), ("s", 0), ("t", 0)]
    )


def test_concat_values_repeats_each_value_by_its_count(spark):
    df = make_df(spark, "text string, copies bigint", [("b", 2), ("a", 1), (None, 3)])
    concatenated_df = aggregates.summarize(
        df, [], joined=aggregates.concat_values("text", ";", "copies")
    )
    assert to_multiset(concatenated_df) == to_multiset([("a;b;b",)])


def test_convert_currency_returns_null_for_unknown_currency_and_zero_for_zero_rate(
    spark,
):
    rates_df = make_df(
        spark,
        "ccy_cd string, pref_rate decimal(18,6)",
        [("USD", D("7.12345")), ("XXX", D(0))],
    )
    df = make_df(
        spark,
        "ccy string, amount decimal(18,4)",
        [("usd", D(1)), ("xxx", D(1)), ("EUR", D(1)), ("USD", None)],
    )
    converted_df = lookups.convert_currency(df, rates_df, "ccy", home="amount").select(
        "ccy", "home"
    )
    assert to_multiset(converted_df) == to_multiset(
        [("usd", D("7.1235")), ("xxx", 0), ("EUR", None), ("USD", 0)]
    )


def test_profile_duplicates(spark):
    df = make_df(spark, "k string", [("a",)] * 3 + [(None,)] * 2 + [("c",)])
    expected = [("duplicate_groups", 2), ("duplicate_rows", 5), ("surplus_rows", 3)]
    assert to_multiset(profiling.profile_duplicates(df, "k")) == to_multiset(expected)


def test_profiling_supports_grouping(spark):
    df = make_df(
        spark, "day int, k string", [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (2, None)]
    )
    assert to_multiset(
        profiling.profile_cardinality(df, by="day", keys="k")
    ) == to_multiset([(1, "keys", 2), (2, "keys", 1)])
    surplus_df = profiling.profile_duplicates(df, "k", by="day").where(
        "metric = 'surplus_rows'"
    )
    assert to_multiset(surplus_df.select("day", "n")) == to_multiset([(1, 1), (2, 0)])


def test_check_sequence_detects_gaps_duplicates_and_nulls(spark):
    sequences = {
        "fine": [2, 1],
        "gap": [1, 3],
        "repeat": [1, 1, 3],
        "late": [2],
        "null": [None],
    }
    df = make_df(
        spark,
        "k string, seq int",
        [(key, seq) for key, seqs in sequences.items() for seq in seqs],
    )
    assert to_multiset(profiling.check_sequence(df, "k", "seq")) == to_multiset(
        [("broken_sequences", 4)]
    )


def test_check_redaction_counts_unredacted_rows(spark):
    df = make_df(spark, "text string", [("a@b",), ("none",), (None,)])
    assert to_multiset(
        profiling.check_redaction(df, "text", {"at_signs": "@"})
    ) == to_multiset([("at_signs", 1)])


def test_row_counts_are_validated_per_partition(spark):
    source_df = make_df(spark, "ds string", [("1",), ("2",)])
    profiling.validate_row_counts(
        profiling.count_rows_by(source_df, "ds"), source_df, "ds"
    )
    with pytest.raises(ControlTotalError):
        profiling.validate_row_counts(
            profiling.count_rows_by(source_df, "ds"),
            make_df(spark, "ds string", [("1",), ("1",)]),
            "ds",
        )
