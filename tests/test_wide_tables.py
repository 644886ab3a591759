"""Tests for tables with no reference SQL, checked by round trip or against the narrow tables they extend."""

import json
import re
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import (
    assert_tables_equal,
    at,
    to_multiset,
    get_physical_plan,
    session_settings,
    make_source_df,
    run_duckdb_query,
)
from tradequay.codes import PARCEL_STATUS, SITE_LINE_STATUS, UNKNOWN_LINE_STATUS
from tradequay.config import DEFAULT_CONFIG
from tradequay.days import ALL_DAYS
from tradequay.milestones import ALL_MILESTONES
from tradequay.operators.sizing import TASK_ROWS_SETTING
from tradequay.plans.clickstream.behavior import build_behavior_events
from tradequay.plans.clickstream.landing import (
    NESTED_FIELDS,
    TEXT_FIELDS,
    build_landed_events,
    event_landing,
)
from tradequay.plans.marts.full_width import order_marts_full_width
from tradequay.plans.marts.stuck import stuck_parcel_worklist
from tradequay.plans.orders.operations import (
    build_line_milestones,
    build_operation_log,
    line_milestones_full_width,
)
from tradequay.plans.parcels.allocation import ALLOCATED_AMOUNTS
from tradequay.plans.statements import load_statement
from tradequay.sources import raw
from tradequay.sources.tables import StoredTable


def test_landed_json_round_trips_to_source_events(spark, odd_dir):
    landed_rows = event_landing(spark, odd_dir).collect()
    assert to_multiset(
        [json.loads(row.raw_json) for row in landed_rows]
    ) == to_multiset(pq.read_table(raw.APP_EVENTS.path(odd_dir)))
    for row in landed_rows:
        event = json.loads(row.raw_json)
        assert [json.loads(row[f"{name}_json"]) for name in NESTED_FIELDS] == [
            event[name] for name in NESTED_FIELDS
        ]
        assert [row[name] for name in TEXT_FIELDS] == [
            event[name] or "" for name in TEXT_FIELDS
        ]
        assert (row.event_timestamp, row.stream_id) == (
            event["event_timestamp"] or 0,
            event["stream_id"] or 0,
        )
        assert (row.ds, row.event_value_in_usd) == (
            event["event_date"],
            event["event_value_in_usd"],
        )
        assert row.sync_time == "2026-07-14 03:00:00"


def test_flattening_parses_quoted_integers_and_maps_stream_names(spark):
    config = replace(DEFAULT_CONFIG, stream_names={"7": "WEB"})
    event = {
        "event_date": "20260713",
        "stream_id": 7,
        "event_params": [{"key": "ga_session_id", "value": {"int_value": 2**62}}],
        "user_properties": [
            {
                "key": "first_open_time",
                "value": {"int_value": 1999, "set_timestamp_micros": 2_500_000},
            }
        ],
        "device": {"time_zone_offset_seconds": -3600},
    }
    unquoted_df = build_landed_events(
        make_source_df(spark, raw.APP_EVENTS, event), ALL_DAYS, config
    )
    quoted_df = unquoted_df.withColumns(
        {
            f"{name}_json": F.regexp_replace(f"{name}_json", ":(-?[0-9]+)", ':"$1"')
            for name in NESTED_FIELDS
        }
    )
    flattened_df = build_behavior_events(unquoted_df.union(quoted_df), ALL_DAYS, config)
    expected = (
        "WEB",
        2**62,
        at("1970-01-01 00:00:01"),
        at("1970-01-01 00:00:02"),
        -3600,
    )
    columns = [
        "stream_nm",
        "sess_id",
        "first_open_time",
        "first_open_set_time",
        "dev_tz_offset",
    ]
    assert to_multiset(flattened_df.select(columns)) == to_multiset([expected] * 2)


def test_full_width_milestones_extend_daily_table(spark, odd_dir):
    wide_table = line_milestones_full_width(spark, odd_dir).toArrow()
    daily_table = run_duckdb_query(load_statement("line_milestones_daily"), odd_dir)
    assert wide_table.column_names == ["ord_line_no", *ALL_MILESTONES]
    assert_tables_equal(wide_table.select(daily_table.column_names), daily_table)


def test_each_operation_label_sets_only_its_own_milestone(spark):
    milestone_by_label = {
        label: name for name, labels in ALL_MILESTONES.items() for label in labels
    }
    operations = (
        {
            "id": 1,
            "item_id": label,
            "op_type": f"[{label}]",
            "create_time": at("2026-07-01"),
        }
        for label in milestone_by_label
    )
    log_df = build_operation_log(
        make_source_df(spark, raw.ORDER_OPERATIONS, *operations), ALL_DAYS
    )
    lines = build_line_milestones(
        log_df, ALL_DAYS, replace(DEFAULT_CONFIG, milestones=ALL_MILESTONES)
    ).collect()
    milestones_by_line = {
        row.ord_line_no: [name for name in ALL_MILESTONES if row[name]] for row in lines
    }
    assert milestones_by_line == {
        label: [name] for label, name in milestone_by_label.items()
    }


def test_full_width_mart_matches_narrow_tables(spark, odd_dir):
    mart_df = order_marts_full_width(spark, odd_dir)
    assert len(mart_df.columns) >= 200

    def assert_matches_narrow_table(df, name, *columns):
        narrow_table = run_duckdb_query(load_statement(name), odd_dir)
        columns = list(columns) or narrow_table.column_names
        assert_tables_equal(df.select(columns).toArrow(), narrow_table.select(columns))

    assert_matches_narrow_table(mart_df, "order_line_reconciliation")
    site_lines_df = mart_df.where("item_no IS NOT NULL")
    assert_matches_narrow_table(
        site_lines_df,
        "parcel_fee_allocation",
        "item_no",
        "fee_alloc_rate",
        *ALLOCATED_AMOUNTS,
    )
    assert_matches_narrow_table(
        site_lines_df,
        "parcel_weight_volume_allocation",
        "item_no",
        "line_vol",
        "alloc_wt",
        "alloc_vol",
    )
    assert_matches_narrow_table(
        site_lines_df,
        "site_line_gmv",
        "item_no",
        "ds_item_amt_cny",
        "lvl1_ctgy_id",
        "wh_stock_in_time",
    )
    assert_matches_narrow_table(
        site_lines_df,
        "site_line_snapshot",
        "item_no",
        "order_no",
        "wh_nm",
        "pur_prc",
        "bd_usr_nm",
    )

    dropship_only_df = mart_df.where("item_no IS NULL").withColumnRenamed(
        "ds_line_id", "id"
    )
    narrow_table = run_duckdb_query(load_statement("dropship_line_gmv"), odd_dir)
    assert (
        to_multiset([])
        < to_multiset(dropship_only_df.select(narrow_table.column_names))
        < to_multiset(narrow_table)
    )


def test_large_mart_plan_returns_same_rows_without_full_width_shuffles(
    spark, odd_dir, monkeypatch, capsys
):
    baseline = order_marts_full_width(spark, odd_dir).toArrow()
    stored_dfs = {}
    original_store = StoredTable.store

    def spy_store(table, df, folder, **kwargs):
        stored_dfs[table.folder.name] = df
        original_store(table, df, folder, **kwargs)

    monkeypatch.setattr(StoredTable, "store", spy_store)
    large_table_conf = {
        TASK_ROWS_SETTING: str(baseline.num_rows // 3),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, large_table_conf):
        assert_tables_equal(order_marts_full_width(spark, odd_dir).toArrow(), baseline)
        for name in ("site_lines_wide", "dropship_lines_wide", "reconciled_lines_wide"):
            stored_dfs[name].explain("formatted")
            shuffle_widths = re.findall(
                r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out
            )
            assert max(map(int, shuffle_widths)) < len(stored_dfs[name].columns) / 3
        assert (
            get_physical_plan(stored_dfs["reconciled_lines_wide"]).count(
                "Bucketed: true"
            )
            >= 2
        )


def test_worklist_matches_stuck_parcels_and_their_attributes(spark, sample_dir):
    def query_by_package_no(sql):
        return {
            row["package_no"]: row
            for row in run_duckdb_query(sql, sample_dir).to_pylist()
        }

    stuck = query_by_package_no(load_statement("stuck_parcels"))
    snapshot = query_by_package_no(load_statement("parcel_snapshot"))
    owners = query_by_package_no(
        "SELECT package_no, p.status, email FROM parcels p LEFT JOIN members USING (user_id)"
    )
    lines = run_duckdb_query(
        "SELECT package_nos[-1] AS pkg_no, goods_status FROM order_lines", sample_dir
    ).to_pylist()
    worklist = stuck_parcel_worklist(spark, sample_dir).collect()
    assert stuck and sorted(row.package_no for row in worklist) == sorted(stuck)
    for row in worklist:
        expected = (
            stuck[row.package_no] | snapshot[row.package_no] | owners[row.package_no]
        )
        assert all(
            row[name] == value for name, value in expected.items() if name in row
        )
        assert row.pkg_stat_nm == PARCEL_STATUS.get(expected["status"], "未知")
        line_statuses = [
            line["goods_status"] for line in lines if line["pkg_no"] == row.package_no
        ]
        label_counts = Counter(
            SITE_LINE_STATUS.get(status, UNKNOWN_LINE_STATUS)
            for status in line_statuses
        )
        assert row.line_statuses.split("；") == sorted(
            f"{label} ×{count}" for label, count in label_counts.items()
        )
