"""Tests that an incrementally loaded warehouse matches a full rebuild despite late-arriving rows."""

from dataclasses import replace
from datetime import date
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_tables_equal,
    at,
    get_file_mtimes,
    get_physical_plan,
    session_settings,
    run_duckdb_query,
    write_source,
)
from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.plans.dictionary import (
    get_qualified_table_name,
    build_data_dictionary,
    register_warehouse,
)
from tradequay.plans.jobs import Snapshot, TableInput, View
from tradequay.plans.marts.gmv import DROPSHIP_LINE_MART, SITE_LINE_MART
from tradequay.plans.nightly import NIGHTLY_TABLES, nightly_warehouse_run
from tradequay.plans.orders.history import STATUS_HISTORY
from tradequay.plans.orders.operations import LINE_MILESTONES
from tradequay.plans.orders.site import LINE_DELTAS
from tradequay.plans.runs import Run, StandaloneRun, resolve_job_dependencies
from tradequay.plans.statements import load_statement, list_statement_names
from tradequay.sources import raw

JOBS = {
    job.name: job
    for job in resolve_job_dependencies(
        [*NIGHTLY_TABLES, LINE_MILESTONES, LINE_DELTAS, STATUS_HISTORY]
    )
}


def lighter_views(view: View) -> set[TableInput]:
    """Recursively collect the inputs for which a standalone run computes a fallback view instead of the stored table."""
    inputs = view.inputs.values()
    direct_inputs = {
        source
        for source in inputs
        if isinstance(source, TableInput) and type(source.otherwise) is View
    }
    return direct_inputs.union(
        *(lighter_views(source) for source in inputs if type(source) is View)
    )


PROJECTED_VIEWS = sorted(
    set().union(*map(lighter_views, JOBS.values())),
    key=lambda table_input: table_input.job.name,
)


def list_snapshot_files(run: Run) -> set[tuple]:
    snapshot_names = (name for name, job in JOBS.items() if isinstance(job, Snapshot))
    return {
        (name, *file)
        for name in snapshot_names
        for file in get_file_mtimes(run.stored(name).folder.path).items()
    }


@pytest.fixture(scope="module")
def nights(spark, odd_dir, tmp_path_factory) -> tuple[Run, set]:
    """Run two nightly loads and return the second run along with the first run's snapshot files.

    The first load omits every fifth source row, regardless of age, to simulate late-arriving data.
    """
    partial_source_dir = tmp_path_factory.mktemp("early")
    for source in raw.TABLES:
        source_table = pq.read_table(source.path(odd_dir))
        on_time_mask = [
            source is raw.LOOKUP_ROWS or index % 5 > 0
            for index in range(len(source_table))
        ]
        pq.write_table(
            source_table.filter(on_time_mask), source.path(str(partial_source_dir))
        )
    run = Run(spark, odd_dir, str(tmp_path_factory.mktemp("warehouse")), DEFAULT_CONFIG)
    Run(
        spark, partial_source_dir, run.warehouse.path, RunConfig(date(2026, 7, 12))
    ).write_all(JOBS.values())
    first_run_files = list_snapshot_files(run)
    run.write_all(JOBS.values(), resume=True)
    return run, first_run_files


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name in list_statement_names()]
)
def test_table_matches_full_rebuild_after_second_run(nights, name):
    run, _ = nights
    expected = run_duckdb_query(load_statement(name), run.source_dir)
    assert_tables_equal(
        run.table(JOBS[name]).select(expected.column_names).toArrow(), expected
    )


@pytest.mark.parametrize(
    "stored", PROJECTED_VIEWS, ids=lambda table_input: table_input.job.name
)
def test_fallback_view_matches_stored_table(nights, stored):
    run, _ = nights
    # The stored tables populate these columns from other tables, and no consumer of a fallback view uses them.
    view_df = (
        StandaloneRun(run.spark, run.source_dir, run.config)
        .table(stored)
        .drop("bd_usr_nm", "prov", "city")
    )
    common_columns = [
        name for name in view_df.columns if name in run.table(stored).columns
    ]
    assert_tables_equal(
        run.table(stored).select(common_columns).toArrow(),
        view_df.select(common_columns).toArrow(),
    )


def test_second_run_does_not_modify_earlier_snapshots(nights):
    run, first_run_files = nights
    assert {
        path.split("/")[0] for _, path, _ in first_run_files ^ list_snapshot_files(run)
    } == {"ds=20260713"}


def test_new_session_reads_registered_tables_with_column_comments(spark, nights):
    run, _ = nights
    mtimes_before = get_file_mtimes(run.warehouse.path)
    reader_run = Run(
        spark.newSession(),
        run.source_dir,
        run.warehouse.path,
        replace(run.config, database="shop"),
    )
    register_warehouse(reader_run)
    data_dictionary = build_data_dictionary(reader_run).collect()
    for job in NIGHTLY_TABLES:
        expected = run_duckdb_query(load_statement(job.name), run.source_dir)
        assert {
            row.column_name: (row.row_cnt, row.null_cnt)
            for row in data_dictionary
            if row.table_name == job.name
        } == {
            name: (len(expected), expected[name].null_count)
            for name in expected.column_names
        }
        assert all(
            " " in column.metadata["comment"]
            for column in reader_run.spark.table(
                get_qualified_table_name(reader_run, job)
            ).schema
        )
    assert (
        reader_run.spark.sql("SELECT DISTINCT ds FROM shop.site_line_gmv").count() == 2
    )
    assert get_file_mtimes(run.warehouse.path) == mtimes_before


@pytest.mark.parametrize(
    "mart", [SITE_LINE_MART, DROPSHIP_LINE_MART], ids=lambda mart: mart.name
)
def test_marts_join_stored_lines_to_orders_without_shuffle(spark, nights, mart):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(mart.compute(nights[0]))
    for join_key in ("order_no", "order_id"):
        assert (
            f"SortMergeJoin [{join_key}#" in plan
            and f"Exchange hashpartitioning({join_key}#" not in plan
        )


def test_late_arriving_refunds_bills_and_orders_update_totals(spark, tmp_path):
    def run_nightly(day: int, rows_by_source: dict) -> tuple:
        for source in raw.TABLES:
            write_source(tmp_path, source, rows_by_source.get(source.name, []))
        config = RunConfig(date(2026, 7, day), bootstrap_merge_days=0)
        rows = nightly_warehouse_run(
            spark, str(tmp_path), config, str(tmp_path / "warehouse")
        ).collect()
        totals = {row.table_name: row for row in rows}
        gmv, payments, orders = map(
            totals.get, ["site_line_gmv", "payment_facts_daily", "site_order_snapshot"]
        )
        return gmv.control_total, payments.row_cnt, orders.row_cnt

    order_lines = [
        {"item_no": item_no, "write_price": D(100), "nums": 1} for item_no in "AB"
    ]
    payment = {
        "id": 1,
        "kind": "payment",
        "transaction_id": 2,
        "trade_amount": D(50),
        "trade_time": at("2026-07-08"),
    }
    assert run_nightly(12, {"order_lines": order_lines, "pay_records": [payment]}) == (
        200,
        0,
        0,
    )
    complete_sources = {
        "order_lines": order_lines,
        "pay_records": [
            payment,
            {"id": 2, "kind": "bill", "record_type": 1, "status": 3},
        ],
        "site_orders": [
            {"change_id": 1, "order_no": "O", "create_time": at("2026-07-12 23:00")}
        ],
        "order_operations": [
            {
                "id": 1,
                "item_id": "A",
                "op_type": "订单退款",
                "create_time": at("2026-07-12 23:00"),
            },
            {
                "id": 2,
                "item_id": "B",
                "op_type": "订单退款",
                "create_time": at("2026-07-08"),
            },
        ],
    }
    assert run_nightly(13, complete_sources) == (0, 1, 1)
