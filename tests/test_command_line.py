"""End-to-end tests that build the full warehouse through the CLI."""

import re
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.helpers import (
    assert_tables_equal,
    get_file_mtimes,
    get_changed_partitions,
    get_physical_plan,
    run_duckdb_query,
)
from tradequay.cli import main
from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.operators.redaction import MaskRule
from tradequay.plans.incremental import DailyIncrementalJob
from tradequay.plans.runs import Run
from tradequay.plans.statements import load_statement, list_statement_names
from tradequay.plans.warehouse import JOBS
from tradequay.sources.exchange import read_csv

ITERATIVE_JOB_KEYWORDS = ("closure", "trees", "chains", "graph", "model", "clusters")


def command(run: Run, subcommand: str, *args: str) -> int:
    return main(
        [
            subcommand,
            *args,
            "--sources",
            run.source_dir,
            "--warehouse",
            run.warehouse.path,
            "--date",
            str(run.day),
        ]
    )


@pytest.fixture(scope="module")
def built(spark, odd_dir, tmp_path_factory) -> Run:
    run = Run(spark, odd_dir, str(tmp_path_factory.mktemp("warehouse")), DEFAULT_CONFIG)
    assert command(run, "build") == 0
    return run


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name in list_statement_names()]
)
def test_table_built_from_stored_inputs_matches_reference_sql(built, name):
    expected = run_duckdb_query(load_statement(name), built.source_dir)
    assert_tables_equal(
        built.table(JOBS[name]).select(expected.column_names).toArrow(), expected
    )


@pytest.mark.parametrize(
    "name", [name for name in JOBS if not name.endswith(ITERATIVE_JOB_KEYWORDS)]
)
def test_plan_has_no_nested_loop_joins_or_python_execution(built, name):
    plan = get_physical_plan(JOBS[name].compute(built))
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|ExistingRDD", plan
    )


def test_completed_nightly_run_is_reported_without_rebuilding(built, capsys):
    mtimes_before = get_file_mtimes(built.warehouse.path)
    assert command(built, "nightly") == 0
    assert "stuck_parcels" in capsys.readouterr().out
    assert get_file_mtimes(built.warehouse.path) == mtimes_before


def test_catalog_command_queries_tables_by_name(built, capsys):
    query = (
        "SELECT max(ds) FROM site_line_snapshot JOIN site_line_gmv USING (ds, item_no)"
    )
    assert command(built, "catalog", "--sql", query) == 0
    assert "20260713" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if isinstance(job, DailyIncrementalJob)]
)
def test_reload_is_idempotent_and_overwrites_only_requested_partitions(run, name):
    assert command(run, "build", name) == 0
    table_path = run.stored(name).folder.path
    rows_before = run.table(JOBS[name]).toArrow()
    mtimes_before = get_file_mtimes(table_path)
    assert command(run, "reload", name, "--since", "2026-07-12") == 0
    assert_tables_equal(run.table(JOBS[name]).toArrow(), rows_before)
    assert get_changed_partitions(mtimes_before, get_file_mtimes(table_path)) == {
        "20260712",
        "20260713",
    }


def test_snapshot_initial_load_and_replay(run):
    table_name = "dropship_order_snapshot"
    assert command(run.on(date(2026, 7, 11)), "initial-load", table_name) == 0
    assert command(run, "replay", table_name) == 1
    assert command(run, "replay", table_name, "--since", "2026-07-12") == 0
    assert_tables_equal(
        run.table(JOBS[table_name]).toArrow(),
        run_duckdb_query(load_statement(table_name), run.source_dir),
    )


def test_missing_source_fails_nightly_run_before_any_write(spark, tmp_path):
    assert (
        command(
            Run(spark, str(tmp_path), str(tmp_path / "warehouse"), DEFAULT_CONFIG),
            "nightly",
        )
        == 1
    )
    assert not (tmp_path / "warehouse").exists()


def test_locate_command_geolocates_ips_from_key_file(spark, run, tmp_path):
    (tmp_path / "keys.txt").write_text("10.0.0.1\n 10.0.0.1\nnot, an address\n")
    assert (
        command(run, "locate", str(tmp_path / "keys.txt"), str(tmp_path / "out")) == 0
    )
    locations_df = read_csv(
        spark,
        str(tmp_path / "out/locations"),
        ["register_ip", "cntry_cd", "prov", "city"],
    )
    assert sorted(locations_df.collect()) == [
        (key, "未知", "未知", "未知") for key in ("10.0.0.1", "not, an address")
    ]
    assert (
        "".join(path.read_text() for path in tmp_path.glob("out/failed/part-*"))
        == "not, an address\n"
    )


def test_tables_command_lists_tables_with_inputs(capsys):
    assert main(["tables"]) == 0
    assert (
        "order_line_reconciliation (snapshot): site_line_gmv, dropship_line_gmv"
        in capsys.readouterr().out
    )


def test_config_loads_from_toml_and_rejects_unknown_keys():
    toml_text = """
        holdout_days = 7
        fallback_rates = { XXX = 0.1 }
        mask_rules = [{ pattern = 'a+', replacement = 'A' }]
    """
    expected = replace(
        DEFAULT_CONFIG,
        holdout_days=7,
        fallback_rates={"XXX": Decimal("0.1")},
        mask_rules=[MaskRule("a+", "A")],
    )
    assert RunConfig.from_toml(toml_text, DEFAULT_CONFIG.run_date) == expected
    with pytest.raises(TypeError, match="holdot_days"):
        RunConfig.from_toml("holdot_days = 7", DEFAULT_CONFIG.run_date)
