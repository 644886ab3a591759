"""Tests for atomic publishing after failed, lossy or interrupted writes, and for schema evolution across partitions."""

import shutil
from datetime import date
from decimal import Decimal as D
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, get_file_mtimes, make_df
from tradequay.days import DayRange
from tradequay.errors import ControlTotalError, SchemaChangeError
from tradequay.sources.controls import ObservedRows
from tradequay.sources.folders import Folder
from tradequay.sources.tables import StoredTable

MON, TUE, WED = DayRange(date(2024, 1, 1), date(2024, 1, 3))
WRITE_MODES = {
    "whole": (StoredTable.replace, StoredTable.read),
    "days": (StoredTable.write_days, StoredTable.read_history),
    "one day": (
        lambda table, rows: table.write_partition(
            rows.withColumnRenamed("ds", "day"), MON
        ),
        lambda table: table.read_partition(MON),
    ),
}
EXISTING_ROWS = [(1, "20240101"), (2, "20240102")]
NEW = [(3, "20240101"), (4, "20240103"), (5, "20240103")]


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(Folder(spark, str(tmp_path / "table")), controls=["n"])


def make_dated_df(spark, rows):
    return make_df(spark, "n int, ds string", rows)


def with_faulty_storage(table, inject_fault):
    """Return a table at the same location that applies ``inject_fault`` to rows as they are written."""

    class FaultyTable(StoredTable):
        def store(self, rows, folder, **write_options):
            super().store(inject_fault(rows), folder, **write_options)

    return FaultyTable(table.folder, controls=table.controls)


def make_move_failing_after(max_moves):
    """Return a stub for ``Folder.move`` that raises ``OSError`` after ``max_moves`` successful calls."""
    original_move = Folder.move
    remaining_moves = iter(range(max_moves))

    def move_or_fail(*args):
        if next(remaining_moves, None) is None:
            raise OSError("stopped on purpose")
        original_move(*args)

    return move_or_fail


@pytest.mark.parametrize("way", WRITE_MODES)
def test_only_complete_and_valid_writes_are_published(spark, table, way):
    publish, read = WRITE_MODES[way]
    publish(table, make_dated_df(spark, EXISTING_ROWS))
    faults_by_error = {
        "broken on purpose": lambda rows: rows.where(
            "if(n = 5, raise_error('broken on purpose'), true)"
        ),
        "'row_cnt': 2": lambda rows: rows.where("n != 4"),
        r"Decimal\('15": lambda rows: rows.withColumn("n", F.col("n") + 1),
    }
    for error_pattern, inject_fault in faults_by_error.items():
        with pytest.raises(Exception, match=error_pattern):
            publish(
                with_faulty_storage(table, inject_fault),
                make_dated_df(spark, NEW).repartition(3),
            )
        assert to_multiset(read(table)) == to_multiset(EXISTING_ROWS)
    publish(table, make_dated_df(spark, NEW))
    assert to_multiset(read(table)) == to_multiset(NEW)


def test_interrupted_publish_exposes_all_new_partitions_and_next_write_succeeds(
    spark, table, monkeypatch
):
    for max_moves in count():
        table.write_days(make_dated_df(spark, EXISTING_ROWS), note="old")
        assert (to_multiset(table.read_history()), table.note()) == (
            to_multiset(EXISTING_ROWS),
            "old",
        )
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "move", make_move_failing_after(max_moves))
            try:
                table.write_days(make_dated_df(spark, NEW), note="new")
                break
            except OSError:
                assert (to_multiset(table.read_history()), table.note()) == (
                    to_multiset(NEW),
                    "new",
                )
    assert max_moves >= 8


def test_orphaned_staging_files_are_never_published(spark, table):
    table.write_days(make_dated_df(spark, EXISTING_ROWS))
    make_dated_df(spark, NEW).write.partitionBy("ds").parquet(
        f"{table.folder.path}/_staging/killed/parts"
    )
    table.write_days(make_dated_df(spark, EXISTING_ROWS), DayRange.single(MON))
    assert to_multiset(table.read_history()) == to_multiset(EXISTING_ROWS)


def test_table_can_be_overwritten_from_itself_and_retains_previous_version(
    spark, table
):
    table.replace(make_dated_df(spark, EXISTING_ROWS))
    table.replace(table.read().where("n = 1"))
    (retired_path,) = Path(table.folder.path).glob("_retired/*/current")
    assert (
        to_multiset(table.read()),
        to_multiset(spark.read.parquet(str(retired_path))),
    ) == (to_multiset(EXISTING_ROWS[:1]), to_multiset(EXISTING_ROWS))


def test_observed_rows_are_computed_only_once(spark, tmp_path):
    make_dated_df(spark, NEW).write.parquet(str(tmp_path / "source"))
    observed = ObservedRows(spark.read.parquet(str(tmp_path / "source")), ["n"])
    observed.rows.write.parquet(str(tmp_path / "copy"))
    for path in (tmp_path / "source").glob("part-*"):
        path.write_text("corrupted on purpose")
    observed.verify(spark.read.parquet(str(tmp_path / "copy")))


def test_double_counted_metrics_are_not_reported_as_data_loss(spark, monkeypatch):
    monkeypatch.setattr(
        ObservedRows, "_observed", lambda self: {"row_cnt": 6, "n": D(24)}
    )
    observed = ObservedRows(make_dated_df(spark, NEW), ["n"])
    observed.verify(make_dated_df(spark, NEW))
    with pytest.raises(ControlTotalError):
        observed.verify(make_dated_df(spark, EXISTING_ROWS))


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_read_history_handles_added_dropped_reordered_and_widened_columns(
    spark, tmp_path, file_format
):
    def write_row(day, schema, *row):
        StoredTable(Folder(spark, tmp_path), file_format).write_partition(
            make_df(spark, schema, [row]), day
        )

    write_row(
        MON,
        "n int, price decimal(6,2), gone string, tags array<struct<a: int>>",
        1,
        D("1.25"),
        "x",
        [{"a": 1}],
    )
    monday_mtimes = get_file_mtimes(tmp_path)
    write_row(
        TUE,
        "tags array<struct<b: string, a: bigint>>, price decimal(20,4), n bigint",
        [{"b": "y"}],
        D(2),
        2**40,
    )
    write_row(WED, "n bigint, fee double", 3, 0.5)

    table = StoredTable(Folder(spark, tmp_path), file_format)
    rows = [
        (1, D("1.25"), "x", [(1, None)], None, "20240101"),
        (2**40, D(2), None, [(None, "y")], None, "20240102"),
        (3, None, None, None, 0.5, "20240103"),
    ]
    expected_types = [
        "bigint",
        "decimal(20,4)",
        "string",
        "array<struct<a:bigint,b:string>>",
        "double",
        "string",
    ]
    for days, expected in [
        (DayRange(), rows),
        (DayRange(last=MON), rows[:1]),
        (DayRange(date(2030, 1, 1)), []),
    ]:
        history_df = table.read_history(days)
        assert (to_multiset(history_df), [dtype for _, dtype in history_df.dtypes]) == (
            to_multiset(expected),
            expected_types,
        )
    assert monday_mtimes.items() < get_file_mtimes(tmp_path).items()
    assert table.feed().rows.select("_path").distinct().count() == 3


@pytest.mark.parametrize(
    "offered",
    [
        "n int",
        "n double",
        "n string",
        "price decimal(9,2)",
        "price decimal(8,5)",
        "size struct<cm: float>",
    ],
)
def test_type_narrowing_is_rejected_with_column_name_before_evaluation(
    spark, tmp_path, offered
):
    table = StoredTable(Folder(spark, tmp_path))
    table.write_partition(
        make_df(spark, "n bigint, price decimal(8,4), size struct<cm: double>", []), MON
    )
    table.write_partition(make_df(spark, "other int", []), TUE)
    paths_before = sorted(tmp_path.rglob("*"))
    failing_df = make_df(spark, offered, [(None,)]).where(
        "raise_error('computed') IS NULL"
    )
    with pytest.raises(SchemaChangeError, match=f"column {offered.split()[0]}"):
        table.write_partition(failing_df, WED)
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_append_with_different_schema_requires_new_partition(spark, table):
    table.append_partition(make_df(spark, "n int", [(1,)]), MON)
    with pytest.raises(SchemaChangeError):
        table.append_partition(make_df(spark, "n bigint", [(2,)]), MON)
    table.append_partition(make_df(spark, "n bigint", [(2,)]), TUE)
    assert to_multiset(table.read_history()) == to_multiset(EXISTING_ROWS)


def add_to_monday(table, rows, _):
    table.append_partition(rows.drop("ds"), MON)


def add_as_load(table, rows, number):
    table.write_loads(rows.withColumn("load_id", F.lit(number)))


def numbers(rows):
    return sorted(row.n for row in rows.collect())


@pytest.mark.parametrize("add", [add_to_monday, add_as_load])
def test_append_validates_control_totals_and_preserves_existing_files(
    spark, table, add
):
    add(table, make_dated_df(spark, EXISTING_ROWS), 1)
    mtimes_before = get_file_mtimes(table.folder.path)
    with pytest.raises(ControlTotalError):
        add(
            with_faulty_storage(table, lambda rows: rows.where("n != 4")),
            make_dated_df(spark, NEW),
            2,
        )
    assert get_file_mtimes(table.folder.path) == mtimes_before
    add(table, make_dated_df(spark, NEW), 2)
    assert numbers(table.read_history()) == [1, 2, 3, 4, 5]
    assert mtimes_before.items() < get_file_mtimes(table.folder.path).items()


@pytest.mark.parametrize(
    ("add", "expected"),
    [(add_to_monday, [1, 2, 3, 4, 5, 9]), (add_as_load, [1, 2, 3, 4, 5])],
)
def test_interrupted_append_exposes_existing_and_all_new_rows(
    spark, tmp_path, monkeypatch, add, expected
):
    base_table = StoredTable(Folder(spark, tmp_path / "stored"))
    add(base_table, make_dated_df(spark, EXISTING_ROWS), 1)
    add(base_table, make_dated_df(spark, [(9, "20240101")]), 2)
    for max_moves in count():
        table = StoredTable(
            Folder(
                spark,
                shutil.copytree(base_table.folder.path, tmp_path / f"copy{max_moves}"),
            )
        )
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "move", make_move_failing_after(max_moves))
            try:
                add(table, make_dated_df(spark, NEW).repartition(2), 2)
                break
            except OSError:
                assert numbers(table.read_history()) == expected
                assert (
                    add is add_as_load or numbers(table.read_partition(MON)) == expected
                )
        table.recover()
        assert numbers(spark.read.parquet(table.folder.path)) == expected
    assert max_moves >= 3 and numbers(table.read_history()) == expected
