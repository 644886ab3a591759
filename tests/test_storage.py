from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    make_arrow_table,
    assert_tables_equal,
    to_multiset,
    get_file_mtimes,
    make_df,
)
from tradequay.config import RunConfig
from tradequay.days import DayRange
from tradequay.errors import MissingTableError, SourceError, WarehouseError
from tradequay.plans.runs import Run
from tradequay.sources import exchange, raw
from tradequay.sources.folders import Folder
from tradequay.sources.scratch import materialize, create_scratch_path, scratch_scope
from tradequay.sources.tables import StoredTable

MON, TUE, WED, THU = DayRange(date(2024, 1, 1), date(2024, 1, 4))


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(Folder(spark, str(tmp_path / "table")))


def values(spark, *numbers):
    return make_df(spark, "n int", [(n,) for n in numbers])


def make_dated_df(spark, *rows):
    return make_df(spark, "n int, ds string", list(rows))


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_write_partition_overwrites_only_target_partition(spark, tmp_path, file_format):
    table = StoredTable(Folder(spark, str(tmp_path)), file_format)
    table.write_partition(values(spark, 1), MON)
    table.write_partition(values(spark, 2), TUE)
    table.write_partition(values(spark, 3), TUE)
    table.append_partition(values(spark, 4), TUE)
    assert to_multiset(table.read_history()) == to_multiset(
        [(1, "20240101"), (3, "20240102"), (4, "20240102")]
    )
    assert to_multiset(table.read_history(DayRange(last=MON))) == to_multiset(
        [(1, "20240101")]
    )
    assert to_multiset(table.read_partition(TUE)) == to_multiset([(3,), (4,)])


def test_append_does_not_commit_orphaned_task_output(spark, table):
    orphaned_task_dir = Path(
        table.partition(MON).path, "_temporary/0/task_202401010000_0001_m_000000"
    )
    orphaned_task_dir.mkdir(parents=True)
    pq.write_table(values(spark, 1).toArrow(), orphaned_task_dir / "part-00000.parquet")
    table.append_partition(values(spark, 1), MON)
    assert to_multiset(table.read_partition(MON)) == to_multiset([(1,)])


def test_write_days_writes_empty_partitions_for_days_in_range_without_rows(
    spark, table
):
    table.write_days(
        make_dated_df(spark, (1, "20240101"), (2, "20240102"), (3, "20240103"))
    )
    monday_mtimes = get_file_mtimes(table.partition(MON).path)
    table.write_days(
        make_dated_df(spark, (7, "20240101"), (9, "20240103")), DayRange(TUE, THU)
    )
    assert to_multiset(table.read_history()) == to_multiset(
        [(1, "20240101"), (9, "20240103")]
    )
    assert table.stored_days() == ["20240101", "20240102", "20240103", "20240104"]
    assert get_file_mtimes(table.partition(MON).path) == monday_mtimes


def test_empty_table_preserves_schema(spark, table):
    table.write_days(make_dated_df(spark))
    for df in (table.read_history(), table.read_history(DayRange(MON, TUE))):
        assert (df.dtypes, df.count()) == ([("n", "int"), ("ds", "string")], 0)


def test_nonstandard_partition_values_round_trip(spark, table):
    rows = [(1, ""), (2, " 20240101"), (3, "2024/01/01"), (4, "007")]
    table.write_days(make_dated_df(spark, *rows))
    assert to_multiset(table.read_history()) == to_multiset(rows)


def test_read_latest_skips_incomplete_and_empty_partitions(spark, table):
    for day, rows in [(MON, [1]), (TUE, [2]), (WED, []), (THU, [4])]:
        table.write_partition(values(spark, *rows), day)
    Path(table.partition(THU).path, "_SUCCESS").unlink()
    assert to_multiset(table.read_latest()) == to_multiset([(2, "20240102")])
    assert to_multiset(table.read_latest(upto=MON)) == to_multiset([(1, "20240101")])
    with pytest.raises(MissingTableError):
        table.read_partition(THU)


def test_reading_missing_table_raises(table):
    for read in (table.read, table.read_history, table.read_latest):
        with pytest.raises(MissingTableError):
            read()


def test_failed_rerun_clears_previous_success(table):
    with table.runs.record(MON):
        pass
    assert table.runs.finished_at(MON)
    with pytest.raises(RuntimeError), table.runs.record(MON):
        raise RuntimeError
    assert table.runs.finished_at(MON) is None


def test_csv_export_quotes_all_fields_and_round_trips(spark, tmp_path):
    rows = [('say "hi", ok', " 乙\t"), ("back\\slash\\", '"')]
    exchange.export_csv(
        make_df(spark, "a string, b string", rows).coalesce(1), str(tmp_path / "csv")
    )
    lines = (
        next((tmp_path / "csv").glob("part-*")).read_text(encoding="utf-8").splitlines()
    )
    assert lines[:2] == ['"a","b"', '"say ""hi"", ok"," 乙\t"']
    assert to_multiset(
        exchange.read_csv(spark, str(tmp_path / "csv"), ["a", "b"])
    ) == to_multiset(rows)


def test_read_keys_trims_whitespace_and_drops_blank_lines(spark, tmp_path):
    (tmp_path / "keys.txt").write_text(" a \r\n\n  \nb")
    assert to_multiset(
        exchange.read_keys(spark, str(tmp_path / "keys.txt"), "k")
    ) == to_multiset([("a",), ("b",)])


@pytest.mark.parametrize("file_format", ["orc", "json"])
@pytest.mark.parametrize(
    "source", [raw.APP_EVENTS, raw.ORDER_LINES], ids=lambda source: source.name
)
def test_source_reads_identically_across_file_formats(
    spark, odd_dir, tmp_path, source, file_format
):
    source_df = source.read(spark, odd_dir)
    source_df.write.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").save(
        str(tmp_path / f"{source.name}.{file_format}"), file_format
    )
    run = Run(
        spark,
        tmp_path,
        tmp_path / "warehouse",
        RunConfig(MON, source_formats={source.name: file_format}),
    )
    run.delivered(source).verify(spark, run.source_dir)
    assert_tables_equal(run.table(source).toArrow(), source_df.toArrow())


def test_json_source_accepts_quoted_numbers_and_rejects_truncated_records(
    spark, tmp_path
):
    source = raw.APP_EVENTS.stored_as("json")
    export_path = Path(source.path(tmp_path))
    export_path.write_text(
        '{"event_timestamp": "9007199254740993", "event_params": [{"value": {"int_value": "7"}}]}\n'
    )
    parsed_df = source.read(spark, tmp_path).selectExpr(
        "event_timestamp", "event_params[0].value.int_value"
    )
    assert to_multiset(parsed_df) == to_multiset([(9007199254740993, 7)])

    # Deliberately truncate the record.
    export_path.write_text('{"event_timestamp": "90')
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        source.read(spark, tmp_path).collect()


def test_verify_reports_missing_source_or_column(spark, tmp_path):
    with pytest.raises(SourceError, match="cannot read"):
        raw.PARCELS.verify(spark, str(tmp_path))
    pq.write_table(
        make_arrow_table(raw.PARCELS, []).drop_columns("tracks"),
        raw.PARCELS.path(str(tmp_path)),
    )
    with pytest.raises(SourceError, match=r"tracks\.pick_time bigint"):
        raw.PARCELS.verify(spark, str(tmp_path))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(values(spark, 1), "rows").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_cleans_up_only_its_own_intermediate_results(spark):
    outer_df = materialize(values(spark, 1), "rows")
    with scratch_scope(spark):
        (scoped_path,) = materialize(outer_df, "rows").inputFiles()
    assert not Folder(spark, scoped_path).exists()
    assert to_multiset(materialize(outer_df, "rows")) == to_multiset([(1,)])


def test_checkpoint_dir_is_required_on_cluster():
    mock_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, getLocalProperty=lambda name: None
    )
    mock_session = SimpleNamespace(conf={}, sparkContext=mock_context)
    with pytest.raises(WarehouseError, match="spark.checkpoint.dir"):
        create_scratch_path(mock_session, "rows")
