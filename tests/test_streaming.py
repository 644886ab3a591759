"""Streaming results match the batch query regardless of row order, micro-batch boundaries and restarts."""

import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_tables_equal,
    to_multiset,
    get_file_mtimes,
    make_df,
    session_settings,
    count_shuffled_rows,
    make_source_df,
    run_duckdb_query,
)
from tradequay.config import DEFAULT_CONFIG
from tradequay.operators.aggregates import summarize
from tradequay.plans.runs import Run
from tradequay.plans.statements import load_statement
from tradequay.sources import raw
from tradequay.sources.folders import Folder
from tradequay.streaming.catalog import STREAMS
from tradequay.streaming.clickstream import EVENT_LANDING
from tradequay.streaming.orders import ORDER_REPLICA
from tradequay.streaming.payments import BILL_IDS_PER_BUCKET, CONFIRMED_PAYMENTS
from tradequay.streaming.sinks import AppendTable, BucketedTable, UpsertTable
from tradequay.streaming.tracking import DISTINCT_SCANS, append_new_scans

NUM_FILES = 3


def shuffle_and_split_source(source_dir: str, source: raw.Source) -> list:
    table = pq.read_table(source.path(source_dir))
    indices = random.Random(1).sample(range(table.num_rows), table.num_rows)
    return [table.take(indices[n::NUM_FILES]) for n in range(NUM_FILES)]


def delete_last_commit(stream_folder: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(stream_folder).glob("_checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_crash_without_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, name
):
    stream = STREAMS[name]
    run = Run(
        spark,
        str(tmp_path),
        str(tmp_path / "warehouse"),
        replace(DEFAULT_CONFIG, batches_per_compaction=2),
    )
    Path(raw.PARCELS.path(run.source_dir)).symlink_to(raw.PARCELS.path(odd_dir))
    input_dir = Path(stream.source.path(run.source_dir))
    input_dir.mkdir()
    *early_chunks, late_chunk = shuffle_and_split_source(odd_dir, stream.source)

    for n, chunk in enumerate(early_chunks):
        pq.write_table(chunk, input_dir / f"{n}.parquet")
    stream.process(run, files_per_batch=1)
    delete_last_commit(stream.folder(run).path)
    pq.write_table(late_chunk, input_dir / "late.parquet")
    result = stream.process(run, files_per_batch=1)
    assert_tables_equal(
        result.toArrow(), run_duckdb_query(load_statement(name), odd_dir)
    )


def test_continuous_stream_processes_new_files(spark, odd_dir, tmp_path):
    run = Run(spark, str(tmp_path), str(tmp_path / "warehouse"), DEFAULT_CONFIG)
    input_dir = Path(raw.SITE_ORDERS.path(run.source_dir))
    input_dir.mkdir()
    (query,) = ORDER_REPLICA.start(run, every="100 milliseconds")
    try:
        assert ORDER_REPLICA.read(run).isEmpty()
        for n, chunk in enumerate(shuffle_and_split_source(odd_dir, raw.SITE_ORDERS)):
            pq.write_table(chunk, tmp_path / f"{n}.parquet")
            (input_dir / f"{n}.parquet").hardlink_to(tmp_path / f"{n}.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_tables_equal(
        ORDER_REPLICA.read(run).toArrow(),
        run_duckdb_query(load_statement(ORDER_REPLICA.name), odd_dir),
    )


def test_invalid_events_are_quarantined_with_all_columns_and_reject_reason(run):
    EVENT_LANDING.process(run)
    rejected_df = EVENT_LANDING.written(run)["rejected"]
    source_df = run.table(raw.APP_EVENTS)
    invalid_df = source_df.where(
        "(event_timestamp > 0 AND event_name != '' AND user_pseudo_id != '') IS NOT TRUE"
    )
    assert to_multiset(rejected_df.select(source_df.columns)) == to_multiset(invalid_df)
    assert {row.reject_reason for row in rejected_df.collect()} == {
        "NO_TIME",
        "NO_NAME",
        "NO_DEVICE",
    }


def test_append_is_idempotent_and_crash_safe(spark, tmp_path):
    table = AppendTable(Folder(spark, str(tmp_path)), "n int", batches_per_segment=2)
    for batch_id in range(5):
        batch_df = make_df(spark, "n int", [(batch_id,)])
        previous_rows = to_multiset([(n,) for n in range(batch_id)])
        table.append(batch_df, batch_id)
        assert to_multiset(table.read(before=batch_id)) == previous_rows
        next(tmp_path.glob(f"*/batch={batch_id}/_SUCCESS")).unlink()
        assert to_multiset(table.read()) == previous_rows
        table.append(batch_df, batch_id)
        table.append(batch_df, batch_id)

    assert to_multiset(table.read()) == to_multiset([(n,) for n in range(5)])
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "batch=1",
        "batch=3",
        "batch=4",
    }


def test_upsert_is_idempotent_and_crash_safe(spark, tmp_path):
    schema = "k string, n bigint"
    table = UpsertTable(
        Folder(spark, str(tmp_path)),
        schema,
        "k",
        lambda df: summarize(df, "k", n="sum(n)"),
        2,
    )
    for batch_id in range(4):
        batch_df = make_df(spark, schema, [("a", 1), ("a", 1), (f"only-{batch_id}", 1)])
        previous_rows = to_multiset(table.read())
        table.apply(batch_df, batch_id)
        next(tmp_path.glob(f"*/batch={batch_id}/_SUCCESS")).unlink()
        assert to_multiset(table.read()) == previous_rows

        table.apply(batch_df, batch_id)
        mtimes = get_file_mtimes(tmp_path)
        table.apply(batch_df, batch_id)
        assert get_file_mtimes(tmp_path) == mtimes

    assert to_multiset(table.read()) == to_multiset(
        [("a", 8), *((f"only-{n}", 1) for n in range(4))]
    )
    assert all("generation=2" in path for path in table.read().inputFiles())


def test_bucketed_append_compacts_per_bucket_and_is_crash_safe(spark, tmp_path):
    committed_rows = []
    for batch_id, buckets in enumerate([["a/b", ""], ["a/b"], ["a/b"], ["a/b", "c"]]):
        batch_df = make_df(
            spark, "n int, k string", [(batch_id, bucket) for bucket in buckets]
        )
        table = BucketedTable(
            Folder(spark, str(tmp_path)), batch_df.schema, "k", batches_per_generation=2
        )
        table.append(batch_df, batch_id, buckets)
        Path(tmp_path, f"_batches/batch={batch_id}/_SUCCESS").unlink()
        assert to_multiset(table.read()) == to_multiset(committed_rows)
        table.append(batch_df, batch_id, buckets)
        table.append(batch_df, batch_id, buckets)
        committed_rows += batch_df.collect()

    assert to_multiset(table.read()) == to_multiset(committed_rows)
    assert {Path(path).parent.name for path in table.read(["a/b"]).inputFiles()} == {
        "batch=2",
        "batch=3",
    }


@pytest.fixture
def shuffled_by_batch(spark, monkeypatch) -> Counter:
    """Count the rows shuffled by each batch's appends, with automatic broadcast joins disabled to mimic large tables."""
    counts = Counter()

    def with_shuffle_count(append):
        def wrapper(table, df, batch_id, *args, **kwargs):
            df.collect()
            counts[batch_id] += count_shuffled_rows(df)
            append(table, df, batch_id, *args, **kwargs)

        return wrapper

    for table_cls in (AppendTable, BucketedTable):
        monkeypatch.setattr(table_cls, "append", with_shuffle_count(table_cls.append))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield counts


def test_scan_batch_shuffle_does_not_grow_with_history(spark, run, shuffled_by_batch):
    run.config = replace(run.config, batches_per_compaction=3)
    table = DISTINCT_SCANS.table(run)
    for batch_id in range(7):
        waybills = ["polled every time", *(f"{batch_id}-{n}" for n in range(100))]
        scans = (
            {"express_no": w, "change_time": time}
            for w in waybills
            for time in ("2026-07-01 08:00:00", "soon")
        )
        append_new_scans(
            table, make_source_df(spark, raw.TRACK_POINTS, *scans), batch_id
        )
    assert table.read().count() == 2 * 701
    assert 0 < shuffled_by_batch[6] <= 1.1 * shuffled_by_batch[1]
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {"batch=6"}


def test_payment_batch_shuffle_does_not_grow_when_referencing_old_bill(
    spark, run, shuffled_by_batch
):
    for batch_id in range(5):
        bill_ids = [batch_id * BILL_IDS_PER_BUCKET // 2 + n for n in range(100)]
        bills = ({"id": n, "kind": "bill"} for n in bill_ids)
        payments = (
            {"id": -n, "kind": "payment", "transaction_id": n}
            for n in [*bill_ids[50:], batch_id]
        )
        CONFIRMED_PAYMENTS.confirm_batch(
            run, make_source_df(spark, raw.PAY_RECORDS, *bills, *payments), batch_id
        )
    assert CONFIRMED_PAYMENTS.read(run).count() == 5 * 51
    assert 0 < shuffled_by_batch[4] <= 1.1 * shuffled_by_batch[1]
