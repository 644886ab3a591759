"""Tests for detecting drift between a feed and the files a table was loaded from, and reloading undetected changes."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import make_arrow_table, at, to_multiset, get_changed_partitions
from tests.test_changed_files import (
    REFUND,
    FileFeedHarness,
    assert_matches_full_rebuild,
    make_operation,
)
from tradequay.cli import main
from tradequay.errors import MissingTableError
from tradequay.plans.audits.drift import summarize_drift_by_day, file_drift
from tradequay.plans.audits.loads import audit_load_impact
from tradequay.plans.orders.operations import LINE_MILESTONES, OPERATION_LOG
from tradequay.plans.orders.site import SITE_ORDER_HEADERS
from tradequay.plans.payments.facts import PAYMENT_FACTS
from tradequay.sources import raw

SETTLED_BILL = {"id": 1, "kind": "bill", "status": 3, "record_type": 1}
PAYMENT = {
    "id": 2,
    "kind": "payment",
    "transaction_id": 1,
    "trade_time": at("2026-07-01"),
}


def write_undetectable_change(
    harness: FileFeedHarness, source: raw.Source, file_name: str, *rows: dict
) -> None:
    """Write an uncompressed file with a fixed mtime, so that rewriting it with same-width values goes undetected."""
    path = harness.path(source, file_name)
    previous_size = path.stat().st_size if path.exists() else None
    pq.write_table(make_arrow_table(source, list(rows)), path, compression="none")
    os.utime(path, (1_700_000_000, 1_700_000_000))
    assert previous_size in (None, path.stat().st_size)


def command(folder: Path, day: int, *args: str) -> int:
    path_args = ["--sources", str(folder), "--warehouse", str(folder / "warehouse")]
    return main([*args, *path_args, "--date", f"2026-07-{day}"])


def test_drift_audit_classifies_each_file_change_without_writing(spark, tmp_path):
    harness = FileFeedHarness(spark, tmp_path)
    source = raw.ORDER_OPERATIONS
    operation_by_day = {
        day: make_operation(day, "A", REFUND, f"07-0{day}") for day in range(1, 10)
    }
    harness.deliver(source, "same", operation_by_day[1], {"id": 0})
    deleted_file = harness.deliver(source, "withdrawn", operation_by_day[2])
    moved_file = harness.deliver(source, "moved", operation_by_day[3])
    harness.deliver(source, "extended", operation_by_day[4])
    harness.deliver(source, "emptied", operation_by_day[6])
    write_undetectable_change(harness, source, "redated", operation_by_day[7])
    harness.night(12).write(OPERATION_LOG)

    deleted_file.unlink()
    moved_file.rename(moved_file.with_name("elsewhere"))
    harness.deliver(source, "extended", operation_by_day[4], operation_by_day[5])
    harness.deliver(source, "emptied")
    write_undetectable_change(harness, source, "redated", operation_by_day[8])
    harness.deliver(source, "late", operation_by_day[9])
    paths_before = sorted(tmp_path.rglob("*"))
    assert to_multiset(
        summarize_drift_by_day(file_drift(harness.night(12), OPERATION_LOG))
    ) == to_multiset(
        [
            ("20260701", 1, 1, 0, 0, 0, 0, "CURRENT"),
            ("20260702", 1, 0, 0, 1, 0, 0, "BEHIND"),
            ("20260703", 1, 1, 1, 1, 0, 0, "CURRENT"),
            ("20260704", 1, 1, 0, 0, 1, 0, "CURRENT"),
            ("20260705", 0, 1, 0, 0, 1, 0, "BEHIND"),
            ("20260706", 1, 0, 0, 0, 1, 0, "BEHIND"),
            ("20260707", 1, 0, 0, 0, 0, 1, "ALTERED"),
            ("20260708", 0, 1, 0, 0, 0, 1, "ALTERED"),
            ("20260709", 0, 1, 1, 0, 0, 0, "BEHIND"),
        ]
    )
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_undetected_file_change_fails_audit_until_full_reread(spark, tmp_path, capsys):
    harness = FileFeedHarness(spark, tmp_path)
    source = raw.ORDER_OPERATIONS
    jobs = [OPERATION_LOG, LINE_MILESTONES]
    harness.deliver(source, "same", make_operation(1, "C", REFUND, "07-01"))
    write_undetectable_change(
        harness, source, "restored", make_operation(2, "A", REFUND, "07-02")
    )
    harness.night(12).write_all(jobs)
    files_before = harness.files(OPERATION_LOG.name)

    write_undetectable_change(
        harness, source, "restored", make_operation(2, "B", REFUND, "07-02")
    )
    harness.night(13).write(OPERATION_LOG)
    assert command(tmp_path, 13, "verify", OPERATION_LOG.name) == 1
    assert "/restored" in capsys.readouterr().out

    assert (
        command(tmp_path, 13, "build", LINE_MILESTONES.name, "--rebuild", "--reread")
        == 0
    )
    assert get_changed_partitions(files_before, harness.files(OPERATION_LOG.name)) == {
        "20260702"
    }
    assert_matches_full_rebuild(harness.night(13), *jobs)
    assert [command(tmp_path, 13, "verify", job.name) for job in jobs] == [0, 0]
    impact_df = audit_load_impact(harness.night(13), OPERATION_LOG).where("load_no = 2")
    assert to_multiset(
        impact_df.select("ds", "files_come", "files_gone", "change_cd")
    ) == to_multiset([("20260702", 1, 1, "RESTATED")])


@pytest.mark.parametrize(
    ("job", "source", "rows"),
    [
        (
            SITE_ORDER_HEADERS,
            raw.SITE_ORDERS,
            [{"change_id": 1, "order_no": "A", "del_flag": 0}],
        ),
        (PAYMENT_FACTS, raw.PAY_RECORDS, [SETTLED_BILL, PAYMENT]),
    ],
    ids=["accumulating", "linked"],
)
def test_full_reread_corrects_keyed_tables(spark, tmp_path, job, source, rows):
    harness = FileFeedHarness(spark, tmp_path, reread_feeds=True)
    rows = [row | {"create_time": at("2026-07-01")} for row in rows]
    write_undetectable_change(
        harness, source, "restored", *(row | {"user_id": 1} for row in rows)
    )
    initial_rows = to_multiset(harness.night(12).publish(job))
    write_undetectable_change(
        harness, source, "restored", *(row | {"user_id": 2} for row in rows)
    )
    assert {
        drift_row.fate_cd for drift_row in file_drift(harness.night(12), job).collect()
    } == {"ALTERED"}
    assert to_multiset(harness.night(13).publish(job)) != initial_rows
    assert_matches_full_rebuild(harness.night(13), job)


def test_drift_audit_raises_if_table_was_never_loaded(run):
    with pytest.raises(MissingTableError, match="no record"):
        file_drift(run, OPERATION_LOG)
