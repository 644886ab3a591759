"""Tests that incremental loads process added, modified and deleted source files without reading unchanged ones."""

import json
import os
import random
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from decimal import Decimal as D
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    make_arrow_table,
    assert_tables_equal,
    at,
    to_multiset,
    get_file_mtimes,
    get_changed_partitions,
    make_source_df,
)
from tradequay.config import RunConfig
from tradequay.days import ALL_DAYS, DayRange, merge_day_ranges
from tradequay.errors import ControlTotalError
from tradequay.plans import incremental
from tradequay.plans.clickstream import landing
from tradequay.plans.clickstream.behavior import BEHAVIOR_EVENTS
from tradequay.plans.clickstream.landing import (
    LANDED_EVENTS,
    QUARANTINE_TABLE,
    build_landing_report,
)
from tradequay.plans.clickstream.usage import SESSIONS
from tradequay.plans.orders.history import STATE_CHANGES, STATUS_HISTORY
from tradequay.plans.orders.operations import (
    GATE_MILESTONES,
    INITIAL_LIFECYCLE,
    LINE_MILESTONES,
    OPERATION_LOG,
    UNLISTED_MILESTONES,
)
from tradequay.plans.orders.site import LINE_DELTAS, SITE_ORDER_HEADERS
from tradequay.plans.payments.facts import PAYMENT_FACTS, TOPUP_FACTS
from tradequay.plans.runs import Run, StandaloneRun, resolve_job_dependencies
from tradequay.plans.warehouse import JOBS
from tradequay.sources import raw
from tradequay.sources.folders import Folder
from tradequay.sources.intake import ChangeTracker

REFUND = "订单退款"
STOCKING = "仓库已入库"


class FileFeedHarness:
    """Test harness that writes named files to raw table directories and creates warehouse runs over them."""

    def __init__(self, spark, folder: Path, **settings):
        self.spark = spark
        self.folder = folder
        self.settings = settings

    def night(self, day: int) -> Run:
        config = RunConfig(date(2026, 7, day), bootstrap_merge_days=0, **self.settings)
        return Run(self.spark, self.folder, self.folder / "warehouse", config)

    def path(self, source: raw.Source, file_name: str) -> Path:
        path = Path(source.path(self.folder), file_name)
        path.parent.mkdir(parents=True, exist_ok=True)
        return path

    def deliver(self, source: raw.Source, file_name: str, *rows: dict) -> Path:
        pq.write_table(
            make_arrow_table(source, list(rows)), self.path(source, file_name)
        )
        return self.path(source, file_name)

    def files(self, table_name: str = "") -> dict:
        return get_file_mtimes(self.folder / "warehouse" / table_name)


@pytest.fixture
def feeds(spark, tmp_path):
    return FileFeedHarness(spark, tmp_path)


@contextmanager
def unreadable(*paths: Path):
    """The files are corrupted on purpose but keep their size and time, so that a load fails only if it opens one."""

    def overwrite_preserving_mtime(path: Path, content: bytes) -> None:
        original_stat = path.stat()
        path.write_bytes(content)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    original_contents = {path: path.read_bytes() for path in paths}
    for path, content in original_contents.items():
        overwrite_preserving_mtime(path, bytes(len(content)))
    yield
    for path, content in original_contents.items():
        overwrite_preserving_mtime(path, content)


def make_operation(
    operation_id: int, item_id: str, op_type: str, month_day: str
) -> dict:
    return {
        "id": operation_id,
        "item_id": item_id,
        "op_type": op_type,
        "create_time": at(f"2026-{month_day}"),
    }


def assert_matches_full_rebuild(run: Run, *jobs) -> None:
    for job in jobs:
        rebuilt_df = StandaloneRun(run.spark, run.source_dir, run.config).table(job)
        assert_tables_equal(
            run.table(job).select(rebuilt_df.columns).toArrow(), rebuilt_df.toArrow()
        )


def test_incremental_load_skips_unchanged_files_and_applies_corrections_and_deletions(
    feeds,
):
    source = raw.ORDER_OPERATIONS
    jobs = [OPERATION_LOG, LINE_MILESTONES, GATE_MILESTONES]
    unchanged_files = [
        feeds.deliver(
            source, f"june {n}%", make_operation(n, f"L{n}", STOCKING, f"06-{n}")
        )
        for n in range(10, 30)
    ]
    feeds.deliver(
        source,
        "first",
        make_operation(1, "A", STOCKING, "07-01"),
        make_operation(2, "C", STOCKING, "07-01"),
    )
    feeds.deliver(source, "it's faulty", make_operation(3, "A", REFUND, "07-02"))
    file_to_delete = feeds.deliver(
        source,
        "again",
        make_operation(4, "C", STOCKING, "07-03"),
        make_operation(5, "D", "-", "07-03"),
    )
    feeds.night(12).write_all(jobs)
    mtimes_before = feeds.files(OPERATION_LOG.name)
    log_dir = feeds.folder / "warehouse" / OPERATION_LOG.name

    feeds.deliver(source, "it's faulty", make_operation(3, "B", REFUND, "07-02"))
    feeds.deliver(source, "today", make_operation(6, "E", STOCKING, "07-13"))
    file_to_delete.unlink()
    with unreadable(*unchanged_files, *log_dir.glob("ds=202606*/part-*")):
        feeds.night(13).write_all(jobs)

    assert get_changed_partitions(mtimes_before, feeds.files(OPERATION_LOG.name)) == {
        "20260702",
        "20260703",
        "20260713",
    }
    milestones_df = feeds.night(13).table(LINE_MILESTONES).where("ord_line_no < 'L'")
    assert to_multiset(
        milestones_df.selectExpr(
            "ord_line_no", "day(wh_stock_in_time)", "day(ord_ref_time)"
        )
    ) == to_multiset([("A", 1, None), ("B", None, 2), ("C", 1, None), ("E", 13, None)])
    assert_matches_full_rebuild(feeds.night(13), *jobs)


def test_new_and_late_operations_load_without_reading_history_or_tracked_keys(feeds):
    source = raw.ORDER_OPERATIONS
    unlisted_op_type = "自创步骤"
    jobs = [
        OPERATION_LOG,
        LINE_MILESTONES,
        GATE_MILESTONES,
        INITIAL_LIFECYCLE,
        UNLISTED_MILESTONES,
    ]
    stock_in_rows = [
        make_operation(n, item_id, STOCKING, "06-20") for n, item_id in enumerate("ABC")
    ]
    unchanged_file = feeds.deliver(
        source,
        "june",
        *stock_in_rows,
        make_operation(3, "A", unlisted_op_type, "06-20"),
    )
    feeds.night(12).write_all(jobs)

    late_rows = [
        ("A", STOCKING, "06-10"),
        ("A", unlisted_op_type, "06-25"),
        ("B", STOCKING, "06-25"),
        ("D", STOCKING, "06-10"),
    ]
    feeds.deliver(
        source,
        "late",
        *(make_operation(10 + n, *row) for n, row in enumerate(late_rows)),
    )
    feeds.deliver(
        source,
        "today",
        make_operation(20, "A", REFUND, "07-13"),
        make_operation(21, "B", REFUND, "07-14"),
    )
    warehouse_dir = feeds.folder / "warehouse"
    history_files = [
        *warehouse_dir.glob(f"{OPERATION_LOG.name}/ds=202606*/part-*"),
        *warehouse_dir.glob("*/_intake/*/rows/part-*"),
    ]
    assert len(history_files) >= len(jobs)
    with unreadable(unchanged_file, *history_files):
        feeds.night(13).write_all(jobs)

    milestones_df = feeds.night(13).table(LINE_MILESTONES)
    assert to_multiset(
        milestones_df.selectExpr(
            "ord_line_no", "day(wh_stock_in_time)", "day(ord_ref_time)"
        )
    ) == to_multiset([("A", 20, 13), ("B", 25, None), ("C", 20, None), ("D", 10, None)])
    assert_matches_full_rebuild(feeds.night(13), *jobs)


def test_output_is_not_rewritten_when_source_is_unchanged_or_rows_move_between_files(
    feeds,
):
    jobs = [OPERATION_LOG, GATE_MILESTONES]
    rows = [make_operation(n, "A", REFUND, f"07-0{n}") for n in (1, 2, 3)]
    combined_file = feeds.deliver(raw.ORDER_OPERATIONS, "whole", *rows)
    empty_file = feeds.deliver(raw.ORDER_OPERATIONS, "empty")
    feeds.night(13).write_all(jobs)
    mtimes_before = feeds.files()
    with unreadable(combined_file, empty_file):
        feeds.night(13).write_all(jobs)
    combined_file.unlink()
    for n, row in enumerate(rows):
        feeds.deliver(raw.ORDER_OPERATIONS, f"piece{n}", row)
    feeds.night(13).write_all(jobs)
    assert feeds.files() == mtimes_before


def test_next_load_recovers_from_interruption_during_or_after_log_publish(
    feeds, monkeypatch
):
    def load_refunded_lines() -> list[str]:
        feeds.night(13).write_all([OPERATION_LOG, GATE_MILESTONES])
        return [
            row.ord_line_no for row in feeds.night(13).table(GATE_MILESTONES).collect()
        ]

    def raise_os_error(*_):
        raise OSError("stopped on purpose")

    feeds.deliver(
        raw.ORDER_OPERATIONS, "batch", make_operation(1, "A", REFUND, "07-01")
    )
    assert load_refunded_lines() == ["A"]
    feeds.deliver(
        raw.ORDER_OPERATIONS, "batch", make_operation(1, "B", REFUND, "07-01")
    )
    feeds.night(13).write(OPERATION_LOG)
    assert load_refunded_lines() == ["B"]
    feeds.deliver(
        raw.ORDER_OPERATIONS, "batch", make_operation(1, "C", REFUND, "07-01")
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move", raise_os_error)
        feeds.night(13).write(OPERATION_LOG)
    assert load_refunded_lines() == ["C"]
    assert not list(feeds.folder.glob("warehouse/*/_staging/*/parts/*"))


def test_run_after_single_day_initial_load_backfills_only_missing_days(feeds):
    loaded_file = feeds.deliver(
        raw.ORDER_OPERATIONS, "today", make_operation(1, "A", REFUND, "07-13")
    )
    feeds.deliver(
        raw.ORDER_OPERATIONS, "earlier", make_operation(2, "B", REFUND, "07-01")
    )
    run = feeds.night(13)
    assert run.publish(OPERATION_LOG, days=DayRange.single(run.day)).count() == 1
    with unreadable(loaded_file):
        assert run.publish(OPERATION_LOG).count() == 2


def test_config_change_triggers_full_rebuild(feeds):
    feeds.deliver(
        raw.ORDER_OPERATIONS, "batch", make_operation(1, "A", REFUND, "07-01")
    )
    run = feeds.night(13)
    run.write(OPERATION_LOG)
    assert run.publish(UNLISTED_MILESTONES).count() == 0
    run.config = replace(
        run.config, initial_milestones={"wh_stock_in_time": [STOCKING]}
    )
    assert run.publish(UNLISTED_MILESTONES).count() == 1


def test_row_correction_in_large_file_marks_only_affected_keys_as_changed(feeds):
    def record_changes(previous_checkpoint):
        run = feeds.night(13)
        return ChangeTracker(
            run.feed(raw.SITE_ORDERS), SITE_ORDER_HEADERS.watch, run.warehouse
        ).recorded(previous_checkpoint)

    rows = [
        {"change_id": n, "order_no": f"O{n}", "create_time": at("2026-07-01")}
        for n in range(500)
    ]
    feeds.deliver(raw.SITE_ORDERS, "large", *rows)
    checkpoint = record_changes(None).receipt
    feeds.deliver(
        raw.SITE_ORDERS, "large", rows[0] | {"order_no": "moved"}, *rows[1:], rows[7]
    )
    assert to_multiset(
        record_changes(checkpoint).changed_keys(checkpoint)
    ) == to_multiset([("O0",), ("moved",), ("O7",)])


def test_late_bills_and_topups_rebuild_only_linked_payments(feeds):
    def make_payment(payment_id: int, month_day: str) -> dict:
        payment = {
            "id": payment_id,
            "kind": "payment",
            "transaction_id": 100 + payment_id,
            "trade_no": f"T{payment_id}",
        }
        return payment | {
            "pay_way": "card",
            "trade_amount": D(payment_id),
            "trade_time": at(f"2026-{month_day}"),
        }

    def make_bill(payment_id: int) -> dict:
        return {"id": 100 + payment_id, "kind": "bill", "record_type": 1, "status": 3}

    def make_topup(payment_id: int) -> dict:
        return {
            "id": -payment_id,
            "kind": "topup",
            "status": 1,
            "trade_no": f"T{payment_id}",
            "notify_time": at("2026-07-05"),
        }

    source = raw.PAY_RECORDS
    jobs = [PAYMENT_FACTS, TOPUP_FACTS]
    unchanged_files = [
        feeds.deliver(
            source,
            f"old{n}",
            make_payment(n, f"07-0{n - 9}"),
            make_bill(n),
            make_topup(n),
        )
        for n in range(10, 15)
    ]
    feeds.deliver(
        source,
        "waiting",
        make_payment(1, "07-01"),
        make_payment(2, "07-02"),
        make_bill(2),
        make_payment(3, "06-03"),
    )
    feeds.deliver(source, "unbilled", make_topup(1))
    file_to_delete = feeds.deliver(source, "mistaken", make_bill(3))
    feeds.night(12).write_all(jobs)
    mtimes_before = feeds.files(PAYMENT_FACTS.name)

    feeds.deliver(source, "late", make_bill(1), make_topup(2))
    file_to_delete.unlink()
    with unreadable(*unchanged_files):
        feeds.night(13).write_all(jobs)
    assert get_changed_partitions(mtimes_before, feeds.files(PAYMENT_FACTS.name)) == {
        "20260603",
        "20260701",
        "20260702",
    }
    assert_matches_full_rebuild(feeds.night(13), *jobs)


def test_incremental_load_matches_full_rebuild_after_random_file_changes(
    feeds, odd_dir, monkeypatch
):
    monkeypatch.setattr(incremental, "_SMALL_SNAPSHOT_BYTES", 0)
    target_jobs = (
        LINE_MILESTONES,
        UNLISTED_MILESTONES,
        SITE_ORDER_HEADERS,
        LINE_DELTAS,
        PAYMENT_FACTS,
        TOPUP_FACTS,
    )
    sources = (raw.ORDER_OPERATIONS, raw.SITE_ORDERS, raw.ORDER_LINES, raw.PAY_RECORDS)
    rng = random.Random(3)
    for day in (11, 12, 13):
        for source in (*sources, raw.APP_EVENTS):
            source_table = pq.read_table(source.path(odd_dir))
            for shard in rng.sample(range(8), 4):
                row_indices = [
                    n
                    for n in range(shard, len(source_table), 8)
                    if n == shard or rng.random() < 0.8
                ]
                pq.write_table(
                    source_table.take(row_indices), feeds.path(source, f"file{shard}")
                )
            rng.choice(sorted(Path(source.path(feeds.folder)).iterdir())).unlink()
        feeds.night(day).write_all(
            resolve_job_dependencies([*target_jobs, BEHAVIOR_EVENTS])
        )
    assert_matches_full_rebuild(feeds.night(13), *target_jobs, BEHAVIOR_EVENTS)


def test_status_history_picks_up_same_day_changes_written_after_it_was_built(
    spark, feeds
):
    def write_state_changes(day: int, *statuses: int) -> None:
        order = {"order_no": "A", "update_time": at("2026-07-01")}
        site_df = make_source_df(
            spark,
            raw.SITE_ORDERS,
            *(order | {"change_id": n, "order_status": n} for n in statuses),
        )
        feeds.night(day).write(
            STATE_CHANGES,
            site=site_df,
            dropship=make_source_df(spark, raw.DROPSHIP_ORDERS),
        )

    write_state_changes(12, 1)
    feeds.night(12).write(STATUS_HISTORY)
    write_state_changes(12, 1, 4)
    write_state_changes(13, 1, 4)
    assert to_multiset(
        feeds.night(13).publish(STATUS_HISTORY).select("ord_stat", "is_current")
    ) == to_multiset([(1, 0), (4, 1)])


def test_merge_day_ranges_covers_all_days_within_range_limit():
    days = ["20260701", "20260702", "20260704", "20260720"]
    spans = [
        [(span.first.day, span.last.day) for span in merge_day_ranges(days, max_ranges)]
        for max_ranges in (9, 2, 1)
    ]
    assert spans == [[(1, 2), (4, 4), (20, 20)], [(1, 4), (20, 20)], [(1, 20)]]
    assert (merge_day_ranges([], 9), merge_day_ranges(["+100000101"], 9)) == (
        [],
        [ALL_DAYS],
    )


# Synthetic JSON lines; those in CORRUPT_LINES are intentionally invalid.
VALID_LINES = [
    json.dumps(
        {
            "user_pseudo_id": 'a\n"b" }',
            "stream_id": "7",
            "event_params": [{"key": "k"}, None],
        }
    ),
    '{"user_pseudo_id": "c \x85", "event_value_in_usd": 1e-7, "device": null, "undeclared": [1]}\r',
    "{}",
]
CORRUPT_LINES = {
    "malformed": [
        '{"stream_id": 1',
        '{"geo": {"city": "x"}',
        '{"stream_id": "n/a"',
        "",
        "[{}]",
        "null",
        "{}{}",
        "{\r",
    ],
    "mistyped": [
        '{"stream_id": "n/a"}',
        '{"stream_id": 1.5}',
        '{"event_name": 5}',
        '{"event_name": {"a": 1}}',
        '{"geo": "here"}',
        '{"items": {"price": 1}}',
        '{"event_params": [{"value": {"int_value": true}}]}',
    ],
}


@pytest.fixture
def export(spark, tmp_path):
    return FileFeedHarness(spark, tmp_path, source_formats={"app_events": "json"})


def write_lines(harness: FileFeedHarness, file_name: str, *lines: str) -> Path:
    path = harness.path(raw.APP_EVENTS.stored_as("json"), file_name)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return path


def test_corrupt_lines_are_quarantined_verbatim_and_corrected_partition_is_overwritten_in_both_tables(
    export,
):
    corrupt_rows = [
        (line, reason, "20260711")
        for reason, lines in CORRUPT_LINES.items()
        for line in lines
    ]
    unchanged_file = write_lines(
        export,
        "event_date=20260711/a",
        *VALID_LINES,
        *(line for line, *_ in corrupt_rows),
    )
    write_lines(export, "event_date=20260712/a", "{", "{}")
    run = export.night(13)
    assert to_multiset(
        run.publish(LANDED_EVENTS).select("user_pseudo_id", "stream_id")
    ) == to_multiset([('a\n"b" }', 7), ("c \x85", 0), ("", 0), ("", 0)])
    assert to_multiset(run.stored(QUARANTINE_TABLE).read_history()) == to_multiset(
        [*corrupt_rows, ("{", "malformed", "20260712")]
    )

    mtimes_before = {
        name: export.files(name) for name in (LANDED_EVENTS.name, QUARANTINE_TABLE)
    }
    write_lines(export, "event_date=20260712/a", "{}", "{}")
    with unreadable(unchanged_file):
        run.write(LANDED_EVENTS)
    assert all(
        get_changed_partitions(mtimes, export.files(name)) == {"20260712"}
        for name, mtimes in mtimes_before.items()
    )
    assert to_multiset(build_landing_report(run)) == to_multiset(
        [("20260711", 18, 3, 8, 7, 2, 2), ("20260712", 2, 2, 0, 0, 0, 0)]
    )


def test_unpartitioned_lines_take_event_date_from_line_content(export):
    write_lines(
        export,
        "all",
        '{"event_date": "20260712"}',
        '{"event_date": "20260712", "event_na',
        "???",
    )
    export.night(13).write(LANDED_EVENTS)
    assert to_multiset(build_landing_report(export.night(13))) == to_multiset(
        [("20260712", 2, 1, 1, 0, 0, 0), ("", 1, 0, 1, 0, 0, 0)]
    )


def test_control_total_mismatch_leaves_both_tables_unchanged(export, monkeypatch):
    write_lines(export, "event_date=20260712/a", "{", "{}")
    export.night(13).write(LANDED_EVENTS)
    mtimes_before = export.files()
    original_split = landing.split_damaged
    write_lines(export, "event_date=20260712/b", "lost", "{}")
    monkeypatch.setattr(
        landing,
        "split_damaged",
        lambda lines_df: original_split(lines_df.where("line != 'lost'")),
    )
    with pytest.raises(ControlTotalError, match="20260712: 4 read, 3 written"):
        export.night(13).write(LANDED_EVENTS)
    assert export.files() == mtimes_before


def test_downstream_reports_use_only_valid_lines_of_corrupt_export(
    spark, export, odd_dir
):
    run = export.night(13)
    events_df = raw.APP_EVENTS.read(spark, odd_dir)
    events_df.write.partitionBy("event_date").json(
        run.delivered(raw.APP_EVENTS).path(run.source_dir)
    )
    write_lines(
        export,
        "event_date=20260711/damaged",
        *CORRUPT_LINES["malformed"],
        *CORRUPT_LINES["mistyped"],
    )
    assert_tables_equal(run.table(raw.VALID_EVENTS).toArrow(), events_df.toArrow())
    assert_tables_equal(
        SESSIONS.compute(run).toArrow(),
        SESSIONS.compute(run, events=events_df).toArrow(),
    )
    assert [job for job in JOBS.values() if raw.APP_EVENTS in job.needs()] == [
        LANDED_EVENTS
    ]
