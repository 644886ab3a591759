"""Tests for table state across nightly runs: reruns, missed runs, late-arriving data, failures and restarts."""

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.helpers import (
    at,
    to_multiset,
    get_file_mtimes,
    get_changed_partitions,
    make_df,
    make_source_df,
)
from tradequay.days import DayRange
from tradequay.errors import (
    ControlTotalError,
    MissingTableError,
    RunFailedError,
    WarehouseError,
)
from tradequay.plans.clickstream.landing import LANDED_EVENTS
from tradequay.plans.incremental import DailyIncrementalJob
from tradequay.plans.jobs import Snapshot, TableInput, FullRefreshJob
from tradequay.plans.members.locations import IP_GEO_CACHE, IP_RANGE_LOCATIONS
from tradequay.plans.orders.history import STATE_CHANGES, STATUS_HISTORY
from tradequay.plans.orders.operations import LINE_MILESTONES, OPERATION_LOG
from tradequay.plans.orders.site import SITE_ORDER_HEADERS
from tradequay.plans.payments.facts import PAYMENT_FACTS
from tradequay.plans.tracking.archive import (
    SCAN_ARCHIVE,
    archive_new_scans,
    archive_history,
    update_archive,
)
from tradequay.sources import raw


def july_date(day: int) -> date:
    return date(2026, 7, day)


def get_job_files(run, job) -> dict:
    return get_file_mtimes(run.stored(job.name).folder.path)


class SampleDag:
    """A four-job DAG: ``last`` depends on ``middle``, which depends on ``first``; ``apart`` is independent."""

    def __init__(self):
        self.broken = False
        self.first = Snapshot(
            "first", lambda rows: rows.select("user_id"), rows=raw.MEMBERS
        )
        self.middle = FullRefreshJob("middle", self._build_middle, rows=self.first)
        self.last = Snapshot("last", lambda rows: rows, rows=self.middle)
        self.apart = Snapshot(
            "apart", lambda rows: rows.select("package_no"), rows=raw.PARCELS
        )
        self.jobs = [self.last, self.apart, self.middle, self.first]

    def _build_middle(self, rows):
        if self.broken:
            raise RuntimeError("broken on purpose")
        return rows


def test_failed_job_blocks_only_downstream_jobs_and_resume_completes_them(run):
    dag = SampleDag()
    dag.broken = True
    with pytest.raises(RunFailedError) as exc_info:
        run.write_all(dag.jobs, resume=True)
    assert (list(exc_info.value.failed), exc_info.value.blocked) == (
        ["middle"],
        ["last"],
    )
    with pytest.raises(MissingTableError):
        run.write(dag.last)

    dag.broken = False
    assert run.write_all(dag.jobs, resume=True) == ["middle", "last"]
    assert run.write_all(dag.jobs, resume=True) == []
    assert to_multiset(run.table(dag.last)) == to_multiset(
        run.table(raw.MEMBERS).select("user_id")
    )


def test_resume_rebuilds_incomplete_partition_and_downstream_tables(run):
    dag = SampleDag()
    run.on(july_date(12)).write(dag.first)
    run.write_all(dag.jobs)
    mtimes_before = get_job_files(run, dag.first)
    Path(run.stored("first").partition(run.day).path, "_SUCCESS").unlink()
    assert run.write_all(dag.jobs, resume=True) == ["first", "middle", "last"]
    assert get_changed_partitions(mtimes_before, get_job_files(run, dag.first)) == {
        "20260713"
    }


def test_latest_partition_input_does_not_require_run_date_partition(run):
    first_job = SampleDag().first
    run.on(july_date(1)).write(first_job)
    assert (
        run.table(TableInput(first_job, newest=True)).count()
        == run.table(raw.MEMBERS).count()
    )
    with pytest.raises(MissingTableError):
        run.table(first_job)


def test_incremental_snapshot_reruns_one_partition_and_fails_on_missing_day(run):
    merged_rows = to_multiset(run.publish(SITE_ORDER_HEADERS))
    assert run.stored(SITE_ORDER_HEADERS.name).stored_days() == [
        "20260710",
        "20260711",
        "20260712",
        "20260713",
    ]
    assert merged_rows == to_multiset(SITE_ORDER_HEADERS.compute(run))

    mtimes_before = get_job_files(run, SITE_ORDER_HEADERS)
    assert to_multiset(run.publish(SITE_ORDER_HEADERS)) == merged_rows
    assert get_changed_partitions(
        mtimes_before, get_job_files(run, SITE_ORDER_HEADERS)
    ) == {"20260713"}
    with pytest.raises(MissingTableError, match="20260714"):
        run.on(july_date(15)).write(SITE_ORDER_HEADERS)


def test_replay_backfills_late_partition_and_all_subsequent_partitions(spark, run):
    created = {
        "change_id": 1,
        "order_no": "A",
        "order_status": 0,
        "create_time": at("2026-07-09 10:00"),
    }
    paid = created | {
        "change_id": 2,
        "order_status": 1,
        "pay_no": "N",
        "update_time": at("2026-07-12 10:00"),
    }
    completed = created | {
        "change_id": 3,
        "order_status": 9,
        "update_time": at("2026-07-13 10:00"),
    }
    orders_df = run.publish(
        SITE_ORDER_HEADERS,
        changes=make_source_df(spark, raw.SITE_ORDERS, created, completed),
    )
    assert to_multiset(orders_df.select("order_status", "pay_no")) == to_multiset(
        [(9, None)]
    )

    mtimes_before = get_job_files(run, SITE_ORDER_HEADERS)
    SITE_ORDER_HEADERS.replay(
        run,
        july_date(12),
        changes=make_source_df(spark, raw.SITE_ORDERS, created, paid, completed),
    )
    assert to_multiset(
        run.table(SITE_ORDER_HEADERS).select("order_status", "pay_no")
    ) == to_multiset([(9, "N")])
    assert get_changed_partitions(
        mtimes_before, get_job_files(run, SITE_ORDER_HEADERS)
    ) == {"20260712", "20260713"}


def test_incremental_run_rewrites_only_changed_partitions_regardless_of_age(spark, run):
    def make_operations_df(*day_offsets):
        rows = (
            {"id": n, "create_time": at("2026-06-30") + timedelta(days=offset)}
            for n, offset in enumerate(day_offsets)
        )
        return make_source_df(spark, raw.ORDER_OPERATIONS, *rows)

    run.on(july_date(10)).write(
        OPERATION_LOG, operations=make_operations_df(1, 7, 8, 10)
    )
    mtimes_before = get_job_files(run, OPERATION_LOG)
    assert (
        run.publish(
            OPERATION_LOG, operations=make_operations_df(1, 7, 8, 10, 1, -300, 13)
        ).count()
        == 7
    )
    mtimes_after = get_job_files(run, OPERATION_LOG)
    assert get_changed_partitions(mtimes_before, mtimes_after) == {
        "20250903",
        "20260701",
        "20260713",
    }
    run.write(OPERATION_LOG, operations=make_operations_df(1, 7, 8, 10, 1, -300, 13))
    assert get_job_files(run, OPERATION_LOG) == mtimes_after


def test_payment_that_changes_partition_is_not_duplicated(spark, run):
    def make_pay_records_df(billed_at):
        bill = {
            "id": 2,
            "kind": "bill",
            "record_type": 1,
            "status": 3,
            "update_time": at(billed_at),
        }
        return make_source_df(
            spark,
            raw.PAY_RECORDS,
            {"id": 1, "kind": "payment", "transaction_id": 2},
            bill,
        )

    run.on(july_date(12)).write(
        PAYMENT_FACTS, records=make_pay_records_df("2026-05-01")
    )
    assert to_multiset(
        run.publish(PAYMENT_FACTS, records=make_pay_records_df("2026-07-13")).select(
            "pay_rcd_id", "ds"
        )
    ) == to_multiset([(1, "20260713")])


def test_partitions_with_nonstandard_values_are_rewritten_and_cleared(spark, run):
    def publish(*rows):
        return to_multiset(
            run.publish(job, rows=make_df(spark, "n int, ds string", list(rows)))
        )

    job = DailyIncrementalJob("odd_days", lambda rows, days: rows, rows=raw.MEMBERS)
    publish((1, ""), (2, "2026/07:01"), (3, "50%"))
    assert publish((4, "50%")) == to_multiset([(4, "50%")])


def test_late_change_is_merged_into_next_snapshot_in_event_order(spark, run):
    def make_changes_df(*rows):
        return make_source_df(
            spark, raw.SITE_ORDERS, *({"order_no": "A", **row} for row in rows)
        )

    paid = {
        "change_id": 1,
        "order_status": 1,
        "pay_no": "N",
        "update_time": at("2026-05-01 10:00"),
    }
    completed = {"change_id": 3, "order_status": 9, "update_time": at("2026-07-01")}
    corrected = {
        "change_id": 2,
        "order_status": 2,
        "destination": "XA",
        "update_time": at("2026-05-01 11:00"),
    }
    run.on(july_date(12)).write(
        SITE_ORDER_HEADERS, changes=make_changes_df(paid, completed)
    )
    mtimes_before = get_job_files(run, SITE_ORDER_HEADERS)
    orders_df = run.publish(
        SITE_ORDER_HEADERS, changes=make_changes_df(paid, completed, corrected)
    )
    assert to_multiset(
        orders_df.select("order_status", "pay_no", "destination")
    ) == to_multiset([(9, None, "XA")])
    assert get_changed_partitions(
        mtimes_before, get_job_files(run, SITE_ORDER_HEADERS)
    ) == {"20260713"}


def test_late_change_corrects_validity_intervals_and_reload_is_idempotent(spark, run):
    def load_changes(run_day, *changes):
        rows = (
            {
                "change_id": day,
                "order_no": "A",
                "order_status": status,
                "update_time": at(f"2026-07-0{day}"),
            }
            for day, status in changes
        )
        site_df = make_source_df(spark, raw.SITE_ORDERS, *rows)
        dropship_df = make_source_df(spark, raw.DROPSHIP_ORDERS)
        run.on(july_date(run_day)).write(
            STATE_CHANGES, site=site_df, dropship=dropship_df
        )
        history_df = run.on(july_date(run_day)).publish(STATUS_HISTORY)
        return to_multiset(
            history_df.selectExpr(
                "version_no",
                "ord_stat",
                "day(valid_from)",
                "day(valid_to)",
                "change_cnt",
            )
        )

    assert load_changes(10, (1, 0), (3, 0), (4, 0), (4, 0)) == to_multiset(
        [(1, 0, 1, None, 3)]
    )
    corrected_history = to_multiset(
        [(1, 0, 1, 2, 1), (2, 6, 2, 3, 1), (3, 0, 3, None, 2)]
    )
    assert (
        load_changes(12, (2, 6))
        == load_changes(12, (2, 6))
        == load_changes(13, (1, 0), (2, 6))
        == corrected_history
    )


def test_date_range_prunes_partitions_of_incremental_input(run):
    run.write(OPERATION_LOG)
    files = LINE_MILESTONES.compute(run, days=DayRange.single(run.day)).inputFiles()
    assert files and all("ds=20260713" in path for path in files)


def test_landing_writes_empty_partition_for_day_without_export(run):
    landed_df = run.publish(LANDED_EVENTS, days=DayRange.single(july_date(11)))
    assert (landed_df.count(), run.stored(LANDED_EVENTS.name).stored_days()) == (
        0,
        ["20260711"],
    )


def test_landing_fails_and_stays_incomplete_when_rows_are_missing(run):
    with pytest.raises(ControlTotalError):
        run.write(
            LANDED_EVENTS,
            export=run.table(raw.APP_EVENTS).where("event_name != 'purchase'"),
        )
    assert LANDED_EVENTS.finished_at(run) is None


def test_ip_geo_cache_is_append_only_and_never_silently_reset(run):
    run.write(IP_RANGE_LOCATIONS)
    locations_df = run.table(IP_RANGE_LOCATIONS)
    run.on(july_date(12)).write(
        IP_GEO_CACHE,
        members=run.table(raw.MEMBERS).where("user_id < 10"),
        places=locations_df,
    )
    initial_files = get_job_files(run, IP_GEO_CACHE)
    cached_rows = to_multiset(run.publish(IP_GEO_CACHE))
    assert initial_files.items() < get_job_files(run, IP_GEO_CACHE).items()
    assert len({address for address, *_ in cached_rows}) == cached_rows.total()
    assert to_multiset(run.publish(IP_GEO_CACHE)) == cached_rows

    # Deliberately corrupt a cache file.
    Path(
        run.stored(IP_GEO_CACHE.name).folder.path, next(iter(initial_files))
    ).write_text("not parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run.write(IP_GEO_CACHE)


def test_late_scans_affect_only_their_partitions_and_reload_is_idempotent(spark, run):
    def make_scan(event_time, ingestion_time):
        return {
            "feed": "z1",
            "change_time": event_time,
            "create_time": ingestion_time and at(ingestion_time),
        }

    scans_df = make_source_df(
        spark,
        raw.TRACK_POINTS,
        make_scan("2026-07-01 08:00:00", None),
        make_scan("2026-07-05 08:00:00", "2026-07-05"),
        *[make_scan("2026-07-05 09:00:00", "2026-07-13")] * 2,
        make_scan("pending", "2026-07-14"),
    )
    table = run.stored(SCAN_ARCHIVE)
    archive_history(table, scans_df, before=july_date(13))
    mtimes_before = get_file_mtimes(table.folder.path)
    for start_day in (13, 13, 14):
        archive_new_scans(table, scans_df, DayRange(first=july_date(start_day)))
    assert to_multiset(table.read_history().groupBy("ds").count()) == to_multiset(
        [("20260701", 1), ("20260705", 3), ("invalid", 1)]
    )
    assert mtimes_before.items() < get_file_mtimes(table.folder.path).items()


def test_scan_archive_catches_up_after_missed_runs(run):
    update_archive(run.on(july_date(9)))
    assert (
        sum(row.row_cnt for row in update_archive(run).collect())
        == run.table(raw.TRACK_POINTS).count()
    )
    with pytest.raises(WarehouseError, match="first load"):
        update_archive(run.on(july_date(8)))


def test_warehouse_supports_orc_format(run):
    run.config = replace(run.config, file_format="orc", bootstrap_merge_days=1)
    assert to_multiset(run.publish(SITE_ORDER_HEADERS)) == to_multiset(
        SITE_ORDER_HEADERS.compute(run)
    )
    assert all(path.endswith(".orc") for path in get_job_files(run, SITE_ORDER_HEADERS))
