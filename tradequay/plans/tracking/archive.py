"""Raw scan archive partitioned by event date, which can be much earlier than the arrival date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.days import ONE_DAY, DayRange, ds_of
from tradequay.errors import WarehouseError
from tradequay.functions.choices import flag
from tradequay.functions.columns import ColumnOrName
from tradequay.functions.times import day_key, start_of_day, parse_strict_timestamp
from tradequay.operators.aggregates import summarize
from tradequay.operators.filters import filter_by_days
from tradequay.operators.shaping import extend
from tradequay.plans.runs import Run, StandaloneRun
from tradequay.sources import raw
from tradequay.sources.tables import StoredTable

SCAN_ARCHIVE = "scan_archive"
QUARANTINE_PARTITION = "invalid"
HISTORY_LOAD_ID = 0


def derive_event_partition(event_time: ColumnOrName) -> Column:
    """Return a scan's event date partition, or the quarantine partition if it has no valid timestamp."""
    return F.coalesce(day_key(event_time), F.lit(QUARANTINE_PARTITION))


def _write_to_archive(table: StoredTable, scans: DataFrame, load_id: Column) -> None:
    table.write_loads(
        extend(
            scans,
            ds=derive_event_partition(parse_strict_timestamp("change_time")),
            load_id=load_id.cast("bigint"),
        )
    )


def archive_history(table: StoredTable, scans: DataFrame, before: date) -> None:
    """Run the initial load of all scans that arrived before the given date or have no arrival time."""
    arrival_time = F.col("create_time")
    _write_to_archive(
        table,
        scans.where(arrival_time.isNull() | (arrival_time < start_of_day(before))),
        F.lit(HISTORY_LOAD_ID),
    )


def archive_new_scans(table: StoredTable, scans: DataFrame, days: DayRange) -> None:
    """Archive the scans that arrived within ``days``. The arrival date is the load ID, so reruns are idempotent."""
    _write_to_archive(
        table, filter_by_days(scans, days, "create_time"), day_key("create_time")
    )


def update_archive(run: Run) -> DataFrame:
    """Run the initial load if needed, archive scans that arrived since the last run, and return the restatement report."""
    table = run.stored(SCAN_ARCHIVE)
    scans = run.table(raw.TRACK_POINTS)
    completed_days = table.runs.finished_days()
    if completed_days and run.day < completed_days[0]:
        raise WarehouseError(
            f"the scans that arrived before {completed_days[0]} are already part of the first load"
        )
    with table.runs.record(run.day):
        if not completed_days:
            archive_history(table, scans, before=run.day)
        archive_new_scans(
            table,
            scans,
            DayRange(
                first=(
                    min(run.day, completed_days[-1] + ONE_DAY)
                    if completed_days
                    else run.day
                )
            ),
        )
    return build_restatement_report(table.read_history(), since=run.day)


def build_restatement_report(archive: DataFrame, since: date) -> DataFrame:
    """Count the archived scans per event date, and how many of them arrived on or after ``since``."""
    late_count_expr = f"count_if(load_id >= {ds_of(since)})"
    return summarize(
        archive,
        "ds",
        row_cnt="count(*)",
        second_load_cnt=late_count_expr,
        restated=flag(f"{late_count_expr} > 0"),
    )


def late_scan_restatement(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Initialize the archive, load scans that arrived on or after the run date, and report the restated partitions."""
    return update_archive(StandaloneRun(spark, source_dir, config))
