"""Explain changes to historical figures by reporting the feed changes that each load of a table detected.

The audit uses only the input file manifests that loads already write. It reads no source or table data, so it still
works after the files that caused a change have been deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradequay.errors import MissingTableError
from tradequay.operators.aggregates import summarize
from tradequay.operators.shaping import select_columns, extend
from tradequay.plans.incremental import IncrementalJob
from tradequay.plans.runs import Run
from tradequay.sources.intake import FILE_COLUMNS, read_file_records, get_load_lineage

_CHANGE_TYPE_SQL = """CASE WHEN rows_before = 0 THEN 'ADDED' WHEN rows_after = 0 THEN 'EMPTIED'
    WHEN rows_before = rows_after AND drift = 0 THEN 'REFILED' ELSE 'RESTATED' END"""


def audit_load_impact(run: Run, job: IncrementalJob) -> DataFrame:
    """Return one row per published load and day with changed files, since the table's last full rebuild.

    A day is ``ADDED`` if it had no rows before, ``EMPTIED`` if it has none left, ``REFILED`` if the same rows moved to
    different files, and otherwise ``RESTATED``. Row counts refer to the feed, and a corrected file counts as one added
    and one removed. ``age_days`` is the number of days from ``ds`` to the load's run date; it is null if ``ds`` is not
    a date, as when a table tracks its feed as a whole. A run that found no changed files does not count as a load.
    """
    loads = get_load_lineage(job.records(run), job.receipt(run))
    if not loads:
        raise MissingTableError(f"{job.name} has no record of its loads for {run.day}")
    file_records = extend(
        read_file_records(job.records(run), loads),
        seen_no=F.array_position(F.lit(list(loads)), F.col("seen_by")),
    )
    # Each record is both the after state of its own load (+1) and the before state of the next load (-1).
    signed_records = extend(
        extend(file_records, sign="explode(array(1, -1))"),
        load_no="if(sign > 0, seen_no, seen_no + 1)",
    )
    file_changes = summarize(
        signed_records.where(F.col("load_no") <= len(loads)),
        ["load_no", "ds", *FILE_COLUMNS, "row_cnt", "checksum"],
        net="sum(sign)",
        rows_before="sum(if(sign < 0, row_cnt, 0))",
        rows_after="sum(if(sign > 0, row_cnt, 0))",
        drift="sum(if(sign > 0, checksum, -checksum))",
    )
    sums = {name: f"sum({name})" for name in ("rows_before", "rows_after", "drift")}
    daily_changes = summarize(
        file_changes,
        ["load_no", "ds"],
        files_come="count_if(net > 0)",
        files_gone="count_if(net < 0)",
        **sums,
    )
    run_ds = F.element_at(
        F.lit(list(loads.values())).cast("array<string>"), F.col("load_no").cast("int")
    )
    return select_columns(
        extend(daily_changes.where("files_come + files_gone > 0"), run_ds=run_ds),
        "load_no",
        "run_ds",
        "ds",
        "files_come",
        "files_gone",
        "rows_before",
        "rows_after",
        age_days=F.datediff(_parse_day_key("run_ds"), _parse_day_key("ds")).cast(
            "long"
        ),
        change_cd=_CHANGE_TYPE_SQL,
    )


def _parse_day_key(key: str) -> Column:
    return F.when(
        F.col(key).rlike(r"\A[0-9]{8}\z"), F.expr(f"try_to_date({key}, 'yyyyMMdd')")
    )
