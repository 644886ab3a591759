"""Detect drift between a feed and the data a table was built from.

To keep nightly runs cheap, a load assumes a file is unchanged if its path, size and modification time match. A copy
that preserves timestamps, or a restore from backup, can therefore alter a file undetected. This audit rehashes every
row and compares the digests with the table's load manifest. It is read-only and needs a single scan, shuffling one row
per file and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradequay.errors import MissingTableError
from tradequay.functions.choices import case_when
from tradequay.operators.aggregates import summarize
from tradequay.operators.changes import compute_partial_digests
from tradequay.operators.shaping import select_columns, extend, union_by_name
from tradequay.plans.incremental import IncrementalJob
from tradequay.plans.runs import Run
from tradequay.sources.intake import FILE_COLUMNS, get_load_manifest

# File state since the last load; the first match wins. The next load detects every state except ALTERED.
FILE_STATES = {
    "NEW": "recorded_version IS NULL",
    "GONE": "found_version IS NULL",
    "REWRITTEN": "recorded_version != found_version",
    "ALTERED": "recorded_rows != found_rows OR drift != 0",
}
DAY_STATES = {
    "ALTERED": "files_altered > 0",
    "BEHIND": "recorded_rows != found_rows OR drift != 0",
}


def file_drift(run: Run, job: IncrementalJob) -> DataFrame:
    """Return one row per feed file and day present in either the table's last load or the current feed.

    ``fate_cd`` is one of ``FILE_STATES``, or ``SAME``. ``drift`` is the current checksum minus the recorded one.
    """
    load = job.receipt(run).load
    records = job.records(run)
    if not (load and records.exists(load)):
        raise MissingTableError(f"{job.name} has no record of its feed for {run.day}")
    feed, watch = job.feed(run)
    current_digests = compute_partial_digests(
        watch.entries(feed.rows), [*FILE_COLUMNS, "ds"]
    )
    if feed.files is not None:
        current_digests = union_by_name(current_digests, feed.files)
    all_digests = union_by_name(
        extend(get_load_manifest(records, load), is_found="false"),
        extend(current_digests, is_found="true"),
    )
    comparison = summarize(
        all_digests.repartition("_path"),
        ["_path", "ds"],
        recorded_version="max(if(is_found, NULL, _version))",
        found_version="max(if(is_found, _version, NULL))",
        recorded_rows="sum(if(is_found, 0, row_cnt))",
        found_rows="sum(if(is_found, row_cnt, 0))",
        drift="sum(if(is_found, checksum, -checksum))",
    )
    # Resolve versions per file, since a file can gain or lose days. Each window has at most one row per day.
    versions = {
        name: f"max({name}) OVER (PARTITION BY _path)"
        for name in ("recorded_version", "found_version")
    }
    file_days = extend(comparison, **versions).where("ds IS NOT NULL")
    file_state = case_when(FILE_STATES, "SAME")
    return select_columns(
        file_days,
        "ds",
        "recorded_rows",
        "found_rows",
        "drift",
        path="_path",
        fate_cd=file_state,
    )


def summarize_drift_by_day(files: DataFrame) -> DataFrame:
    """Aggregate :func:`file_drift` to one row per day, with the number of files in each state.

    A day is ``CURRENT`` if its rows match those recorded, regardless of file layout, and ``BEHIND`` if the next load
    will restate it. It is ``ALTERED`` if a file changed silently, which only a load with ``reread_feeds`` picks up.
    """
    sums = {name: f"sum({name})" for name in ("recorded_rows", "found_rows", "drift")}
    state_counts = {
        f"files_{state.lower()}": f"count_if(fate_cd = '{state}')"
        for state in FILE_STATES
    }
    return extend(
        summarize(files, "ds", **sums, **state_counts),
        state_cd=case_when(DAY_STATES, "CURRENT"),
    ).drop("drift")
