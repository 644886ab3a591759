"""File-level change tracking for incremental loads.

Each load lists the source files and compares their paths, sizes and modification times with the previous load's
manifest. Only changed files are read, producing a digest (row count and checksum) per file and day. Digests are
additive, so a day's digest does not depend on how its rows are distributed across files: moving, splitting or
compacting files does not mark any day as changed.

Keyed tables also maintain a row index with the key and hash of every row. It identifies exactly which keys had rows
inserted or deleted, even after the source file is removed, and which files contain their remaining rows.

The manifest and row index are Parquet tables, written once per load. The driver holds only one digest per day, plus
the file names it would hold for any scan.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.days import merge_day_ranges, ds_of
from tradequay.functions.choices import any_of
from tradequay.functions.columns import ColumnNames, sql_text
from tradequay.functions.times import day_key, timestamp_in_range
from tradequay.operators.aggregates import summarize
from tradequay.operators.changes import (
    Digests,
    changed_days,
    compute_partial_digests,
    row_hash,
    sum_digests,
)
from tradequay.operators.joins import prefiltered_semi_join
from tradequay.operators.profiling import count_rows_by
from tradequay.operators.shaping import select_columns, extend, union_by_name
from tradequay.sources.folders import Folder
from tradequay.sources.scratch import materialize

FILE_COLUMNS = ("_path", "_version")

_DIGEST_FILE = "_digests.json"
_ORIGIN_FILE = "_origin.json"
_FILE_RECORD_SCHEMA = "_path string, _version string, ds string, row_cnt bigint, checksum decimal(38), load string"
_MAX_TIME_RANGES = 32


def traced(rows: DataFrame) -> DataFrame:
    """Add the source file's path and version to each row of a file scan."""
    metadata = rows.metadataColumn("_metadata")
    version = F.concat_ws(
        ":", metadata.file_size, F.unix_millis(metadata.file_modification_time)
    )
    return rows.select(
        "*", metadata.file_path.alias("_path"), version.alias("_version")
    )


@dataclass(frozen=True)
class SourceState:
    """Current state of a source table: its :func:`traced` rows and a metadata-only file listing."""

    rows: DataFrame
    files: DataFrame | None = None

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, read_with_metadata: Callable[[], DataFrame]
    ) -> SourceState:
        """Capture the state at ``path``. Files are listed first, so any arriving in between wait for the next load."""
        listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        return cls(read_with_metadata(), traced(listing).select(*FILE_COLUMNS))

    @classmethod
    def computed(cls, rows: DataFrame) -> SourceState:
        """Wrap rows that have no file metadata, treating them as a single file that is new on every load."""
        return cls(rows.withColumns(dict.fromkeys(FILE_COLUMNS, F.lit(""))))


@dataclass(frozen=True)
class ChangeTrackingSpec:
    """Defines the days, keys and hash to track for each source row."""

    times: Sequence[str] = ()
    """Timestamp columns. A row is assigned to the day of each timestamp."""
    ds: str = "ds"
    """SQL expression for the row's day, used when ``times`` is empty."""
    keys: Mapping[str, str] = field(default_factory=dict)
    by_content: bool = True
    """Whether to hash row contents. If False, every day in a rewritten file counts as changed."""
    settings: str = ""
    """Other settings the table depends on. Changing them invalidates the tracked state."""

    def entries(self, rows: DataFrame) -> DataFrame:
        hash_columns = [
            name
            for name in rows.columns
            if (name not in FILE_COLUMNS) == self.by_content
        ]
        days = (
            F.array_distinct(F.array(*map(day_key, self.times)))
            if self.times
            else F.array(F.expr(self.ds))
        )
        return select_columns(
            rows,
            *FILE_COLUMNS,
            **self.keys,
            hash=row_hash(rows, hash_columns),
            ds=F.explode(days),
        )

    def may_fall_in(self, days: Collection[str]) -> Column:
        """Return a predicate on raw columns for row group pruning. It matches at least all rows in ``days``."""
        if not self.times:
            return F.expr(self.ds).isin(*days)
        return any_of(
            timestamp_in_range(column, day_range)
            for column in self.times
            for day_range in merge_day_ranges(days, _MAX_TIME_RANGES)
        )


@dataclass(frozen=True)
class LoadCheckpoint:
    """Checkpoint published with a table's data: the load ID and the digests of the days it covers."""

    load: str | None = None
    digests: Digests = field(default_factory=dict)

    @classmethod
    def parse(
        cls, checkpoint_json: str | None, spec: ChangeTrackingSpec | None = None
    ) -> LoadCheckpoint:
        """Parse a checkpoint. Return an empty one if the JSON is missing, truncated or from a different ``spec``."""
        try:
            payload = json.loads(checkpoint_json or "")
        except ValueError:
            return cls()
        return (
            cls(payload["load"], payload["digests"])
            if spec is None or payload["watch"] == repr(spec)
            else cls()
        )

    def day_counts(self) -> dict[str, int]:
        return {ds: row_cnt for ds, (row_cnt, _) in self.digests.items()}


@dataclass(frozen=True)
class ChangeTracker:
    """Tracks source changes for one load. Without ``receipt.load``, it has no persisted state or file manifest."""

    feed: SourceState
    watch: ChangeTrackingSpec
    records: Folder
    receipt: LoadCheckpoint = field(default_factory=LoadCheckpoint)
    went_by_listing: bool = False

    def recorded(
        self,
        previous: LoadCheckpoint | None,
        run_date: date | None = None,
        full_scan: bool = False,
    ) -> ChangeTracker:
        """Record the current source state, reading only files added or modified since the ``previous`` checkpoint.

        ``full_scan`` reads every file, which also detects changes that preserve file size and modification time.
        """
        rows, listing, unchanged_files = self.feed.rows, self.feed.files, None
        if previous and listing is not None and not full_scan:
            previous_manifest = self._files(previous.load)
            versions = summarize(
                union_by_name(
                    listing, previous_manifest.select(*FILE_COLUMNS).distinct()
                ),
                FILE_COLUMNS,
                sides="count(*)",
            )
            changed_paths = _collect_paths(versions.where("sides = 1"))
            if not changed_paths:
                digests = json.loads(
                    (self.records / previous.load).read_text(_DIGEST_FILE)
                )
                return replace(
                    self,
                    receipt=LoadCheckpoint(previous.load, digests),
                    went_by_listing=True,
                )
            is_changed = _is_in_paths(changed_paths)
            rows, listing, unchanged_files = (
                rows.where(is_changed),
                listing.where(is_changed),
                previous_manifest.where(~is_changed),
            )

        load_id = uuid.uuid4().hex
        entries = self.watch.entries(rows)
        if self.watch.keys:
            entries.withColumn("load", F.lit(load_id)).write.parquet(
                (self.records / load_id / "rows").path
            )
            entries = self._entries([load_id])
        new_digests = extend(
            compute_partial_digests(entries, [*FILE_COLUMNS, "ds"]), load=F.lit(load_id)
        )
        manifest = union_by_name(
            *(df for df in (new_digests, listing, unchanged_files) if df is not None)
        )
        manifest.hint("rebalance").write.parquet(
            (self.records / load_id / "files").path
        )
        digests = sum_digests(self._files(load_id))
        (self.records / load_id).write_text(_DIGEST_FILE, json.dumps(digests))
        origin = {
            "run_ds": run_date and ds_of(run_date),
            "previous": previous and previous.load,
        }
        (self.records / load_id).write_text(_ORIGIN_FILE, json.dumps(origin))
        return replace(
            self,
            receipt=LoadCheckpoint(load_id, digests),
            went_by_listing=unchanged_files is not None,
        )

    def through(self, end_date: date) -> ChangeTracker:
        """Return a copy whose checkpoint excludes days after ``end_date``."""
        digests = {
            ds: digest
            for ds, digest in self.receipt.digests.items()
            if ds <= ds_of(end_date)
        }
        return replace(self, receipt=LoadCheckpoint(self.receipt.load, digests))

    def day_counts(self) -> dict[str, int]:
        """Return row counts per day from the checkpoint, or scan the source if no load has been recorded."""
        if self.receipt.load:
            return self.receipt.day_counts()
        return count_rows_by(
            self.watch.entries(self.feed.rows).where("ds IS NOT NULL"), "ds"
        )

    def changed_days(self, previous: LoadCheckpoint) -> set[str]:
        return changed_days(previous.digests, self.receipt.digests)

    def changed_keys(self, previous: LoadCheckpoint) -> DataFrame:
        """Return the keys of inserted or deleted rows. An updated row contributes both its old and new keys."""
        return self.key_changes(previous).drop("has_lost")

    def key_changes(self, previous: LoadCheckpoint) -> DataFrame:
        """Return :meth:`changed_keys` with a ``has_lost`` flag: true if a row was removed, false for inserts only."""
        signed_manifests = union_by_name(
            extend(self._covered(previous), sign="-1"),
            extend(self._covered(self.receipt), sign="1"),
        )
        manifest_diff = summarize(
            signed_manifests, ["load", "_path", "ds"], sign="sum(sign)"
        ).where("sign != 0")
        manifest_diff = manifest_diff.where(
            F.col("ds").isin(*self.changed_days(previous))
        )
        files = manifest_diff.select("load", "_path").distinct().collect()
        entries = self._entries({load_id for load_id, _ in files}).where(
            _is_in_paths({path for _, path in files})
        )
        net_counts = summarize(
            entries.join(manifest_diff, ["load", "_path", "ds"]),
            [*self.watch.keys, "hash"],
            net="sum(sign)",
        )
        changes = summarize(
            net_counts.where("net != 0"),
            list(self.watch.keys),
            has_lost="bool_or(net < 0)",
        )
        return materialize(changes, "changed-keys")

    def keys(self) -> DataFrame:
        """Return the keys and ``_path`` of every row from the row index, without scanning the source."""
        manifest = self._covered(self.receipt)
        load_ids = [
            load_id for (load_id,) in manifest.select("load").distinct().collect()
        ]
        return (
            self._entries(load_ids)
            .join(manifest, ["load", "_path", "ds"], "left_semi")
            .select(*self.watch.keys, "_path")
        )

    def rows(self) -> DataFrame:
        """Return all source rows. Incremental loads skip files added after the listing, as the checkpoint omits them."""
        if self.went_by_listing:
            return self._rows_in(self._files(self.receipt.load))
        return self.feed.rows.drop(*FILE_COLUMNS)

    def rows_of_days(self, days: Collection[str]) -> DataFrame:
        """Return all rows for ``days``. The result may include other rows from the same files."""
        if self.receipt.load is None or self.feed.files is None:
            return self.rows().where(self.watch.may_fall_in(days))
        matching_files = self._files(self.receipt.load).where(F.col("ds").isin(*days))
        return self._rows_in(matching_files).where(self.watch.may_fall_in(days))

    def rows_of_keys(self, keys_df: DataFrame, on: ColumnNames) -> DataFrame:
        """Return rows matching ``keys_df`` on the join keys, reading only files that contain a match."""
        rows = (
            self.rows()
            if self.feed.files is None
            else self._rows_in(prefiltered_semi_join(self.keys(), keys_df, on))
        )
        return prefiltered_semi_join(rows, keys_df, on)

    def note(self) -> str:
        """Serialize the checkpoint to JSON."""
        return json.dumps(
            {"watch": repr(self.watch), **vars(self.receipt)}, sort_keys=True
        )

    def receipt_in(self, checkpoint_json: str | None) -> LoadCheckpoint | None:
        """Parse a checkpoint. Return None, triggering a full rebuild, if it is invalid or its state is missing."""
        checkpoint = LoadCheckpoint.parse(checkpoint_json, self.watch)
        return (
            checkpoint
            if checkpoint.load and self.records.exists(checkpoint.load)
            else None
        )

    def _rows_in(self, files: DataFrame) -> DataFrame:
        return self.feed.rows.where(_is_in_paths(_collect_paths(files))).drop(
            *FILE_COLUMNS
        )

    def _files(self, load_id: str) -> DataFrame:
        return get_load_manifest(self.records, load_id)

    def _covered(self, checkpoint: LoadCheckpoint) -> DataFrame:
        return self._files(checkpoint.load).where(
            F.col("ds") <= max(checkpoint.digests, default=None)
        )

    def _entries(self, load_ids: Collection[str]) -> DataFrame:
        schema = self.watch.entries(self.feed.rows).withColumn("load", F.lit("")).schema
        return self.records.spark.read.schema(schema).parquet(
            *((self.records / load_id / "rows").path for load_id in load_ids)
        )


def get_load_manifest(state_dir: Folder, load_id: str) -> DataFrame:
    """Read a load's manifest. Each file has a row with null ``ds``, plus one per day with the ``load`` that read it."""
    return state_dir.spark.read.schema(_FILE_RECORD_SCHEMA).parquet(
        (state_dir / load_id / "files").path
    )


def get_load_lineage(
    state_dir: Folder, checkpoint: LoadCheckpoint
) -> dict[str, str | None]:
    """Map each load from the last full rebuild through ``checkpoint`` to its run date (if known), oldest first.

    Unpublished loads are excluded because no later load references them.
    """
    lineage, load_id = {}, checkpoint.load
    while load_id and state_dir.exists(load_id):
        load_dir = state_dir / load_id
        origin = (
            json.loads(load_dir.read_text(_ORIGIN_FILE))
            if load_dir.exists(_ORIGIN_FILE)
            else {}
        )
        lineage[load_id], load_id = origin.get("run_ds"), origin.get("previous")
    return dict(reversed(lineage.items()))


def read_file_records(state_dir: Folder, load_ids: Collection[str]) -> DataFrame:
    """Read the loads' digests per file and day in a single scan, with each manifest's load ID in ``seen_by``."""
    manifests = state_dir.spark.read.schema(_FILE_RECORD_SCHEMA).parquet(
        *((state_dir / load_id / "files").path for load_id in load_ids)
    )
    return extend(manifests, seen_by="split_part(_metadata.file_path, '/', -3)").where(
        "ds IS NOT NULL"
    )


def _collect_paths(files: DataFrame) -> list[str]:
    return [path for (path,) in files.select("_path").distinct().collect()]


def _is_in_paths(paths: Collection[str]) -> Column:
    """Return a path predicate that Spark pushes down to the file listing, so no other files are opened."""
    return (
        F.expr(f"_path IN ({', '.join(map(sql_text, paths))})")
        if paths
        else F.lit(False)
    )
