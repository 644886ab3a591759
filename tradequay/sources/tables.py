"""Warehouse tables stored as Parquet or ORC, in daily ``ds=yyyyMMdd`` partitions or a single ``current`` folder."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradequay.days import ALL_DAYS, DayRange, ds_of
from tradequay.errors import MissingTableError, SchemaChangeError
from tradequay.functions.times import ds_in_range
from tradequay.operators.shaping import union_by_name
from tradequay.sources.buckets import BucketSpec
from tradequay.sources.controls import ObservedRows
from tradequay.sources.folders import Folder
from tradequay.sources.intake import SourceState, traced
from tradequay.sources.layouts import TableLayout, LayoutHistory
from tradequay.sources.names import refresh_registered_tables
from tradequay.sources.publishing import (
    mark_for_append,
    recover_pending_commit,
    get_append_base_paths,
    get_published_folders,
    publishing,
)

_SCHEMA_FILE = "_schema.json"
_METADATA_FILE = "_note.json"
_UNPARTITIONED_DIR = "current"
_STARTED_MARKER = "_STARTED"


class RunLog:
    """Tracks the completed run dates of a table whose writes span multiple partitions."""

    def __init__(self, folder: Folder):
        self.folder = folder

    @contextmanager
    def record(self, run_date: date) -> Iterator[None]:
        """Treat the run date as incomplete until the block exits successfully."""
        if self.finished_at(run_date) is not None:
            self._entry(run_date).mark(_STARTED_MARKER)
        yield
        self.finish(run_date)

    def finish(self, run_date: date) -> None:
        self._entry(run_date).mark()

    def finished_at(self, run_date: date) -> int | None:
        entry = self._entry(run_date)
        completed_at = entry.marked_at()
        restarted_at = entry.marked_at(_STARTED_MARKER)
        return (
            None
            if completed_at is None
            or (restarted_at is not None and restarted_at > completed_at)
            else completed_at
        )

    def finished_days(self) -> list[date]:
        """Return the run dates that have completed at least once, oldest first."""
        return [date.fromisoformat(ds) for ds in self.folder.partition_values("run")]

    def _entry(self, run_date: date) -> Folder:
        return self.folder / f"run={ds_of(run_date)}"


class StoredTable:
    """A file-backed table. Its schema is stored alongside the data so that an empty table can still be read.

    Writes follow write-audit-publish: data is staged, read back, and published only if the row count and the sums of
    the ``controls`` columns match the input. Otherwise the write fails without affecting readers.
    A ``note`` is free-form metadata that must be committed atomically with the data, such as its lineage.

    Schema evolution allows adding, dropping, reordering and widening columns without rewriting earlier partitions.
    Type narrowing is rejected before any rows are computed. ``options`` are passed to Spark's file writer.
    """

    def __init__(
        self,
        folder: Folder,
        file_format: str = "parquet",
        controls: Sequence[str] = (),
        **options: str,
    ):
        self.folder = folder
        self.spark = folder.spark
        self.file_format = file_format
        self.controls = controls
        self.options = options
        self.runs = RunLog(folder / "_runs")

    def stored_days(self) -> list[str]:
        """Return the ``ds`` values of all stored partitions, including empty ones, oldest first."""
        return sorted(self._homes_of_days())

    def partition(self, day: date | str) -> Folder:
        name = self.folder.partition(
            "ds", day if isinstance(day, str) else ds_of(day)
        ).name
        return self._home_of(name) / name

    def layouts(self) -> LayoutHistory:
        layouts = self._recorded_layouts()
        if layouts is None:
            raise MissingTableError(f"{self.folder.path} holds no table")
        return layouts

    def note(self, day: date | None = None) -> str | None:
        """Return the metadata published with a partition, or the table-level metadata if ``day`` is omitted."""
        metadata_dir = self.partition(day) if day else self._home_of(_METADATA_FILE)
        return (
            metadata_dir.read_text(_METADATA_FILE)
            if metadata_dir.exists(_METADATA_FILE)
            else None
        )

    def recover(self) -> None:
        """Complete an interrupted run's pending commit. Only the table's single writer may call this."""
        recover_pending_commit(self.folder)

    def replace(self, df: DataFrame) -> None:
        """Overwrite an unpartitioned table, allowing any schema change."""
        layout = TableLayout.of(df)
        with self._publishing(layout) as staging_dir:
            self._stage(df, staging_dir / _UNPARTITIONED_DIR, layout)

    def write_partition(
        self,
        df: DataFrame,
        day: date,
        note: str | None = None,
        buckets: BucketSpec | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite a single daily partition. An empty ``df`` produces an empty partition.

        Set ``clustered`` to skip a shuffle when the rows are already partitioned by bucket.
        """
        layout = _get_partition_layout(df, buckets)
        with self._publishing(layout, [ds_of(day)]) as staging_dir:
            partition = staging_dir.partition("ds", ds_of(day))
            self._stage(
                buckets.gathered(df) if buckets and not clustered else df,
                partition,
                layout,
            )
            if note:
                partition.write_text(_METADATA_FILE, note)

    def write_days(
        self,
        df: DataFrame,
        days: DayRange = ALL_DAYS,
        clustered: bool = False,
        only: Collection[str] | None = None,
        note: str = "",
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the ``ds`` partitions in the range, or ``only`` a subset. Those with no input rows are emptied.

        Rows are first rebalanced by ``ds``, so small partitions get one file and large ones get many. Set ``clustered``
        to skip that shuffle if they are already partitioned by day. ``check`` gets the staged rows and raises to abort.
        """
        layout = TableLayout.of(df.drop("ds"))
        existing_days = self.stored_days()
        candidate_days = {*existing_days, *map(ds_of, days if days.bounded else ())}
        replaced_days = {
            ds for ds in candidate_days if ds in days and (only is None or ds in only)
        }
        filtered_df = df.where(
            ds_in_range("ds", days) & (only is None or F.col("ds").isin(*only))
        )
        with self._publishing(layout, replaced_days) as staging_dir:
            staged_df = self._stage_days(
                filtered_df if clustered else filtered_df.hint("rebalance", "ds"),
                staging_dir,
                layout,
            )
            if check:
                check(staged_df)
            for ds in (
                replaced_days.difference(staging_dir.partition_values("ds"))
                if replaced_days
                else ()
            ):
                staging_dir.partition("ds", ds).create()
            staging_dir.write_text(_METADATA_FILE, note)

    def write_note(self, note: str, day: date | None = None) -> None:
        """Update only the metadata. Use this when the data is known to be unchanged."""
        if note != self.note(day):
            self.recover()
            (self.partition(day) if day else self.folder).write_text(
                _METADATA_FILE, note
            )

    def append_partition(self, df: DataFrame, day: date) -> None:
        """Append rows to a daily partition. If the partition exists, the schemas must match."""
        layout = _get_partition_layout(df)
        with self._adding(layout, [ds_of(day)]) as staging_dir:
            self._stage(df, staging_dir.partition("ds", ds_of(day)), layout)

    def write_loads(self, df: DataFrame) -> None:
        """Append rows matching the table's schema, partitioned by ``ds`` and ``load_id``.

        Each load has its own subpartition, so existing rows are not rewritten and other days are untouched.
        Retries are idempotent: writing a load again replaces only that load's rows.
        """
        layout = TableLayout.of(df.drop("ds"))
        with self._adding(layout, self.stored_days()) as staging_dir:
            self._stage_days(df.hint("rebalance", "ds"), staging_dir, layout, "load_id")

    def store(
        self,
        rows: DataFrame,
        folder: Folder,
        by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> None:
        """Write ``rows`` to a new folder. This is the low-level write; callers validate its output afterwards."""
        if buckets:
            buckets.write(rows, folder, self.file_format, **self.options)
        else:
            rows.write.save(
                folder.path,
                self.file_format,
                partitionBy=list(by) or None,
                **self.options,
            )

    def read(self) -> DataFrame:
        """Read an unpartitioned table."""
        return self._reader(self.layouts().latest.schema).load(
            (self._home_of(_UNPARTITIONED_DIR) / _UNPARTITIONED_DIR).path
        )

    def read_partition(self, day: date) -> DataFrame:
        """Read a completed partition with its original schema, without ``ds``. Any bucketing is exposed to Spark."""
        partition = self.partition(day)
        if partition.marked_at() is None:
            raise MissingTableError(f"{partition.path} is missing or half written")
        layout = self.layouts().of_day(ds_of(day))
        if layout.buckets:
            return layout.buckets.read(partition, layout.schema, self.file_format)
        parts = [partition, *get_append_base_paths(self.folder, partition)]
        return self._reader(layout.schema).load([part.path for part in parts])

    def read_history(self, days: DayRange = ALL_DAYS) -> DataFrame:
        """Read all stored partitions in the range, including the ``ds`` column.

        The schema is merged across all partitions regardless of range, using the widest types. Missing columns are null.
        """
        return self._read_days(days)

    def read_days(self, ds_values: Iterable[str]) -> DataFrame:
        """Read the given partitions, where present, as in :meth:`read_history`. Other partitions' files are not listed."""
        return self._read_days(set(ds_values))

    def read_latest(self, upto: date | None = None) -> DataFrame:
        """Read the latest non-empty completed partition, including ``ds``. Return no rows if all of them are empty."""
        df = None
        for ds in self.finished_days(upto):
            df = self.read_days([ds])
            if not df.isEmpty():
                break
        if df is None:
            raise MissingTableError(f"{self.folder.path} has no finished partition")
        return df

    def finished_days(self, upto: date | None = None) -> Iterator[str]:
        """Return the ``ds`` values of a snapshot table's completed partitions, newest first."""
        days = (ds for ds in reversed(self.stored_days()) if ds in DayRange(last=upto))
        return (ds for ds in days if self.partition(ds).marked_at() is not None)

    def feed(self) -> SourceState:
        """Return the full history for incremental, file-based processing. A pending commit forces a full read."""
        if len(get_published_folders(self.folder)) > 1:
            return SourceState.computed(self.read_history())
        return SourceState.at(
            self.spark, self.folder.path, lambda: self._read_days(ALL_DAYS, traced)
        )

    @contextmanager
    def _publishing(
        self, layout: TableLayout, replaced_days: Collection[str] | None = None
    ) -> Iterator[Folder]:
        old_layouts = self._recorded_layouts()
        new_layouts = LayoutHistory(layout)
        if old_layouts and replaced_days is not None and old_layouts != new_layouts:
            new_layouts = old_layouts.followed_by(
                layout, set(self.stored_days()).difference(replaced_days)
            )
        with publishing(self.folder) as staging_dir:
            yield staging_dir
            if new_layouts != old_layouts:
                staging_dir.write_text(_SCHEMA_FILE, new_layouts.text())
        refresh_registered_tables(self)

    def _stage(self, df: DataFrame, folder: Folder, layout: TableLayout) -> None:
        observed = ObservedRows(df, self.controls)
        self.store(observed.rows, folder, buckets=layout.buckets)
        observed.verify(self._reader(layout.schema).load(folder.path))
        folder.ensure_marked()

    def _stage_days(
        self,
        df: DataFrame,
        folder: Folder,
        layout: TableLayout,
        *subpartition_cols: str,
    ) -> DataFrame:
        observed = ObservedRows(df, self.controls)
        self.store(observed.rows, folder, by=["ds", *subpartition_cols])
        staged_df = self._load_days(folder, [folder], layout)
        observed.verify(staged_df)
        return staged_df

    @contextmanager
    def _adding(self, layout: TableLayout, days: Collection[str]) -> Iterator[Folder]:
        layouts = self._recorded_layouts()
        if layouts and any(
            layouts.of_day(ds) != layout
            for ds in set(days).intersection(self.stored_days())
        ):
            raise SchemaChangeError(
                f"rows with other columns cannot be added to a stored day of {self.folder.path}"
            )
        with self._publishing(layout, days) as staging_dir:
            yield staging_dir
            for ds in set(staging_dir.partition_values("ds")).intersection(
                self.stored_days()
            ):
                mark_for_append(staging_dir.partition("ds", ds))

    def _read_days(
        self,
        days: DayRange | set[str],
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read partitions with one scan per layout, applying ``transform`` to each before casting to the merged schema."""
        layouts = self.layouts()
        base_dirs = self._homes_of_days()
        scans = defaultdict(list)
        if (
            days == ALL_DAYS
            and not layouts.earlier
            and all(base_dir is self.folder for base_dir in base_dirs.values())
        ):
            scans[self.folder, layouts.latest] = [self.folder]
        else:
            for ds in filter(days.__contains__, base_dirs):
                partition = base_dirs[ds].partition("ds", ds)
                scans[base_dirs[ds], layouts.of_day(ds)].append(partition)
                for existing_part in get_append_base_paths(self.folder, partition):
                    scans[self.folder, layouts.of_day(ds)].append(existing_part)

        def scan_partitions(
            base_dir: Folder, layout: TableLayout, folders: list[Folder]
        ) -> DataFrame:
            df = self._load_days(base_dir, folders, layout)
            df = transform(df) if transform else df
            extra_fields = (
                field for field in df.schema if field.name not in layout.schema.names
            )
            return (
                df.to(StructType([*layouts.shared().schema, *extra_fields]))
                if layouts.earlier
                else df
            )

        return union_by_name(
            *(
                scan_partitions(*key, folders)
                for key, folders in (
                    scans or {(self.folder, layouts.latest): []}
                ).items()
            )
        )

    def _load_days(
        self, base_dir: Folder, folders: list[Folder], layout: TableLayout
    ) -> DataFrame:
        reader = self._reader(
            StructType(list(layout.schema)).add("ds", "string")
        ).option("basePath", base_dir.path)
        # Spark stores an empty partition value as null. No job writes a null ds, so map null back to ''.
        return reader.load([folder.path for folder in folders]).withColumn(
            "ds", F.expr("coalesce(ds, '')")
        )

    def _reader(self, schema: StructType) -> DataFrameReader:
        return self.spark.read.format(self.file_format).schema(schema)

    def _recorded_layouts(self) -> LayoutHistory | None:
        base_dir = self._home_of(_SCHEMA_FILE)
        return (
            LayoutHistory.parse(base_dir.read_text(_SCHEMA_FILE))
            if base_dir.exists(_SCHEMA_FILE)
            else None
        )

    def _home_of(self, name: str) -> Folder:
        return next(
            base_dir
            for base_dir in get_published_folders(self.folder)
            if base_dir is self.folder or base_dir.exists(name)
        )

    def _homes_of_days(self) -> dict[str, Folder]:
        return {
            ds: base_dir
            for base_dir in reversed(get_published_folders(self.folder))
            for ds in base_dir.partition_values("ds")
        }


def _get_partition_layout(
    df: DataFrame, buckets: BucketSpec | None = None
) -> TableLayout:
    if "ds" in df.columns:
        raise ValueError("a day's rows cannot have a column ds of their own")
    return TableLayout.of(df, buckets)
