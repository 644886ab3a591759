"""Incremental jobs that read one feed and recompute only the data affected by its new, modified and deleted files.

After every load, each table matches a full rebuild, however late or old the changed rows are. A table's checkpoint is
committed together with its rows (see ``sources.intake``), so an interrupted load can safely be rerun.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta
from typing import TYPE_CHECKING, Any

from pyspark.sql import DataFrame

from tradequay.days import ALL_DAYS, ONE_DAY, DayRange, ds_of
from tradequay.functions.columns import ColumnNames, to_name_list
from tradequay.operators.changes import changed_days, compute_daily_digests
from tradequay.operators.joins import exists, prefiltered_semi_join, anti_join
from tradequay.operators.shaping import select_columns, union_by_name
from tradequay.operators.snapshots import (
    merge_snapshot,
    upsert_non_null,
    replace_rows_by_key,
    align_to_schema,
)
from tradequay.plans.jobs import HistoryJob, Job, Snapshot
from tradequay.sources.folders import Folder
from tradequay.sources.intake import (
    SourceState,
    ChangeTracker,
    LoadCheckpoint,
    ChangeTrackingSpec,
)
from tradequay.sources.scratch import materialize

if TYPE_CHECKING:
    from tradequay.plans.runs import Run

# Snapshots below this size are merged in full: keeping unchanged rows out of the shuffle costs more than it saves.
_SMALL_SNAPSHOT_BYTES = 16 << 20
# Placeholder digest for a partition whose source state is unknown, which forces the next run to restate it.
_EMPTY_DIGEST = [0, 0]

BuildFn = Callable[..., DataFrame]
CombineFn = Callable[[DataFrame], DataFrame]


class IncrementalJob(Job):
    """A job with a single input feed, whose changes are tracked by day and key as specified by ``watch``.

    ``settings`` lists the run config fields that trigger a full rebuild when their values change.
    """

    def __init__(
        self,
        name: str,
        build: BuildFn,
        /,
        *,
        watch: ChangeTrackingSpec = ChangeTrackingSpec(),
        settings: ColumnNames = (),
        **rest: Any,
    ):
        super().__init__(name, build, **rest)
        self.watch = watch
        self.settings = to_name_list(settings)
        (self.feed_name,) = self.inputs

    def feed(self, run: Run) -> tuple[SourceState, ChangeTrackingSpec]:
        return run.feed(self.inputs[self.feed_name]), self.watch

    def records(self, run: Run) -> Folder:
        """Return the folder holding the change-tracking metadata for the table's feed."""
        return self.stored(run).folder / "_intake"

    def receipt(self, run: Run) -> LoadCheckpoint:
        """Return the load checkpoint of the stored rows that this run reads."""
        return LoadCheckpoint.parse(
            self.stored(run).note(run.day if isinstance(self, Snapshot) else None)
        )

    def take_in(
        self, run: Run, note: str | None, overrides: dict[str, Any]
    ) -> tuple[LoadCheckpoint | None, ChangeTracker]:
        """Return the checkpoint stored in ``note``, if known, and a change tracker for the feed's current state."""
        feed, spec = (
            (SourceState.computed(overrides[self.feed_name]), self.watch)
            if self.feed_name in overrides
            else self.feed(run)
        )
        settings = repr([getattr(run.config, name) for name in self.settings])
        spec = replace(spec, settings=hashlib.sha256(settings.encode()).hexdigest())
        self.stored(run).recover()
        tracker = ChangeTracker(feed, spec, self.records(run))
        if not run.is_lasting:
            return None, tracker
        checkpoint = tracker.receipt_in(note)
        return checkpoint, tracker.recorded(
            checkpoint, run.day, run.config.reread_feeds
        )

    def built_from(
        self, run: Run, rows: DataFrame, overrides: dict[str, Any], **arguments: Any
    ) -> DataFrame:
        return self.compute(run, **overrides | arguments | {self.feed_name: rows})


class KeyedSnapshot(IncrementalJob, Snapshot):
    """A snapshot in which the rows for each ``key`` depend only on the feed rows with that key.

    The optional ``combine`` function merges partial results into the result for the union of their inputs. It must be
    correct even when the inputs overlap (max is, sum is not). Keys with only inserts can then be updated from the new
    rows and the stored result, however late the rows arrive. History is read only for keys with deleted rows.
    """

    def __init__(
        self,
        name: str,
        build: BuildFn,
        /,
        *,
        key: ColumnNames,
        combine: CombineFn | None = None,
        **rest: Any,
    ):
        super().__init__(name, build, **rest)
        self.key = key
        self.combine = combine

    def updated_rows(
        self,
        run: Run,
        tracker: ChangeTracker,
        previous: DataFrame,
        changes: DataFrame,
        days: set[str],
        overrides: dict[str, Any],
    ) -> DataFrame:
        """Return updated rows for the keys in ``changes``. ``days`` must cover all their inserts since ``previous``."""
        if self.combine is None:
            return self.built_from(
                run, tracker.rows_of_keys(changes, self.key), overrides
            )
        insert_only_keys = changes.where("NOT has_lost")
        keys_with_deletes = changes.where("has_lost")
        delta_df = self.built_from(run, tracker.rows_of_days(days), overrides)
        combined_df = self.combine(
            prefiltered_semi_join(
                union_by_name(align_to_schema(previous, delta_df), delta_df),
                insert_only_keys,
                self.key,
            )
        )
        if keys_with_deletes.isEmpty():
            return combined_df
        return union_by_name(
            combined_df,
            self.built_from(
                run, tracker.rows_of_keys(keys_with_deletes, self.key), overrides
            ),
        )


class AccumulatingSnapshot(KeyedSnapshot):
    """A snapshot built by merging each day's changes into the previous day's partition.

    Changes are dated by ``time``, and the build function aggregates those within its ``days`` into one row per ``key``.
    Keys with late-arriving or deleted changes for earlier days are updated separately from that merge.
    """

    def __init__(
        self, name: str, build: BuildFn, /, *, key: str, time: str, **rest: Any
    ):
        super().__init__(
            name,
            build,
            key=key,
            watch=ChangeTrackingSpec(times=[time], keys={key: key}),
            **rest,
        )

    def write(self, run: Run, /, **overrides: Any) -> None:
        """Write the run date's partition, or bootstrap the table if no initial load has completed."""
        initial_loads = self.stored(run).runs
        if initial_loads.finished_days():
            self.replay(run, run.day, **overrides)
            return
        start_day = run.day - timedelta(days=run.config.bootstrap_merge_days)
        # Recorded only on completion, so an interrupted bootstrap is retried rather than treated as a gap.
        with initial_loads.record(start_day):
            self._write_days(run, start_day, [start_day], overrides)

    def load_initial(self, run: Run, /, **overrides: Any) -> None:
        """Write the run date's partition from the full history in a single pass."""
        with self.stored(run).runs.record(run.day):
            self._write_days(run, run.day, [run.day], overrides)

    def replay(self, run: Run, since: date, /, **overrides: Any) -> None:
        """Write the partitions from ``since`` through the run date in order, leaving earlier ones unchanged.

        Fails if there is a gap before ``since``, because later snapshots would silently miss a day's changes.
        """
        self._write_days(run, since, self.stored(run).runs.finished_days(), overrides)

    def _write_days(
        self,
        run: Run,
        since: date,
        initial_loads: list[date],
        overrides: dict[str, Any],
    ) -> None:
        table = self.stored(run)
        buckets = run.buckets(self.bucketed_by)
        checkpoint, tracker = self.take_in(
            run,
            None if since in initial_loads else table.note(since - ONE_DAY),
            overrides,
        )
        for day in DayRange(since, run.day):
            previous_df = (
                None if day in initial_loads else table.read_partition(day - ONE_DAY)
            )
            day_tracker = tracker.through(day)
            buckets_match = False
            if previous_df is None or checkpoint is None:
                snapshot_df = self.built_from(run.on(day), tracker.rows(), overrides)
            else:
                buckets_match = (
                    buckets is not None
                    and buckets == table.layouts().of_day(ds_of(day - ONE_DAY)).buckets
                )
                delta_df, changed_keys, late_keys = self._changes(
                    run.on(day), previous_df, checkpoint, day_tracker, overrides
                )
                if (
                    buckets_match
                    or table.partition(day - ONE_DAY).size() < _SMALL_SNAPSHOT_BYTES
                ):
                    snapshot_df = upsert_non_null(
                        previous_df,
                        buckets.gathered(delta_df) if buckets_match else delta_df,
                        self.key,
                        late_keys,
                    )
                else:
                    snapshot_df = merge_snapshot(
                        previous_df, delta_df, self.key, changed_keys, late_keys
                    )
            table.write_partition(
                snapshot_df, day, day_tracker.note(), buckets, clustered=buckets_match
            )
            checkpoint = day_tracker.receipt

    def _changes(
        self,
        run: Run,
        previous: DataFrame,
        before: LoadCheckpoint,
        tracker: ChangeTracker,
        overrides: dict[str, Any],
    ) -> tuple[DataFrame, DataFrame, DataFrame | None]:
        """Return the rows to upsert into the previous snapshot, all changed keys, and the keys to replace entirely."""
        today_df = tracker.rows_of_days([ds_of(run.day)])
        delta_df = self.built_from(
            run, today_df, overrides, days=DayRange.single(run.day)
        )
        history_tracker = tracker.through(run.day - ONE_DAY)
        if not (days := history_tracker.changed_days(before)):
            return delta_df, today_df, None
        changes = history_tracker.key_changes(before)
        late_keys = changes.select(self.key)
        rebuilt_df = self.updated_rows(
            run, tracker, previous, changes, days | {ds_of(run.day)}, overrides
        )
        return (
            union_by_name(rebuilt_df, anti_join(delta_df, late_keys, self.key)),
            union_by_name(late_keys, today_df.select(self.key)),
            late_keys,
        )


class RestatedSnapshot(KeyedSnapshot):
    """A snapshot with any number of rows per ``key``, built from all that key's feed rows up to the snapshot date.

    A load starts from the latest partition on or before the run date and recomputes only the keys with rows inserted
    or deleted since then. If there are none, the run date's existing data files are left unchanged.
    """

    def __init__(self, name: str, build: BuildFn, /, *, key: ColumnNames, **rest: Any):
        super().__init__(
            name,
            build,
            key=key,
            watch=ChangeTrackingSpec(
                keys={column: column for column in to_name_list(key)}
            ),
            **rest,
        )

    def write(self, run: Run, /, **overrides: Any) -> None:
        latest_ds = next(self.stored(run).finished_days(run.day), None)
        self._revise(run, latest_ds and date.fromisoformat(latest_ds), overrides)

    def load_initial(self, run: Run, /, **overrides: Any) -> None:
        """Write the run date's partition from the full history in a single pass."""
        self._revise(run, None, overrides)

    def _revise(
        self, run: Run, base_day: date | None, overrides: dict[str, Any]
    ) -> None:
        table = self.stored(run)
        checkpoint, tracker = self.take_in(
            run, base_day and table.note(base_day), overrides
        )
        tracker = tracker.through(run.day)
        if checkpoint is None:
            snapshot_df = self.built_from(run, tracker.rows(), overrides)
        elif days := tracker.changed_days(checkpoint):
            previous_df = table.read_partition(base_day)
            changes = tracker.key_changes(checkpoint)
            updated_df = self.updated_rows(
                run, tracker, previous_df, changes, days, overrides
            )
            snapshot_df = replace_rows_by_key(
                previous_df, updated_df, self.key, changes
            )
        elif base_day != run.day:
            snapshot_df = table.read_partition(base_day)
        else:
            table.write_note(tracker.note(), run.day)
            table.partition(run.day).mark()
            return
        table.write_partition(
            snapshot_df, run.day, tracker.note(), run.buckets(self.bucketed_by)
        )


class DailyIncrementalJob(IncrementalJob, HistoryJob):
    """An incremental job that builds each daily partition from that day's feed rows.

    The build function returns rows for its ``days``, with a ``ds`` column. A run restates only the days whose rows
    changed, reading only the files that contain them. ``clustered`` means the output is already clustered by day.
    """

    def __init__(
        self, name: str, build: BuildFn, /, *, clustered: bool = False, **rest: Any
    ):
        super().__init__(name, build, **rest)
        self.clustered = clustered

    def history(self, run: Run) -> DayRange:
        return ALL_DAYS

    def write(
        self, run: Run, /, days: DayRange | None = None, **overrides: Any
    ) -> None:
        """Restate exactly the partitions in ``days`` if given, otherwise those that have changed."""
        table = self.stored(run)
        checkpoint, tracker = self.take_in(run, table.note(), overrides)
        with table.runs.record(run.day):
            if days:
                self.restate(
                    run,
                    tracker,
                    days,
                    None,
                    self.partly_reloaded(run, checkpoint, tracker, days).note(),
                    overrides,
                )
            elif checkpoint is None:
                self.restate(run, tracker, ALL_DAYS, None, tracker.note(), overrides)
            else:
                if tracker.changed_days(checkpoint):
                    self.catch_up(run, checkpoint, tracker, overrides)
                table.write_note(tracker.note())
                table.partition(run.day).create()

    def rows_taken_in(self, run: Run) -> dict[str, int]:
        """Return the source row count for each published day."""
        return self.receipt(run).day_counts()

    def catch_up(
        self,
        run: Run,
        before: LoadCheckpoint,
        tracker: ChangeTracker,
        overrides: dict[str, Any],
    ) -> None:
        self.restate(
            run,
            tracker,
            ALL_DAYS,
            tracker.changed_days(before),
            tracker.note(),
            overrides,
        )

    def restate(
        self,
        run: Run,
        tracker: ChangeTracker,
        days: DayRange,
        only: Collection[str] | None,
        note: str,
        overrides: dict[str, Any],
    ) -> None:
        """Rebuild and publish the partitions in ``days``, restricted to ``only`` if given."""
        output_df = self.built_from(
            run,
            tracker.rows() if only is None else tracker.rows_of_days(only),
            overrides,
            days=days,
        )
        self.stored(run).write_days(output_df, days, self.clustered, only, note)

    def partly_reloaded(
        self,
        run: Run,
        before: LoadCheckpoint | None,
        tracker: ChangeTracker,
        days: DayRange,
    ) -> ChangeTracker:
        """Return a tracker whose checkpoint has the current digests for ``days`` and the previous ones for the rest."""
        previous_digests = (
            before.digests
            if before
            else dict.fromkeys(self.stored(run).stored_days(), _EMPTY_DIGEST)
        )
        digests = {
            ds: digest for ds, digest in previous_digests.items() if ds not in days
        }
        digests |= {
            ds: digest for ds, digest in tracker.receipt.digests.items() if ds in days
        }
        return replace(tracker, receipt=LoadCheckpoint(tracker.receipt.load, digests))


class LinkedIncrementalJob(DailyIncrementalJob):
    """An incremental job that derives each fact from one feed record and its linked records.

    ``fact_key`` is the column holding the record's ``id``. ``links`` are join key expressions in traversal order; two
    records are linked if they share a non-null value for one of them. A changed record can therefore alter a fact in
    any partition or move it to another. Only facts linked to a change are recomputed, using only the records they
    depend on, and a partition is restated only if one of its facts actually differs.
    """

    def __init__(
        self,
        name: str,
        build: BuildFn,
        /,
        *,
        fact_key: str,
        links: Mapping[str, str],
        **rest: Any,
    ):
        super().__init__(
            name,
            build,
            watch=ChangeTrackingSpec(ds="''", keys={"id": "id", **links}),
            **rest,
        )
        self.fact_key = fact_key
        self.links: Sequence[str] = list(links)

    def catch_up(
        self,
        run: Run,
        before: LoadCheckpoint,
        tracker: ChangeTracker,
        overrides: dict[str, Any],
    ) -> None:
        table = self.stored(run)
        record_keys = tracker.keys().drop("_path")
        affected_keys = _expand_linked_records(
            tracker.changed_keys(before), record_keys, reversed(self.links)
        )
        source_df = tracker.rows_of_keys(
            _expand_linked_records(affected_keys, record_keys, self.links), "id"
        )
        fact_ids = select_columns(affected_keys, **{self.fact_key: "id"})
        updated_df = materialize(
            exists(self.built_from(run, source_df, overrides), fact_ids, self.fact_key),
            "fresh-facts",
        )

        affected_partitions = (
            prefiltered_semi_join(table.read_history(), fact_ids, self.fact_key)
            .select("ds")
            .distinct()
            .collect()
        )
        existing_df = prefiltered_semi_join(
            align_to_schema(
                table.read_days(ds for (ds,) in affected_partitions), updated_df
            ),
            fact_ids,
            self.fact_key,
        )
        if days := changed_days(
            compute_daily_digests(existing_df), compute_daily_digests(updated_df)
        ):
            table.write_days(
                replace_rows_by_key(
                    table.read_days(days), updated_df, self.fact_key, fact_ids
                ),
                only=days,
                note=tracker.note(),
            )

    def partly_reloaded(
        self,
        run: Run,
        before: LoadCheckpoint | None,
        tracker: ChangeTracker,
        days: DayRange,
    ) -> ChangeTracker:
        """Reset the checkpoint if the feed changed: the facts then mix feed states, so the next run must rebuild all."""
        return (
            tracker
            if before and not tracker.changed_days(before)
            else replace(tracker, receipt=LoadCheckpoint())
        )


def _expand_linked_records(
    found: DataFrame, records: DataFrame, links: Iterable[str]
) -> DataFrame:
    for join_key in links:
        found = materialize(
            union_by_name(
                found, prefiltered_semi_join(records, found, join_key)
            ).distinct(),
            "linked-records",
        )
    return found
