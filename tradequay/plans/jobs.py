"""Job types that define how a warehouse table is written for a run date and read by downstream jobs.

See ``incremental`` for jobs that update their tables from source changes.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import TYPE_CHECKING, Any

from pyspark.sql import DataFrame

from tradequay.days import ALL_DAYS, DayRange
from tradequay.sources.raw import Source
from tradequay.sources.tables import StoredTable

if TYPE_CHECKING:
    from tradequay.plans.runs import Run


class View:
    """A build function and the inputs that supply its DataFrame arguments. The result is not persisted.

    If the build function declares ``config``, it receives the run's config. If it declares ``days``, it receives the
    date range to process, and stored incremental inputs are filtered to that range.
    """

    def __init__(self, build: Callable[..., DataFrame], /, **inputs: Input):
        self.build = build
        self.inputs = inputs

    def compute(self, run: Run, /, **overrides: Any) -> DataFrame:
        """Call the build function, resolving any arguments not in ``overrides`` from the run."""
        build_params = inspect.signature(self.build).parameters
        defaults = {"config": run.config, "days": self.history(run)}
        arguments = {
            name: value for name, value in defaults.items() if name in build_params
        } | overrides
        days = arguments.get("days", ALL_DAYS)
        input_dfs = {
            name: run.table(source, days)
            for name, source in self.inputs.items()
            if name not in overrides
        }
        return self.build(**arguments, **input_dfs)

    def history(self, run: Run) -> DayRange:
        """Return the date range covered by a full rebuild."""
        return DayRange(last=run.day)

    def needs(self) -> list[Source | Job]:
        """Return the raw sources and stored tables that this depends on, directly or through views."""
        dependencies = []
        for source in self.inputs.values():
            if isinstance(source, TableInput):
                dependencies.append(source.job)
            elif isinstance(source, Source | Job):
                dependencies.append(source)
            else:
                dependencies.extend(source.needs())
        return list(dict.fromkeys(dependencies))


class Job(View):
    """A view that is persisted as the table ``name``.

    Data is published only if the written row count and control total (the sum of ``control``) match the build output.
    """

    def __init__(
        self,
        name: str,
        build: Callable[..., DataFrame],
        /,
        *,
        control: str | None = None,
        **inputs: Input,
    ):
        super().__init__(build, **inputs)
        self.name = name
        self.control = control

    def stored(self, run: Run) -> StoredTable:
        return run.stored(self.name, [self.control] if self.control else [])

    def write(self, run: Run, /, **overrides: Any) -> None:
        raise NotImplementedError

    def read(self, run: Run) -> DataFrame:
        raise NotImplementedError

    def finished_at(self, run: Run) -> int | None:
        """Return the table's completion time for the run date, or None if it is missing or partially written."""
        return self.stored(run).runs.finished_at(run.day)

    def is_readable(self, run: Run) -> bool:
        return self.finished_at(run) is not None


class Snapshot(Job):
    """A table in which each daily partition is a full snapshot, rebuilt from its inputs.

    Two snapshots that are ``bucketed_by`` the same key are joined on it without a shuffle.
    """

    def __init__(
        self,
        name: str,
        build: Callable[..., DataFrame],
        /,
        *,
        bucketed_by: str | None = None,
        **rest: Any,
    ):
        super().__init__(name, build, **rest)
        self.bucketed_by = bucketed_by

    def write(self, run: Run, /, **overrides: Any) -> None:
        self.stored(run).write_partition(
            self.compute(run, **overrides),
            run.day,
            buckets=run.buckets(self.bucketed_by),
        )

    def read(self, run: Run) -> DataFrame:
        return self.stored(run).read_partition(run.day)

    def finished_at(self, run: Run) -> int | None:
        return self.stored(run).partition(run.day).marked_at()


class HistoryJob(Job):
    """A table that is read across all partitions, so a later run also satisfies an earlier run date."""

    def read(self, run: Run) -> DataFrame:
        return self.stored(run).read_history()

    def is_readable(self, run: Run) -> bool:
        """Return whether a run has completed for this date or later. A failed rerun leaves published data readable."""
        return any(day >= run.day for day in self.stored(run).runs.finished_days())


class AppendOnlyJob(HistoryJob):
    """An append-only table. The build function receives the existing rows as ``cache`` and returns the new rows."""

    def write(self, run: Run, /, **overrides: Any) -> None:
        table = self.stored(run)
        existing_df = table.read_history() if table.stored_days() else None
        with table.runs.record(run.day):
            table.append_partition(
                self.compute(run, cache=existing_df, **overrides), run.day
            )


class FullRefreshJob(Job):
    """An unpartitioned table that is overwritten on every run."""

    def write(self, run: Run, /, **overrides: Any) -> None:
        table = self.stored(run)
        table.replace(self.compute(run, **overrides))
        table.runs.finish(run.day)

    def read(self, run: Run) -> DataFrame:
        return self.stored(run).read()


class TableInput:
    """An input that reads a job's table with custom read options.

    ``newest`` reads the latest non-empty partition instead of waiting for the run date's. ``otherwise`` is a
    lightweight fallback view with only the columns that the consumer needs; a standalone run computes it if the job's
    table has not been written.
    """

    def __init__(
        self, job: Job, *, newest: bool = False, otherwise: Source | View | None = None
    ):
        self.job = job
        self.newest = newest
        self.otherwise = otherwise or job


Input = Source | View | TableInput
