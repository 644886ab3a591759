"""Job execution for a given run date, source directory and warehouse."""

from __future__ import annotations

import copy
import logging
from collections.abc import Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tradequay.config import RunConfig
from tradequay.days import ALL_DAYS, DayRange
from tradequay.errors import MissingTableError, RunFailedError
from tradequay.plans.incremental import DailyIncrementalJob
from tradequay.plans.jobs import HistoryJob, Input, Job, TableInput
from tradequay.sources.buckets import BucketSpec
from tradequay.sources.folders import Folder
from tradequay.sources.intake import SourceState
from tradequay.sources.raw import Source
from tradequay.sources.scratch import create_scratch_path
from tradequay.sources.tables import StoredTable

log = logging.getLogger(__name__)


class Run:
    """Execution context in which each job reads its dependencies' stored tables and fails if any is incomplete."""

    is_lasting = True
    """Whether later runs reuse this run's output, making it worthwhile to bucket tables and track ingested files."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        warehouse_dir: str,
        config: RunConfig,
    ):
        self.spark = spark
        self.source_dir = str(source_dir)
        self.warehouse = Folder(spark, warehouse_dir)
        self.config = config

    @property
    def day(self) -> date:
        return self.config.run_date

    def on(self, run_date: date) -> Run:
        """Return a copy of this run with the given run date."""
        new_run = copy.copy(self)
        new_run.config = replace(self.config, run_date=run_date)
        return new_run

    def delivered(self, source: Source) -> Source:
        """Return the raw source with the file format configured for this deployment."""
        return source.stored_as(
            self.config.source_formats.get(source.name, source.file_format)
        )

    def stored(self, name: str, controls: Sequence[str] = ()) -> StoredTable:
        return StoredTable(self.warehouse / name, self.config.file_format, controls)

    def buckets(self, column: str | None) -> BucketSpec | None:
        if not (column and self.is_lasting):
            return None
        return BucketSpec(
            column,
            self.config.bucket_count
            or int(self.spark.conf.get("spark.sql.shuffle.partitions")),
        )

    def feed(self, source: Input) -> SourceState:
        """Return the rows of :meth:`table`, along with their underlying files if later runs need to track them."""
        if self.is_lasting and isinstance(source, Source):
            return self.delivered(source).feed(self.spark, self.source_dir)
        if self.is_lasting and isinstance(source, HistoryJob):
            return self._finished(source).stored(self).feed()
        return SourceState.computed(self.table(source))

    def table(self, source: Input, days: DayRange = ALL_DAYS) -> DataFrame:
        """Read a raw source, view or job. For stored incremental tables, only partitions in ``days`` are listed."""
        if isinstance(source, Source):
            return self.delivered(source).read(self.spark, self.source_dir)
        if isinstance(source, TableInput):
            if not self._is_stored(source.job):
                return self.table(source.otherwise)
            if source.newest:
                return self.stored(source.job.name).read_latest(self.day).drop("ds")
            return self.table(source.job)
        if isinstance(source, Job) and self._is_stored(source):
            job = self._finished(source)
            return (
                job.stored(self).read_history(days)
                if isinstance(job, DailyIncrementalJob)
                else job.read(self)
            )
        return source.compute(self)

    def write(self, job: Job, /, **overrides: Any) -> None:
        """Build and store one job's table. ``overrides`` replaces arguments of its build function."""
        log.info("building %s for %s", job.name, self.day)
        job.write(self, **overrides)

    def publish(self, job: Job, /, **overrides: Any) -> DataFrame:
        """Call :meth:`write`, then read the table back."""
        self.write(job, **overrides)
        return self.table(job)

    def write_all(self, jobs: Iterable[Job], resume: bool = False) -> list[str]:
        """Run the jobs concurrently, respecting dependencies among them, and return the names of those written.

        A failure blocks only downstream jobs and is raised after the others finish. With ``resume``, a job is
        skipped if its table is complete and at least as recent as those of its dependencies.
        """
        jobs = list(jobs)
        futures: dict[Job, Future[str]] = {}

        def run_job(job: Job) -> str:
            dependencies = [
                upstream
                for upstream in resolve_job_dependencies([job])[:-1]
                if upstream in jobs
            ]
            if any(
                futures[upstream].exception() or futures[upstream].result() == "blocked"
                for upstream in dependencies
            ):
                return "blocked"
            job.stored(self).recover()
            if resume and self._is_current(job, dependencies):
                return "skipped"
            self.write(job)
            return "written"

        with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
            for job in resolve_job_dependencies(jobs):
                if job in jobs:
                    futures[job] = pool.submit(
                        inheritable_thread_target(self.spark)(run_job), job
                    )

        failures = {
            job.name: future.exception()
            for job, future in futures.items()
            if future.exception()
        }
        states = {
            job.name: future.result()
            for job, future in futures.items()
            if job.name not in failures
        }
        if failures:
            blocked = [name for name, state in states.items() if state == "blocked"]
            raise RunFailedError(failures, blocked) from next(iter(failures.values()))
        return [name for name, state in states.items() if state == "written"]

    def verify_sources(self, jobs: Iterable[Job]) -> None:
        """Fail if a raw table that the jobs read is missing or lacks a declared column."""
        sources = {
            dependency.name: dependency
            for job in jobs
            for dependency in job.needs()
            if isinstance(dependency, Source)
        }
        for source in sources.values():
            self.delivered(source).verify(self.spark, self.source_dir)

    def _is_stored(self, job: Job) -> bool:
        return True

    def _finished(self, job: Job) -> Job:
        if not job.is_readable(self):
            raise MissingTableError(
                f"{job.name} is missing or half written for {self.day}"
            )
        return job

    def _is_current(self, job: Job, dependencies: list[Job]) -> bool:
        finished_at = job.finished_at(self)
        return finished_at is not None and all(
            upstream.finished_at(self) <= finished_at for upstream in dependencies
        )


class StandaloneRun(Run):
    """A run that computes a single result in a scratch warehouse under the shared checkpoint directory.

    Jobs that it has not written are computed on the fly, so Spark can prune columns that the result does not need.
    """

    is_lasting = False

    def __init__(self, spark: SparkSession, source_dir: str, config: RunConfig):
        super().__init__(
            spark, source_dir, create_scratch_path(spark, "warehouse"), config
        )
        self._written: set[Job] = set()

    def write(self, job: Job, /, **overrides: Any) -> None:
        super().write(job, **overrides)
        self._written.add(job)

    def _is_stored(self, job: Job) -> bool:
        return job in self._written


def resolve_job_dependencies(jobs: Iterable[Job]) -> list[Job]:
    """Return the jobs and their transitive dependencies in topological order."""
    ordered: dict[Job, None] = {}

    def visit(job: Job) -> None:
        if job not in ordered:
            for dependency in job.needs():
                if isinstance(dependency, Job):
                    visit(dependency)
            ordered[job] = None

    for job in jobs:
        visit(job)
    return list(ordered)
