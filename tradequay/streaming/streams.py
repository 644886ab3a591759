"""Stream base classes: a file source, checkpoints stored alongside the output tables, and two trigger modes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tradequay.functions.columns import ColumnNames
from tradequay.plans.jobs import View
from tradequay.plans.runs import Run
from tradequay.sources.folders import Folder
from tradequay.sources.raw import Source
from tradequay.streaming.sinks import UpsertTable

DEFAULT_FILES_PER_BATCH = 1_000

_POLL_INTERVAL_SECONDS = 5


class Stream:
    """Incrementally processes new files from ``source`` into the warehouse folder ``name``."""

    def __init__(self, name: str, source: Source):
        self.name = name
        self.source = source

    def arriving(self, run: Run, files_per_batch: int) -> DataFrame:
        """Return the streaming DataFrame passed to :meth:`writers`."""
        return run.delivered(self.source).read_stream(
            run.spark, run.source_dir, files_per_batch
        )

    def writers(self, run: Run, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the stream's writers, keyed by names that must be stable across restarts."""
        raise NotImplementedError

    def read(self, run: Run) -> DataFrame:
        """Read the output written so far."""
        raise NotImplementedError

    def folder(self, run: Run) -> Folder:
        return run.warehouse / self.name

    def no_rows(self, run: Run) -> DataFrame:
        """Return an empty DataFrame with the source schema, used to derive the output table schemas."""
        return run.spark.createDataFrame([], self.source.schema)

    def start(
        self,
        run: Run,
        files_per_batch: int = DEFAULT_FILES_PER_BATCH,
        every: str | None = None,
    ) -> list[StreamingQuery]:
        """Resume from the checkpoints. Without a trigger interval such as ``1 minute``, stop once caught up."""
        stream_df = self.arriving(run, files_per_batch)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint_root = self.folder(run) / "_checkpoints"
        return [
            writer.option("checkpointLocation", (checkpoint_root / name).path)
            .trigger(**trigger)
            .start()
            for name, writer in self.writers(run, stream_df).items()
        ]

    def process(
        self,
        run: Run,
        files_per_batch: int = DEFAULT_FILES_PER_BATCH,
        every: str | None = None,
    ) -> DataFrame:
        """Call :meth:`start`, await termination and return the output. If one query fails, the others are stopped."""
        queries = self.start(run, files_per_batch, every)
        try:
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.read(run)


class UpsertStream(Stream):
    """A stream that writes to an :class:`UpsertTable`.

    ``prepare`` transforms source rows to the table's schema. ``present`` is an optional view that receives the table
    as ``states`` and converts it from the schema used for merging to the one readers need.
    """

    def __init__(
        self,
        name: str,
        source: Source,
        key: ColumnNames,
        prepare: Callable[[DataFrame], DataFrame],
        merge: Callable[[DataFrame], DataFrame],
        present: View | None = None,
    ):
        super().__init__(name, source)
        self.key = key
        self.prepare = prepare
        self.merge = merge
        self.present = present

    def table(self, run: Run) -> UpsertTable:
        schema = self.prepare(self.no_rows(run)).schema
        return UpsertTable(
            self.folder(run),
            schema,
            self.key,
            self.merge,
            run.config.batches_per_compaction,
        )

    def writers(self, run: Run, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "upsert": self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.table(run).apply)
        }

    def read(self, run: Run) -> DataFrame:
        states = self.table(run).read()
        return self.present.compute(run, states=states) if self.present else states
