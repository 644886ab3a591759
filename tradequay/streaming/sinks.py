"""Table sinks for micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradequay.functions.choices import decode
from tradequay.functions.columns import ColumnNames
from tradequay.operators.joins import split_by_key_filter
from tradequay.sources.folders import Folder
from tradequay.sources.scratch import materialize


class BatchLog:
    """Stores each batch in its own folder. Only committed batches are visible to readers."""

    def __init__(self, folder: Folder, schema: StructType | str):
        self.folder = folder
        self.schema = schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write and commit a batch, unless it is already committed."""
        batch_folder = self._batch(batch_id)
        if batch_folder.marked_at() is None:
            rows.write.mode("overwrite").parquet(batch_folder.path)
            batch_folder.ensure_marked()

    def finished_batches(self, before: int | None = None) -> list[int]:
        batch_ids = sorted(
            n
            for n in map(int, self.folder.partition_values("batch"))
            if before is None or n < before
        )
        # Batches are written sequentially, so only the last one can be uncommitted.
        return (
            batch_ids[:-1]
            if batch_ids and self._batch(batch_ids[-1]).marked_at() is None
            else batch_ids
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read committed batches, limited to IDs less than ``before`` if given."""
        return self.read_batches(self.finished_batches(before))

    def read_batches(self, batch_ids: Collection[int]) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(
            *(self._batch(n).path for n in batch_ids)
        )

    def _batch(self, batch_id: int) -> Folder:
        return self.folder / f"batch={batch_id}"


class AppendTable:
    """An append-only table. Each full segment of batches is compacted into one folder, so a row is rewritten once."""

    def __init__(
        self, folder: Folder, schema: StructType | str, batches_per_segment: int
    ):
        self.folder = folder
        self.schema = schema
        self.batches_per_segment = batches_per_segment
        self._sealed = BatchLog(folder / "sealed", schema)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch. Idempotent for a given ``batch_id``."""
        active_segment = self._recent(batch_id)
        if (
            len(active_segment.finished_batches(batch_id)) + 1
            < self.batches_per_segment
        ):
            active_segment.write(rows, batch_id)
        else:
            self._sealed.write(
                rows.unionByName(active_segment.read(batch_id)), batch_id
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read committed batches, limited to IDs less than ``before`` if given."""
        return self._sealed.read(before).unionByName(self._recent(before).read(before))

    def _recent(self, before: int | None) -> BatchLog:
        first_batch_id = max(self._sealed.finished_batches(before), default=-1) + 1
        return BatchLog(self.folder / f"segment={first_batch_id}", self.schema)


class BucketedTable:
    """A table partitioned by a bucket column, such as day. Each batch reads and appends to only its own buckets.

    A batch adds one folder to each of its buckets. When a bucket has too many folders, the batch compacts them into
    its own folder. This starts a new generation of the bucket, so the previous generation can be expired.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        bucket: str,
        batches_per_generation: int,
    ):
        self.folder = folder
        self.schema = schema
        self.bucket = bucket
        self.batches_per_generation = batches_per_generation

    def buckets_of(self, rows: DataFrame) -> list[str]:
        return [bucket for (bucket,) in rows.select(self.bucket).distinct().collect()]

    def append(
        self,
        rows: DataFrame,
        batch_id: int,
        buckets: Collection[str],
        still_needed: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Append a batch whose rows belong to ``buckets``. Idempotent for a given ``batch_id``.

        When a bucket is compacted, ``still_needed`` selects which of its existing rows to retain.
        """
        if self._log(batch_id).marked_at() is not None:
            return
        active = self._live_folders(buckets, batch_id)
        buckets_to_compact = [
            bucket
            for bucket, (_, folders) in active.items()
            if len(folders) >= self.batches_per_generation
        ]
        if buckets_to_compact:
            rows = rows.unionByName(
                still_needed(self.read(buckets_to_compact, batch_id))
            )
        retained_generations = {
            bucket: generation
            for bucket, (generation, _) in active.items()
            if bucket not in buckets_to_compact
        }
        output_df = rows.withColumns(
            {
                "generation": decode(self.bucket, retained_generations, batch_id),
                "batch": F.lit(batch_id),
            }
        )
        writer = output_df.hint("rebalance", self.bucket).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            self.folder.path, "overwrite", [self.bucket, "generation", "batch"]
        )
        self._log(batch_id).mark()

    def read(
        self, buckets: Collection[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read ``buckets`` (default: all) as of the last committed batch, or just prior to batch ``before``."""
        if before is None:
            before = (
                max(
                    BatchLog(self.folder / "_batches", self.schema).finished_batches(),
                    default=-1,
                )
                + 1
            )
        paths = [
            folder.path
            for _, folders in self._live_folders(buckets, before).values()
            for folder in folders
        ]
        reader = self.folder.spark.read.schema(self.schema)
        rows = (
            reader.option("basePath", self.folder.path).parquet(*paths)
            if paths
            else reader.parquet()
        )
        return rows.select(self.schema.names).fillna({self.bucket: ""})

    def _live_folders(
        self, buckets: Collection[str] | None, before: int
    ) -> dict[str, tuple[int, list[Folder]]]:
        """Map each requested non-empty bucket to its latest generation and that generation's batch folders."""

        def list_partition_ids(folder: Folder, column: str) -> list[int]:
            return [n for n in map(int, folder.partition_values(column)) if n < before]

        stored_buckets = set(self.folder.partition_values(self.bucket))
        active = {}
        for bucket in (
            stored_buckets if buckets is None else stored_buckets.intersection(buckets)
        ):
            folder = self.folder.partition(self.bucket, bucket)
            if generations := list_partition_ids(folder, "generation"):
                latest_folder = folder / f"generation={max(generations)}"
                active[bucket] = max(generations), [
                    latest_folder / f"batch={batch_id}"
                    for batch_id in list_partition_ids(latest_folder, "batch")
                ]
        return active

    def _log(self, batch_id: int) -> Folder:
        return self.folder / "_batches" / f"batch={batch_id}"


class UpsertTable:
    """A keyed merge-on-read table that upserts batches without a full rewrite each time.

    ``merge`` combines rows by ``key`` and must give the same result however they are batched. Each batch stores only
    its own merged rows as a delta, except the first of a generation, which also compacts the previous generation so
    that it can be expired. Reads merge only the keys updated by the deltas.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        key: ColumnNames,
        merge: Callable[[DataFrame], DataFrame],
        batches_per_generation: int,
    ):
        self.folder = folder
        self.schema = schema
        self.key = key
        self.merge = merge
        self.batches_per_generation = batches_per_generation

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch. Idempotent for a given ``batch_id``."""
        generation = self._current()
        committed_ids = generation.finished_batches()
        if committed_ids and batch_id <= committed_ids[-1]:
            # A streaming aggregation commits its state only if its batch is evaluated.
            rows.write.format("noop").mode("append").save()
        elif len(committed_ids) < self.batches_per_generation:
            generation.write(self.merge(rows), batch_id)
        else:
            self._generation(batch_id).write(self._merged(generation, rows), batch_id)

    def read(self) -> DataFrame:
        generation = self._current()
        return (
            self._merged(generation)
            if len(generation.finished_batches()) > 1
            else generation.read()
        )

    def _merged(
        self, generation: BatchLog, batch_df: DataFrame | None = None
    ) -> DataFrame:
        base_id, *delta_ids = generation.finished_batches()
        deltas = generation.read_batches(delta_ids)
        deltas = (
            deltas
            if batch_df is None
            else deltas.unionByName(materialize(self.merge(batch_df), "batch"))
        )
        merge_candidates, unchanged = split_by_key_filter(
            generation.read_batches([base_id]), deltas, self.key
        )
        return unchanged.unionByName(self.merge(merge_candidates.unionByName(deltas)))

    def _current(self) -> BatchLog:
        generation_ids_desc = sorted(
            map(int, self.folder.partition_values("generation")), reverse=True
        )
        committed_generations = (
            log
            for log in map(self._generation, generation_ids_desc)
            if log.finished_batches()
        )
        return next(committed_generations, self._generation(0))

    def _generation(self, first_batch_id: int) -> BatchLog:
        return BatchLog(self.folder / f"generation={first_batch_id}", self.schema)
