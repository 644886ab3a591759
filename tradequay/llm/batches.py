"""Utilities for processing size-bounded Arrow batches with NumPy inside Spark tasks."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradequay.sources.folders import Folder
from tradequay.sources.scratch import create_scratch_path

MAX_BATCH_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_contexts_with_package: weakref.WeakSet = weakref.WeakSet()
_ship_package_lock = threading.Lock()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext. An archived package already ships with the job."""
    with _ship_package_lock:
        if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for path in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(path.relative_to(_PACKAGE_DIR.parent)), path.read_bytes()
                )
        folder = Folder(spark, create_scratch_path(spark, "package", lasting=True))
        folder.write_bytes("tradequay-workers.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/tradequay-workers.zip")
        _contexts_with_package.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply a function from this package with ``mapInArrow``. Workers are reused, so tasks release unused memory."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    ship_package_to_executors(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = MAX_BATCH_BYTES
) -> Batches:
    """Split batches into slices with about ``max_bytes`` of a string or binary column. Rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        slice_ids = lengths_to_offsets(sizes)[:-1] // max_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def align_batches_to_groups(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    """Rebatch rows already sorted by an integer column so that no group of equal values spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[column].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        elif pending and pending[-1][column][-1].as_py() != keys[0]:
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def iter_utf8_bytes(strings: pa.Array) -> Iterator[bytes]:
    return (value.as_py() for value in strings.cast(pa.large_binary()))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into a single index array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices
