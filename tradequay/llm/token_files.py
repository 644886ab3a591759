"""Read and write a tokenized corpus as compact binary files, sorted by ascending ``doc_id``.

Each token is stored as its corpus-wide frequency rank, so the 256 most frequent take one byte. A folder contains:

- ``ranks``: Parquet, with the ``token_id`` and ``count`` of each ``rank``;
- ``shards/*.svb``: blocks of whole documents. A block has a header (magic, document count, token count), then the
  document ids (int64), token counts (int64) and null id flags (one byte), then the control bytes and data bytes of
  the Stream VByte-encoded ranks. All numbers are little-endian;
- ``blocks``: Parquet, with each block's ``shard``, ``offset``, ``size``, ``crc32`` and global token offset.

Each task attempt writes a uniquely named shard. ``blocks``, which Spark commits last, is the manifest of valid shards,
so orphaned files from a lost executor are never read. Shard I/O uses ``pyarrow.fs``, so the folder must be on a shared
mount, HDFS or an object store that it supports.
"""

from __future__ import annotations

import struct
import zlib
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradequay.errors import ControlTotalError
from tradequay.llm import stream_vbyte
from tradequay.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    split_batches,
)
from tradequay.llm.documents import select_texts
from tradequay.llm.tokenizing import batch_encoder
from tradequay.sources.scratch import materialize, create_scratch_path

BLOCK_TOKENS = 1 << 19

_MAGIC = b"TQSVB001"
_HEADER = struct.Struct("<8sQQ")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token files to a new folder.

    A null or empty text is encoded as just ``end_id``. Null ids sort first, rows with the same id are ordered
    deterministically by content hash, and duplicate rows are preserved.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    dtype = np.min_scalar_type(vocab_size - 1)

    tokenize = partial(
        _tokenize, spark.sparkContext.broadcast(definition), dtype, end_id
    )
    staging_path = create_scratch_path(spark, "token-ids")
    schema = "doc_id bigint, ids binary"
    map_batches(select_texts(docs), tokenize, schema).write.parquet(
        staging_path, compression="zstd"
    )
    encoded = spark.read.schema(schema).parquet(staging_path)

    rank_of = _write_ranks(encoded, f"{folder}/ranks", dtype, vocab_size)
    sort_keys = "doc_id", F.xxhash64("ids")
    blocks = map_batches(
        encoded.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        partial(_write_shard, f"{folder}/shards", rank_of, block_tokens),
        "part bigint, shard string, offset bigint, size bigint, crc32 bigint, start bigint, n_tokens bigint",
    )
    _with_global_offsets(materialize(blocks, "token-blocks")).write.parquet(
        f"{folder}/blocks"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and little-endian uint32 ``ids``."""
    id_of = (
        spark.read.parquet(f"{folder}/ranks")
        .toArrow()
        .sort_by("rank")["token_id"]
        .to_numpy()
        .astype("<u4")
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = spark.read.parquet(f"{folder}/blocks").repartition(num_partitions, "start")
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(blocks, partial(_read_blocks, f"{folder}/shards", id_of), schema)


def pack_block(doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray) -> bytes:
    ids = doc_ids.fill_null(0).to_numpy()
    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
    arrays = (
        ids.astype("<i8"),
        lengths.astype("<i8"),
        null_mask,
        *stream_vbyte.encode(ranks),
    )
    return _HEADER.pack(_MAGIC, len(ids), len(ranks)) + b"".join(
        array.tobytes() for array in arrays
    )


def unpack_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Decode a block into document ids, token counts and concatenated ranks. Does not require a Spark session."""
    magic, num_docs, num_tokens = _HEADER.unpack_from(block)
    if magic != _MAGIC:
        raise ValueError("not a block of token ranks")
    section_ends = np.cumsum(
        [
            8 * num_docs,
            8 * num_docs,
            num_docs,
            stream_vbyte.control_byte_count(num_tokens),
        ]
    )
    ids, lengths, null_mask, control, data = np.split(
        np.frombuffer(block, np.uint8, offset=_HEADER.size), section_ends
    )
    doc_ids = pa.array(ids.view("<i8"), mask=null_mask.view(bool))
    return doc_ids, lengths.view("<i8"), stream_vbyte.decode(control, data, num_tokens)


def _as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int64)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _from_binary(ids: pa.Array, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(ids.to_pylist()), dtype)


def _tokenize(
    definition: Broadcast, dtype: np.dtype, end_id: int, batches: Batches
) -> Batches:
    for batch in split_batches(batches, "text"):
        ids, offsets = batch_encoder(definition.value, dtype)(batch["text"])
        terminated_ids = _as_binary(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": terminated_ids})


def _write_ranks(
    encoded: DataFrame, path: str, dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    """Rank tokens by descending frequency, then ascending id. Write the ranks and return an id-to-rank lookup array."""

    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids"):
            counts += np.bincount(
                _from_binary(batch["ids"], dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = map_batches(
        encoded.select("ids"), count_tokens, "token_id bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("token_id").agg(F.sum("count").alias("count")).toArrow()
    )
    ranked = totals.sort_by([("count", "descending"), ("token_id", "ascending")])
    ranks = np.arange(len(ranked))
    encoded.sparkSession.createDataFrame(
        ranked.add_column(0, "rank", [ranks])
    ).coalesce(1).write.parquet(path)
    rank_of = np.zeros(vocab_size, dtype)
    rank_of[ranked["token_id"].to_numpy()] = ranks
    return rank_of


def _write_shard(
    folder: str, rank_of: np.ndarray, block_tokens: int, batches: Batches
) -> Batches:
    block_batches = split_batches(batches, "ids", block_tokens * rank_of.itemsize)
    if (first_batch := next(block_batches, None)) is None:
        return
    task_context = TaskContext.get()
    shard_name = f"{task_context.partitionId():06d}-{task_context.taskAttemptId()}.svb"
    filesystem, path = FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    entries, start = [], 0
    with filesystem.open_output_stream(f"{path}/{shard_name}") as stream:
        for batch in chain([first_batch], block_batches):
            ranks = rank_of.take(_from_binary(batch["ids"], rank_of.dtype))
            block = pack_block(
                batch["doc_id"],
                pc.binary_length(batch["ids"]).to_numpy() // rank_of.itemsize,
                ranks,
            )
            location = {
                "part": task_context.partitionId(),
                "shard": shard_name,
                "offset": stream.tell(),
                "size": len(block),
            }
            entries.append(
                {
                    **location,
                    "crc32": zlib.crc32(block),
                    "start": start,
                    "n_tokens": len(ranks),
                }
            )
            stream.write(block)
            start += len(ranks)
    yield pa.RecordBatch.from_pylist(entries)


def _with_global_offsets(blocks: DataFrame) -> DataFrame:
    """Convert shard-local token offsets to global ones. The unpartitioned window processes only one row per shard."""
    shard_totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    shard_offset = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    joined = blocks.join(
        shard_totals.select("part", shard_offset.alias("before")), "part"
    )
    return joined.withColumn("start", F.col("before") + F.col("start")).drop(
        "part", "before"
    )


def _read_blocks(folder: str, id_of: np.ndarray, batches: Batches) -> Batches:
    filesystem, path = FileSystem.from_uri(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{path}/{entry['shard']}") as shard:
            block = shard.read_at(entry["size"], entry["offset"])
        if zlib.crc32(block) != entry["crc32"]:
            raise ControlTotalError(
                f"the block at {entry['offset']} of {entry['shard']} is damaged"
            )
        doc_ids, lengths, ranks = unpack_block(block)
        offsets = lengths_to_offsets(lengths)
        columns = (
            doc_ids,
            entry["start"] + offsets[:-1],
            lengths,
            _as_binary(id_of.take(ranks), offsets),
        )
        yield pa.record_batch(list(columns), ["doc_id", "start", "n_tokens", "ids"])
