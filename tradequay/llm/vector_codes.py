"""Product quantization of embeddings to one byte per subvector, with codebooks trained on all rows by Lloyd's algorithm.

Vectors are converted to integers and split into subvectors. Each task builds cover trees over its own subvectors once,
and the trees are written to the checkpoint folder. Each iteration then traverses the trees with the codebooks,
assigning whole subtrees at a time (see ``cover_trees``), and shuffles only each task's partial sums per centroid. All
arithmetic uses integers, so the result does not depend on how the rows are partitioned.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tradequay.llm.batches import Batches, map_batches
from tradequay.llm.cover_trees import CoverForest
from tradequay.llm.hot_joins import salted_join
from tradequay.sources.folders import Folder
from tradequay.sources.scratch import materialize

_MAX_CODEBOOK_ENTRIES = 256
_MAX_ERROR = 2**62
_CODEBOOK_FILE = "_codebooks.json"
_IS_FINITE_EMBEDDING = "forall(embedding, x -> abs(double(x)) < double('Infinity'))"


@dataclass(frozen=True)
class QuantizationConfig:
    parts: int = 16
    entries: int = 64
    """Number of centroids in each subvector's codebook."""
    rounds: int = 2
    scale: int = 256
    """A component ``x`` is converted to the integer ``floor(scale * x)``."""
    block_values: int = 1 << 19
    """Number of vector components per cover forest. Bounds task memory and does not affect the result."""

    def __post_init__(self) -> None:
        if not 0 < self.entries <= _MAX_CODEBOOK_ENTRIES or self.parts < 1:
            raise ValueError(
                f"a code needs at least one part, and a codebook 1 to {_MAX_CODEBOOK_ENTRIES} entries"
            )


@dataclass(frozen=True)
class CompressedVectors:
    codebooks: np.ndarray
    """Integer array indexed by subvector, centroid and dimension within the subvector."""
    codes: DataFrame
    """The passthrough columns, ``code`` (one byte per subvector) and ``error`` (the squared reconstruction error)."""
    scale: int

    def codebooks_sha256(self) -> str:
        """Return a fingerprint of the codebooks: the SHA-256 digest of their comma-separated components."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.ravel().tolist())).encode()
        ).hexdigest()

    def restored(self) -> DataFrame:
        """Return the codes with a reconstructed ``embedding``. Each component is the midpoint of its quantization bin."""
        centroids = F.from_json(
            F.lit(str(((self.codebooks + 0.5) / self.scale).tolist())),
            "array<array<array<float>>>",
        )
        indices = F.expr(
            "transform(sequence(1, length(code)), n -> int(conv(hex(substr(code, n, 1)), 16, 10)))"
        )
        return self.codes.withColumn(
            "embedding",
            F.flatten(F.zip_with(centroids, indices, lambda codebook, i: codebook[i])),
        )

    def save(self, path: str) -> None:
        """Write the codes to a new Parquet folder. The codebooks are written last, so a partial write cannot be loaded."""
        self.codes.write.parquet(path)
        payload = {
            "scale": self.scale,
            "shape": self.codebooks.shape,
            "components": self.codebooks.ravel().tolist(),
        }
        Folder(self.codes.sparkSession, path).write_text(
            _CODEBOOK_FILE, json.dumps(payload)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CompressedVectors:
        payload = json.loads(Folder(spark, path).read_text(_CODEBOOK_FILE))
        codebooks = np.array(payload["components"], np.int64).reshape(payload["shape"])
        return cls(codebooks, spark.read.parquet(path), payload["scale"])

    def encode(self, embeddings_df: DataFrame) -> CompressedVectors:
        """Encode new vectors with the existing codebooks, without training, writing or shuffling rows.

        Rows are filtered and padded as in :func:`compress_vectors`. Raises ``ValueError`` if a vector has more
        dimensions than the codebooks, or if the codebooks were trained on empty input.
        """
        num_subvectors, num_centroids, subvector_width = self.codebooks.shape
        settings = QuantizationConfig(num_subvectors, num_centroids, scale=self.scale)
        width = num_subvectors * subvector_width
        if (
            _padded_width(embeddings_df.where(_IS_FINITE_EMBEDDING), settings, width)
            > width
        ):
            raise ValueError(
                f"the codebooks hold vectors of at most {width} components"
            )
        vectors_df = _to_integer_vectors(
            embeddings_df, self.codes.drop("code", "error").columns, settings, width
        ).drop("vec_id")
        encode_batches = partial(
            _build_forests_and_encode, settings, width, self.codebooks
        )
        return replace(
            self,
            codes=map_batches(vectors_df, encode_batches, _code_schema(vectors_df)),
        )


def compress_vectors(
    embeddings_df: DataFrame,
    settings: QuantizationConfig = QuantizationConfig(),
    keep: Sequence[str] = ("vec_id",),
) -> CompressedVectors:
    """Train codebooks on a DataFrame of ``vec_id`` and ``embedding``, and encode every row.

    Rows whose vector is null or has a null or non-finite component are dropped. Vectors are zero-padded to the maximum
    length, rounded up to a multiple of the number of subvectors. The codebooks are seeded from the rows with the lowest
    ids (nulls last, ties broken by vector), and are smaller if there are too few rows. Distance ties go to the lower
    index, and the centroid of an empty cluster is left unchanged. Duplicate rows all count in training and are
    preserved in the output. Raises ``ValueError`` if components are so large that an error would overflow 64 bits.
    """
    width = _padded_width(embeddings_df.where(_IS_FINITE_EMBEDDING), settings)
    vectors_df = _to_integer_vectors(embeddings_df, keep, settings, width)

    seeds = (
        vectors_df.orderBy(F.asc_nulls_last("vec_id"), "vector")
        .limit(settings.entries)
        .select("vector")
        .collect()
    )
    codebooks = _split_subvectors(
        np.array([row.vector for row in seeds], np.int64).reshape(-1, width),
        settings.parts,
    )

    forest_schema = (
        StructType()
        .add("kept", ArrayType(vectors_df.schema["kept"].dataType))
        .add("forest", "binary")
    )
    forests_df = materialize(
        map_batches(
            vectors_df.drop("vec_id"),
            partial(_build_forests, settings, width),
            forest_schema,
        ),
        "cover-trees",
    )
    for _ in range(settings.rounds if seeds else 0):
        codebooks = _update_codebooks(codebooks, forests_df)
    codes_df = map_batches(
        forests_df, partial(_encode, codebooks), _code_schema(vectors_df)
    )
    return CompressedVectors(codebooks, codes_df, settings.scale)


def with_group_errors(
    codes_df: DataFrame, group_col: str, output_col: str
) -> DataFrame:
    """Add the total error per value of ``group_col``. Nulls form one group, and large groups are salted to avoid skew."""
    keyed_df = materialize(codes_df, "vector-codes").withColumn(
        "_group", F.struct(group_col)
    )
    totals_df = materialize(
        keyed_df.groupBy("_group").agg(
            F.count("*").alias("count"), F.sum("error").alias(output_col)
        ),
        "errors",
    )
    return salted_join(
        keyed_df, totals_df.drop("count"), "_group", codes_df.columns, sizes=totals_df
    ).drop("_group")


def _to_integer_vectors(
    embeddings_df: DataFrame,
    keep: Sequence[str],
    settings: QuantizationConfig,
    width: int,
) -> DataFrame:
    scaled_sql = f"transform(embedding, x -> floor(double(x) * {settings.scale:d}))"
    vector = F.expr(
        f"concat({scaled_sql}, array_repeat(0L, {width} - size(embedding)))"
    ).alias("vector")
    return embeddings_df.where(_IS_FINITE_EMBEDDING).select(
        "vec_id", F.struct(*keep).alias("kept"), vector
    )


def _code_schema(vectors_df: DataFrame) -> StructType:
    return (
        StructType(list(vectors_df.schema["kept"].dataType))
        .add("code", "binary")
        .add("error", "long")
    )


def _padded_width(
    valid_df: DataFrame, settings: QuantizationConfig, min_width: int = 1
) -> int:
    max_abs = "max(greatest(abs(double(array_min(embedding))), abs(double(array_max(embedding)))))"
    max_length, max_abs = valid_df.selectExpr("max(size(embedding))", max_abs).first()
    width = -(-max(max_length or 0, min_width) // settings.parts) * settings.parts
    if (max_abs or 0) * settings.scale + 1 > (_MAX_ERROR / width) ** 0.5 / 2:
        raise ValueError(
            f"a component of {max_abs} is too large for the scale {settings.scale}"
        )
    return width


def _split_subvectors(vectors: np.ndarray, num_subvectors: int) -> np.ndarray:
    return (
        vectors.reshape(
            len(vectors), num_subvectors, vectors.shape[1] // num_subvectors
        )
        .swapaxes(0, 1)
        .copy()
    )


def _rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Batches:
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        pending.append(batch)
        while sum(map(len, pending)) > batch_size:
            combined = pa.concat_batches(pending)
            yield combined.slice(0, batch_size)
            pending = [combined.slice(batch_size)]
    if pending:
        yield pa.concat_batches(pending)


def _build_forests(
    settings: QuantizationConfig, width: int, batches: Batches
) -> Batches:
    for block in _rebatch(batches, max(settings.block_values // width, 1)):
        vectors = block["vector"].flatten().to_numpy().reshape(len(block), width)
        forest = CoverForest.build(_split_subvectors(vectors, settings.parts))
        passthrough = pa.ListArray.from_arrays([0, len(block)], block["kept"])
        yield pa.record_batch({"kept": passthrough, "forest": [forest.to_bytes()]})


def _build_forests_and_encode(
    settings: QuantizationConfig, width: int, codebooks: np.ndarray, batches: Batches
) -> Batches:
    return _encode(codebooks, _build_forests(settings, width, batches))


def _update_codebooks(codebooks: np.ndarray, forests_df: DataFrame) -> np.ndarray:
    """Run one Lloyd iteration. The data collected to the driver scales with the codebooks, not the number of vectors."""
    partial_sums_df = map_batches(
        forests_df.select("forest"),
        partial(_accumulate_cluster_totals, codebooks),
        "cell bigint, total bigint",
    )
    totals_table = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    totals = totals_table["total"].to_numpy().reshape(*codebooks.shape[:2], -1)
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def _accumulate_cluster_totals(codebooks: np.ndarray, batches: Batches) -> Batches:
    forests = (
        CoverForest.from_bytes(serialized.as_py())
        for batch in batches
        for serialized in batch["forest"]
    )
    totals = np.ravel(sum(forest.totals(codebooks) for forest in forests))
    yield pa.record_batch({"cell": np.arange(len(totals)), "total": totals})


def _encode(codebooks: np.ndarray, batches: Batches) -> Batches:
    for passthrough, serialized in (
        pair for batch in batches for pair in zip(batch["kept"], batch["forest"])
    ):
        indices, errors = CoverForest.from_bytes(serialized.as_py()).nearest(codebooks)
        code_buffer = pa.py_buffer(indices.T.astype(np.uint8).tobytes())
        codes = pa.Array.from_buffers(
            pa.binary(len(codebooks)), len(passthrough), [None, code_buffer]
        ).cast(pa.binary())
        output_batch = pa.RecordBatch.from_struct_array(passthrough.values)
        yield output_batch.append_column("code", codes).append_column(
            "error", pa.array(errors.sum(axis=0))
        )
