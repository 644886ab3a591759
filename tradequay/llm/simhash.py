"""SimHash near-duplicate detection using a table of Hamming distances to fixed reference fingerprints (pivots).

By the triangle inequality, if two fingerprints are at most ``k`` bits apart, their distances to any pivot differ by at
most ``k``. Pairs that exceed this bound for any pivot are pruned, and the rest are verified by exact Hamming distance.

Pivot distances also provide the blocking keys. Each of the 32 *local* pivots differs from the *anchor* pivot in its
own two bits, so a fingerprint's offset (its distance to that pivot minus its distance to the anchor) depends only on
those two bits. Local pivots are assigned to groups round-robin, and ``k`` flipped bits affect at most ``k`` groups.
Near duplicates therefore share a *cell*, a bucket keyed by the offsets in all other groups, so no match is missed.

Fingerprints are deduplicated before the search, and oversized cells are split into blocks that are compared pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import combinations, repeat
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tradequay.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    iter_utf8_bytes,
    align_batches_to_groups,
)
from tradequay.llm.documents import KEY_TYPE, document_key, select_keyed_texts
from tradequay.llm.hot_joins import salted_join
from tradequay.operators.components import connected_components
from tradequay.operators.joins import split_by_key_filter
from tradequay.sources.scratch import materialize

SHINGLE_SEED = 42

_ANCHOR, *_FAR_PIVOTS = (xxh64_intdigest(b"pivot", seed) for seed in range(32))
_LOCAL_PIVOTS = [_ANCHOR ^ (0b11 << 2 * index) for index in range(32)]
_PIVOTS = np.array([*_FAR_PIVOTS, _ANCHOR, *_LOCAL_PIVOTS], np.uint64)
_PIVOT_BATCH_SIZE = 8
_PAIR_BATCH_SIZE = 500_000
# Probability that two random fingerprints agree on one offset. Its three values have probabilities 1/4, 1/2 and 1/4.
_CHANCE_AGREEMENT = 3 / 8
_FALSE_CANDIDATES_PER_CELL = 16


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. More ``groups`` give more, smaller cells. Neither that nor ``block_rows`` affects the result.

    ``groups`` is a minimum: the search increases it when the input is large enough for random collisions to fill cells.
    """

    shingle_words: int = 3
    max_distance: int = 2
    groups: int = 5
    block_rows: int = 1_024

    def __post_init__(self):
        if not 0 <= self.max_distance < self.groups <= len(_LOCAL_PIVOTS):
            raise ValueError(
                f"groups must exceed max_distance and be at most {len(_LOCAL_PIVOTS)}"
            )

    def sized_for(self, num_fingerprints: int) -> SimHashConfig:
        """Return a config with ``groups`` increased just enough to keep the expected false candidates per cell low."""
        config = self
        while (
            num_fingerprints * config.meeting_chance() > _FALSE_CANDIDATES_PER_CELL
            and config.groups < len(_LOCAL_PIVOTS)
        ):
            config = replace(config, groups=config.groups + 1)
        return config

    def meeting_chance(self) -> float:
        """Return the probability that two random fingerprints collide in a cell, averaged over the cell masks."""
        return fmean(
            _CHANCE_AGREEMENT ** ((mask % 2**64).bit_count() // 2)
            for mask in _cell_masks(self)
        )


def cluster_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``, the lowest id in its cluster.

    Clusters are connected components of near-duplicate pairs. Texts with no words have fingerprint 0 and are matched
    like any other. A cluster containing only null ids has a null ``component_id``.
    """
    fingerprints = materialize(_with_fingerprints(docs, config), "simhash")
    clustered = materialize(
        _cluster_fingerprints(fingerprints, config), "simhash-placed"
    )
    components = _summarize_components(clustered)
    component_ids = components.select(
        "component", F.col("first.doc_id").alias("component_id")
    )
    assignments = salted_join(
        clustered.select("fingerprint", "component"),
        component_ids,
        "component",
        "fingerprint",
        sizes=components,
    )
    return salted_join(
        fingerprints, assignments, "fingerprint", "key", sizes=clustered
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per cluster: the one with the lowest id (nulls last), even if that row is duplicated.

    The fingerprints identify the keys that may have rows to drop. Rows that do not match a filter on those keys pass
    through without a shuffle.
    """
    fingerprints = materialize(_with_fingerprints(docs, config), "simhash")
    canonical_keys = _summarize_components(
        _cluster_fingerprints(fingerprints, config)
    ).selectExpr("first.key", "true AS stays")
    key_status = fingerprints.groupBy("key").count().join(canonical_keys, "key", "left")
    duplicate_keys = materialize(
        key_status.where("stays IS NULL OR count > 1"), "simhash-doubtful"
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), document_key().alias("key"))
    candidates, passthrough = split_by_key_filter(keyed_docs, duplicate_keys, "key")
    deduped = candidates.dropDuplicates(["key"]).join(
        duplicate_keys.where("stays IS NULL"), "key", "left_anti"
    )
    return passthrough.unionByName(deduped).select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: a bit is set if over half of the shingle hashes set it. Only ASCII is lowercased."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def find_near_duplicate_edges(
    fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as the full set of near-duplicate pairs.

    The input fingerprints are expected to be distinct.
    """
    config = config.sized_for(fingerprints.count())
    with_offsets = fingerprints.select(
        "fingerprint", _local_offsets(F.col("fingerprint")).alias("offsets")
    )
    cells = F.array(
        *(F.col("offsets").bitwiseAND(mask) for mask in _cell_masks(config))
    )
    cell_members = with_offsets.select("fingerprint", F.explode(cells).alias("cell"))
    shared_cells = materialize(
        cell_members.groupBy("cell").count().where("count > 1"), "simhash-cells"
    )
    num_blocks = F.ceil(F.col("count") / config.block_rows)
    block = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    other_block = F.col("other_block")
    block_pairs = (
        salted_join(
            cell_members, shared_cells, "cell", "fingerprint", sizes=shared_cells
        )
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select(
            "fingerprint",
            F.xxhash64(
                "cell", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("meeting"),
        )
    )
    partitioned = block_pairs.repartition("meeting").sortWithinPartitions("meeting")
    return map_batches(
        partitioned,
        partial(_emit_edges, config.max_distance),
        "one bigint, other bigint",
    )


def _with_fingerprints(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    schema = f"doc_id bigint, key {KEY_TYPE}, fingerprint bigint"
    return map_batches(
        select_keyed_texts(docs),
        partial(_fingerprint_batches, config.shingle_words),
        schema,
    )


def _cluster_fingerprints(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``component``, row ``count`` and ``first`` row by key."""
    aggregations = F.count("*").alias("count"), F.min(F.struct("key", "doc_id")).alias(
        "first"
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(*aggregations), "simhash-distinct"
    )
    components = connected_components(
        find_near_duplicate_edges(distinct, config), "one", "other"
    )
    clustered = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return clustered.withColumn("component", F.coalesce("component", "fingerprint"))


def _summarize_components(clustered: DataFrame) -> DataFrame:
    """Return each ``component`` with its fingerprint ``count`` and ``first`` row by key."""
    aggregations = F.count("*").alias("count"), F.min("first").alias("first")
    return materialize(
        clustered.groupBy("component").agg(*aggregations), "simhash-components"
    )


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in batches:
        fingerprints = [
            fingerprint(text, shingle_words) for text in iter_utf8_bytes(batch["text"])
        ]
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _to_signed_int64(bits: int) -> int:
    return int(np.uint64(bits).view(np.int64))


def _local_offsets(fingerprint_col: Column) -> Column:
    """Pack each local pivot distance minus the anchor distance into two bits, encoding -2, 0 and 2 as 1, 2 and 3."""

    def hamming_distance(pivot: int) -> Column:
        return F.bit_count(fingerprint_col.bitwiseXOR(_to_signed_int64(pivot))).cast(
            "long"
        )

    bit_fields = (
        F.shiftleft(
            F.shiftright(hamming_distance(pivot) - hamming_distance(_ANCHOR) + 4, 1),
            2 * index,
        )
        for index, pivot in enumerate(_LOCAL_PIVOTS)
    )
    return reduce(lambda acc, bit_field: acc.bitwiseOR(bit_field), bit_fields)


def _cell_masks(config: SimHashConfig) -> Iterator[int]:
    """For each combination of groups allowed to differ, yield the bitmask that selects the other groups' offsets."""
    for excluded_groups in combinations(range(config.groups), config.max_distance):
        pivot_indices = (
            index
            for index in range(len(_LOCAL_PIVOTS))
            if index % config.groups not in excluded_groups
        )
        yield _to_signed_int64(sum(0b11 << 2 * index for index in pivot_indices))


def _emit_edges(max_distance: int, batches: Batches) -> Batches:
    for batch in align_batches_to_groups(batches, "meeting"):
        distinct, node_ids = np.unique(
            batch["fingerprint"].to_numpy(), return_inverse=True
        )
        bits = distinct.view(np.uint64)
        pivot_distances = np.bitwise_count(bits[:, None] ^ _PIVOTS).astype(np.int8)
        roots = np.arange(len(distinct))
        for src, dst in _sweep_candidate_pairs(
            batch["meeting"].to_numpy(), pivot_distances[node_ids, 0], max_distance
        ):
            src, dst = _filter_by_pivot_distances(
                pivot_distances, node_ids[src], node_ids[dst], max_distance
            )
            is_match = np.bitwise_count(bits[src] ^ bits[dst]) <= max_distance
            roots = _union_components(roots, src[is_match], dst[is_match])
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"one": distinct[non_roots], "other": distinct[roots[non_roots]]}
        )


def _sweep_candidate_pairs(
    block_pair_ids: np.ndarray, distances: np.ndarray, max_distance: int
) -> Iterator[tuple]:
    """Yield bounded batches of candidate row pairs within each block pair by sweeping over one pivot's distances."""
    sort_keys = np.unique(block_pair_ids, return_inverse=True)[1] * 256 + distances
    order = np.argsort(sort_keys)
    pair_counts = (
        np.searchsorted(sort_keys[order], sort_keys[order] + max_distance, side="right")
        - np.arange(len(sort_keys))
        - 1
    )
    split_points = (
        np.flatnonzero(
            np.diff(lengths_to_offsets(pair_counts)[:-1] // _PAIR_BATCH_SIZE)
        )
        + 1
    )
    for rows in np.split(np.arange(len(sort_keys)), split_points):
        yield order[np.repeat(rows, pair_counts[rows])], order[
            concat_ranges(rows + 1, pair_counts[rows])
        ]


def _filter_by_pivot_distances(
    pivot_distances: np.ndarray, src: np.ndarray, dst: np.ndarray, max_distance: int
) -> tuple:
    for start in range(0, pivot_distances.shape[1], _PIVOT_BATCH_SIZE):
        columns = pivot_distances[:, start : start + _PIVOT_BATCH_SIZE]
        within_bound = np.abs(columns[src] - columns[dst]).max(axis=1) <= max_distance
        src, dst = src[within_bound], dst[within_bound]
    return src, dst


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest and return each node's root, the lowest node in its component.

    This lets a task emit a spanning forest instead of all matching pairs.
    """
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
