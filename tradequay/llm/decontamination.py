"""Detect benchmark items in documents with greedy string tiling (Wise, 1993), which is robust to reordered passages.

Words are runs of letters and digits, compared case-insensitively; each Chinese or Japanese character is one word. A
*seed* is the hash of ``min_match`` consecutive words. Documents and items are joined on seeds, and each pair that
shares enough of them is tiled by repeatedly marking the longest common run of unmarked words in both. An item has
leaked if the tiles cover at least ``min_coverage`` of its words.

The benchmark can be any size: only a bounded bitmap filter is broadcast, to drop non-matching seeds before the join.
A phrase shared by many items, such as an instruction, would pair each of them with every document that contains it.
Such seeds are excluded from the join as long as they cannot reach the coverage threshold on their own, so the
exclusion causes no false negatives.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from tradequay.llm.batches import Batches, map_batches, split_batches
from tradequay.llm.documents import (
    KEY_TYPE,
    document_key,
    select_keyed_texts,
    unique_column_name,
)
from tradequay.llm.hot_joins import salted_join
from tradequay.llm.words import KarpRabin, Sequences, CachedWordEncoder
from tradequay.sources.scratch import materialize

MAX_FILTER_BITS = 28
COMMON_SEED_THRESHOLD = 8
ITEMS_PER_BATCH = 256

_CJK_RANGES = "぀-ヿ㐀-鿿"
_WORD_PATTERN = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")
_TILE_TYPE = pa.struct(dict.fromkeys(["item_word", "doc_word", "length"], pa.int64()))
_KEY_TYPE = pa.struct(dict.fromkeys(["id", "digest"], pa.int64()))
_LEAKS_SCHEMA = pa.schema(
    {
        "key": _KEY_TYPE,
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(_TILE_TYPE),
    }
)


@dataclass(frozen=True)
class TilingConfig:
    """Tiling thresholds. Runs under ``min_match`` words count as coincidence, so shorter, empty or null items never match."""

    min_match: int = 4
    min_coverage: float = 0.5


class Tile(NamedTuple):
    item_word: int
    doc_word: int
    length: int


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` for each distinct document and each item it contains."""
    return _compute_leaks(docs, benchmark, settings).drop("key")


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, settings: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return each row's ``contaminated`` flag, leaked item count and highest-coverage item (lowest id breaks ties)."""
    best_match = F.min(
        F.struct(
            (-F.col("coverage")).alias("rank"),
            "item_id",
            "coverage",
            F.size("tiles").alias("n_tiles"),
        )
    )
    leaks = (
        _compute_leaks(docs, benchmark, settings)
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), best_match.alias("best"))
    )
    return (
        select_keyed_texts(docs)
        .join(leaks, "key", "left")
        .selectExpr(
            "doc_id",
            "best IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.item_id",
            "coalesce(best.coverage, 0) AS coverage",
            "coalesce(best.n_tiles, 0) AS n_tiles",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop the rows that contain any item of ``benchmark`` (``item_id``, ``text``)."""
    key_col = unique_column_name(docs, "key")
    contaminated_keys = materialize(
        _compute_leaks(docs, benchmark, settings).select(F.col("key").alias(key_col)),
        "leaked",
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(contaminated_keys, key_col, "left_anti")
        .drop(key_col)
    )


def word_hashes(text: str) -> list[int]:
    return [
        xxh64_intdigest(word.encode())
        for word in _WORD_PATTERN.findall(
            unicodedata.normalize("NFKC", text).casefold()
        )
    ]


class _MarkedSequence:
    """A sequence of word hashes with a mask, ``taken``, that marks the words already covered by a tile."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.taken = np.zeros(len(words), bool)
        self._hashes = KarpRabin(words)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the windows that contain no marked word."""
        cumulative_marked = np.concatenate([[0], np.cumsum(self.taken)])
        starts = np.flatnonzero(
            cumulative_marked[length:] == cumulative_marked[:-length]
        )
        return starts, self._hashes.windows(length)[starts]


def greedy_tiles(
    item_words: np.ndarray, doc_words: np.ndarray, min_match: int
) -> list[Tile]:
    """Return the tiles, longest first, breaking ties by earliest position in the item and then in the document."""
    item = _MarkedSequence(item_words)
    doc = _MarkedSequence(doc_words)
    tiles = []

    def has_no_match(length: int) -> bool:
        return set(item.free_windows(length)[1].tolist()).isdisjoint(
            doc.free_windows(length)[1].tolist()
        )

    lengths = range(min_match, min(len(item_words), len(doc_words)) + 1)
    while n_matching_lengths := bisect_left(lengths, True, key=has_no_match):
        tiles += _mark_matches(item, doc, lengths[n_matching_lengths - 1])
        lengths = lengths[: n_matching_lengths - 1] if not item.taken.all() else ()
    return tiles


def _mark_matches(
    item: _MarkedSequence, doc: _MarkedSequence, length: int
) -> list[Tile]:
    doc_starts, doc_hashes = doc.free_windows(length)
    item_starts, item_hashes = item.free_windows(length)
    is_shared = np.isin(item_hashes, doc_hashes)
    tiles = []
    for item_start, window_hash in zip(
        item_starts[is_shared].tolist(), item_hashes[is_shared]
    ):
        item_span = slice(item_start, item_start + length)
        if item.taken[item_span].any():
            continue
        for doc_start in doc_starts[doc_hashes == window_hash].tolist():
            doc_span = slice(doc_start, doc_start + length)
            if not doc.taken[doc_span].any() and np.array_equal(
                item.words[item_span], doc.words[doc_span]
            ):
                item.taken[item_span] = doc.taken[doc_span] = True
                tiles.append(Tile(item_start, doc_start, length))
                break
    return tiles


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: TilingConfig
) -> DataFrame:
    docs = select_keyed_texts(docs)
    items = select_keyed_texts(
        benchmark.selectExpr("item_id AS doc_id", "text")
    ).distinct()
    items = materialize(items, "benchmark")
    pairs = materialize(_find_candidate_pairs(docs, items, settings), "tiling-pairs")
    item_entries = items.select(
        F.col("key").alias("item"),
        F.struct(F.col("doc_id").alias("item_id"), "text").alias("entry"),
    )
    # A document may contain the whole benchmark, so collect its candidate items in batches of bounded size.
    batch_index = F.floor(
        F.row_number().over(Window.partitionBy("key").orderBy("item")) / ITEMS_PER_BATCH
    )
    candidate_items = salted_join(pairs, item_entries, "item", "key").withColumn(
        "turn", batch_index
    )
    item_batches = (
        candidate_items.groupBy("key", "turn")
        .agg(F.collect_list("entry").alias("items"))
        .drop("turn")
    )
    candidate_docs = (
        docs.join(pairs, "key", "left_semi")
        .dropDuplicates(["key"])
        .join(item_batches, "key")
    )
    return map_batches(
        candidate_docs,
        partial(_tile_batches, settings),
        from_arrow_schema(_LEAKS_SCHEMA).toDDL(),
    )


def _find_candidate_pairs(
    docs: DataFrame, items: DataFrame, settings: TilingConfig
) -> DataFrame:
    """Return the document-item pairs that could reach ``min_coverage``, counting ``min_match`` words per shared seed."""
    schema = f"item {KEY_TYPE}, n_words bigint, at bigint, seed bigint"
    all_seeds = materialize(
        map_batches(items, partial(_extract_item_seeds, settings.min_match), schema),
        "benchmark-seeds",
    )
    item_seeds = materialize(_drop_common_seeds(all_seeds, settings), "telling-seeds")
    extract_seeds = partial(
        _extract_document_seeds, settings.min_match, _broadcast_seed_filter(item_seeds)
    )
    doc_seeds = materialize(
        map_batches(docs, extract_seeds, f"key {KEY_TYPE}, seed bigint"),
        "document-seeds",
    )
    shared_seeds = salted_join(doc_seeds, item_seeds, "seed", "key")
    max_coverage = (F.count("*") * settings.min_match + F.max("spared_words")) / F.max(
        "n_words"
    )
    pairs = shared_seeds.groupBy("key", "item").agg(max_coverage.alias("reach"))
    return pairs.where(F.col("reach") >= settings.min_coverage).drop("reach")


def _drop_common_seeds(seeds: DataFrame, settings: TilingConfig) -> DataFrame:
    """Drop each item's most frequent seeds while their coverage, at most ``spared_words`` words, stays below the threshold."""
    frequency_window = Window.partitionBy("item").orderBy(F.desc("count"), "at")
    added_words = F.least(
        F.abs(F.col("at") - F.lag("at").over(frequency_window)),
        F.lit(settings.min_match),
    )
    with_counts = seeds.join(seeds.groupBy("seed").count(), "seed").withColumn(
        "added", added_words
    )
    with_coverage = with_counts.withColumn(
        "covered", F.sum("added").over(frequency_window)
    )
    is_dropped = (F.col("count") >= COMMON_SEED_THRESHOLD) & (
        F.col("covered") / F.col("n_words") < settings.min_coverage
    )
    dropped_words = F.max(F.when(is_dropped, F.col("covered")).otherwise(0)).over(
        Window.partitionBy("item")
    )
    return with_coverage.withColumn("spared_words", dropped_words).where(~is_dropped)


class _SeedFilter(NamedTuple):
    """A bitmap indexed by a seed's high bits. It allows false positives but no false negatives."""

    shift: int
    bitmap: np.ndarray

    def passes(self, seeds: np.ndarray) -> np.ndarray:
        slots = (seeds >> self.shift).view(np.int64)
        return (self.bitmap[slots >> 6] >> (slots & 63) & 1).astype(bool)


def _broadcast_seed_filter(seeds: DataFrame) -> Broadcast:
    n_bits = min(seeds.count().bit_length() + 10, MAX_FILTER_BITS)
    slots = seeds.select(F.shiftrightunsigned("seed", 64 - n_bits).alias("slot"))
    slots_by_word = slots.groupBy(F.shiftright("slot", 6).alias("word"))
    bitmap_words = slots_by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(1 << n_bits - 6, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(_SeedFilter(64 - n_bits, bitmap))


def _iter_seeds(
    min_match: int, batches: Batches
) -> Iterator[tuple[pa.Array, Sequences, np.ndarray, np.ndarray]]:
    """Yield the keys, encoded words, seed positions and seed hashes of each chunk of texts."""
    encoder = CachedWordEncoder(partial(map, word_hashes), np.uint64)
    for chunk in split_batches(batches, "text"):
        words = encoder(chunk["text"])
        starts = words.window_starts(min_match)
        yield chunk["key"], words, starts, KarpRabin(words.values).windows(min_match)[
            starts
        ]


def _extract_item_seeds(min_match: int, batches: Batches) -> Batches:
    for keys, words, starts, seeds in _iter_seeds(min_match, batches):
        rows = words.text_of(starts)
        position_columns = {
            "n_words": np.diff(words.offsets)[rows],
            "at": starts - words.offsets[rows],
        }
        yield pa.record_batch(
            {"item": keys.take(rows), **position_columns, "seed": seeds.view(np.int64)}
        )


def _extract_document_seeds(
    min_match: int, wanted: Broadcast, batches: Batches
) -> Batches:
    """Yield each document's distinct seeds that pass the broadcast seed filter ``wanted``."""
    for keys, words, starts, seeds in _iter_seeds(min_match, batches):
        mask = wanted.value.passes(seeds)
        rows, seeds = np.unique(
            np.stack([words.text_of(starts[mask]), seeds[mask].view(np.int64)]), axis=1
        )
        yield pa.record_batch({"key": keys.take(rows), "seed": seeds})


def _tile_batches(settings: TilingConfig, batches: Batches) -> Batches:
    for chunk in split_batches(batches, "text"):
        leaks = []
        for doc in chunk.to_pylist():
            doc_words = np.array(word_hashes(doc["text"]), np.uint64)
            for item in doc["items"]:
                item_words = np.array(word_hashes(item["text"]), np.uint64)
                tiles = greedy_tiles(item_words, doc_words, settings.min_match)
                coverage = sum(tile.length for tile in tiles) / len(item_words)
                if coverage >= settings.min_coverage:
                    leaks.append(
                        {
                            **doc,
                            **item,
                            "coverage": coverage,
                            "tiles": [tile._asdict() for tile in tiles],
                        }
                    )
        yield pa.RecordBatch.from_pylist(leaks, _LEAKS_SCHEMA)
