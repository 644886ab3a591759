"""Exact substring deduplication using a sparse word-level suffix array.

Each window of ``min_words`` words selects a content-defined *anchor*: the start of its minimizer, the
``anchor_words``-gram with the lowest hash. Identical windows select the same anchor, so only suffixes at anchors
(about one word in twenty) are needed, and only those whose anchor occurs more than once. Sorting the suffixes and
comparing neighbors gives the match length to the right; sorting the preceding words gives it to the left. Matching is
case- and punctuation-sensitive, and every repeated window is found.

Suffixes of a frequent anchor are hash-partitioned into blocks. Each block resolves its own duplicates and emits a
digest for only the first occurrence of each window. Those digests are then compared across blocks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from tradequay.llm.batches import (
    Batches,
    map_batches,
    split_batches,
    iter_utf8_bytes,
    align_batches_to_groups,
)
from tradequay.llm.documents import KEY_TYPE, select_keyed_texts
from tradequay.llm.hot_joins import salted_join
from tradequay.llm.words import KarpRabin, split_words
from tradequay.sources.scratch import materialize

_POSITION_MASK = np.uint64(2**32 - 1)
_WORD_AND_SPACE = re.compile(rb"\S+\s*")
_SPAN_COLUMNS = ["key", "start", "end", "is_later", "window"]
_RANGE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_DEDUP_RESULT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["n_words", "n_repeated_words", "n_removed_words"], pa.int64()),
        "removed": pa.list_(_RANGE),
        "text": pa.string(),
    }
)


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Substring deduplication settings.

    Only ``min_words`` affects the result. ``block_rows`` limits how many suffixes of one anchor are compared together.
    """

    min_words: int = 50
    anchor_words: int = 10
    block_rows: int = 2_048

    def __post_init__(self):
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must be between 1 and min_words")

    @property
    def choices(self) -> int:
        """The number of candidate anchor positions in a window."""
        return self.min_words - self.anchor_words + 1


def remove_repeated_substrings(
    docs: DataFrame, settings: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, removing windows seen earlier in the corpus or in the same document.

    Occurrences are ordered by id (nulls last), then by position. ``removed`` lists the removed spans as half-open word
    ranges, and ``n_repeated_words`` includes first occurrences. Rows with the same id and text are treated as one
    document: they do not count as repeats of each other and get the same result. Texts shorter than ``min_words``
    words are returned unchanged.
    """
    docs = select_keyed_texts(docs)
    schema = f"key {KEY_TYPE}, anchor bigint, start int, at int, end int"
    anchors = materialize(
        map_batches(docs, partial(_find_anchors, settings), schema), "anchors"
    )
    suffix_array = (
        _build_suffixes(docs, anchors, settings)
        .repartition("block")
        .sortWithinPartitions("block", "suffix")
    )
    schema = (
        f"key {KEY_TYPE}, start bigint, end bigint, is_later boolean, window binary"
    )
    spans = _resolve_cross_block_spans(
        map_batches(suffix_array, partial(_find_repeated_spans, settings), schema)
    )
    spans_by_doc = spans.groupBy("key").agg(
        F.collect_list(F.struct("start", "end", "is_later")).alias("spans")
    )
    return map_batches(
        docs.join(spans_by_doc, "key", "left"),
        _remove_spans_from_batches,
        """doc_id bigint, n_words bigint, n_repeated_words bigint, n_removed_words bigint,
        removed array<struct<start: bigint, end: bigint>>, text string""",
    )


def _find_anchors(settings: SubstringDedupConfig, batches: Batches) -> Batches:
    """Yield each anchor's hash and position, with the word range covered by the windows that select it."""
    for batch in split_batches(batches, "text"):
        words, vocabulary = split_words(batch["text"])
        starts = words.window_starts(settings.min_words)
        if not len(starts):
            continue
        vocabulary_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxh64_intdigest, vocabulary_bytes), np.uint64)[
            words.values
        ]
        hashes = KarpRabin(word_hashes).windows(settings.anchor_words)
        sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = (
            _sliding_minimum(sort_keys, settings.choices)[starts] & _POSITION_MASK
        ).view(np.int64)
        first = np.flatnonzero(np.diff(minimizers, prepend=-1))
        last = np.append(first[1:], len(minimizers)) - 1
        rows = words.text_of(minimizers[first])
        positions = {
            "start": starts[first],
            "at": minimizers[first],
            "end": starts[last] + settings.min_words,
        }
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "anchor": hashes[minimizers[first]].view(np.int64),
                **{
                    name: (position - words.offsets[rows]).astype(np.int32)
                    for name, position in positions.items()
                },
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _build_suffixes(
    docs: DataFrame, anchors: DataFrame, settings: SubstringDedupConfig
) -> DataFrame:
    """Return the ``suffix`` and reversed left context (``before``) of each repeated anchor, limited to its windows."""

    def extract_contexts(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            occurrences = batch["places"].flatten()
            bounds = zip(
                *(
                    occurrences.field(name).to_numpy().tolist()
                    for name in ("start", "at", "end")
                )
            )
            counts = pc.list_value_length(batch["places"]).to_numpy()
            contexts = {"suffix": [], "before": []}
            for text, count in zip(iter_utf8_bytes(batch["text"]), counts):
                words = text.split()
                for _, (start, anchor_pos, end) in zip(range(count), bounds):
                    # End every word with a space so that strings sharing a word prefix sort next to each other.
                    contexts["suffix"].append(b" ".join([*words[anchor_pos:end], b""]))
                    contexts["before"].append(
                        b" ".join([*words[start:anchor_pos][::-1], b""])
                    )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(np.repeat(np.arange(len(batch)), counts)),
                    **{
                        name: occurrences.field(name)
                        for name in ("block", "is_split", "at")
                    },
                    **{
                        name: pa.array(values, pa.string())
                        for name, values in contexts.items()
                    },
                }
            )

    num_blocks = F.ceil(F.col("count") / settings.block_rows)
    block_id = F.xxhash64("anchor", F.pmod(F.xxhash64("key", "at"), num_blocks))
    occurrence = F.struct(
        block_id.alias("block"),
        (num_blocks > 1).alias("is_split"),
        "start",
        "at",
        "end",
    )
    repeated_anchors = materialize(
        anchors.groupBy("anchor").count().where("count > 1"), "repeated-anchors"
    )
    anchors_with_counts = salted_join(
        anchors, repeated_anchors, "anchor", ["key", "at"], sizes=repeated_anchors
    )
    occurrences_by_doc = anchors_with_counts.groupBy("key").agg(
        F.collect_set(occurrence).alias("places")
    )
    schema = f"key {KEY_TYPE}, block bigint, is_split boolean, at int, suffix string, before string"
    return map_batches(docs.join(occurrences_by_doc, "key"), extract_contexts, schema)


def _find_repeated_spans(settings: SubstringDedupConfig, batches: Batches) -> Batches:
    """Yield the first- and later-occurrence spans of repeats within each block, plus cross-block candidates."""
    for block in align_batches_to_groups(batches, "block"):
        first, repeated, later = _extend_matches(block, settings)
        anchor_pos = block["at"].to_numpy().astype(np.int64)
        for is_later, window_mask in ((True, later), (False, first & repeated)):
            rows = np.flatnonzero(window_mask.any(axis=1))
            start = anchor_pos[rows] - (
                settings.choices - 1 - window_mask[rows, ::-1].argmax(axis=1)
            )
            end = (
                anchor_pos[rows] - window_mask[rows].argmax(axis=1) + settings.min_words
            )
            match_columns = np.full(len(rows), is_later), pa.nulls(
                len(rows), pa.binary()
            )
            yield pa.record_batch(
                [block["key"].take(rows), start, end, *match_columns], _SPAN_COLUMNS
            )
        yield _cross_block_candidates(
            block,
            first & block["is_split"].to_numpy(zero_copy_only=False)[:, None],
            settings,
        )


def _cross_block_candidates(
    block: pa.RecordBatch, window_mask: np.ndarray, settings: SubstringDedupConfig
) -> pa.RecordBatch:
    """Return a span with a 128-bit digest for each window that may also occur in other blocks."""
    digests = []
    for row in np.flatnonzero(window_mask.any(axis=1)):
        before, suffix = (
            block[name][row].as_buffer().to_pybytes().split()
            for name in ("before", "suffix")
        )
        words, starts = (
            before[::-1] + suffix,
            (len(before) - np.flatnonzero(window_mask[row])).tolist(),
        )
        digests += (
            xxh3_128_digest(b" ".join(words[start : start + settings.min_words]))
            for start in starts
        )
    rows, left_offsets = np.nonzero(window_mask)
    start = block["at"].to_numpy()[rows] - left_offsets
    match_columns = np.zeros(len(rows), bool), pa.array(digests, pa.binary())
    return pa.record_batch(
        [block["key"].take(rows), start, start + settings.min_words, *match_columns],
        _SPAN_COLUMNS,
    )


def _resolve_cross_block_spans(spans: DataFrame) -> DataFrame:
    """Keep already resolved spans and the candidates whose digest also occurs in another block.

    Resolved spans have a null digest and are partitioned by position, so they are not compared with unrelated spans.
    """
    position = F.struct("key", "start")
    is_resolved = F.isnull("window")
    window_spec = Window.partitionBy("window", F.when(is_resolved, position))
    earliest = F.min(position).over(window_spec)
    latest = F.max(position).over(window_spec)
    flags = {
        "is_later": F.col("is_later") | (position != earliest),
        "is_repeated": is_resolved | (earliest != latest),
    }
    return spans.withColumns(flags).where("is_repeated")


def _adjacent_prefix_lengths(
    strings: pa.Array, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's word count and its longest common prefix (LCP) with the previous string, in words."""
    words, _ = split_words(strings)
    lengths = np.diff(words.offsets)
    word_ids = np.full((len(strings), max_words + 1), -1, np.int32)
    word_ids[np.arange(max_words + 1) < lengths[:, None]] = words.values
    return lengths, np.append(
        0, ((word_ids[1:] != word_ids[:-1]) | (word_ids[1:] < 0)).argmax(axis=1)
    )


def _extend_matches(
    block: pa.RecordBatch, settings: SubstringDedupConfig
) -> np.ndarray:
    """Return three masks by sorted suffix and window: first occurrence in the block, repeated, and later occurrence.

    Two suffixes share the window starting ``left`` words before their anchors if every adjacent pair between them has
    an LCP of at least ``left`` in left-context order, and an LCP covering the rest of the window in suffix order.
    """
    corpus_rank = _dense_ranks(
        np.stack(
            [column.to_numpy() for column in (*block["key"].flatten(), block["at"])]
        )
    )
    right_lengths, right_lcp = _adjacent_prefix_lengths(
        block["suffix"], settings.min_words
    )
    left_order = pc.sort_indices(block["before"]).to_numpy()
    left_lengths, left_lcp = _adjacent_prefix_lengths(
        block["before"].take(left_order), settings.min_words
    )
    left_rank = np.argsort(left_order)

    first, repeated, later = masks = np.zeros((3, len(block), settings.choices), bool)
    for left in range(settings.choices):
        right = settings.min_words - left
        rows = np.flatnonzero(
            (left_lengths[left_rank] >= left) & (right_lengths >= right)
        )
        run_keys = (
            np.cumsum(right_lcp < right)[rows] * (len(block) + 1)
            + np.cumsum(left_lcp < left)[left_rank[rows]]
        )
        window_ids = np.unique(run_keys, return_inverse=True)[1]
        min_rank = np.full(len(rows), len(block))
        np.minimum.at(min_rank, window_ids, corpus_rank[rows])
        first[rows, left] = corpus_rank[rows] == min_rank[window_ids]
        later[rows, left] = corpus_rank[rows] > min_rank[window_ids]
        repeated[rows, left] = (
            np.bincount(window_ids, later[rows, left])[window_ids] > 0
        )
    return masks


def _dense_ranks(columns: np.ndarray) -> np.ndarray:
    order = np.lexsort(columns[::-1])
    ranks = np.zeros(len(order), np.int64)
    ranks[order[1:]] = np.cumsum(
        (columns[:, order[1:]] != columns[:, order[:-1]]).any(axis=0)
    )
    return ranks


def _remove_spans_from_batches(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        rows = list(
            map(
                _remove_spans,
                iter_utf8_bytes(batch["text"]),
                batch["spans"].to_pylist(),
            )
        )
        yield pa.RecordBatch.from_pylist(rows, _DEDUP_RESULT_SCHEMA).add_column(
            0, "doc_id", batch["doc_id"]
        )


def _remove_spans(text: bytes, spans: list[dict] | None) -> dict:
    """Remove the words in later-occurrence spans, with their trailing whitespace, and return the result row."""
    if not spans:
        return dict(
            zip(_DEDUP_RESULT_SCHEMA.names, (len(text.split()), 0, 0, [], text))
        )
    words = _WORD_AND_SPACE.findall(text)
    repeated, later = np.zeros((2, len(words)), bool)
    for span in spans:
        repeated[span["start"] : span["end"]] = True
        later[span["start"] : span["end"]] |= span["is_later"]
    removed = list(
        map(
            tuple,
            np.flatnonzero(np.diff(later, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist(),
        )
    )
    deduped_text = text[: len(text) - len(text.lstrip())] + b"".join(
        compress(words, (~later).tolist())
    )
    return dict(
        zip(
            _DEDUP_RESULT_SCHEMA.names,
            (len(words), repeated.sum(), later.sum(), removed, deduped_text),
        )
    )
