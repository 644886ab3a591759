"""Encode batches of texts as integer arrays: token ids, word hashes or word n-gram hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradequay.llm.batches import lengths_to_offsets, concat_ranges

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


class Sequences(NamedTuple):
    """A ragged array with one integer sequence per text; text ``i`` maps to ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start positions of all windows of ``window_size`` values that fit within a single text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - window_size + 1, 0)
        )


def split_words(strings: pa.Array) -> tuple[Sequences, pa.Array]:
    """Split texts on ASCII whitespace and return the dictionary-encoded word ids along with the vocabulary."""
    split = pc.ascii_split_whitespace(strings)
    words = split.flatten()
    empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
    offsets = split.offsets.to_numpy()
    encoded = words.dictionary_encode()
    word_ids = Sequences(
        np.delete(encoded.indices.to_numpy(), empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )
    return word_ids, encoded.dictionary


class CachedWordEncoder:
    """Encode texts as integers word by word, caching the encoding of each distinct word.

    The cache is bounded: above ``max_words`` it evicts the most recently added half, which tends to hold rarer words.
    """

    def __init__(
        self,
        code: Callable[[list[str]], Iterable[Sequence[int]]],
        dtype: type,
        max_words: int = 500_000,
        split: Callable[[pa.Array], tuple[Sequences, pa.Array]] = split_words,
    ):
        self._code = code
        self._max_words = max_words
        self._split = split
        self._slots: dict[str, int] = {}
        self._characters = 0
        self._values = np.empty(0, dtype)
        self._offsets = np.zeros(1, np.int64)

    def __call__(self, strings: pa.Array) -> Sequences:
        word_ids, vocabulary = self._split(strings)
        slots = self._slots_of(vocabulary.to_numpy(zero_copy_only=False).tolist())
        starts = self._offsets[slots]
        lengths = (self._offsets[slots + 1] - starts)[word_ids.values]
        return Sequences(
            self._values[concat_ranges(starts[word_ids.values], lengths)],
            lengths_to_offsets(lengths)[word_ids.offsets],
        )

    def _forget(self) -> None:
        self._slots = dict(islice(self._slots.items(), len(self._slots) // 2))
        self._characters = sum(map(len, self._slots))
        self._offsets = self._offsets[: len(self._slots) + 1]
        self._values = self._values[: self._offsets[-1]]

    def _slots_of(self, words: list[str]) -> np.ndarray:
        while max(len(self._slots), self._characters // 16) > self._max_words:
            self._forget()
        slots = np.fromiter(
            map(self._slots.get, words, repeat(-1)), np.int64, len(words)
        )
        miss_indices = np.flatnonzero(slots < 0)
        slots[miss_indices] = np.arange(len(miss_indices)) + len(self._slots)
        uncached_words = [words[index] for index in miss_indices.tolist()]
        codes, end_offsets = [], []
        for word_codes in self._code(uncached_words):
            codes += word_codes
            end_offsets.append(len(codes))
        self._slots.update(zip(uncached_words, slots[miss_indices].tolist()))
        self._characters += sum(map(len, uncached_words))
        self._offsets = np.append(
            self._offsets, len(self._values) + np.array(end_offsets, np.int64)
        )
        self._values = np.append(self._values, np.array(codes, self._values.dtype))
        return slots


class KarpRabin:
    """Rolling polynomial hashes, modulo 2 ** 64, of all windows in a sequence of word hashes."""

    def __init__(self, word_hashes: np.ndarray):
        self._sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(
            word_hashes * np.cumprod(np.full(len(word_hashes), _BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._shifts = np.cumprod(np.full(len(word_hashes), _INVERSE_BASE, np.uint64))

    def windows(self, window_size: int) -> np.ndarray:
        window_sums = self._sums[window_size:] - self._sums[:-window_size]
        return window_sums * self._shifts[: len(window_sums)]
