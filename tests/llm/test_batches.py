from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.helpers import words_of
from tradequay.llm.batches import split_batches, align_batches_to_groups
from tradequay.llm.words import KarpRabin, CachedWordEncoder

no_deadline = settings(deadline=None)


@no_deadline
@given(st.lists(st.integers(-2, 3)), st.integers(1, 4))
def test_aligned_batches_preserve_rows_and_do_not_split_groups(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batch_keys = [
        batch["key"].to_pylist()
        for batch in align_batches_to_groups(table.to_batches(batch_size), "key")
    ]
    assert sum(batch_keys, []) == sorted(keys)
    assert all(previous[-1] < current[0] for previous, current in pairwise(batch_keys))


def test_split_batches_limits_size_without_splitting_rows():
    batch = pa.record_batch({"text": ["aa", "", "bb", "c" * 50, "d"]})
    assert [
        chunk["text"].to_pylist() for chunk in split_batches([batch], "text", 4)
    ] == [["aa", "", "bb"], ["c" * 50], ["d"]]


@no_deadline
@given(st.lists(st.lists(st.text("ab é\n\x0b\x1c"), min_size=1), max_size=4))
def test_word_encoder_output_is_unaffected_by_cache_eviction(batches):
    encoder = CachedWordEncoder(
        lambda words: [list(map(ord, word)) for word in words], np.uint16, max_words=2
    )
    for texts in batches:
        values, offsets = encoder(pa.array(["skipped", *texts])[1:])
        decoded = [
            "".join(map(chr, values[start:end])) for start, end in pairwise(offsets)
        ]
        assert decoded == ["".join(words_of(text)) for text in texts]


@no_deadline
@given(st.lists(st.sampled_from([3**39, 5**27, 7**22]), max_size=30), st.integers(1, 5))
def test_rolling_hashes_match_iff_windows_are_equal(values, window_size):
    hashes = KarpRabin(np.array(values, np.uint64)).windows(window_size).tolist()
    windows = [
        tuple(values[start : start + window_size])
        for start in range(len(values) - window_size + 1)
    ]
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )
