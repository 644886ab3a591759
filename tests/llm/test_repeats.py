import random
from collections import Counter

import pytest

from tests.helpers import to_multiset
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    words_of,
)
from tradequay.llm.repeats import SubstringDedupConfig, remove_repeated_substrings


def reference_repeats(texts: list, ngram_size: int) -> list[tuple]:
    """Return each text's repeated word count and word positions to remove, by enumerating all n-grams."""
    tokenized = list(map(words_of, texts))
    ngrams_by_doc = [
        [
            tuple(words[pos : pos + ngram_size])
            for pos in range(len(words) - ngram_size + 1)
        ]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    seen = set()
    results = []
    for ngrams in ngrams_by_doc:
        repeated, removed = set(), set()
        for pos, ngram in enumerate(ngrams):
            repeated.update(range(pos, pos + ngram_size) if counts[ngram] > 1 else ())
            removed.update(range(pos, pos + ngram_size) if ngram in seen else ())
            seen.add(ngram)
        results.append((len(repeated), removed))
    return results


@pytest.mark.parametrize(
    "settings",
    [
        SubstringDedupConfig(8, 2),
        SubstringDedupConfig(8, 2, block_rows=7),
        SubstringDedupConfig(5, 5),
        SubstringDedupConfig(12, 1),
    ],
    ids=str,
)
def test_finds_every_repeated_ngram(spark, settings):
    rng = random.Random(3)
    # Sort order edge case: one word is a prefix of another whose next character sorts before the space.
    vocabulary = ["a ", "a\x01 ", "é\n", "ab  "]
    passages = [
        "".join(rng.choices(vocabulary, k=rng.randint(2, 14))) for _ in range(60)
    ]
    texts = [
        *("".join(rng.choices(passages, k=rng.randint(0, 7))) for _ in range(90)),
        *EDGE_CASE_TEXTS,
        "x " * 40,
    ]
    result = collect_by_doc_id(
        remove_repeated_substrings(documents(spark, texts), settings)
    )
    for doc_id, (n_repeated, removed) in enumerate(
        reference_repeats(texts, settings.min_words)
    ):
        row, words = result[doc_id], words_of(texts[doc_id])
        assert {pos for span in row.removed for pos in range(*span)} == removed
        assert (row.n_words, row.n_repeated_words, row.n_removed_words) == (
            len(words),
            n_repeated,
            len(removed),
        )
        assert words_of(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]


def test_deduplicates_50_word_spans_keeping_first_and_ignores_49_word_spans(spark):
    long_span = generate_text(0, 50)
    short_span = generate_text(1, 49)
    filler = generate_text(2, 60_000)
    rows = [
        (3, f" start\n{long_span} end {short_span}"),
        (1, f"{short_span} {filler} {long_span}"),
        (None, long_span),
    ]
    expected = [(3, f" start\nend {short_span}"), rows[1], rows[1], (None, "")]
    assert to_multiset(
        remove_repeated_substrings(documents(spark, [*rows, rows[1]])).select(
            "doc_id", "text"
        )
    ) == to_multiset(expected)
