"""Compute text statistics as a single column expression. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradequay.llm.documents import WORD_PATTERN, bind_once, total

REPEAT_WINDOW = 8


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Lines without any words are ignored.

    ``n_repeat_words`` counts the words covered by 8-grams that occur more than once, including the first occurrence.
    ``n_stutters`` counts the words that equal the previous word. Words and n-grams are compared by 64-bit hash.
    """

    def build_counts(words: Column, hashes: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(hashes),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(hashes)),
            "n_stutters": F.size(
                F.filter(
                    hashes,
                    lambda word_hash, index: word_hash == F.get(hashes, index - 1),
                )
            ),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
            "n_exclamations": F.octet_length(text)
            - F.octet_length(F.replace(text, F.lit("!"))),
            "n_bullet_lines": F.size(
                F.filter(
                    lines, lambda line: F.substring(F.ltrim(line), 1, 1).isin(*"-*•")
                )
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return F.struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_from_words(words: Column) -> Column:
        all_hashes = F.transform(words, lambda word: F.xxhash64(word))
        return bind_once(
            all_hashes,
            lambda hashes: bind_once(
                all_lines, lambda lines: build_counts(words, hashes, lines)
            ),
        )

    return bind_once(all_words, compute_from_words)


def _count_repeated_words(word_hashes: Column) -> Column:
    def hash_ngram(start: Column) -> Column:
        return F.xxhash64(
            *(word_hashes[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def count_covered(ngrams: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_duplicates, bind_once(_repeated_positions(ngrams), _count_covered_words)
        ).otherwise(0)

    all_ngrams = F.transform(
        F.sequence(F.lit(0), F.size(word_hashes) - REPEAT_WINDOW), hash_ngram
    )
    return F.when(
        F.size(word_hashes) > REPEAT_WINDOW, bind_once(all_ngrams, count_covered)
    ).otherwise(0)


def _repeated_positions(values: Column) -> Column:
    """Return the positions of all values that occur more than once, in ascending order."""

    def keep_adjacent_duplicates(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, index: (entry.value == F.get(entries, index - 1).value)
            | (entry.value == F.get(entries, index + 1).value),
        )

    indexed = F.transform(
        values,
        lambda value, index: F.struct(value.alias("value"), index.alias("position")),
    )
    return F.sort_array(
        bind_once(F.sort_array(indexed), keep_adjacent_duplicates).position
    )


def _count_covered_words(starts: Column) -> Column:
    return total(
        F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
    )
