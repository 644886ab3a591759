"""Soft domain classification of texts, using naive Bayes over hashed byte trigrams.

Naive Bayes is almost always overconfident on a whole text, so short chunks are classified independently and their
posteriors averaged. The result is the probability that a random position in the text belongs to each domain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.llm.batches import (
    Batches,
    map_batches,
    ship_package_to_executors,
    iter_utf8_bytes,
)
from tradequay.llm.documents import text_or_empty

OTHER = "(other)"
POSTERIOR_DECIMALS = 3

_BUCKET_BITS = 14
_CHUNK_BYTES = 128


@dataclass(frozen=True, eq=False)
class DomainClassifier:
    """A naive Bayes model. ``log_likelihood`` has one row per domain and one column per trigram hash bucket."""

    domains: tuple[str, ...]
    log_likelihood: np.ndarray

    def posterior(self, text: bytes) -> np.ndarray:
        """Return the probability of each domain. The distribution is uniform for an empty text."""
        buckets = _hash_trigrams(text)
        if not len(buckets):
            return np.full(len(self.domains), 1 / len(self.domains))
        chunk_starts = np.arange(0, len(buckets), _CHUNK_BYTES)
        scores = np.add.reduceat(
            self.log_likelihood.take(buckets, axis=1), chunk_starts, axis=1
        )
        odds = np.exp(scores - scores.max(axis=0))
        return (
            (odds / odds.sum(axis=0))
            @ np.minimum(len(buckets) - chunk_starts, _CHUNK_BYTES)
            / len(buckets)
        )

    def membership(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct column of ``n_tokens`` (the whitespace-delimited word count) and the rounded ``posterior``."""

        def classify(texts: pa.Array) -> pa.Array:
            token_counts = [len(content.split()) for content in iter_utf8_bytes(texts)]
            posteriors = [
                self.posterior(content).round(POSTERIOR_DECIMALS)
                for content in iter_utf8_bytes(texts)
            ]
            fields = pa.array(token_counts, pa.int64()), pa.array(
                posteriors, pa.list_(pa.float64())
            )
            return pa.StructArray.from_arrays(fields, ["n_tokens", "posterior"])

        ship_package_to_executors(spark)
        return F.arrow_udf(classify, "n_tokens bigint, posterior array<double>")(text)


def fit_domain_classifier(
    labelled_docs: DataFrame, domains: Sequence[str]
) -> DomainClassifier:
    """Fit a classifier on the trigram counts of ``labelled_docs`` (``text``, ``domain``), ignoring null domains.

    Labels outside ``domains`` are pooled as ``OTHER``, so the caller controls the model size. Domains with no training
    text are omitted. If there is no training text at all, everything is classified as ``OTHER``.
    """
    class_names = [*domains, OTHER]
    domain_to_index = {name: index for index, name in enumerate(domains)}
    shape = (len(class_names), 1 << _BUCKET_BITS)

    def count_trigrams(batches: Batches) -> Batches:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for domain, text in zip(
                batch["domain"].to_pylist(), iter_utf8_bytes(batch["text"])
            ):
                np.add.at(
                    counts[domain_to_index.get(domain, -1)], _hash_trigrams(text), 1
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    examples = labelled_docs.where("domain IS NOT NULL").select(
        F.col("domain").cast("string"), text_or_empty().alias("text")
    )
    partial_counts = map_batches(examples, count_trigrams, "cell bigint, count bigint")
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(shape)
    totals.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    observed_classes = np.flatnonzero(totals.any(axis=1)).tolist() or [len(domains)]
    smoothed = totals[observed_classes] + 0.1
    likelihood = smoothed / smoothed.sum(axis=1, keepdims=True)
    return DomainClassifier(
        tuple(class_names[index] for index in observed_classes),
        np.log(likelihood).astype(np.float32),
    )


def _hash_trigrams(text: bytes) -> np.ndarray:
    codes = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.uint32)
    return (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(
        0x9E3779B1
    ) >> 32 - _BUCKET_BITS
