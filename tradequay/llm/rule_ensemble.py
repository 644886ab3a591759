"""A quality classifier made of a few readable rules, after Friedman and Popescu's rule ensembles (2008).

Shallow boosted trees are grown over text statistics, every path from a root becomes a conjunctive rule, and a lasso
logistic fit keeps the few rules that matter. Fitting uses a bounded sample. The model is then one column expression,
so scoring the corpus is a scan without Python or a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradequay.llm.documents import (
    sample_labelled_documents,
    bind_once,
    select_texts,
    with_expensive_column,
)
from tradequay.llm.text_statistics import text_statistics

# Each feature is one of the text's counts, divided by another if one is named.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}
_FEATURE_NAMES = list(FEATURES)


@dataclass(frozen=True)
class TrainingConfig:
    """``max_examples`` bounds the labelled rows that are learned from. A greater ``penalty`` leaves fewer rules."""

    max_examples: int = 20_000
    trees: int = 40
    depth: int = 3
    min_leaf: int = 3
    shrinkage: float = 0.2
    penalty: float = 0.001
    seed: int = 0


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, value):
        """The test, on a column or on an array of values."""
        return value > self.threshold if self.above else value <= self.threshold


Conjunction = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """The log odds of good quality are the intercept plus the weights of the rules that hold."""

    intercept: float
    weights: dict[Conjunction, float]

    def __str__(self) -> str:
        rules = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.3f}", *rules])

    def score(self, features: Column) -> Column:
        terms = (
            F.when(
                reduce(and_, (test.holds(features[test.feature]) for test in rule)),
                weight,
            ).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def fit_rule_ensemble(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> RuleEnsemble:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1); rows with another or no value are ignored.

    Every label row is an example, so a repeated label weighs twice and conflicting ones both count.
    Without examples of both kinds there are no rules, and every text gets the smoothed share of good examples.
    """
    known = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    sample = _with_features(
        sample_labelled_documents(select_texts(docs), known, training.max_examples)
    ).select("features.*", "quality")
    examples = (
        sample.orderBy(F.xxhash64(*sample.columns))
        .limit(training.max_examples)
        .toArrow()
    )
    values = np.column_stack([examples[name].to_numpy() for name in _FEATURE_NAMES])
    good = examples["quality"].to_numpy().astype(float)
    prior = float(np.log((good.sum() + 1) / (len(good) - good.sum() + 1)))
    rules = (
        _deduplicate_rules(_boosted_paths(values, good, training), values)
        if 0 < good.sum() < len(good)
        else []
    )
    if not rules:
        return RuleEnsemble(prior, {})
    design = np.column_stack([_rule_mask(rule, values) for rule in [(), *rules]])
    intercept, *weights = _fit_lasso_logistic(design, good, training.penalty).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """``doc_id`` and a ``score`` from 0 to 1 that depends on the text alone. An empty text has all features 0."""
    return _with_features(select_texts(docs)).select(
        "doc_id", model.score(F.col("features")).alias("score")
    )


def _with_features(docs: DataFrame) -> DataFrame:
    def ratios(counts: Column) -> Column:
        return F.struct(
            *(
                (
                    counts[count] / (F.greatest(counts[per], F.lit(1)) if per else 1)
                ).alias(name)
                for name, (count, per) in FEATURES.items()
            )
        )

    return with_expensive_column(
        docs, "features", bind_once(text_statistics(F.col("text")), ratios)
    )


def _rule_mask(rule: Conjunction, values: np.ndarray) -> np.ndarray:
    tests = (test.holds(values[:, _FEATURE_NAMES.index(test.feature)]) for test in rule)
    return reduce(and_, tests, np.ones(len(values), bool))


def _boosted_paths(
    values: np.ndarray, good: np.ndarray, training: TrainingConfig
) -> Iterator[Conjunction]:
    """The path to every node of trees that each fit the residual on half of the rows and of the features."""
    random = np.random.default_rng(training.seed)
    residual = good - good.mean()
    for _ in range(training.trees):
        in_bag = random.random(len(good)) < 0.5
        features = random.choice(
            len(_FEATURE_NAMES), (len(_FEATURE_NAMES) + 1) // 2, replace=False
        )
        open_paths: list[Conjunction] = [()]
        while open_paths:
            path = open_paths.pop()
            covered = _rule_mask(path, values)
            rows = covered & in_bag
            may_grow = len(path) < training.depth
            split = may_grow and _best_split(
                values[rows], residual[rows], features, training.min_leaf
            )
            if split:
                children = [(*path, split), (*path, split._replace(above=True))]
                open_paths += children
                yield from children
            elif rows.any():
                residual[covered] -= training.shrinkage * residual[rows].mean()


def _best_split(
    values: np.ndarray, residual: np.ndarray, features: np.ndarray, min_leaf: int
) -> Condition | None:
    """The test, midway between two values, that lowers the squared error most."""
    count = len(residual)
    if count < 2 * min_leaf:
        return None
    order = np.argsort(values[:, features], axis=0)
    ordered = np.take_along_axis(values[:, features], order, axis=0)
    below = np.arange(1, count)[:, None]
    gain = (
        np.cumsum(residual[order] - residual.mean(), axis=0)[:-1] ** 2
        * count
        / (below * (count - below))
    )
    gain *= (ordered[1:] > ordered[:-1]) & (
        np.minimum(below, count - below) >= min_leaf
    )
    row, column = np.unravel_index(gain.argmax(), gain.shape)
    if gain[row, column] < 1e-9:
        return None
    return Condition(
        _FEATURE_NAMES[features[column]],
        False,
        float(ordered[row : row + 2, column].mean()),
    )


def _deduplicate_rules(
    rules: Iterator[Conjunction], values: np.ndarray
) -> list[Conjunction]:
    """The shortest rule for each way of dividing the examples in two."""
    shortest: dict[bytes, Conjunction] = {}
    for rule in sorted(rules, key=len):
        covered = _rule_mask(rule, values)
        shortest.setdefault(np.packbits(covered ^ covered[0]).tobytes(), rule)
    return list(shortest.values())


def _fit_lasso_logistic(
    design: np.ndarray, good: np.ndarray, penalty: float
) -> np.ndarray:
    """Proximal Newton steps on the mean log loss plus an L1 penalty that spares the first column, the intercept."""
    patterns = np.packbits(np.column_stack([design, good > 0]), axis=1)
    _, rows, counts = np.unique(patterns, axis=0, return_index=True, return_counts=True)
    design, good, share = design[rows].astype(float), good[rows], counts / counts.sum()
    penalties = np.r_[0.0, np.full(design.shape[1] - 1, penalty)]

    def loss(weights: np.ndarray) -> float:
        margin = design @ weights
        return share @ (np.logaddexp(0, margin) - good * margin) + penalties @ np.abs(
            weights
        )

    weights = np.zeros(design.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-design @ weights))
        curvature = design.T @ (
            design * (share * np.maximum(chance * (1 - chance), 1e-5))[:, None]
        )
        step = (
            _coordinate_descent(
                weights, design.T @ (share * (chance - good)), curvature, penalties
            )
            - weights
        )
        best = min((weights + step / 2**halvings for halvings in range(6)), key=loss)
        if loss(weights) - loss(best) < 1e-7:
            break
        weights = best
    return weights


def _coordinate_descent(
    start: np.ndarray, slope: np.ndarray, curvature: np.ndarray, penalties: np.ndarray
):
    """The minimum of a penalized quadratic, given by its slope and curvature at ``start``."""
    weights, slope = start.copy(), slope.copy()
    for _ in range(100):
        before = weights.copy()
        for index in np.flatnonzero((weights != 0) | (np.abs(slope) > penalties)):
            pull = weights[index] * curvature[index, index] - slope[index]
            moved = (
                np.sign(pull)
                * max(abs(pull) - penalties[index], 0)
                / curvature[index, index]
            )
            slope += curvature[index] * (moved - weights[index])
            weights[index] = moved
        if np.abs(weights - before).max() < 1e-4:
            break
    return weights
