"""Resample a corpus to target domain weights when a document can belong to several domains.

Document ``i`` with ``n_i`` tokens and posterior ``p_i``, sampled at rate ``r_i``, contributes ``r_i n_i p_ik`` expected
tokens to domain ``k``. The rates minimize the squared residuals between the domain totals and their targets, each
divided by the domain's available tokens, subject to ``0 <= r_i <= max_rate``. They are fitted by accelerated projected
gradient descent.

A rate's per-token gradient is the dot product of its posterior and a short residual vector. Each step is therefore one
aggregation, the list of residual vectors is the entire solver state, and any task can replay it to compute the rates
of its documents. Documents with the same posterior get identical updates, so they are pre-aggregated.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradequay.llm.documents import (
    nested_literal,
    doc_id,
    document_key,
    bind_once,
    unique_column_name,
    total,
    text_or_empty,
    with_expensive_column,
)
from tradequay.llm.domains import DomainClassifier
from tradequay.sources.scratch import materialize

_STEPS_TYPE = "array<struct<gap: array<double>, momentum: double>>"


class MissedTargetWarning(UserWarning):
    """The fitted rates do not meet the domain targets. Use a warnings filter to turn this into an error."""


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture and solver settings. ``weights`` are the domains' shares of ``tokens`` and default to zero.

    ``tokens`` defaults to the corpus size, reduced if needed so that no domain is exhausted at ``max_rate``.
    The fit converges when every domain total is within ``tolerance`` of its target, as a fraction of ``tokens``, or
    when the totals stabilize. It warns if the error still exceeds ``max_miss``, or if it has not converged after
    ``max_steps``.
    """

    weights: Mapping[str, float]
    tokens: float | None = None
    max_rate: float = 4.0
    tolerance: float = 2e-4
    max_miss: float = 0.01
    max_steps: int = 100
    seed: int = 0

    def __post_init__(self):
        if self.max_rate <= 0 or any(weight < 0 for weight in self.weights.values()):
            raise ValueError("max_rate must be positive and no weight negative")


@dataclass(frozen=True, eq=False)
class SamplingRates:
    """Maps a posterior to a sampling rate: from ``start``, apply one projected gradient step per vector in ``gaps``."""

    start: float
    max_rate: float
    gaps: tuple[np.ndarray, ...] = ()
    miss: float = 0.0
    """Largest absolute error between a domain's expected and target tokens, as a fraction of all target tokens."""
    is_settled: bool = True

    def of(self, posterior: Column) -> Column:
        """Return a struct of the final ``rate`` and the lookahead point (``ahead``) for the next gradient."""

        def make_state(rate: Column, lookahead: Column) -> Column:
            return F.struct(rate.alias("rate"), lookahead.alias("ahead"))

        def apply_step(state: Column, step: Column) -> Column:
            gradient = total(
                F.zip_with(posterior, step.gap, lambda prob, residual: prob * residual),
                0.0,
            )
            projected = F.least(
                F.greatest(state.ahead - gradient, F.lit(0.0)),
                F.lit(float(self.max_rate)),
            )
            return bind_once(
                projected,
                lambda rate: make_state(
                    rate, rate + step.momentum * (rate - state.rate)
                ),
            )

        steps = [
            {"gap": residual.tolist(), "momentum": i / (i + 3)}
            for i, residual in enumerate(self.gaps)
        ]
        initial_rate = F.lit(float(self.start))
        return F.aggregate(
            nested_literal(steps, _STEPS_TYPE),
            make_state(initial_rate, initial_rate),
            apply_step,
        )


def fit_rates(
    memberships_df: DataFrame, domains: tuple[str, ...], config: MixtureConfig
) -> SamplingRates:
    """Fit sampling rates to rows of ``n_tokens`` and ``posterior``. Infeasible targets are met as closely as possible.

    A domain that is not the most likely one for any document is treated as absent, and its weight is redistributed
    among the others. If all weighted domains are absent, there is no target to fit and every document is kept once.
    """
    grouped_df = materialize(
        memberships_df.groupBy("posterior").agg(F.sum("n_tokens").alias("n_tokens")),
        "mixing",
    )
    (available_tokens,) = _expected_domain_tokens(grouped_df, len(domains), F.lit(1.0))
    present_domains = {
        row[0]
        for row in grouped_df.where("n_tokens > 0")
        .select(_most_likely_domain(domains))
        .distinct()
        .collect()
    }
    weights = np.array(
        [
            config.weights.get(domain, 0.0) if domain in present_domains else 0.0
            for domain in domains
        ]
    )
    if not weights.any():
        return SamplingRates(1.0, config.max_rate)
    shares = weights / weights.sum()
    max_feasible_tokens = (
        config.max_rate * (available_tokens[shares > 0] / shares[shares > 0]).min()
    )
    token_budget = (
        min(max_feasible_tokens, available_tokens.sum())
        if config.tokens is None
        else config.tokens
    )
    rates = SamplingRates(
        min(token_budget / available_tokens.sum(), config.max_rate), config.max_rate
    )
    totals = lookahead_totals = rates.start * available_tokens
    for _ in range(config.max_steps):
        # This scaling bounds the curvature by 1, so a step size of 1 is safe.
        rates = replace(
            rates,
            gaps=(
                *rates.gaps,
                (lookahead_totals - shares * token_budget)
                / np.maximum(available_tokens, 1e-9),
            ),
        )
        step_df = with_expensive_column(
            grouped_df, "step", rates.of(F.col("posterior"))
        )
        prev_totals, (totals, lookahead_totals) = totals, _expected_domain_tokens(
            step_df, len(domains), F.col("step.rate"), F.col("step.ahead")
        )
        max_error = np.abs(totals - shares * token_budget).max()
        max_change = np.abs(totals - prev_totals).max()
        rates = replace(
            rates,
            miss=max_error / (token_budget or 1),
            is_settled=min(max_error, 10 * max_change)
            <= config.tolerance * token_budget,
        )
        if rates.is_settled:
            break
    if rates.miss > config.max_miss or not rates.is_settled:
        reason = (
            "are out of reach"
            if rates.is_settled
            else f"were not reached in {config.max_steps} steps"
        )
        details = (
            f"{name} {actual:.0f} for {target:.0f}"
            for name, actual, target in zip(domains, totals, shares * token_budget)
        )
        warnings.warn(
            f"the target tokens {reason}: {', '.join(details)}",
            MissedTargetWarning,
            stacklevel=2,
        )
    return rates


def plan_mixture(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Return each document's ``n_tokens``, most likely ``domain``, ``posterior``, ``rate`` and sampled ``copies``.

    An empty text has no tokens and a uniform posterior. Ties resolve to the first domain.
    """
    classified_df = with_expensive_column(
        docs.select("doc_id", "text"), "member", _domain_posterior(docs, classifier)
    )
    memberships_df = materialize(
        classified_df.select(
            doc_id(), _deterministic_uniform(config).alias("draw"), "member.*"
        ),
        "memberships",
    )
    rates = fit_rates(memberships_df, classifier.domains, config)
    posterior = F.col("posterior")
    domain_names = F.lit(list(classifier.domains))
    return memberships_df.withColumn("rate", rates.of(posterior).rate).select(
        "doc_id",
        "n_tokens",
        _most_likely_domain(classifier.domains).alias("domain"),
        F.map_from_arrays(domain_names, posterior).alias("posterior"),
        "rate",
        _copies(F.col("rate"), F.col("draw")).alias("copies"),
    )


def resample_to_mixture(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Emit each row as many times as :func:`plan_mixture` samples it. Text is classified twice to avoid shuffling it."""
    membership_col = unique_column_name(docs, "member")
    copy_col = unique_column_name(docs, "copy")
    classified_df = with_expensive_column(
        docs, membership_col, _domain_posterior(docs, classifier)
    )
    rates = fit_rates(
        classified_df.select(f"{membership_col}.*"), classifier.domains, config
    )
    num_copies = _copies(
        rates.of(F.col(membership_col).posterior).rate, _deterministic_uniform(config)
    )
    return classified_df.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), num_copies))
    ).drop(membership_col, copy_col)


def _domain_posterior(docs: DataFrame, classifier: DomainClassifier) -> Column:
    return classifier.membership(docs.sparkSession, text_or_empty())


def _most_likely_domain(domains: tuple[str, ...]) -> Column:
    return F.lit(list(domains))[
        F.array_position("posterior", F.array_max("posterior")) - 1
    ]


def _expected_domain_tokens(
    grouped_df: DataFrame, num_domains: int, *rates: Column
) -> np.ndarray:
    """Return the expected token count per domain, with one row for each rate column."""
    sums = [
        F.sum(rate * F.col("n_tokens") * F.col("posterior")[i])
        for rate in rates
        for i in range(num_domains)
    ]
    return np.array([value or 0.0 for value in grouped_df.agg(*sums).first()]).reshape(
        len(rates), num_domains
    )


def _deterministic_uniform(config: MixtureConfig) -> Column:
    """Hash the seed and document key to a value in [0, 1), so that a retried task samples the same copies."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), document_key()), 24
    ) / float(2**40)


def _copies(rate: Column, uniform_sample: Column) -> Column:
    return F.floor(rate + uniform_sample).cast("int")
