from collections import Counter

import numpy as np
import pytest

from tests.helpers import make_df
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, generate_text
from tradequay.llm.domains import OTHER, fit_domain_classifier
from tradequay.llm.mixing import (
    MissedTargetWarning,
    MixtureConfig,
    fit_rates,
    resample_to_mixture,
    plan_mixture,
)

# Synthetic languages with disjoint consonant sets.
DOMAIN_ALPHABETS = {"x": "bdfg", "y": "klmn", "z": "prst"}


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (name, generate_text(seed, 200, letters))
        for name, letters in DOMAIN_ALPHABETS.items()
        for seed in range(5)
    ]
    labelled_df = make_df(
        spark, "domain string, text string", [*rows, (None, "unlabelled"), ("x", None)]
    )
    return fit_domain_classifier(labelled_df, ["x", "y", "unseen"])


def fit_sampling_rates(
    spark, tokens: np.ndarray, posteriors: np.ndarray, config: MixtureConfig
) -> np.ndarray:
    df = make_df(
        spark,
        "n_tokens bigint, posterior array<double>",
        list(zip(tokens.tolist(), posteriors.tolist())),
    )
    rates = fit_rates(df, tuple("xyz")[: posteriors.shape[1]], config)
    return np.array(
        [rate for (rate,) in df.select(rates.of(df.posterior).rate).collect()]
    )


def test_posterior_reflects_domain_proportions_of_mixed_text(classifier):
    assert classifier.domains == ("x", "y", OTHER)
    text = f"{generate_text(10, 900, DOMAIN_ALPHABETS['x'])} {generate_text(11, 300, DOMAIN_ALPHABETS['z'])}"
    assert classifier.posterior(text.encode()) == pytest.approx(
        [0.75, 0, 0.25], abs=0.02
    )
    assert classifier.posterior(b"") == pytest.approx([1 / 3] * 3)


def test_expected_totals_meet_targets_under_soft_membership(spark):
    rng = np.random.default_rng(0)
    tokens = rng.integers(0, 500, 300)
    posteriors = rng.dirichlet([0.9, 0.3, 0.3], 300)
    rates = fit_sampling_rates(
        spark,
        tokens,
        posteriors,
        MixtureConfig({"x": 2, "y": 5, "z": 3}, tokens=50_000, tolerance=1e-3),
    )
    assert (rates * tokens) @ posteriors == pytest.approx(
        [10_000, 25_000, 15_000], abs=100
    )
    assert rates.min() == 0 and rates.max() <= 4


def test_infeasible_target_warns_and_clips_rates_to_bounds(spark):
    with pytest.warns(
        MissedTargetWarning, match="out of reach: x 450 for 450, y 200 for 450"
    ):
        rates = fit_sampling_rates(
            spark,
            np.array([900, 100, 50]),
            np.eye(3),
            MixtureConfig({"x": 1, "y": 1}, tokens=900, max_rate=2),
        )
    assert rates == pytest.approx([0.5, 2, 0])


def test_totals_match_bounded_least_squares_and_unconverged_fit_warns(spark):
    rng = np.random.default_rng(1)
    tokens = rng.integers(1, 500, 40)
    posteriors = rng.dirichlet([1.5, 0.5, 0.4], 40)
    design = tokens[:, None] * posteriors
    targets = np.array([1_000, 4_000, 5_000])
    available = design.sum(axis=0)
    reference_rates = np.ones(40)
    for row in list(range(40)) * 500:
        gradient = design[row] @ ((reference_rates @ design - targets) / available)
        reference_rates[row] = np.clip(
            reference_rates[row] - gradient / (design[row] @ (design[row] / available)),
            0,
            2,
        )

    weights = dict(zip("xyz", targets))
    with pytest.warns(MissedTargetWarning, match="out of reach"):
        rates = fit_sampling_rates(
            spark,
            tokens,
            posteriors,
            MixtureConfig(weights, tokens=10_000, max_rate=2, tolerance=1e-3),
        )
    assert rates @ design == pytest.approx(reference_rates @ design, abs=30)
    with pytest.warns(MissedTargetWarning, match="in 2 steps"):
        fit_sampling_rates(
            spark, tokens, posteriors, MixtureConfig(weights, max_steps=2)
        )


def test_default_token_budget_is_limited_by_scarcest_domain(spark):
    rates = fit_sampling_rates(
        spark,
        np.array([900, 100]),
        np.eye(2),
        MixtureConfig({"x": 3, "y": 1, "absent": 9}, max_rate=1),
    )
    assert rates == pytest.approx([1 / 3, 1])


def test_negligible_domain_is_ignored_but_rare_domain_meets_target_share(spark):
    config = MixtureConfig({"x": 1, "y": 1}, max_rate=1)
    assert fit_sampling_rates(
        spark, np.array([1_000]), np.array([[0.999, 0.001]]), config
    ) == pytest.approx([1], abs=0.01)
    assert fit_sampling_rates(
        spark, np.array([9_900, 100]), np.eye(2), config
    ) == pytest.approx([1 / 99, 1])


def test_rates_default_to_one_when_no_weighted_domain_is_present(spark):
    assert fit_sampling_rates(
        spark, np.array([900, 100]), np.eye(2), MixtureConfig({"absent": 1})
    ).tolist() == [1, 1]


def test_resampled_corpus_matches_target_shares_and_plan(spark, classifier):
    docs = documents(
        spark,
        [
            *(
                generate_text(n, 30, DOMAIN_ALPHABETS["xxxxxxxyyz"[n % 10]])
                for n in range(3_000)
            ),
            *EDGE_CASE_TEXTS,
        ],
    )
    config = MixtureConfig({"x": 0.5, "y": 0.5})
    plan = plan_mixture(docs, classifier, config).collect()
    tokens_by_domain = Counter()
    for row in plan:
        tokens_by_domain[row.domain] += row.copies * row.n_tokens
    assert [
        tokens_by_domain[name] / 90_000 for name in classifier.domains
    ] == pytest.approx([0.5, 0.5, 0], abs=0.02)
    sampled_counts = Counter(
        row.doc_id
        for row in resample_to_mixture(
            docs.repartition(5), classifier, config
        ).collect()
    )
    assert sampled_counts == Counter({row.doc_id: row.copies for row in plan})


def test_ties_resolve_to_first_domain_and_duplicates_are_counted_and_sampled_identically(
    spark, classifier
):
    rows = [
        (1, ""),
        *[(2, generate_text(2, 300, DOMAIN_ALPHABETS["x"]))] * 3,
        (3, generate_text(3, 300, DOMAIN_ALPHABETS["y"])),
    ]
    plan = plan_mixture(
        documents(spark, rows), classifier, MixtureConfig({"x": 1, "y": 1})
    )
    empty_row, *duplicate_rows, unique_row = plan.orderBy("doc_id").collect()
    assert (empty_row.domain, empty_row.n_tokens) == (
        "x",
        0,
    ) and duplicate_rows == duplicate_rows[:1] * 3
    assert (duplicate_rows[0].rate, unique_row.rate) == pytest.approx(
        (2 / 3, 2), abs=0.05
    )
