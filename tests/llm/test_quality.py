import random
import re
import zlib
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from tests.helpers import to_multiset, make_df, get_physical_plan
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    write_table,
    collect_by_doc_id,
    documents,
    generate_text,
    words_of,
)
from tradequay.llm import quality_rules, rule_ensemble
from tradequay.llm.quality_rules import (
    CURRENT_POLICY,
    WEB_POLICY,
    QualityPolicy,
    QualityRule,
)
from tradequay.llm.queries import quality_ledger, quality_scores, read_table
from tradequay.llm.rule_ensemble import (
    FEATURES,
    TrainingConfig,
    fit_rule_ensemble,
    score_quality,
)

CLEAN_TEXT = generate_text(0, 60)
# Each text is built to fail only the quality rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "many_symbols": CLEAN_TEXT.replace(" ", "$ "),
    "odd_word_length": " ".join(word * 4 for word in CLEAN_TEXT.split()),
    "few_letters": " ".join(map(str, range(1000, 1060))),
    "mostly_bullets": "\n".join(f"- {generate_text(seed, 8)}" for seed in range(9)),
    "many_ellipses": "\n".join(f"{generate_text(seed, 8)}..." for seed in range(9)),
    "mostly_repeated_lines": CLEAN_TEXT + "\nread more" * 4,
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "shouting": CLEAN_TEXT.upper(),
    "many_exclamations": CLEAN_TEXT.replace(" ", "! "),
}


def plain_measurements(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_metrics_match_reference_implementation(spark, tmp_path):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], k=length)) for length in range(5, 120)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "x " * 8,
        "x " * 9,
        generate_text(1, 50_000) + " " + generate_text(1, 900),
    ]
    rows = collect_by_doc_id(
        quality_ledger(spark, write_table(documents(spark, texts), tmp_path))
    )
    assert [rows[doc_id][1:7] for doc_id in range(len(texts))] == list(
        map(plain_measurements, texts)
    )
    assert not any(row.kept and row.base_failed for row in rows.values())


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        CLEAN_TEXT,
        f"Title\n{CLEAN_TEXT}\nTitle",
        "TOO SHORT!",
    ]
    return quality_rules.write_ledger(
        documents(spark, texts), str(tmp_path_factory.mktemp("quality") / "ledger")
    )


def test_each_rule_rejects_its_target_defect_and_accepts_clean_text(ledger):
    reasons = [
        row.rejected_by
        for row in quality_rules.apply_policy(ledger).orderBy("doc_id").collect()
    ]
    assert reasons == [
        *LOW_QUALITY_TEXTS,
        "",
        "",
        "too_short,shouting,many_exclamations",
    ]


def test_applies_different_policy_to_stored_bitmask(ledger):
    repeated_title_row = collect_by_doc_id(
        quality_rules.apply_policy(ledger, WEB_POLICY)
    )[len(LOW_QUALITY_TEXTS) + 1]
    assert (
        repeated_title_row.kept,
        repeated_title_row.rejected_by,
        repeated_title_row.policy_version,
    ) == (False, "repeated_lines", 2)


def test_ablation_matches_applying_modified_policy(ledger):
    def collect_kept_docs(rules: QualityRule) -> set:
        evaluated_df = quality_rules.apply_policy(ledger, QualityPolicy(0, rules))
        return set(evaluated_df.where("kept").select("doc_id", "n_words").collect())

    baseline = collect_kept_docs(CURRENT_POLICY.enforced)
    ablations = quality_rules.compute_ablations(ledger).collect()
    assert len(ablations) == len(QualityRule)
    for row in ablations:
        changed = baseline ^ collect_kept_docs(
            CURRENT_POLICY.enforced ^ QualityRule[row.rule.upper()]
        )
        assert (row.docs_changed, row.words_changed) == (
            len(changed),
            sum(doc.n_words for doc in changed),
        )


def test_filter_computes_metrics_once_without_python_udfs_or_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        quality_rules.filter_by_policy(read_table(spark, sample_dir, "documents"))
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("[#*$%&|<>]") == 1


def test_rule_ensemble_is_accurate_on_held_out_labels(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    rows = (
        quality_scores(spark, input_dir)
        .where("held_out")
        .join(read_table(spark, input_dir, "labels"), "doc_id")
        .collect()
    )
    for quality in (0, 1):
        assert (
            fmean(row.predicted == quality for row in rows if row.quality == quality)
            >= 0.97
        )
    assert all(
        zlib.crc32(b"%d" % row.doc_id) % 5 == 0 and row.predicted == (row.score >= 0.3)
        for row in rows
    )


def test_learns_conjunction_with_few_rules(spark):
    def make_text(doc_id: int) -> str:
        text = generate_text(doc_id, 200 if doc_id % 2 else 30)
        return text.upper() if doc_id % 4 > 1 else text

    docs = documents(spark, [make_text(doc_id) for doc_id in range(400)])
    labels = make_df(
        spark,
        "doc_id bigint, quality int",
        [(doc_id, int(doc_id % 4 != 3)) for doc_id in range(300)],
    )
    model = fit_rule_ensemble(docs, labels, TrainingConfig(max_examples=250))
    assert 1 <= len(model.weights) <= 8 and " and " in str(model)
    assert all(
        (row.score > 0.5) == (row.doc_id % 4 != 3)
        for row in score_quality(docs, model).collect()
    )


def test_held_out_labels_and_doc_ids_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(name: str, flip: bool) -> dict:
        labels = [
            (n, (n % 2) ^ (flip and zlib.crc32(b"%d" % n) % 5 == 0)) for n in range(100)
        ]
        labels += [(None, 1), (100, None)]
        write_table(
            make_df(spark, "doc_id bigint, quality int", labels),
            tmp_path / name,
            "labels",
        )
        return collect_by_doc_id(
            quality_scores(spark, write_table(docs, tmp_path / name))
        )

    docs = documents(
        spark,
        [
            *(
                generate_text(n, 30) if n % 2 else generate_text(n, 30).upper()
                for n in range(100)
            ),
            CLEAN_TEXT,
            CLEAN_TEXT,
        ],
    )
    baseline = compute_scores("honest", flip=False)
    assert baseline == compute_scores("flipped", flip=True)
    assert baseline[100].score == baseline[101].score


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_scores_fall_back_to_prior_without_both_classes(spark, labels, score):
    docs = documents(spark, EDGE_CASE_TEXTS)
    model = fit_rule_ensemble(
        docs, make_df(spark, "doc_id bigint, quality int", labels)
    )
    assert to_multiset(score_quality(docs, model).select("score")) == to_multiset(
        [(score,)] * len(EDGE_CASE_TEXTS)
    )


def test_scores_match_reference_and_weights_are_lasso_optimal(spark, tmp_path):
    rng, penalty = random.Random(2), 0.01
    texts = [
        generate_text(n, rng.randint(5, 200)) + " LOUD!" * rng.randrange(30)
        for n in range(300)
    ]
    labels = [
        (n, int((text.count("!") < 15) ^ (rng.random() < 0.15)))
        for n, text in enumerate(texts)
    ]
    # Duplicate and conflicting labels each count as separate training examples.
    labels += [*labels[:40], *((n, 1 - quality) for n, quality in labels[40:60])]
    docs = documents(spark, texts)
    model = fit_rule_ensemble(
        docs,
        make_df(spark, "doc_id bigint, quality int", labels),
        TrainingConfig(penalty=penalty),
    )

    def evaluate_rules(metrics) -> list[bool]:
        features = {
            name: metrics[numerator]
            / (max(metrics[denominator], 1) if denominator else 1)
            for name, (numerator, denominator) in FEATURES.items()
        }
        return [
            all(
                (features[name] > threshold) == above for name, above, threshold in rule
            )
            for rule in model.weights
        ]

    design = np.array(
        list(
            map(
                evaluate_rules,
                sorted(
                    quality_rules.write_ledger(docs, f"{tmp_path}/ledger").collect()
                ),
            )
        )
    )
    weights, (ids, targets) = np.array(list(model.weights.values())), np.array(labels).T
    expected_scores = 1 / (1 + np.exp(-model.intercept - design @ weights))
    assert [
        row.score for row in sorted(score_quality(docs, model).collect())
    ] == pytest.approx(expected_scores)
    gradient = (
        np.column_stack([np.ones(len(ids)), design[ids]]).T
        @ (expected_scores[ids] - targets)
        / len(ids)
    )
    assert gradient == pytest.approx(
        [0, *(-penalty * np.sign(weights))], abs=penalty / 20
    )


@pytest.mark.parametrize("penalty", [0.005, 0.02])
@pytest.mark.parametrize("seed", range(5))
def test_zero_weight_rules_satisfy_lasso_kkt_conditions(seed, penalty):
    rng = np.random.default_rng(seed)
    features = rng.random((500, 6))
    conditions = features[:, rng.integers(0, 6, (80, 2))] > rng.uniform(
        0.1, 0.7, (80, 2)
    )
    design = np.column_stack([np.ones(500, bool), conditions.all(axis=2)])
    targets = (
        (features[:, 0] > 0.4) & (features[:, 1] > 0.3) ^ (rng.random(500) < 0.1)
    ).astype(float)

    weights = rule_ensemble._fit_lasso_logistic(design, targets, penalty)
    gradient = (
        design.T @ (1 / (1 + np.exp(-(design @ weights))) - targets) / len(targets)
    )
    inactive_mask = weights == 0
    assert 40 < inactive_mask.sum() < 80
    assert np.abs(gradient[inactive_mask]).max() <= penalty * 1.05
