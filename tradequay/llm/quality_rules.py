"""Rule-based quality filtering backed by a ledger: a table of each document's statistics and failed-rule bitmask.

Statistics are computed once per document, and a policy is a mask over the failure bits. Changing the policy or
measuring a rule's impact only reads the stored ledger, never the text. A null or empty text has no words and therefore
fails ``too_short``.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import IntFlag
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradequay.llm.documents import (
    doc_id,
    bind_once,
    unique_column_name,
    select_texts,
    text_or_empty,
    with_expensive_column,
)
from tradequay.llm.text_statistics import text_statistics
from tradequay.sources.scratch import materialize


class QualityRule(IntFlag):
    """Rule flags. These are persisted in ledgers, so never redefine a bit; give a modified rule a new one."""

    TOO_SHORT = 1 << 0
    REPEATED_PASSAGES = 1 << 1
    MANY_SYMBOLS = 1 << 2
    ODD_WORD_LENGTH = 1 << 3
    FEW_LETTERS = 1 << 4
    MOSTLY_BULLETS = 1 << 5
    MANY_ELLIPSES = 1 << 6
    REPEATED_LINES = 1 << 7
    TOO_LONG = 1 << 8
    MOSTLY_REPEATED_LINES = 1 << 9
    STUTTERING = 1 << 10
    SHOUTING = 1 << 11
    MANY_EXCLAMATIONS = 1 << 12


def _failure_conditions(stats: Column) -> dict[QualityRule, Column]:
    n_words = stats.n_words
    n_chars = stats.word_chars
    n_lines = stats.n_lines
    return {
        QualityRule.TOO_SHORT: n_words < 20,
        QualityRule.REPEATED_PASSAGES: 100 * stats.n_repeat_words > 30 * n_words,
        QualityRule.MANY_SYMBOLS: 100 * stats.n_symbols > 10 * n_words,
        QualityRule.ODD_WORD_LENGTH: ~n_chars.between(3 * n_words, 12 * n_words),
        QualityRule.FEW_LETTERS: 100 * stats.n_non_letters > 50 * n_chars,
        QualityRule.MOSTLY_BULLETS: 100 * stats.n_bullet_lines > 90 * n_lines,
        QualityRule.MANY_ELLIPSES: 100 * stats.n_ellipsis_lines > 30 * n_lines,
        QualityRule.REPEATED_LINES: 100 * stats.n_dup_lines > 30 * n_lines,
        QualityRule.TOO_LONG: n_words > 100_000,
        QualityRule.MOSTLY_REPEATED_LINES: 100 * stats.n_dup_lines > 50 * n_lines,
        QualityRule.STUTTERING: 100 * stats.n_stutters > 25 * n_words,
        QualityRule.SHOUTING: 100 * stats.n_capitals
        > 40 * (n_chars - stats.n_non_letters),
        QualityRule.MANY_EXCLAMATIONS: 100 * stats.n_exclamations > 30 * n_words,
    }


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned rule set. A document is kept unless it fails one of the ``enforced`` rules."""

    version: int
    enforced: QualityRule


BASE_RULES = QualityRule.TOO_SHORT | QualityRule.REPEATED_PASSAGES
_SHAPE_RULES = (
    QualityRule.MANY_SYMBOLS
    | QualityRule.ODD_WORD_LENGTH
    | QualityRule.FEW_LETTERS
    | QualityRule.MOSTLY_BULLETS
    | QualityRule.MANY_ELLIPSES
)
_SPAM_RULES = (
    QualityRule.MOSTLY_REPEATED_LINES
    | QualityRule.STUTTERING
    | QualityRule.SHOUTING
    | QualityRule.MANY_EXCLAMATIONS
)

BASE_POLICY = QualityPolicy(1, BASE_RULES)
# Approximates the web filters of Rae et al. (2021). It rejects books, as well as short texts that repeat a heading.
WEB_POLICY = QualityPolicy(
    2, BASE_RULES | _SHAPE_RULES | QualityRule.REPEATED_LINES | QualityRule.TOO_LONG
)
CURRENT_POLICY = QualityPolicy(3, BASE_RULES | _SHAPE_RULES | _SPAM_RULES)


def fails_any(rules: QualityRule, failed_bits: Column | None = None) -> Column:
    return (F.col("failed_bits") if failed_bits is None else failed_bits).bitwiseAND(
        int(rules)
    ) != 0


def _ledger_entry(text: Column) -> Column:
    def add_failed_bits(stats: Column) -> Column:
        bits = (
            F.when(condition, int(rule)).otherwise(0)
            for rule, condition in _failure_conditions(stats).items()
        )
        return stats.withField(
            "failed_bits",
            reduce(lambda acc, bit: acc.bitwiseOR(bit), bits).cast("long"),
        )

    return bind_once(text_statistics(text), add_failed_bits)


def write_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Write and return one row per document with its ``doc_id``, text statistics and ``failed_bits``."""
    ledger_df = with_expensive_column(
        select_texts(docs), "entry", _ledger_entry(F.col("text"))
    ).select("doc_id", "entry.*")
    ledger_df.write.parquet(path)
    return docs.sparkSession.read.schema(ledger_df.schema).parquet(path)


def apply_policy(
    ledger_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``kept``, ``policy_version`` and ``rejected_by`` (names of the failed enforced rules) columns."""
    reasons = F.concat_ws(
        ",", *(F.when(fails_any(rule), rule.name.lower()) for rule in policy.enforced)
    )
    return ledger_df.withColumns(
        {
            "kept": ~fails_any(policy.enforced),
            "policy_version": F.lit(policy.version),
            "rejected_by": reasons,
        }
    )


def compute_ablations(
    ledger_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """For each rule, count the failing documents and measure the effect of toggling only that rule.

    ``docs_changed`` and ``words_changed`` count what would be recovered by disabling an enforced rule, or removed by
    enabling an unenforced one. ``always_with_bits`` is the bitmask of other rules that all its failing documents fail.
    """
    bitmask_counts_df = ledger_df.groupBy("failed_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = F.array(
        *(
            F.struct(
                F.lit(rule.name.lower()).alias("rule"), F.lit(int(rule)).alias("bit")
            )
            for rule in QualityRule
        )
    )
    fails_rule = "failed_bits & bit != 0"
    enforced_mask = int(policy.enforced)
    fails_only_this_rule = f"{fails_rule} AND failed_bits & {enforced_mask} & ~bit = 0"
    return (
        bitmask_counts_df.select("*", F.inline(rules))
        .groupBy("rule", F.expr(f"bit & {enforced_mask} != 0").alias("enforced"))
        .agg(
            F.expr(f"sum(if({fails_rule}, docs, 0))").alias("docs_failing"),
            F.expr(f"sum(if({fails_only_this_rule}, docs, 0))").alias("docs_changed"),
            F.expr(f"sum(if({fails_only_this_rule}, words, 0))").alias("words_changed"),
            F.expr(
                f"coalesce(bit_and(failed_bits & ~bit) FILTER (WHERE {fails_rule}), 0)"
            ).alias("always_with_bits"),
        )
    )


def filter_by_policy(
    docs: DataFrame,
    policy: QualityPolicy = CURRENT_POLICY,
    ledger_path: str | None = None,
) -> DataFrame:
    """Return the rows that pass the policy. Ledger entries are computed inline to avoid shuffling the text.

    If ``ledger_path`` is set, also write the ledger for all rows as in :func:`write_ledger`, reusing the statistics.
    """
    entry_col = unique_column_name(docs, "entry")
    annotated_df = with_expensive_column(
        docs, entry_col, _ledger_entry(text_or_empty())
    )
    if ledger_path:
        annotated_df = materialize(annotated_df, "measured")
        annotated_df.select(doc_id(), f"{entry_col}.*").write.parquet(ledger_path)
    return annotated_df.where(
        ~fails_any(policy.enforced, F.col(entry_col).failed_bits)
    ).drop(entry_col)
