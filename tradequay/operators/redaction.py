"""PII redaction for free-text columns."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradequay.functions.text import collapse_whitespace, contains_any


@dataclass(frozen=True)
class MaskRule:
    """A rule that replaces every match of a Java regular expression.

    ``cues`` are optional lowercase substrings used as a prefilter. Any text the rule can match must contain one.
    """

    pattern: str
    replacement: str
    cues: Sequence[str] = ()


def redact(
    df: DataFrame, text_col: str, output_col: str, rules: Sequence[MaskRule]
) -> DataFrame:
    """Replace ``text_col`` with ``output_col``, collapsing whitespace and then applying each rule in order.

    Most values contain no PII, so if every rule has cues, values without any cue skip the regex replacements.
    """
    normalized = F.col(output_col)
    redacted = reduce(
        lambda acc, rule: F.regexp_replace(acc, rule.pattern, rule.replacement),
        rules,
        normalized,
    )
    if all(rule.cues for rule in rules):
        redacted = F.when(
            _has_cue(normalized, {cue for rule in rules for cue in rule.cues}), redacted
        ).otherwise(normalized)
    return (
        df.withColumn(output_col, collapse_whitespace(text_col))
        .drop(text_col)
        .withColumn(output_col, redacted)
    )


def _has_cue(text: Column, cues: set[str]) -> Column:
    """Check whether the text contains any cue. Single caseless characters are matched in one regex pass."""
    caseless_chars = {cue for cue in cues if len(cue) == 1 and cue == cue.upper()}
    has_substring = contains_any(F.lower(text), sorted(cues - caseless_chars))
    return (
        text.rlike(f"[{re.escape(''.join(sorted(caseless_chars)))}]") | has_substring
        if caseless_chars
        else has_substring
    )
