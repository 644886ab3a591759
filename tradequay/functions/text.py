"""Column functions for cleaning and validating free text. "Blank" means null, empty or only spaces."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradequay.functions.choices import any_of
from tradequay.functions.columns import ColumnOrName, as_column
from tradequay.functions.defaults import MISSING_KEY, key_or_default


def is_blank(text: ColumnOrName) -> Column:
    return F.coalesce(F.trim(as_column(text)), F.lit("")) == ""


def non_blank(text: ColumnOrName) -> Column:
    """Return the text unchanged, or null if it is blank."""
    text = as_column(text)
    return F.when(F.trim(text) != "", text)


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Strings containing only spaces are preserved."""
    return F.nullif(as_column(text), F.lit(""))


def is_valid_key(text: ColumnOrName) -> Column:
    """Check that a string key is neither blank nor the '-99' placeholder. Never returns null."""
    text = as_column(text)
    return ~is_blank(text) & (text != MISSING_KEY)


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings (case-sensitive)."""
    text = as_column(text)
    return any_of(text.contains(substring) for substring in substrings)


def extract_first_chinese_sequence(text: ColumnOrName) -> Column:
    """Extract the first contiguous sequence of Chinese characters, or null if there is none."""
    return null_if_empty(F.regexp_extract(as_column(text), "[一-龥]+", 0))


def strip_remark(name: ColumnOrName) -> Column:
    """Remove the remark that staff append to a name after an ASCII or full-width pipe."""
    return F.trim(
        F.substring_index(F.substring_index(as_column(name), "|", 1), "｜", 1)
    )


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Trim the text and collapse each run of ASCII whitespace to a single space."""
    text = as_column(text)
    needs_cleanup = text.contains("  ") | text.rlike(r"[\t-\r]")
    return F.trim(
        F.when(needs_cleanup, F.regexp_replace(text, r"\s+", " ")).otherwise(text)
    )


def normalize_latin_name(name: ColumnOrName) -> Column:
    """Normalize a Latin-script name to uppercase letters and digits, and strip a leading THE."""
    return F.regexp_replace(
        F.upper(F.regexp_replace(as_column(name), "[^A-Za-z0-9]+", "")), "^THE", ""
    )


def split_loose_list(text: ColumnOrName) -> Column:
    """Split a comma-separated string into an array, removing any square brackets and double quotes."""
    return F.split(F.translate(as_column(text), '[]"', ""), ",")


def is_truthy(text: ColumnOrName) -> Column:
    """Check whether the text is ``1``, ``true``, ``y`` or ``yes`` (case-insensitive)."""
    return F.lower(as_column(text)).isin("1", "true", "y", "yes")


def surrogate_key(*keys: ColumnOrName) -> Column:
    """Return the MD5 hash of the pipe-delimited keys, substituting '-99' for nulls."""
    return F.md5(
        F.concat_ws(
            "|", *(key_or_default(as_column(key).cast("string")) for key in keys)
        )
    )
