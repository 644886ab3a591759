"""Default values for nulls, by column role. Timestamps have no default and stay null."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradequay.functions.columns import ColumnOrName, as_column

UNKNOWN_TEXT = "未知"
UNKNOWN_CODE = "UNKNOWN"
UNKNOWN_STATUS = -1
MISSING_ID = -99
MISSING_KEY = "-99"

MONEY_TYPE = "decimal(18,4)"
MONEY_TOTAL_TYPE = "decimal(28,4)"


def _coalesce_with_default(
    default: int | str, candidates: tuple[ColumnOrName, ...]
) -> Column:
    return F.coalesce(*map(as_column, candidates), F.lit(default))


def to_amount(value: ColumnOrName) -> Column:
    """Cast money or a weight to four decimal places, rounding half up. Non-numeric values become null; overflow raises."""
    value = as_column(value)
    is_large = F.abs(value.try_cast("double")).between(1e13, sys.float_info.max)
    return F.coalesce(
        value.try_cast(MONEY_TYPE),
        F.when(is_large, F.raise_error(f"an amount is too large for {MONEY_TYPE}")),
    )


def as_amount(value: ColumnOrName) -> Column:
    """Cast like :func:`to_amount`, but return 0 for null and non-numeric values."""
    return _coalesce_with_default(0, (to_amount(value),))


def total_or_zero(value: ColumnOrName) -> Column:
    """Cast a sum of amounts to ``MONEY_TOTAL_TYPE``, defaulting to 0 if it is null."""
    return _coalesce_with_default(0, (as_column(value).cast(MONEY_TOTAL_TYPE),))


def number_or_zero(*candidates: ColumnOrName) -> Column:
    """Return the first non-null count, rate, score or 0/1 flag, defaulting to 0."""
    return _coalesce_with_default(0, candidates)


def status_or_default(*candidates: ColumnOrName) -> Column:
    """Return the first non-null status or type code, defaulting to -1."""
    return _coalesce_with_default(UNKNOWN_STATUS, candidates)


def id_or_default(*candidates: ColumnOrName) -> Column:
    """Return the first non-null numeric ID, defaulting to -99."""
    return _coalesce_with_default(MISSING_ID, candidates)


def key_or_default(*candidates: ColumnOrName) -> Column:
    """Return the first non-null string key, defaulting to '-99'."""
    return _coalesce_with_default(MISSING_KEY, candidates)


def as_label(*candidates: ColumnOrName) -> Column:
    """Return the first non-null display label, defaulting to ``UNKNOWN_TEXT``."""
    return _coalesce_with_default(UNKNOWN_TEXT, candidates)


def code_or_default(*candidates: ColumnOrName) -> Column:
    """Return the first non-null string code, defaulting to 'UNKNOWN'."""
    return _coalesce_with_default(UNKNOWN_CODE, candidates)


def as_json_text(text: ColumnOrName, empty: str = "{}") -> Column:
    """Return the JSON string unparsed, or ``empty`` if it is null or blank."""
    text = as_column(text)
    return F.when(F.trim(text) != "", text).otherwise(empty)
