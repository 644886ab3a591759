"""Conditional expressions: flags, code-to-label lookups and prioritized fallbacks."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradequay.functions.columns import ColumnOrName, as_column
from tradequay.functions.defaults import UNKNOWN_TEXT


def any_of(conditions: Iterable[ColumnOrName]) -> Column:
    return reduce(operator.or_, map(as_column, conditions), F.lit(False))


def all_of(conditions: Iterable[ColumnOrName]) -> Column:
    return reduce(operator.and_, map(as_column, conditions), F.lit(True))


def flag(condition: ColumnOrName) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return as_column(condition).eqNullSafe(True).cast("bigint")


def case_when(rules: Mapping[str, ColumnOrName], default: str | None = None) -> Column:
    """Return the label of the first rule whose condition is true, or ``default`` if none match."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = F.when(as_column(condition), label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(as_column(condition), label)
    return case_expr.otherwise(default)


def decode(
    code: ColumnOrName,
    labels: Mapping,
    default: str | None = UNKNOWN_TEXT,
    keep_null: bool = False,
) -> Column:
    """Map a code to its label. Unmapped codes return ``default``, as do nulls unless ``keep_null`` is set."""
    code = as_column(code)
    label_map = F.create_map(*(F.lit(item) for pair in labels.items() for item in pair))
    label = (
        F.coalesce(F.try_element_at(label_map, code), F.lit(default))
        if labels
        else F.lit(default)
    )
    return F.when(code.isNotNull(), label) if keep_null else label


def first_valid(
    candidates: Mapping[str, ColumnOrName], is_valid: Callable[[Column], Column]
) -> tuple[Column, Column]:
    """Return the value and name of the first candidate that satisfies ``is_valid``, or nulls if none does."""
    columns = {name: as_column(candidate) for name, candidate in candidates.items()}
    conditions = {name: is_valid(column) for name, column in columns.items()}
    return F.coalesce(
        *(F.when(conditions[name], column) for name, column in columns.items())
    ), case_when(conditions)
