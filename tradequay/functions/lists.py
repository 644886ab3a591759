"""Array functions that aggregate small nested child tables within their parent row, avoiding a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradequay.functions.columns import ColumnOrName, as_column


def _with_sort_keys(array_expr: str, sort_keys: tuple[str, ...]) -> str:
    fields = "".join(
        f"{sort_key} AS rank_{n}, " for n, sort_key in enumerate(sort_keys)
    )
    return f"transform({array_expr}, (entry, position) -> struct({fields}position AS position, entry AS entry))"


def max_entry_by(array_expr: str, *sort_keys: str) -> Column:
    """Return the maximum entry by ``sort_keys``, SQL expressions on ``entry``. Nulls sort lowest; ties pick the last."""
    return F.expr(f"array_max({_with_sort_keys(array_expr, sort_keys)}).entry")


def latest_entry(array_expr: str) -> Column:
    """Return the entry with the latest ``update_time``. Nulls sort as earliest; ties pick the last entry."""
    return max_entry_by(array_expr, "entry.update_time")


def earliest_entry(array_expr: str) -> Column:
    """Return the entry with the earliest ``create_time``. Nulls sort as earliest; ties pick the first entry."""
    return F.expr(
        f"array_min({_with_sort_keys(array_expr, ('entry.create_time',))}).entry"
    )


def last_entry(array_expr: str) -> Column:
    return F.expr(f"try_element_at({array_expr}, -1)")


def entry_count(array_expr: str) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.expr(f"coalesce(array_size({array_expr}), 0L)")


def sum_entries(array_expr: str, dtype: str) -> Column:
    """Sum a numeric array, treating null entries and a null array as 0."""
    merge_expr = f"(total, number) -> CAST(total + coalesce(number, 0) AS {dtype})"
    return F.expr(
        f"coalesce(aggregate({array_expr}, CAST(0 AS {dtype}), {merge_expr}), 0)"
    )


def join_sorted(strings: ColumnOrName, separator: str) -> Column:
    """Concatenate the non-null strings in code point order, or return null if there are none."""
    strings = as_column(strings)
    return F.when(
        F.array_max(strings).isNotNull(), F.array_join(F.sort_array(strings), separator)
    )
