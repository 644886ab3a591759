"""Type aliases and conversion helpers for the column arguments of functions and operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
"""A Column or a SQL string: a column name, a nested field path or an expression."""

ColumnNames = str | Sequence[str]
"""A single column name or a sequence of names."""


def as_column(value: ColumnOrName) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def to_name_list(names: ColumnNames) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each expression to its key, preserving the mapping's order."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in columns.items()
    ]


def sql_text(value: str) -> str:
    """Quote a string as a SQL literal. Also escapes ``${name}``, which Spark substitutes even inside quotes."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )
