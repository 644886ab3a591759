"""Helpers for JSON strings and the key/value parameter arrays of analytics events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradequay.functions.columns import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(text: ColumnOrName, schema: str) -> Column:
    """Strictly parse JSON into a struct or array. Empty, truncated or otherwise malformed input returns null.

    Spark ignores anything after the first complete value, so the input is wrapped in an array, where trailing
    content causes a parse error.
    """
    wrapped_json = F.concat(F.lit("["), as_column(text), F.lit(",null]"))
    elements = F.from_json(wrapped_json, f"array<{schema}>", _STRICT_JSON_OPTIONS)

    def unwrap_value(parsed: Column) -> Column:
        return F.when(
            (F.array_size(parsed) == 2) & F.get(parsed, 1).isNull(), F.get(parsed, 0)
        )

    return F.transform(F.array(elements), unwrap_value)[0]


def with_parsed_json(df: DataFrame, schemas: Mapping[str, str]) -> DataFrame:
    """Add a column for each name in ``schemas``, parsed from the :func:`to_json_with_nulls` output in ``<name>_json``.

    Parser setup costs more than parsing a short string, so each row's JSON strings are parsed as one combined object.
    If that fails, each falls back to :func:`parse_json`, so one corrupt value does not invalidate the others.
    """
    fields = (
        part
        for name in schemas
        for part in (F.lit(f'"{name}":'), F.col(f"{name}_json"), F.lit(","))
    )
    combined_json = F.concat(F.lit("{"), *fields, F.lit('"_ended":true}'))
    fields_ddl = "".join(f"`{name}`: {schema}, " for name, schema in schemas.items())
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_damaged"}
    parsed_df = df.withColumn(
        "_parsed",
        F.from_json(
            combined_json,
            f"struct<{fields_ddl}_ended: boolean, _damaged: string>",
            options,
        ),
    )
    is_valid = F.expr("_parsed._ended AND _parsed._damaged IS NULL")
    columns = {
        name: F.when(is_valid, F.col("_parsed")[name]).otherwise(
            parse_json(f"{name}_json", schema)
        )
        for name, schema in schemas.items()
    }
    return parsed_df.withColumns(columns).drop("_parsed")


def string_fields_schema(*names: str) -> str:
    """Build a struct schema of string fields, so quoted and unquoted JSON numbers parse the same way."""
    return f"struct<{', '.join(f'`{name}`: string' for name in names)}>"


def parse_json_fields(text: ColumnOrName, *names: str) -> Column:
    """Parse the named top-level fields into a struct in a single pass, using :func:`string_fields_schema`."""
    return parse_json(text, string_fields_schema(*names))


def parse_json_field(text: ColumnOrName, name: str) -> Column:
    return parse_json_fields(text, name)[name]


def to_json_with_nulls(value: ColumnOrName) -> Column:
    """Serialize a nested value to compact JSON, preserving null fields."""
    return F.to_json(as_column(value), {"ignoreNullFields": "false"})


def param(params: str, key: str, field: str) -> Column:
    """Return the first non-null ``field`` for ``key`` in a key/value array, which may contain duplicate keys."""
    matches_sql = f"filter({params}, entry -> entry.key = '{key}' AND entry.value.{field} IS NOT NULL)"
    first_value_sql = (
        f"get({params}, int(array_position({params}.key, '{key}')) - 1).value.{field}"
    )
    # Most keys are absent or non-null in their first entry. Those checks use codegen and are cheaper than filter().
    return F.expr(
        f"if(array_contains({params}.key, '{key}'), coalesce({first_value_sql}, get({matches_sql}, 0).value.{field}), NULL)"
    )
