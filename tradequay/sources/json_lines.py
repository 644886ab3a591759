"""Parse JSON Lines, flagging corrupt records instead of failing the job or accepting partially parsed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tradequay.functions.choices import any_of
from tradequay.functions.payloads import parse_json
from tradequay.operators.shaping import extend

MALFORMED, MISTYPED = "malformed", "mistyped"

_SCHEMA_MISMATCH_COLUMN = "_misshapen"


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each ``line``, adding either the parsed ``record`` or a rejection ``reason``.

    A line is malformed unless it is exactly one complete JSON object. It is mistyped if a schema field, at any depth,
    has a value of the wrong type. Numbers and timestamps may be quoted, since exporters quote large values. Missing
    fields are null, and fields not in the schema are ignored.
    """
    variant_schema = replace_leaf_types(schema, VariantType()).add(
        _SCHEMA_MISMATCH_COLUMN, "string"
    )
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _SCHEMA_MISMATCH_COLUMN,
    }
    parsed = F.col("_parsed")
    is_object = parse_json(
        "line", f"struct<{_SCHEMA_MISMATCH_COLUMN}: string>"
    ).isNotNull()
    reason = F.when(~is_object, MALFORMED).when(
        parsed[_SCHEMA_MISMATCH_COLUMN].isNotNull()
        | _has_type_mismatch(parsed, schema),
        MISTYPED,
    )
    parsed_df = extend(
        extend(lines, _parsed=F.from_json("line", variant_schema, options)),
        reason=reason,
    )
    return extend(
        parsed_df, record=F.when(F.isnull("reason"), _cast_to_type(parsed, schema))
    ).drop("_parsed")


def select_valid_records(parsed_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns`` and the fields of each valid record from the output of :func:`parse_lines`.

    Uses a generator because a filter on ``reason`` would be pushed below the parse and repeat it for every field.
    """
    return parsed_df.select(
        *passthrough_columns, F.inline(F.array_compact(F.array("record")))
    )


def replace_leaf_types(dtype: DataType, leaf_type: DataType) -> DataType:
    """Replace every leaf type with ``leaf_type``, preserving struct and array nesting."""
    if isinstance(dtype, StructType):
        return StructType(
            [
                StructField(field.name, replace_leaf_types(field.dataType, leaf_type))
                for field in dtype
            ]
        )
    return (
        ArrayType(replace_leaf_types(dtype.elementType, leaf_type))
        if isinstance(dtype, ArrayType)
        else leaf_type
    )


def _has_type_mismatch(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        return any_of(
            _has_type_mismatch(value[field.name], field.dataType) for field in dtype
        )
    if isinstance(dtype, ArrayType):
        return F.exists(
            value, lambda element: _has_type_mismatch(element, dtype.elementType)
        )
    if isinstance(dtype, StringType):
        return ~F.schema_of_variant(value).isin("STRING", "VOID")
    return value.cast("string").isNotNull() & _cast_to_type(value, dtype).isNull()


def _cast_to_type(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        fields = (
            _cast_to_type(value[field.name], field.dataType).alias(field.name)
            for field in dtype
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(dtype, ArrayType):
        return F.transform(
            value, lambda element: _cast_to_type(element, dtype.elementType)
        )
    # Cast via string because a direct cast would truncate 1.5 to 1 and coerce booleans to numbers.
    return value.cast("string").try_cast(dtype)
