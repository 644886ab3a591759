"""Schema evolution. Daily partitions keep the schema they were written with; readers get each column's widest type."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    StructField,
    StructType,
)

from tradequay.errors import SchemaChangeError
from tradequay.sources.buckets import BucketSpec

# Number of decimal digits in each integer type's maximum value.
_INTEGER_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}
# Lossless (source, target) casts other than integer and decimal widening.
_LOSSLESS_CASTS = {
    ("tinyint", "double"),
    ("smallint", "double"),
    ("int", "double"),
    ("float", "double"),
    ("date", "timestamp_ntz"),
}


@dataclass(frozen=True)
class TableLayout:
    schema: StructType
    buckets: BucketSpec | None = None

    @classmethod
    def of(cls, df: DataFrame, buckets: BucketSpec | None = None) -> TableLayout:
        fields = [StructField(column.name, column.dataType) for column in df.schema]
        return cls(StructType(fields).toNullable(), buckets)

    @classmethod
    def from_json(cls, payload: dict) -> TableLayout:
        return cls(
            StructType.fromJson(payload).toNullable(),
            payload.get("buckets") and BucketSpec(**payload["buckets"]),
        )

    def as_json(self) -> dict:
        return self.schema.jsonValue() | {
            "buckets": self.buckets and asdict(self.buckets)
        }


@dataclass(frozen=True)
class LayoutHistory:
    """Layouts of a table's daily partitions. A partition uses ``latest`` unless it is listed in ``earlier``."""

    latest: TableLayout
    earlier: Mapping[TableLayout, frozenset[str]] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> LayoutHistory:
        payload = json.loads(text)
        days_by_layout = {
            TableLayout.from_json(layout): frozenset(layout["days"])
            for layout in payload.get("earlier", [])
        }
        return cls(TableLayout.from_json(payload), days_by_layout)

    def text(self) -> str:
        earlier_layouts = [
            layout.as_json() | {"days": sorted(days)}
            for layout, days in self.earlier.items()
        ]
        return json.dumps(self.latest.as_json() | {"earlier": earlier_layouts})

    def of_day(self, ds: str) -> TableLayout:
        return next(
            (layout for layout, days in self.earlier.items() if ds in days), self.latest
        )

    def shared(self) -> TableLayout:
        """Return the merged layout for reading all partitions: columns in first-seen order, with their widest types."""
        layouts = [*self.earlier, self.latest]
        buckets = (
            self.latest.buckets
            if all(layout.buckets == self.latest.buckets for layout in layouts)
            else None
        )
        return TableLayout(
            reduce(_widen_type, (layout.schema for layout in layouts)), buckets
        )

    def followed_by(
        self, layout: TableLayout, retained_days: Collection[str]
    ) -> LayoutHistory:
        """Return the history after a write that leaves only ``retained_days`` unchanged. Raise on type narrowing."""
        _widen_type(self.shared().schema, layout.schema)
        days_by_layout = {existing: set() for existing in (*self.earlier, self.latest)}
        for ds in retained_days if self.earlier or layout != self.latest else ():
            days_by_layout[self.of_day(ds)].add(ds)
        return LayoutHistory(
            layout,
            {
                existing: frozenset(days)
                for existing, days in days_by_layout.items()
                if days and existing != layout
            },
        )


def _widen_type(stored: DataType, offered: DataType, column: str = "") -> DataType:
    """Merge two types, raising ``SchemaChangeError`` if changing from ``stored`` to ``offered`` would be lossy.

    Struct fields are matched by name and may be added or omitted.
    """
    match stored, offered:
        case StructType(), StructType():
            fields = {
                existing_field.name.lower(): existing_field for existing_field in stored
            }
            for new_field in offered:
                existing_field = fields.get(new_field.name.lower(), new_field)
                dtype = _widen_type(
                    existing_field.dataType,
                    new_field.dataType,
                    f"{column}.{new_field.name}".removeprefix("."),
                )
                fields[new_field.name.lower()] = StructField(existing_field.name, dtype)
            return StructType(list(fields.values()))
        case ArrayType(), ArrayType():
            return ArrayType(
                _widen_type(stored.elementType, offered.elementType, column)
            )
        case MapType(), MapType():
            key_type = _widen_type(stored.keyType, offered.keyType, column)
            return MapType(
                key_type, _widen_type(stored.valueType, offered.valueType, column)
            )
    if not _is_lossless_cast(offered, stored):
        raise SchemaChangeError(
            f"column {column} is stored as {stored.simpleString()}, whose values {offered.simpleString()} cannot hold"
        )
    return offered


def _is_lossless_cast(offered: DataType, stored: DataType) -> bool:
    old_type = stored.simpleString()
    new_type = offered.simpleString()
    if old_type in _INTEGER_DIGITS and new_type in _INTEGER_DIGITS:
        return _INTEGER_DIGITS[new_type] >= _INTEGER_DIGITS[old_type]
    stored = (
        DecimalType(_INTEGER_DIGITS[old_type])
        if old_type in _INTEGER_DIGITS
        else stored
    )
    if isinstance(stored, DecimalType) and isinstance(offered, DecimalType):
        return (
            offered.scale >= stored.scale
            and offered.precision - offered.scale >= stored.precision - stored.scale
        )
    return old_type == new_type or (old_type, new_type) in _LOSSLESS_CASTS
