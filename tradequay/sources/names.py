"""Register stored tables and their comments in the session catalog, without copying or rewriting data."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass
from typing import TYPE_CHECKING
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from tradequay.errors import WarehouseError
from tradequay.functions.columns import sql_text
from tradequay.sources.publishing import get_published_folders

if TYPE_CHECKING:
    from tradequay.sources.tables import StoredTable

_DEFINITION_PROPERTY = "tradequay.definition"


@dataclass(frozen=True)
class TableComments:
    table: str
    columns: Mapping[str, str]


# Per session, maps each registered table name to its path and comments.
_registered_tables: WeakKeyDictionary[
    SparkSession, dict[str, tuple[str, TableComments]]
] = WeakKeyDictionary()


def register_table(table: StoredTable, name: str, comments: TableComments) -> None:
    """Register a daily table as the external table ``name``, partitioned by ``ds``. Repeat calls only sync partitions.

    Data that this session publishes to the table afterwards is immediately visible through the catalog. A stale entry
    created by this library is replaced. Any other table with that name is left untouched and raises an error.
    """
    spark = table.spark
    ddl = _build_table_ddl(table, comments)
    if len(get_published_folders(table.folder)) > 1:
        raise WarehouseError(
            f"a run stopped while publishing {table.folder.path}; run it again before registering"
        )
    digest = hashlib.sha256(ddl.encode()).hexdigest()
    if spark.catalog.tableExists(name):
        stored_digest = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
            _DEFINITION_PROPERTY
        )
        if (
            stored_digest is None
            or spark.catalog.getTable(name).tableType != "EXTERNAL"
        ):
            raise WarehouseError(f"the catalog already has another table named {name}")
        if stored_digest != digest:
            spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} {ddl} TBLPROPERTIES ('{_DEFINITION_PROPERTY}' = '{digest}')"
    )
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    _registered_tables.setdefault(spark, {})[name] = table.folder.path, comments


def refresh_registered_tables(table: StoredTable) -> None:
    """Refresh the partitions and schema of every catalog entry this session has registered for the table."""
    for name, (path, comments) in list(_registered_tables.get(table.spark, {}).items()):
        if path == table.folder.path and table.spark.catalog.tableExists(name):
            register_table(table, name, comments)


def _build_table_ddl(table: StoredTable, comments: TableComments) -> str:
    def with_comment(field: StructField) -> StructField:
        comment = comments.columns.get(field.name)
        return StructField(
            field.name,
            field.dataType,
            metadata={"comment": comment} if comment else None,
        )

    layout = table.layouts().shared()
    schema = StructType(
        [
            with_comment(field)
            for field in StructType(list(layout.schema)).add("ds", "string")
        ]
    )
    bucket_clause = layout.buckets.clause() if layout.buckets else ""
    return (
        f"({schema.toDDL()}) USING {table.file_format} PARTITIONED BY (ds) {bucket_clause} "
        f"LOCATION {sql_text(table.folder.qualified_path())} COMMENT {sql_text(comments.table)}"
    )
