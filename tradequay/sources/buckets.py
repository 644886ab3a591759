"""Read and write files bucketed and sorted by a key, so joins on that key avoid a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradequay.functions.columns import sql_text
from tradequay.sources.folders import Folder


@dataclass(frozen=True)
class BucketSpec:
    column: str
    count: int

    def clause(self) -> str:
        """Return the bucketing clause for ``CREATE TABLE``."""
        return f"CLUSTERED BY (`{self.column}`) SORTED BY (`{self.column}`) INTO {self.count:d} BUCKETS"

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition to one task per bucket. Otherwise, every task would write a file to every bucket."""
        return df.repartition(self.count, self.column)

    def write(
        self, df: DataFrame, folder: Folder, file_format: str, **options: str
    ) -> None:
        writer = df.write.bucketBy(self.count, self.column).sortBy(self.column)
        with _temporary_table_name(folder.spark) as table_name:
            writer.saveAsTable(
                table_name, file_format, path=folder.qualified_path(), **options
            )

    def read(self, folder: Folder, schema: StructType, file_format: str) -> DataFrame:
        storage_clause = f"USING {file_format} {self.clause()} LOCATION {sql_text(folder.qualified_path())}"
        with _temporary_table_name(folder.spark) as table_name:
            folder.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) {storage_clause}"
            )
            return folder.spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. The table is external, so dropping it preserves the files.
    """
    table_name = f"tradequay_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
