"""Read and write key lists and quoted CSV files for exchange with users and external systems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_keys(spark: SparkSession, path: str, column_name: str) -> DataFrame:
    """Read trimmed, non-empty lines from text files into a single column."""
    return (
        spark.read.text(path)
        .select(F.trim("value").alias(column_name))
        .where(F.col(column_name) != "")
    )


def write_keys(keys: DataFrame, path: str) -> None:
    """Write a single-column DataFrame as text lines. The output directory must not already exist."""
    keys.write.text(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV to a new directory, with a header, all fields quoted and embedded quotes doubled."""
    df.write.options(**_CSV_DIALECT, quoteAll=True).csv(path)


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read CSV files written by :func:`export_csv`, with all columns as strings."""
    schema = ", ".join(f"`{name}` string" for name in columns)
    return spark.read.schema(schema).options(**_CSV_DIALECT, multiLine=True).csv(path)
