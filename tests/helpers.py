"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradequay.sources import raw


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp)


def make_arrow_table(source: raw.Source, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the raw source's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(source.schema))
    )


def make_source_df(spark: SparkSession, source: raw.Source, *rows: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(source, list(rows)), source.schema)


def write_source(folder: Path, source: raw.Source, rows: list[dict]) -> None:
    pq.write_table(make_arrow_table(source, rows), source.path(str(folder)))


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields),
        schema,
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, schema: str, cases: list
) -> list:
    """Evaluate the expression for each case, in order. A case is a single value or a tuple of column values."""
    rows = [
        (i, *(case if isinstance(case, tuple) else (case,)))
        for i, case in enumerate(cases)
    ]
    results = (
        make_df(spark, f"case_no int, {schema}", rows)
        .select("case_no", expression)
        .collect()
    )
    return [value for _, value in sorted(results, key=lambda row: row.case_no)]


def _to_hashable(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def to_multiset(rows: DataFrame | pa.Table | list) -> Counter:
    """Convert rows to a multiset of tuples, so that comparisons ignore order but count duplicates."""
    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return Counter(
        map(_to_hashable, rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    )


def run_duckdb_query(sql: str, source_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for source in raw.TABLES:
            connection.read_parquet(source.path(source_dir)).create_view(source.name)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    def get_column_types(table: pa.Table) -> list:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = sorted(actual - expected, key=repr)
    missing = sorted(expected - actual, key=repr)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected rows: {unexpected[:3]}\n{len(missing)} missing rows: {missing[:3]}"
        )


def get_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Map each data file visible to readers to its modification time, for detecting which files a job rewrote."""
    mtimes = {
        path.relative_to(folder): path.stat().st_mtime_ns
        for path in Path(folder).rglob("part-*")
    }
    return {
        str(path): mtime
        for path, mtime in mtimes.items()
        if not any(part.startswith("_") for part in path.parts)
    }


def get_changed_partitions(before: dict[str, int], after: dict[str, int]) -> set[str]:
    """Return the partitions that differ between two :func:`get_file_mtimes` snapshots of a table."""
    return {
        path.split("/")[0].removeprefix("ds=")
        for path, _ in before.items() ^ after.items()
    }


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total number of shuffle records written when the DataFrame was last collected."""

    def count_records(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return count_records(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return count_records(plan.plan())
        node_records = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if plan.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            count_records(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    return count_records(df._jdf.queryExecution().executedPlan())
