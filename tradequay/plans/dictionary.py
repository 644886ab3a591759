"""Register the nightly tables in the Spark catalog and build a data dictionary from it.

Table and column comments are defined in ``dictionary.toml``. Spark's in-memory catalog is sufficient; with a metastore,
the registrations persist across sessions.
"""

from __future__ import annotations

import tomllib
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.days import ds_of
from tradequay.functions.columns import sql_text
from tradequay.operators.aggregates import summarize
from tradequay.operators.shaping import select_columns, extend, union_with_source_tag
from tradequay.plans.jobs import Job, Snapshot
from tradequay.plans.nightly import NIGHTLY_TABLES, build_nightly_tables
from tradequay.plans.runs import Run
from tradequay.sources.names import TableComments, register_table
from tradequay.sources.scratch import materialize, create_scratch_path


@cache
def _entries() -> dict:
    return tomllib.loads(
        resources.files(__package__)
        .joinpath("dictionary.toml")
        .read_text(encoding="utf-8")
    )


def get_qualified_table_name(run: Run, job: Job) -> str:
    return f"`{run.config.database}`.{job.name}" if run.config.database else job.name


def register_warehouse(run: Run) -> None:
    """Register an existing warehouse's nightly tables, with all their partitions, in the run's session catalog."""
    if run.config.database:
        run.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{run.config.database}`")
    for job in NIGHTLY_TABLES:
        entry = _entries()["tables"][job.name]
        comments = TableComments(
            entry["about"], _entries()["glossary"] | entry.get("columns", {})
        )
        register_table(job.stored(run), get_qualified_table_name(run, job), comments)


def build_data_dictionary(run: Run) -> DataFrame:
    """Return the data type, comments, row count and null count for each core column of the registered tables.

    Each table is profiled in a single scan: the run date's partition for snapshots, all partitions for fact tables.
    """
    return union_with_source_tag(
        {job.name: _profile_table(run, job) for job in NIGHTLY_TABLES}, "table_name"
    )


def _profile_table(run: Run, job: Job) -> DataFrame:
    table_name = get_qualified_table_name(run, job)
    table_df = run.spark.table(table_name)
    input_df = (
        table_df.where(F.col("ds") == ds_of(run.day))
        if isinstance(job, Snapshot)
        else table_df
    )
    column_exprs = (
        f"struct('{column.name}' AS column_name, '{column.dataType.simpleString()}' AS data_type, "
        f"{sql_text(column.metadata['comment'])} AS comment, count(*) - count({column.name}) AS null_cnt)"
        for column in map(
            table_df.schema.__getitem__, _entries()["tables"][job.name]["core"].split()
        )
    )
    # The catalog reads an empty partition value as null.
    profile_df = summarize(
        extend(input_df, ds="nvl(ds, '')"),
        [],
        row_cnt="count(*)",
        columns=f"array({', '.join(column_exprs)})",
    )
    return select_columns(
        profile_df.select("row_cnt", F.inline("columns")),
        "column_name",
        "data_type",
        table_comment=F.lit(run.spark.catalog.getTable(table_name).description),
        column_comment="comment",
        row_cnt="row_cnt",
        null_cnt="null_cnt",
    )


def warehouse_catalog(
    spark: SparkSession,
    source_dir: str,
    config: RunConfig = DEFAULT_CONFIG,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Build the run date's nightly tables, register them in the catalog and return their data dictionary."""
    run = Run(
        spark,
        source_dir,
        warehouse_dir or create_scratch_path(spark, "warehouse"),
        config,
    )
    build_nightly_tables(run)
    register_warehouse(run)
    # Materialize now, because the table names may later be registered to another warehouse.
    return materialize(build_data_dictionary(run), "dictionary")
