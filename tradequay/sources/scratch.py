"""Working space in the shared folder named by ``spark.checkpoint.dir``, which outlives any executor."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession

from tradequay.errors import WarehouseError
from tradequay.functions.columns import ColumnOrName, alias_columns
from tradequay.sources.folders import Folder

_SCOPE_PROPERTY = "tradequay.scratchFolder"


def create_scratch_path(spark: SparkSession, label: str, lasting: bool = False) -> str:
    """Return a unique path in the shared checkpoint folder, which must be configured unless Spark runs locally.

    A path created inside a :func:`scratch_scope` is deleted when the scope exits, unless ``lasting`` is set.
    """
    sc = spark.sparkContext
    scope_dir = None if lasting else sc.getLocalProperty(_SCOPE_PROPERTY)
    base_dir = (
        scope_dir
        or spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    )
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise WarehouseError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradequay-"))
        base_dir = sc.getCheckpointDir()
    return f"{base_dir.rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a dedicated scratch folder for the block and delete it on exit.

    Write results elsewhere before exiting, because DataFrames created in the block may not be readable afterwards.
    """
    sc = spark.sparkContext
    scope_dir = Folder(spark, create_scratch_path(spark, "run"))
    outer_scope_dir = sc.getLocalProperty(_SCOPE_PROPERTY)
    scope_dir.create()
    sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope_dir)
        scope_dir.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back to truncate its lineage and give Spark accurate size statistics."""
    path = create_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: ColumnOrName
) -> tuple[DataFrame, Row]:
    """Return the result of :func:`materialize` and a row of aggregate metrics over the written data."""
    materialized_df = materialize(df, label)
    return materialized_df, materialized_df.agg(*alias_columns(metrics)).first()
