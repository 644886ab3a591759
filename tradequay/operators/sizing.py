"""Partition sizing by row count, so that memory per task does not grow with the table.

Spark starts from a fixed number of shuffle partitions and coalesces them by compressed size. Wide rows, or rows with
repeated strings, take several times that size in each of a task's sort buffers and hash tables.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.tradequay.taskRows"
DEFAULT_TASK_ROWS = 250_000


def task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count for the configured row limit, rounded up to a multiple of cores; None if one suffices."""
    min_tasks = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    num_cores = spark.sparkContext.defaultParallelism
    return math.ceil(min_tasks / num_cores) * num_cores if min_tasks > 1 else None


def repartition_by_key(df: DataFrame, tasks: int | None, *key: str) -> DataFrame:
    """Repartition by key into ``tasks`` partitions (see :func:`task_count`), which AQE preserves. No-op if None."""
    return df.repartition(tasks, *key) if tasks else df
