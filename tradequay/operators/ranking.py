"""Top-k selection, deduplication and stratified sampling.

Filtering directly on ``row_number`` lets Spark apply the limit in each task before the shuffle, so a hot key
sends at most ``k`` rows per input task to its final task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradequay.functions.choices import all_of
from tradequay.functions.columns import ColumnNames, to_name_list
from tradequay.operators.shaping import union_by_name


def top_k_per_group(
    df: DataFrame, group_by: ColumnNames, k: int, *order_by: Column | str
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``."""
    ranked = df.withColumn(
        "place",
        F.row_number().over(
            Window.partitionBy(to_name_list(group_by)).orderBy(*order_by)
        ),
    )
    return ranked.where(f"place <= {k:d}").withColumn(
        "place", F.expr("CAST(place AS bigint)")
    )


def deduplicate_by_key(
    df: DataFrame, key: ColumnNames, *order_by: Column | str
) -> DataFrame:
    """Keep the first row for each key. Descending order sorts nulls last, so non-null values take precedence."""
    return top_k_per_group(df, key, 1, *order_by).drop("place")


def deduplicate_by_source_priority(
    sources: list[DataFrame], key: ColumnNames, *order_by: Column | str
) -> DataFrame:
    """Keep one row per key across sources. Earlier sources take precedence, and ``order_by`` breaks ties."""
    unioned = union_by_name(
        *(
            df.withColumn("_priority", F.lit(priority))
            for priority, df in enumerate(sources)
        )
    )
    return deduplicate_by_key(unioned, key, "_priority", *order_by).drop("_priority")


def global_top_k(df: DataFrame, limit: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``limit`` rows of the whole table, with their 1-based rank in ``place``."""
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(limit).withColumn("place", rank)


def stratified_sample(
    df: DataFrame,
    strata: ColumnNames,
    quota_by: ColumnNames,
    quotas: Mapping[tuple, int],
    *order_by: Column | str,
) -> DataFrame:
    """Return a deterministic stratified sample: the first rows of each stratum, up to its quota.

    ``quotas`` maps values of the ``quota_by`` columns, which must be constant within a stratum, to a row count.
    Strata without a quota are excluded, and unused quota is not redistributed.
    """
    quota = F.lit(0)
    for values, sample_size in quotas.items():
        condition = all_of(
            F.col(name) == value
            for name, value in zip(to_name_list(quota_by), values, strict=True)
        )
        quota = F.when(condition, sample_size).otherwise(quota)
    eligible = df.withColumn("_quota", quota).where("_quota > 0")
    ranked = top_k_per_group(
        eligible, strata, max(quotas.values(), default=0), *order_by
    )
    return ranked.where("place <= _quota").drop("place", "_quota")
