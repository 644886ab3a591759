"""Skew-aware joins for cases where one key, such as a duplicate cluster, host or boilerplate phrase, dominates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradequay.functions.columns import ColumnNames, to_name_list
from tradequay.operators.skew import DEFAULT_HOT_KEY_ROWS, HOT_KEY_ROWS_SETTING
from tradequay.sources.scratch import materialize

_SALTS_PER_PARTITION = 8


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: ColumnNames,
    salt_by: ColumnNames,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join on non-null keys, salting hot keys with a hash of the ``salt_by`` columns.

    A key is hot if its row count exceeds both an eighth of an average shuffle partition and the configured hot-key
    threshold. It gets one salt per chunk of that size, which limits the broadcast hot keys and the replicas of their
    lookup rows to about eight per partition, regardless of the data. ``sizes`` is an optional materialized table with
    the row ``count`` of each key.
    """
    join_keys = to_name_list(on)
    conf = df.sparkSession.conf
    sizes = (
        materialize(df.groupBy(*join_keys).count(), "key-sizes")
        if sizes is None
        else sizes
    )
    total_rows, max_key_rows = (
        value or 0 for value in sizes.agg(F.sum("count"), F.max("count")).first()
    )
    target_rows_per_salt = total_rows / (
        _SALTS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    )
    rows_per_salt = max(
        target_rows_per_salt,
        int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))),
    )
    if max_key_rows <= rows_per_salt:
        return df.join(lookup_df, join_keys, how)

    hot_keys_df = sizes.select(
        *join_keys, F.ceil(F.col("count") / rows_per_salt).alias("_salts")
    ).where("_salts > 1")
    df, lookup_df = (
        side.join(F.broadcast(hot_keys_df), join_keys, "left")
        for side in (df, lookup_df)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*to_name_list(salt_by)), num_salts)
    ).drop("_salts")
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_salts")
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")
