"""Grain-preserving joins that tolerate skewed keys.

Adaptive query execution (AQE) splits a skewed join partition only if both sides read directly from a shuffle. A
lookup that was just aggregated or ranked by the join key does not: Spark reuses its partitioning, so the hot key
stays in one task. These joins therefore use null-safe equality (``<=>``) against the lookup's non-null keys. That
matches the same rows as ``=`` but hashes differently, forcing a shuffle on each side. Where a key cannot be skewed,
such as the order number in order lines, a plain ``DataFrame.join`` avoids the extra shuffle.

Input tables get no broadcast hint. Spark switches to a broadcast join when statistics show that a side is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradequay.functions.columns import ColumnNames, to_name_list
from tradequay.operators.shaping import extend, union_by_name

# The key filter is a bitmap of 2 ** 27 bits, stored as at most two million (word index, bits) rows.
KEY_FILTER_BITS = 27


def _splittable_join(
    fact: DataFrame,
    lookup: DataFrame,
    on: ColumnNames,
    how: str,
    match_nulls: bool = False,
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in to_name_list(on)}
    if not match_nulls:
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in key_aliases)
        lookup = lookup.where(keys_not_null)
        fact = fact.where(keys_not_null) if how in ("inner", "left_semi") else fact
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return fact.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def enrich(
    fact: DataFrame,
    lookup: DataFrame,
    on: ColumnNames,
    spread_nulls_by: str | None = None,
    stand_in: Column | None = None,
) -> DataFrame:
    """Left join ``fact`` to ``lookup``, which must have at most one row per join key.

    If many fact rows have a null key, set ``spread_nulls_by`` to a fact column to salt them across tasks.
    ``stand_in`` is a predicate for sentinel keys that mean "none". These are salted too, but still match the lookup.
    """
    if spread_nulls_by is None:
        return _splittable_join(fact, lookup, on, "left")
    keys = to_name_list(on)
    needs_salt = F.isnull(keys[0]) if stand_in is None else F.isnull(keys[0]) | stand_in
    num_salts = 4 * int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A constant salt would suffice for the other keys, but the optimizer would then drop it from the join keys.
    default_salt = F.hash(F.col(keys[0]).cast("string"))
    fact = extend(
        fact,
        _spread=F.when(
            needs_salt, F.pmod(F.hash(spread_nulls_by), num_salts)
        ).otherwise(default_salt),
    )
    exploded_salts = F.explode(
        F.when(needs_salt, F.sequence(F.lit(0), F.lit(num_salts - 1))).otherwise(
            F.array(default_salt)
        )
    )
    lookup = extend(
        lookup, _spread=default_salt if stand_in is None else exploded_salts
    )
    return _splittable_join(fact, lookup, [*keys, "_spread"], "left").drop("_spread")


def look_up(
    rows: DataFrame,
    row_key: str,
    lookup: DataFrame,
    on: str,
    stand_in: Column | None = None,
) -> DataFrame:
    """Return the unique ``row_key`` and the columns :func:`enrich` would add, for rows with a non-null join key.

    Only the two key columns of ``rows`` are shuffled. A wide table left-joined to several such results on ``row_key``
    is shuffled once, instead of once per lookup with more columns each time.
    """
    keys = rows.select(row_key, on).where(F.isnotnull(on))
    return enrich(
        keys, lookup, on, None if stand_in is None else row_key, stand_in
    ).drop(on)


def split_by_key_filter(
    df: DataFrame, other: DataFrame, on: ColumnNames
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``other`` and rows that definitely do not.

    The keys of ``other``, including null, are broadcast as a fixed-size, single-hash Bloom filter. Ten million keys
    give a false positive rate of about one in fourteen; more keys only raise that rate.
    """
    bit_index = f"shiftrightunsigned(xxhash64({', '.join(to_name_list(on))}), {64 - KEY_FILTER_BITS})"
    word_index = f"shiftright({bit_index}, 6)"
    bit_mask = f"shiftleft(1L, int({bit_index} & 63))"
    bitmap = (
        extend(other, _word=word_index)
        .groupBy("_word")
        .agg(F.expr(f"bit_or({bit_mask})").alias("_bits"))
    )
    joined = extend(df, _word=word_index).join(F.broadcast(bitmap), "_word", "left")
    might_match = f"(_bits & {bit_mask} != 0) IS TRUE"
    return joined.where(might_match).drop("_word", "_bits"), joined.where(
        f"NOT {might_match}"
    ).drop("_word", "_bits")


def match(
    fact: DataFrame, lookup: DataFrame, on: ColumnNames, match_nulls: bool = False
) -> DataFrame:
    """Inner join ``fact`` to ``lookup``. With ``match_nulls``, null keys match each other."""
    return _splittable_join(fact, lookup, on, "inner", match_nulls)


def exists(df: DataFrame, other: DataFrame, on: ColumnNames) -> DataFrame:
    """Return the rows whose key exists in ``other`` (left semi join)."""
    return _splittable_join(
        df, other.select(to_name_list(on)).distinct(), on, "left_semi"
    )


def prefiltered_semi_join(
    df: DataFrame, other: DataFrame, on: ColumnNames
) -> DataFrame:
    """Like :func:`exists`, for selective joins: a Bloom filter drops most non-matching rows before the shuffle."""
    return exists(split_by_key_filter(df, other, on)[0], other, on)


def add_exists_flag(
    df: DataFrame, other: DataFrame, on: ColumnNames, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in ``other``."""
    keys = other.select(to_name_list(on)).distinct().withColumn(flag_col, F.lit(True))
    return enrich(df, keys, on).withColumn(flag_col, F.isnotnull(flag_col))


def anti_join(
    df: DataFrame, other: DataFrame, *key_sets: ColumnNames, match_nulls: bool = False
) -> DataFrame:
    """Return the rows that do not match ``other`` on any of the key sets."""
    for on in key_sets:
        df = _splittable_join(
            df, other.select(to_name_list(on)).distinct(), on, "left_anti", match_nulls
        )
    return df


def full_outer_join_registry(
    primary: DataFrame, registry: DataFrame, on: ColumnNames, in_primary_col: str
) -> DataFrame:
    """Full outer join the two tables and add a boolean column flagging the keys present in ``primary``.

    Both tables must have at most one row per key, so the join cannot be skewed.
    """
    joined = primary.withColumn(in_primary_col, F.lit(True)).join(
        registry, to_name_list(on), "full"
    )
    return joined.withColumn(in_primary_col, F.isnotnull(in_primary_col))


def reconcile(
    many: DataFrame, one: DataFrame, key: str, row_key: str | None = None
) -> DataFrame:
    """Full outer join two sources many-to-one, flagging each row with ``in_many`` and ``in_one``.

    Implemented as a left join plus an anti join, because Spark can split skewed partitions in those but not in a
    full outer join. Rows with a null key are not shuffled.

    For wide tables, pass the unique ``row_key`` of ``many``. If ``many`` is bucketed by ``row_key`` and ``one`` by
    ``key``, only the keys and the columns that matched rows take from ``one`` are shuffled.
    """
    many = many.withColumn("in_many", F.lit(True))
    one = one.withColumn("in_one", F.lit(True))
    if row_key is None:
        reconciled = union_by_name(
            enrich(many.where(F.isnotnull(key)), one, key),
            many.where(F.isnull(key)),
            anti_join(one, many, key),
        )
    else:
        unmatched = one.join(many.select(key).distinct(), key, "left_anti")
        reconciled = union_by_name(
            many.join(look_up(many, row_key, one, key), row_key, "left"), unmatched
        )
    return extend(
        reconciled, in_many="in_many IS NOT NULL", in_one="in_one IS NOT NULL"
    )
