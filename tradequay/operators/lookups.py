"""Lookups that go beyond exact key matching. Each is expressed as an equi-join, never a nested loop join."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradequay.functions.columns import ColumnOrName, as_column
from tradequay.functions.defaults import MONEY_TYPE
from tradequay.operators.aggregates import summarize
from tradequay.operators.joins import enrich, match
from tradequay.operators.ranking import deduplicate_by_key
from tradequay.operators.shaping import extend

_GRAM_LENGTH = 4


def resolve_alias(
    df: DataFrame,
    key: ColumnOrName,
    dimension: DataFrame,
    alias_arrays: Sequence[Column],
    tiebreak: str,
) -> DataFrame:
    """Left join the dimension row that has ``key`` as an alias, adding the ``match_rank`` of the matching array.

    ``alias_arrays`` are array expressions over a dimension row, in priority order. If several rows share an alias,
    the highest-priority array wins, then the lowest ``tiebreak``. Empty keys never match.
    """
    ranked_arrays = dimension.select(
        "*", F.posexplode(F.array(*alias_arrays)).alias("match_rank", "_keys")
    )
    aliases = (
        extend(ranked_arrays, match_rank="match_rank + 1L", _key=F.explode("_keys"))
        .drop("_keys")
        .where("_key != ''")
    )
    alias_lookup = deduplicate_by_key(aliases, "_key", "match_rank", tiebreak)
    return enrich(extend(df, _key=key), alias_lookup, "_key").drop("_key")


def convert_currency(
    df: DataFrame, rates: DataFrame, currency_col: str, /, **amounts: str
) -> DataFrame:
    """Add the exchange rate ``pref_rate`` and the amounts in home currency. Unknown currencies yield nulls."""
    with_rates = enrich(
        extend(df, ccy_cd=f"upper({currency_col})"),
        rates.select("ccy_cd", "pref_rate"),
        "ccy_cd",
    )
    converted = {
        name: f"CAST(coalesce({amount}, 0) * pref_rate AS {MONEY_TYPE})"
        for name, amount in amounts.items()
    }
    return extend(with_rates, **converted).drop("ccy_cd")


def lookup_contained_name(
    df: DataFrame, text_col: str, names: DataFrame, *order_by: Column | str
) -> DataFrame:
    """Left join the first row of ``names``, by ``order_by``, whose non-empty ``name`` is a substring of the text."""
    matches = find_name_candidates(df, text_col, names).where(
        f"contains({text_col}, name)"
    )
    return enrich(
        df,
        deduplicate_by_key(match(matches, names, "name"), text_col, *order_by),
        text_col,
    )


def find_name_candidates(df: DataFrame, text_col: str, names: DataFrame) -> DataFrame:
    """Return candidate pairs of a distinct text and a ``name`` it may contain, using an n-gram index.

    Each name is indexed by its rarest character 4-gram, or by the whole name if it is shorter. This keeps substrings
    shared by many names, such as a common prefix, from generating candidates.
    """

    def ngrams_expr(column: str, length: str) -> str:
        return f"transform(sequence(0, greatest(length({column}) - {length}, 0)), i -> substr({column}, i + 1, {length}))"

    distinct_names = names.select("name").where("name != ''").distinct()
    name_ngrams = extend(
        distinct_names,
        _gram=f"explode(array_distinct({ngrams_expr('name', str(_GRAM_LENGTH))}))",
    )
    ngram_index = deduplicate_by_key(
        match(name_ngrams, summarize(name_ngrams, "_gram", _names="count(*)"), "_gram"),
        "name",
        "_names",
        "_gram",
    )
    text_ngrams_expr = f"array_distinct(flatten(transform(sequence(1, {_GRAM_LENGTH}), n -> {ngrams_expr(text_col, 'n')})))"
    text_ngrams = extend(
        df.select(text_col).where(f"{text_col} != ''").distinct(),
        _gram=f"explode({text_ngrams_expr})",
    )
    return match(text_ngrams, ngram_index, "_gram").select(text_col, "name")


def resolve_cache_misses(
    keys: DataFrame,
    key: str,
    cache: DataFrame | None,
    resolve: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return new cache rows by applying ``resolve`` to the distinct non-empty keys missing from ``cache``."""
    distinct_keys = keys.select(key).where(as_column(key) != "").distinct()
    return resolve(
        distinct_keys if cache is None else distinct_keys.join(cache, key, "left_anti")
    )
