"""Prorate a group's amounts across its rows. Shares are rounded to four decimal places first, then the allocations.

Input rows must have been prepared by :class:`SaltedGroups` and carry their group's amounts. Each amount ``X`` produces
a column ``alloc_X``; ungrouped rows get 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradequay.functions.defaults import MONEY_TYPE
from tradequay.functions.numbers import float_share, share
from tradequay.operators.shaping import extend
from tradequay.operators.skew import SaltedGroups


def prorated_amount_sql(amount: str, rate: str) -> str:
    """Return SQL for ``rate * amount`` rounded to the money type, treating a null amount as 0."""
    return f"CAST({rate} * coalesce({amount}, 0) AS {MONEY_TYPE})"


def add_group_shares(
    df: DataFrame, groups: SaltedGroups, /, **weights: str
) -> DataFrame:
    """Add a named column with each weight's share of its group total, or 0 if that total is 0."""
    total_exprs = {
        f"_total_{name}": f"sum({weight})" for name, weight in weights.items()
    }
    with_totals_df = groups.with_totals(df, **total_exprs)
    shares = {}
    for name, weight in weights.items():
        divide = (
            float_share
            if dict(with_totals_df.dtypes)[f"_total_{name}"] == "double"
            else share
        )
        shares[name] = divide(F.when(groups.is_group, F.expr(weight)), f"_total_{name}")
    return with_totals_df.withColumns(shares).drop(*total_exprs)


def allocate(
    df: DataFrame, groups: SaltedGroups, weight: str, amounts: Sequence[str]
) -> DataFrame:
    """Allocate amounts by ``fee_alloc_rate``, each row's share of ``weight``. Rounding differences are not reconciled."""
    with_rate_df = add_group_shares(df, groups, fee_alloc_rate=weight)
    return extend(
        with_rate_df,
        **{
            f"alloc_{amount}": prorated_amount_sql(amount, "fee_alloc_rate")
            for amount in amounts
        },
    )


def allocate_exact(
    df: DataFrame, groups: SaltedGroups, weight: str, amounts: Sequence[str], order: str
) -> DataFrame:
    """Allocate amounts so they sum exactly to the total: the last row by the unique ``order`` gets the remainder.

    If the weights sum to 0, rows get equal shares. The remainder may be negative.
    """
    df = groups.with_totals(
        df, _weight=f"sum({weight})", _rows="count(*)", _last=f"max({order})"
    )
    df = extend(
        df,
        _is_last=groups.is_group & F.expr(f"{order} = _last"),
        _equal=share("1L", "_rows"),
    )
    rate = (
        F.when(~groups.is_group, 0)
        .when(F.expr("_weight != 0"), share(weight, "_weight"))
        .otherwise(F.expr("if(_is_last, 1 - _equal * (_rows - 1), _equal)"))
    )
    df = df.withColumn("fee_alloc_rate", rate.cast(MONEY_TYPE)).drop(
        "_weight", "_rows", "_last", "_equal"
    )
    df = extend(
        df,
        **{
            f"alloc_{amount}": prorated_amount_sql(amount, "fee_alloc_rate")
            for amount in amounts
        },
    )

    subtotal_exprs = {
        f"_spent_{amount}": f"sum(if(_is_last, 0, alloc_{amount}))"
        for amount in amounts
    }
    adjusted_exprs = {
        f"alloc_{amount}": f"if(_is_last, CAST(coalesce({amount}, 0) - _spent_{amount} AS {MONEY_TYPE}), alloc_{amount})"
        for amount in amounts
    }
    return extend(groups.with_totals(df, **subtotal_exprs), **adjusted_exprs).drop(
        "_is_last", *subtotal_exprs
    )
