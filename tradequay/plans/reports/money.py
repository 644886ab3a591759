"""Daily cash and member value summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.defaults import MISSING_ID, total_or_zero
from tradequay.operators.aggregates import summarize
from tradequay.operators.shaping import select_columns, extend, union_by_name
from tradequay.plans.jobs import Snapshot, FullRefreshJob
from tradequay.plans.orders.site import CURRENT_SITE_ORDERS
from tradequay.plans.payments.facts import PAYMENT_FACTS, TOPUP_FACTS
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw


def build_cash_summary(payments: DataFrame) -> DataFrame:
    daily_totals = summarize(
        payments,
        ["ds", "pay_src_cd", "ccy"],
        payment_cnt="count(*)",
        payer_cnt=f"count(DISTINCT if(usr_id = {MISSING_ID}, NULL, usr_id))",
        **{
            name: total_or_zero(f"sum({name})")
            for name in ("ccy_amt", "pay_amt", "pay_fee", "ref_frz_amt")
        },
    )
    # Each window partition has only one row per day.
    running_total_window = Window.partitionBy("pay_src_cd", "ccy").orderBy("ds")
    return extend(
        daily_totals,
        pay_amt_to_date=total_or_zero(F.sum("pay_amt").over(running_total_window)),
    )


CASH_SUMMARY = FullRefreshJob(
    "daily_cash_summary", build_cash_summary, payments=PAYMENT_FACTS
)


def daily_cash_summary(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return daily totals of successful payments by payment source and currency, with a running total."""
    return StandaloneRun(spark, source_dir, config).table(CASH_SUMMARY)


def build_member_values(
    members: DataFrame,
    orders: DataFrame,
    parcels: DataFrame,
    payments: DataFrame,
    topups: DataFrame,
) -> DataFrame:
    """Aggregate the fact tables per member, using a union to avoid join fan-out.

    A payment that funded the wallet counts only as a top-up.
    """
    facts = union_by_name(
        select_columns(members, "user_id", is_member="true"),
        select_columns(orders, "user_id", is_order="true", order_time="create_time"),
        select_columns(
            parcels, "user_id", is_parcel="true", parcel_fee="total_amount_pre"
        ),
        select_columns(
            payments.where("pay_src_cd != 'RECHG'"), "pay_amt", user_id="usr_id"
        ),
        select_columns(topups, "rechg_amt", user_id="usr_id"),
    )
    user_totals = summarize(
        facts,
        "user_id",
        is_member="any(is_member)",
        order_cnt="count(is_order)",
        first_order_time="min(order_time)",
        last_order_time="max(order_time)",
        parcel_cnt="count(is_parcel)",
        **{
            name: total_or_zero(f"sum({name})")
            for name in ("parcel_fee", "pay_amt", "rechg_amt")
        },
    )
    return user_totals.where("is_member").drop("is_member")


MEMBER_VALUES = Snapshot(
    "member_value_summary",
    build_member_values,
    members=raw.MEMBERS,
    orders=CURRENT_SITE_ORDERS,
    parcels=raw.PARCELS,
    payments=PAYMENT_FACTS,
    topups=TOPUP_FACTS,
)


def member_value_summary(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per member summarizing their orders, parcels, payments and top-ups."""
    return StandaloneRun(spark, source_dir, config).table(MEMBER_VALUES)
