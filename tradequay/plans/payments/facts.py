"""Fact tables for successful payments and wallet top-ups, partitioned by the day they succeeded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.days import DayRange
from tradequay.functions.choices import case_when
from tradequay.functions.defaults import (
    MONEY_TYPE,
    UNKNOWN_CODE,
    as_amount,
    code_or_default,
    id_or_default,
    key_or_default,
    status_or_default,
)
from tradequay.functions.lists import sum_entries
from tradequay.functions.times import day_key, timestamp_in_range
from tradequay.operators.filters import filter_by_days
from tradequay.operators.joins import enrich, exists, add_exists_flag, match
from tradequay.operators.ranking import deduplicate_by_key
from tradequay.operators.shaping import select_columns, extend
from tradequay.plans.incremental import LinkedIncrementalJob
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw

IS_PAYMENT = "kind = 'payment'"
IS_BILL = "kind = 'bill'"
IS_SETTLED_BILL = f"{IS_BILL} AND record_type = 1 AND status = 3"
IS_SETTLED_TOPUP = "kind = 'topup' AND status = 1"
PAY_TIME_EXPR = (
    "coalesce(trade_time, notify_time, bill.update_time, update_time, create_time)"
)

# Join keys: top-ups link to payments by trade number, and payments link to bills by bill ID.
RECORD_LINK_KEYS = {
    "trade_no": "trade_no",
    "bill_id": f"if({IS_BILL}, id, transaction_id)",
}


def confirm_payments(payments: DataFrame, bills: DataFrame) -> DataFrame:
    """Return payments that match a bill, with the bill's ``business_no`` and a coalesced ``usr_id`` and ``pay_time``.

    The bill, not the payment's status, is the source of truth for whether funds were transferred.
    """
    bills = select_columns(
        bills, "business_no", transaction_id="id", bill="struct(user_id, update_time)"
    )
    return extend(
        match(payments.drop("business_no"), bills, "transaction_id"),
        usr_id=id_or_default("user_id", "bill.user_id"),
        pay_time=PAY_TIME_EXPR,
    ).drop("bill")


def build_payment_facts(records: DataFrame, days: DayRange) -> DataFrame:
    """Build fact rows for the successful payments in ``days``.

    ``pay_src_cd`` is the funding source: wallet balance (BALANCE), wallet top-up (RECHG) or a provider (THIRD).
    """
    # Most payments are dated by their own trade time, so filter out-of-range ones before the join.
    payments = records.where(IS_PAYMENT).where(
        F.isnull("trade_time") | timestamp_in_range("trade_time", days)
    )
    settled_payments = filter_by_days(
        confirm_payments(payments, records.where(IS_SETTLED_BILL)), days, "pay_time"
    )
    funding_sources = {
        "BALANCE": "upper(pay_way) = 'BALANCE'",
        "RECHG": "is_topup",
        "THIRD": "pay_way IS NOT NULL",
    }
    return select_columns(
        add_exists_flag(
            settled_payments, records.where(IS_SETTLED_TOPUP), "trade_no", "is_topup"
        ),
        pay_rcd_id="id",
        txn_id="transaction_id",
        usr_id="usr_id",
        pay_src_cd=case_when(funding_sources, UNKNOWN_CODE),
        pay_mtd_cd=code_or_default("upper(pay_way)"),
        ccy=code_or_default("upper(currency)"),
        ccy_amt=as_amount("amount"),
        pay_amt=as_amount("trade_amount"),
        pay_fee=as_amount("fee"),
        ref_frz_amt=sum_entries("refund_freezes", MONEY_TYPE),
        pay_time="pay_time",
        ds=day_key("pay_time"),
    )


PAYMENT_FACTS = LinkedIncrementalJob(
    "payment_facts_daily",
    build_payment_facts,
    fact_key="pay_rcd_id",
    links=RECORD_LINK_KEYS,
    control="pay_amt",
    records=raw.PAY_RECORDS,
)


def payment_facts_daily(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish all successful payments, classified by funding source and partitioned by day."""
    return StandaloneRun(spark, source_dir, config).publish(PAYMENT_FACTS)


def build_topup_facts(records: DataFrame, days: DayRange) -> DataFrame:
    """Join settled top-ups to their payment and bill. Retries share a trade number, so use the latest attempt."""
    topups = filter_by_days(records.where(IS_SETTLED_TOPUP), days, "notify_time").drop(
        "transaction_id"
    )
    payments = deduplicate_by_key(
        exists(records.where(IS_PAYMENT), topups, "trade_no"), "trade_no", F.desc("id")
    )
    payments = select_columns(
        payments,
        "trade_no",
        "transaction_id",
        payment="struct(id, user_id, pay_way, currency, fee)",
    )
    bills = select_columns(
        records.where(IS_BILL), transaction_id="id", bill="struct(id, user_id, status)"
    )
    return select_columns(
        enrich(enrich(topups, payments, "trade_no"), bills, "transaction_id"),
        topup_id="id",
        rechg_no=key_or_default("trade_no"),
        pay_rcd_id=id_or_default("payment.id"),
        txn_id=id_or_default("bill.id"),
        usr_id=id_or_default("user_id", "bill.user_id", "payment.user_id"),
        pay_mtd_cd=code_or_default("upper(coalesce(pay_way, payment.pay_way))"),
        ccy=code_or_default("upper(payment.currency)"),
        rechg_amt=as_amount("amount"),
        rechg_actl_amt=as_amount("trade_amount"),
        pay_fee=as_amount("payment.fee"),
        txn_stat=status_or_default("bill.status"),
        rechg_time="notify_time",
        ds=day_key("notify_time"),
    )


TOPUP_FACTS = LinkedIncrementalJob(
    "topup_facts_daily",
    build_topup_facts,
    fact_key="topup_id",
    links=RECORD_LINK_KEYS,
    control="rechg_amt",
    records=raw.PAY_RECORDS,
)


def topup_facts_daily(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish each successful wallet top-up with its payment and bill, partitioned by day."""
    return StandaloneRun(spark, source_dir, config).publish(TOPUP_FACTS)
