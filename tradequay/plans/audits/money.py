"""Reconcile parcel fees against their line allocations, and payments against their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.choices import case_when
from tradequay.functions.defaults import MONEY_TYPE, as_amount, total_or_zero
from tradequay.functions.text import is_blank
from tradequay.operators.aggregates import summarize
from tradequay.operators.shaping import select_columns, extend, union_by_name
from tradequay.plans.jobs import Snapshot
from tradequay.plans.marts.gmv import DROPSHIP_FEE_SHARES
from tradequay.plans.orders.site import build_current_orders
from tradequay.plans.parcels.allocation import DROPSHIP_PARCEL_FEES, FEE_ALLOCATION
from tradequay.plans.parcels.facts import PARCELS
from tradequay.plans.payments.facts import IS_PAYMENT, IS_SETTLED_BILL, confirm_payments
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw


def build_fee_audit(
    parcels: DataFrame, site: DataFrame, dropship: DataFrame, latest_parcel: DataFrame
) -> DataFrame:
    """Compute each allocation method's gap: the fee minus the allocated total, or null if no line got an allocation."""
    allocations = {"site": site, "dropship": dropship, "latest_parcel": latest_parcel}
    entries = union_by_name(
        select_columns(parcels, "package_no", fee=as_amount("total_amount_pre")),
        *(
            select_columns(
                lines, package_no="pkg_no", **{name: "alloc_total_amount_pre"}
            )
            for name, lines in allocations.items()
        ),
    )
    gaps = {
        f"{name}_gap": f"CAST(max(fee) - sum({name}) AS {MONEY_TYPE})"
        for name in allocations
    }
    audited = summarize(
        entries,
        "package_no",
        fee="max(fee)",
        **gaps,
        negative_lines="count_if(site < 0)",
    )
    return audited.where("fee IS NOT NULL")


FEE_AUDIT = Snapshot(
    "fee_conservation_audit",
    build_fee_audit,
    parcels=PARCELS,
    site=FEE_ALLOCATION,
    dropship=DROPSHIP_FEE_SHARES,
    latest_parcel=DROPSHIP_PARCEL_FEES,
)


def fee_conservation_audit(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return how much each of the three allocation methods under- or over-allocates each parcel's estimated fee."""
    return StandaloneRun(spark, source_dir, config).table(FEE_AUDIT)


def build_payment_reconciliation(changes: DataFrame, records: DataFrame) -> DataFrame:
    """Match payments to each order's latest non-blank payment number, since newer row images may omit it."""
    orders = build_current_orders(changes.where(~is_blank("pay_no")))
    payments = confirm_payments(
        records.where(IS_PAYMENT),
        records.where(IS_SETTLED_BILL).where(~is_blank("business_no")),
    )
    entries = union_by_name(
        select_columns(orders, "pay_no", is_order="true"),
        select_columns(
            payments, "trade_amount", pay_no="business_no", is_order="false"
        ),
    )
    totals_by_pay_no = summarize(
        entries,
        "pay_no",
        order_cnt="count_if(is_order)",
        payment_cnt="count_if(NOT is_order)",
        paid_amt=total_or_zero("sum(trade_amount)"),
    )
    mismatch_rules = {
        "NO_PAYMENT": "payment_cnt = 0",
        "NO_ORDER": "order_cnt = 0",
        "REPEATED": "payment_cnt > 1",
    }
    return extend(totals_by_pay_no, outcome=case_when(mismatch_rules, "MATCHED"))


PAYMENT_RECONCILIATION = Snapshot(
    "order_payment_reconciliation",
    build_payment_reconciliation,
    changes=raw.SITE_ORDERS,
    records=raw.PAY_RECORDS,
)


def order_payment_reconciliation(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count orders and successful payments per payment number, flagging missing, unmatched and duplicate charges."""
    return StandaloneRun(spark, source_dir, config).table(PAYMENT_RECONCILIATION)
