"""Point-in-time lookup of order state at payment: unpaid, already paid, cancelled or deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.choices import case_when, flag
from tradequay.functions.defaults import as_amount
from tradequay.functions.text import is_blank
from tradequay.operators.aggregates import summarize
from tradequay.operators.joins import enrich
from tradequay.operators.sequences import lookup_as_of
from tradequay.operators.shaping import select_columns, extend, union_with_source_tag
from tradequay.plans.jobs import Snapshot, View
from tradequay.plans.orders.history import ORDER_KEY, STATUS_PERIODS
from tradequay.plans.payments.facts import (
    IS_BILL,
    IS_PAYMENT,
    IS_SETTLED_BILL,
    PAY_TIME_EXPR,
)
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw
from tradequay.sources.scratch import materialize

STATE_COLUMNS = ("version_no", "ord_stat", "del_flag", "valid_from")


def build_pay_numbers(site: DataFrame, dropship: DataFrame) -> DataFrame:
    """Return each order's latest non-blank payment number, even if a later CDC record omits it."""

    def select_pay_numbers(feed: DataFrame, order_col: str) -> DataFrame:
        return select_columns(
            feed.where(~is_blank("pay_no")),
            "change_id",
            "pay_no",
            ord_no=f"string({order_col})",
        )

    changes = union_with_source_tag(
        {
            "SITE": select_pay_numbers(site, "order_no"),
            "DROPSHIP": select_pay_numbers(dropship, "order_id"),
        },
        "ord_src",
    )
    return summarize(changes, ["ord_src", "ord_no"], pay_no="max_by(pay_no, change_id)")


def build_payment_attempts(records: DataFrame) -> DataFrame:
    """Return every payment attempt, successful or not, with the payment number from its bill."""
    bill_struct = f"struct(update_time, {IS_SETTLED_BILL} AS is_settled)"
    bills = select_columns(
        records.where(IS_BILL),
        transaction_id="id",
        pay_no="business_no",
        bill=bill_struct,
    )
    payments_with_bills = enrich(
        records.where(IS_PAYMENT), bills, "transaction_id", spread_nulls_by="id"
    )
    return select_columns(
        extend(payments_with_bills, pay_time=PAY_TIME_EXPR),
        "pay_no",
        "pay_time",
        pay_rcd_id="id",
        pay_amt=as_amount("trade_amount"),
        is_success=flag("bill.is_settled AND pay_time IS NOT NULL"),
    )


def build_states_at_payment(
    payments: DataFrame, orders: DataFrame, periods: DataFrame
) -> DataFrame:
    """As-of join payments to order status periods. A payment covering several orders yields one row per order.

    The latest period starting at or before the payment time is used, so zero-length periods never match.
    """
    payment_orders = extend(
        enrich(payments, orders, "pay_no", spread_nulls_by="pay_rcd_id"),
        order_key=ORDER_KEY,
    )
    states = select_columns(
        periods,
        order_key=ORDER_KEY,
        pay_time="valid_from",
        state=F.struct(*STATE_COLUMNS),
    )
    payment_states = lookup_as_of(
        materialize(payment_orders, "paid-orders"),
        states,
        "order_key",
        "pay_time",
        "state",
        "pay_rcd_id",
    )
    return select_columns(
        payment_states,
        "pay_rcd_id",
        "ord_src",
        "ord_no",
        "pay_no",
        "pay_time",
        "pay_amt",
        "is_success",
        "state.*",
        outcome=case_when(
            {"NO_ORDER": "ord_no IS NULL", "NO_STATE": "state IS NULL"}, "FOUND"
        ),
    )


STATES_AT_PAYMENT = Snapshot(
    "order_state_at_payment",
    build_states_at_payment,
    control="pay_amt",
    payments=View(build_payment_attempts, records=raw.PAY_RECORDS),
    orders=View(build_pay_numbers, site=raw.SITE_ORDERS, dropship=raw.DROPSHIP_ORDERS),
    periods=STATUS_PERIODS,
)


def order_state_at_payment(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each payment with its site or drop-ship orders and their states as of the payment time."""
    return StandaloneRun(spark, source_dir, config).table(STATES_AT_PAYMENT)
