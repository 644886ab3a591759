"""Retention and spend for monthly buyer cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.days import DayRange
from tradequay.functions.defaults import number_or_zero, total_or_zero
from tradequay.functions.numbers import safe_divide
from tradequay.functions.times import month_key
from tradequay.operators.aggregates import summarize
from tradequay.operators.filters import filter_by_days
from tradequay.operators.shaping import select_columns, extend
from tradequay.plans.jobs import Snapshot
from tradequay.plans.marts.gmv import SITE_GMV
from tradequay.plans.orders.site import SITE_ORDER_HEADERS
from tradequay.plans.runs import StandaloneRun


def _aggregate_buyer_months(
    orders: DataFrame, lines: DataFrame, days: DayRange
) -> DataFrame:
    """Aggregate purchases per buyer and month. A purchase is a paid order with at least one line not flagged abnormal."""
    order_totals = summarize(
        lines.where("is_gmv_abn = 0"), "order_no", gmv="sum(tot_gmv)"
    )
    paid_orders = filter_by_days(orders.where("user_id IS NOT NULL"), days, "pay_time")
    purchases = select_columns(
        paid_orders, "order_no", "user_id", month="trunc(to_date(pay_time), 'MM')"
    ).join(order_totals, "order_no")
    buyer_months = summarize(
        purchases, ["user_id", "month"], orders="count(*)", gmv="sum(gmv)"
    )
    return extend(
        buyer_months, cohort=F.min("month").over(Window.partitionBy("user_id"))
    )


def build_cohort_retention(
    orders: DataFrame, lines: DataFrame, days: DayRange
) -> DataFrame:
    """Compute monthly retention per cohort, filling in months without purchases through the run date's month."""
    sales_expr = "struct(count(*) AS buyers, sum(orders) AS orders, sum(gmv) AS gmv)"
    active_months = summarize(
        _aggregate_buyer_months(orders, lines, days),
        ["cohort", "month"],
        sales=sales_expr,
    )
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    range_end = F.coalesce(
        F.add_months(F.lead("month").over(cohort_window), -1), F.lit(days.last)
    )
    month_ranges = extend(
        active_months,
        until=range_end,
        cohort_size=F.first("sales.buyers").over(cohort_window),
    )
    cohort_months = extend(
        month_ranges, covered="explode(sequence(month, until, INTERVAL 1 MONTH))"
    )
    cohort_months = extend(
        cohort_months, sales="if(covered = month, sales, NULL)", month="covered"
    )
    return select_columns(
        cohort_months,
        cohort_month=month_key("cohort"),
        month_no="12L * (year(month) - year(cohort)) + month(month) - month(cohort)",
        cohort_size="cohort_size",
        buyer_cnt=number_or_zero("sales.buyers"),
        order_cnt=number_or_zero("sales.orders"),
        retention=safe_divide(number_or_zero("sales.buyers"), "cohort_size", 4),
        tot_gmv=total_or_zero("sales.gmv"),
        cum_gmv=total_or_zero(F.sum("sales.gmv").over(cohort_window)),
    )


COHORT_RETENTION = Snapshot(
    "buyer_cohort_retention",
    build_cohort_retention,
    control="tot_gmv",
    orders=SITE_ORDER_HEADERS,
    lines=SITE_GMV,
)


def buyer_cohort_retention(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return monthly retention, order counts and GMV for buyers grouped by first purchase month."""
    return StandaloneRun(spark, source_dir, config).table(COHORT_RETENTION)
