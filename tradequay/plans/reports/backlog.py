"""Daily inventory backlog and ageing by warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.defaults import number_or_zero
from tradequay.functions.numbers import safe_divide
from tradequay.functions.times import day_key
from tradequay.operators.aggregates import summarize
from tradequay.operators.shaping import select_columns, extend, union_by_name
from tradequay.plans.jobs import FullRefreshJob
from tradequay.plans.reports.fulfilment import WAREHOUSE_LINES
from tradequay.plans.runs import StandaloneRun
from tradequay.sources.scratch import materialize

# A line leaves inventory at the earliest of these milestones at or after its stock-in time.
EXIT_MILESTONES = ("snd_ovs_time", "rcv_time", "rtn_cmpl_time", "ord_cxl_time")


def build_backlog(lines: DataFrame, config: RunConfig) -> DataFrame:
    """Compute the daily backlog per warehouse without exploding each line into one row per day in stock.

    Lines are pre-aggregated by warehouse, entry date and exit date, so the date range bounds the size of every
    intermediate table. On-hand stock and average age come from running sums of inbound and outbound movements.
    """
    exit_time = F.least(
        *(
            F.expr(f"if({time_col} >= wh_stock_in_time, {time_col}, NULL)")
            for time_col in EXIT_MILESTONES
        )
    )
    stocked_lines = select_columns(
        lines.where("wh_stock_in_time IS NOT NULL"),
        "wh_id",
        "nums",
        entered=F.unix_date(F.to_date("wh_stock_in_time")),
        gone=F.unix_date(F.coalesce(F.to_date(exit_time), F.lit(config.as_of))),
    )
    stock_intervals = materialize(
        summarize(
            stocked_lines,
            ["wh_id", "entered", "gone"],
            lines="count(*)",
            qty="sum(nums)",
        ),
        "stays",
    )

    last_day = F.unix_date(F.lit(config.run_date))
    first_days = summarize(stock_intervals, "wh_id", entered="min(entered)")
    daily_movements = summarize(
        union_by_name(
            select_columns(
                first_days, "wh_id", day=F.explode(F.sequence("entered", last_day))
            ),
            extend(stock_intervals, day="entered", sign="1"),
            extend(stock_intervals, day="gone", sign="-1").where(
                F.col("day") <= last_day
            ),
            _get_oldest_stock_periods(stock_intervals),
        ),
        ["wh_id", "day"],
        in_cnt=number_or_zero("sum(lines) FILTER (WHERE sign = 1)"),
        out_cnt=number_or_zero("sum(lines) FILTER (WHERE sign = -1)"),
        qty="sum(sign * qty)",
        entry_days="sum(sign * lines * entered)",
        oldest="min(oldest)",
    )
    cumulative_window = Window.partitionBy("wh_id").orderBy("day")
    running_totals = extend(
        daily_movements,
        on_hand_cnt=F.sum(F.expr("in_cnt - out_cnt")).over(cumulative_window),
        on_hand_qty=number_or_zero(F.sum("qty").over(cumulative_window)),
        entry_days=F.sum("entry_days").over(cumulative_window),
        ds=day_key("date_from_unix_date(day)"),
    )
    return select_columns(
        running_totals,
        "wh_id",
        "ds",
        "in_cnt",
        "out_cnt",
        "on_hand_cnt",
        "on_hand_qty",
        avg_age_days=safe_divide("on_hand_cnt * day - entry_days", "on_hand_cnt", 2),
        max_age_days="bigint(day - oldest)",
    )


def _get_oldest_stock_periods(stock_intervals: DataFrame) -> DataFrame:
    """Return the entry date of the oldest on-hand stock for each warehouse and day.

    An entry-date cohort is the oldest from the day all earlier cohorts have left until its own last line leaves.
    """
    cohorts = summarize(stock_intervals, ["wh_id", "entered"], gone="max(gone)")
    preceding_window = (
        Window.partitionBy("wh_id")
        .orderBy("entered")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = extend(
        cohorts, since=F.greatest("entered", F.max("gone").over(preceding_window))
    ).where("since < gone")
    return select_columns(
        periods, "wh_id", oldest="entered", day="explode(sequence(since, gone - 1))"
    )


BACKLOG = FullRefreshJob(
    "warehouse_backlog_daily",
    build_backlog,
    control="on_hand_cnt",
    lines=WAREHOUSE_LINES,
)


def warehouse_backlog_daily(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return inbound, outbound and on-hand order line counts, with inventory age, for each warehouse and day."""
    return StandaloneRun(spark, source_dir, config).table(BACKLOG)
