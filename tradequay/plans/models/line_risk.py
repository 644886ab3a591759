"""Predict the probability that an order line is cancelled, returned or exchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.codes import ABNORMAL_SITE_LINE
from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.times import start_of_day
from tradequay.operators.joins import enrich
from tradequay.operators.shaping import select_columns
from tradequay.plans.catalog.categories import CATEGORIES
from tradequay.plans.jobs import Snapshot
from tradequay.plans.models.additive import predict_probability
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw

# Use only features available at order time. The price is binned to limit the number of feature combinations.
FEATURES = {
    "department": "CAST(lvl1_ctgy_id AS string)",
    "aisle": "CAST(lvl2_ctgy_id AS string)",
    "log_price": "rint(4 * log1p(greatest(unit_price, write_price, 0))) / 4",
    "several": "nums > 1",
    "discounted": "discount_amount > 0",
}


def build_line_risks(
    lines: DataFrame, categories: DataFrame, config: RunConfig
) -> DataFrame:
    df = select_columns(
        enrich(
            lines, categories.withColumnRenamed("ctgy_id", "category_id"), "category_id"
        ),
        "item_no",
        "create_time",
        is_abnormal=F.col("goods_status").isin(*ABNORMAL_SITE_LINE).cast("bigint"),
        **FEATURES,
    )
    is_before_holdout = F.col("create_time") < start_of_day(config.holdout_start)
    train_df = df.where(is_before_holdout & F.isnotnull("is_abnormal"))
    scored = predict_probability(
        train_df, df.where(~is_before_holdout), list(FEATURES), "is_abnormal"
    )
    return select_columns(scored, "item_no", "is_abnormal", risk="prediction")


LINE_RISKS = Snapshot(
    "abnormal_line_risk_model",
    build_line_risks,
    lines=raw.ORDER_LINES,
    categories=CATEGORIES,
)


def abnormal_line_risk_model(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the risk score and, where known, the actual outcome for order lines created in the holdout period."""
    run = StandaloneRun(spark, source_dir, config)
    run.write(CATEGORIES)
    return run.table(LINE_RISKS)
