"""Parcel transit time prediction."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.text import strip_remark, null_if_empty
from tradequay.functions.times import days_between, from_epoch_micros, start_of_day
from tradequay.operators.shaping import select_columns
from tradequay.plans.jobs import Snapshot
from tradequay.plans.lookups.countries import normalize_country_key
from tradequay.plans.models.additive import predict_mean
from tradequay.plans.parcels.facts import ACTIVE_TRACKS_EXPR
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw

# Fallback prediction when there are no delivered parcels to train on.
DEFAULT_TRANSIT_DAYS = 14.0


def build_delivery_times(parcels: DataFrame, config: RunConfig) -> DataFrame:
    """Predict transit time with carrier, route, destination and warehouse as multiplicative factors.

    Log-transforming the target keeps predictions positive and near the median, so a few lost parcels don't inflate them.
    """
    delivery_time = from_epoch_micros(
        f"try_multiply(array_max({ACTIVE_TRACKS_EXPR}.delivery_time), 1000)"
    )
    transit_days = days_between("send_time", delivery_time)
    features = {
        "carrier": null_if_empty(strip_remark("logistic")),
        "route": null_if_empty(strip_remark("line_name")),
        "destination": null_if_empty(normalize_country_key("country")),
        "warehouse": "CAST(storage_id AS string)",
    }
    df = select_columns(
        parcels,
        "package_no",
        "send_time",
        actual_days=F.when(transit_days > 0, transit_days),
        **features,
    )
    is_before_holdout = F.col("send_time") < start_of_day(config.holdout_start)
    train_df = df.where(is_before_holdout & F.isnotnull("actual_days"))
    scored = predict_mean(
        train_df,
        df.where(~is_before_holdout),
        list(features),
        "ln(actual_days)",
        math.log(DEFAULT_TRANSIT_DAYS),
    )
    return select_columns(
        scored, "package_no", "actual_days", predicted_days="exp(prediction)"
    )


DELIVERY_TIMES = Snapshot(
    "delivery_time_model", build_delivery_times, parcels=raw.PARCELS
)


def delivery_time_model(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return predicted and, where known, actual transit days for parcels sent in the holdout period."""
    return StandaloneRun(spark, source_dir, config).table(DELIVERY_TIMES)
