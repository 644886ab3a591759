"""Effective exchange rates from each currency to the base currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.choices import decode, first_valid
from tradequay.functions.defaults import as_label, number_or_zero
from tradequay.operators.ranking import deduplicate_by_key
from tradequay.operators.shaping import select_columns, extend
from tradequay.plans.jobs import Snapshot
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw


def build_exchange_rates(rates: DataFrame, config: RunConfig) -> DataFrame:
    """Select the first positive rate from each currency's latest record, defaulting to 0.

    The order of precedence is public rate, finance rate, general rate, then the configured fallback.
    """
    latest = deduplicate_by_key(
        extend(rates, ccy_cd=as_label("upper(code)")),
        "ccy_cd",
        F.desc("update_time"),
        F.desc("id"),
    )
    fallback = decode("ccy_cd", config.fallback_rates, default=None).cast(
        "decimal(18,6)"
    )
    rate, source = first_valid(
        {
            "PUB": "public_fx_rate",
            "FIN": "follow_rate",
            "RATE": "rate",
            "FALLBACK": fallback,
        },
        lambda candidate: candidate > 0,
    )
    return select_columns(
        latest,
        "ccy_cd",
        rate_id="id",
        pref_rate=number_or_zero(rate),
        rate_src_cd=F.coalesce(source, F.lit("NONE")),
    )


EXCHANGE_RATES = Snapshot(
    "exchange_rate_dimension",
    build_exchange_rates,
    rates=raw.get_lookup_source("fx_rate"),
)


def exchange_rate_dimension(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish one row per currency, with its effective exchange rate and rate source."""
    return StandaloneRun(spark, source_dir, config).publish(EXCHANGE_RATES)
