"""Warehouse dimension and shipping route tariffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.choices import flag
from tradequay.functions.defaults import as_amount, as_json_text, number_or_zero
from tradequay.functions.numbers import parse_integer
from tradequay.functions.payloads import parse_json_fields
from tradequay.operators.aggregates import summarize
from tradequay.operators.joins import enrich
from tradequay.operators.shaping import select_columns, extend
from tradequay.plans.jobs import Snapshot
from tradequay.plans.lookups.countries import COUNTRIES
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw

TARIFF_AMOUNTS = ("weight_min", "weight_max", "fee_first", "fee_continue")


def build_warehouses(warehouses: DataFrame) -> DataFrame:
    """Build the warehouse dimension. The source status is inverted: '0' is enabled and '1' is deleted."""
    return select_columns(
        extend(
            warehouses, attrs=parse_json_fields("attrs", "capacity", "capacity_use")
        ),
        wh_id="id",
        wh_nm="name",
        wh_stat=flag("status = '0'"),
        is_del=flag("status = '1'"),
        capacity=number_or_zero(parse_integer("attrs.capacity", signed=True)),
        capacity_use=number_or_zero(parse_integer("attrs.capacity_use", signed=True)),
        upd_time="update_time",
    )


WAREHOUSES = Snapshot(
    "warehouse_dimension",
    build_warehouses,
    warehouses=raw.get_lookup_source("warehouse"),
)


def warehouse_dimension(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish one row per warehouse, with enabled and deleted flags and its capacity."""
    return StandaloneRun(spark, source_dir, config).publish(WAREHOUSES)


def build_route_tariffs(
    tariffs: DataFrame, routes: DataFrame, countries: DataFrame
) -> DataFrame:
    """Enrich tariffs with route and country names.

    Route codes are not unique in the source, so they are deduplicated before the join.
    """
    df = extend(
        tariffs,
        attrs=parse_json_fields(
            "attrs", *TARIFF_AMOUNTS, "declare_mode", "independent_config"
        ),
    )
    df = enrich(df, summarize(routes, "code", line_nm="max(name)"), "code")
    df = enrich(
        df, select_columns(countries, "cntry_nm", parent_id="cntry_id"), "parent_id"
    )
    return select_columns(
        df,
        line_cfg_id="id",
        line_id="code",
        line_nm="line_nm",
        cntry_nm="cntry_nm",
        is_line_on=flag("status = '1'"),
        **{name: as_amount(f"attrs.{name}") for name in TARIFF_AMOUNTS},
        declare_mode=as_json_text("attrs.declare_mode", "[]"),
        independent_config=as_json_text("attrs.independent_config"),
    )


ROUTE_TARIFFS = Snapshot(
    "route_tariff_snapshot",
    build_route_tariffs,
    tariffs=raw.get_lookup_source("route_tariff"),
    routes=raw.get_lookup_source("route"),
    countries=COUNTRIES,
)


def route_tariff_snapshot(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish one row per tariff configuration, with route and country names. No price is computed."""
    return StandaloneRun(spark, source_dir, config).publish(ROUTE_TARIFFS)
