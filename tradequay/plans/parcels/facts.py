"""Parcel fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.defaults import (
    MONEY_TYPE,
    as_amount,
    code_or_default,
    number_or_zero,
)
from tradequay.functions.lists import entry_count, latest_entry, sum_entries
from tradequay.functions.text import strip_remark, is_blank, null_if_empty
from tradequay.functions.times import from_epoch_millis
from tradequay.operators.aggregates import summarize, summarize_via_bridge
from tradequay.operators.filters import filter_valid_rows
from tradequay.operators.joins import enrich
from tradequay.operators.shaping import select_columns, extend
from tradequay.plans.jobs import Snapshot, TableInput, View
from tradequay.plans.lookups.countries import (
    COUNTRIES,
    COUNTRY_DIMENSION,
    with_destination,
)
from tradequay.plans.lookups.logistics import WAREHOUSES
from tradequay.plans.members.users import USER_PROFILES
from tradequay.plans.orders.site import SITE_LINES, SITE_ORDER_HEADERS
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw

ACTIVE_TRACKS_EXPR = "filter(tracks, track -> track.del_flag = 0)"


def build_conformed_parcels(parcels: DataFrame) -> DataFrame:
    """Conform parcels without joins: clean route names, total customs declarations and extract the latest tracking."""
    declared_names = F.array_join(F.sort_array("declarations.name_en"), ",")
    return extend(
        extend(parcels, track=latest_entry(ACTIVE_TRACKS_EXPR)),
        exprs_nm=strip_remark("logistic"),
        line_nm=null_if_empty(strip_remark("line_name")),
        dcl_en_nm_list=code_or_default(
            F.when(entry_count("declarations") > 0, declared_names)
        ),
        dcl_item_cnt=sum_entries("declarations.nums", "bigint"),
        dcl_amt=sum_entries("declarations.amount", MONEY_TYPE),
        pick_time=from_epoch_millis("track.pick_time"),
        trk_dly_time=from_epoch_millis("track.delivery_time"),
    ).drop("logistic", "line_name", "declarations", "track", "tracks", "follow_ups")


def build_parcel_snapshot(
    parcels: DataFrame,
    lines: DataFrame,
    countries: DataFrame,
    users: DataFrame,
    warehouses: DataFrame,
) -> DataFrame:
    """Enrich parcels with dimensions and goods totals. Totals include lines that were later repacked elsewhere."""
    paid_amount = as_amount("write_price") * number_or_zero("nums") - as_amount(
        "discount_amount"
    )
    packed_lines = select_columns(
        lines, paid=paid_amount, package_no=F.explode("package_nos")
    )
    goods_totals = summarize(
        packed_lines, "package_no", item_cnt="count(*)", pkg_item_amt="sum(paid)"
    )
    enriched = with_destination(parcels, "country", countries)
    enriched = enrich(
        enriched, select_columns(warehouses, "wh_nm", storage_id="wh_id"), "storage_id"
    )
    enriched = enrich(enriched, users.select("user_id", "user_name"), "user_id")
    return extend(
        enriched.join(goods_totals, "package_no", "left"),
        pkg_item_amt=as_amount("pkg_item_amt"),
    )


_CONFORMED_PARCELS = View(build_conformed_parcels, parcels=raw.PARCELS)
PARCEL_SNAPSHOT = Snapshot(
    "parcel_snapshot",
    build_parcel_snapshot,
    control="pkg_item_amt",
    parcels=_CONFORMED_PARCELS,
    lines=raw.ORDER_LINES,
    countries=COUNTRIES,
    users=USER_PROFILES,
    warehouses=WAREHOUSES,
)
PARCELS = TableInput(PARCEL_SNAPSHOT, otherwise=_CONFORMED_PARCELS)


def parcel_snapshot(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish each parcel with its route, destination, goods value, customs declarations and latest tracking record."""
    run = StandaloneRun(spark, source_dir, config)
    run.write(COUNTRY_DIMENSION)
    return run.publish(PARCEL_SNAPSHOT).select(
        "package_no",
        "exprs_nm",
        "line_nm",
        "rcv_cntry_cd",
        "item_cnt",
        "pkg_item_amt",
        "dcl_en_nm_list",
        "dcl_item_cnt",
        "dcl_amt",
        "pick_time",
        "trk_dly_time",
        "user_name",
        "wh_nm",
    )


def build_parcel_routes(parcels: DataFrame, countries: DataFrame) -> DataFrame:
    """Build the parcel snapshot's shipping columns separately, so tracking jobs do not depend on order data."""
    shipping = parcels.select(
        "package_no",
        "express_no",
        "exprs_nm",
        "line_nm",
        "country",
        "status",
        "update_time",
    )
    return with_destination(shipping, "country", countries)


PARCEL_ROUTES = Snapshot(
    "parcel_routes",
    build_parcel_routes,
    parcels=_CONFORMED_PARCELS,
    countries=COUNTRIES,
)


def parcel_country_resolution(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Resolve each parcel's free-text destination to a country and report which type of lookup key matched."""
    routes = StandaloneRun(spark, source_dir, config).table(PARCEL_ROUTES)
    return routes.select(
        "package_no", "match_rank", "rcv_cntry_cd", "rcv_cntry", "rcv_cntry_cn"
    )


def build_parcel_order_times(
    parcels: DataFrame, lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Add each parcel's order count and latest order creation and payment times.

    All columns of ``parcels`` are kept. A repacked line counts only towards its last parcel.
    """
    packed_lines = filter_valid_rows(
        select_columns(lines, "order_no", package_no="pkg_no"), "package_no"
    ).where(~is_blank("order_no"))
    order_times = summarize_via_bridge(
        packed_lines,
        orders,
        "package_no",
        "order_no",
        ord_cnt="count(*)",
        ord_crt_time="max(create_time)",
        ord_pay_time="max(pay_time)",
    )
    return extend(
        parcels.join(order_times, "package_no", "left"),
        ord_cnt=number_or_zero("ord_cnt"),
    )


PARCEL_ORDER_TIMES = Snapshot(
    "parcel_order_times",
    build_parcel_order_times,
    parcels=PARCEL_SNAPSHOT,
    lines=SITE_LINES,
    orders=SITE_ORDER_HEADERS,
)


def parcel_order_times(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish each parcel with its current order count and those orders' latest creation and payment times."""
    run = StandaloneRun(spark, source_dir, config)
    return run.publish(
        PARCEL_ORDER_TIMES,
        parcels=run.table(PARCELS).select("package_no", "status", "send_time"),
    )
