"""Orders and order lines from the shop's own site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.codes import SITE_LINE_STATUS, UNKNOWN_LINE_STATUS, WITHDRAWN_SITE_LINE
from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.days import DayRange
from tradequay.functions.choices import decode, flag
from tradequay.functions.defaults import (
    MONEY_TYPE,
    as_amount,
    id_or_default,
    key_or_default,
    number_or_zero,
    status_or_default,
    total_or_zero,
)
from tradequay.functions.lists import max_entry_by, last_entry
from tradequay.functions.numbers import extended_price, parse_integer
from tradequay.functions.payloads import parse_json_field, parse_json_fields
from tradequay.functions.text import non_blank, null_if_empty
from tradequay.functions.times import day_key
from tradequay.operators.aggregates import summarize
from tradequay.operators.filters import filter_by_days, apply_deny_list
from tradequay.operators.joins import enrich
from tradequay.operators.ranking import deduplicate_by_key
from tradequay.operators.shaping import select_columns, extend
from tradequay.operators.snapshots import (
    CHANGE_TIME,
    latest_daily_changes,
    collapse_daily_changes,
)
from tradequay.plans.incremental import AccumulatingSnapshot, DailyIncrementalJob
from tradequay.plans.jobs import Snapshot, TableInput, View
from tradequay.plans.lookups.logistics import WAREHOUSES
from tradequay.plans.members.users import USER_PROFILES
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw
from tradequay.sources.intake import ChangeTrackingSpec


def build_current_orders(changes: DataFrame) -> DataFrame:
    """Return the latest CDC record for each order, without merging in earlier values."""
    return deduplicate_by_key(changes, "order_no", F.desc("change_id"))


CURRENT_SITE_ORDERS = View(build_current_orders, changes=raw.SITE_ORDERS)


def build_order_headers(changes: DataFrame, days: DayRange) -> DataFrame:
    """Merge CDC records into order headers, keeping earlier values that are missing from later records."""
    daily_changes = extend(
        latest_daily_changes(changes, "order_no", days),
        shop=parse_json_fields("extend_field", "shopId", "shopName", "dataSource"),
    )
    conformed = select_columns(
        daily_changes,
        "order_no",
        "change_day",
        "user_id",
        "storage_no",
        "order_type",
        "pay_no",
        "destination",
        "order_currency",
        "create_time",
        "pending_time",
        "pay_time",
        "update_time",
        order_status=status_or_default("order_status"),
        del_flag=number_or_zero("del_flag"),
        shop_id="shop.shopId",
        shop_nm="shop.shopName",
        shop_src="shop.dataSource",
        postage=as_amount("postage"),
        fee_service=as_amount("fee_service"),
    )
    return collapse_daily_changes(conformed, "order_no", days)


SITE_ORDER_HEADERS = AccumulatingSnapshot(
    "site_order_headers",
    build_order_headers,
    key="order_no",
    time=CHANGE_TIME,
    bucketed_by="order_no",
    changes=raw.SITE_ORDERS,
)


def count_orders_by_day(header_history: DataFrame) -> DataFrame:
    """Aggregate order counts, paid order counts and postage by partition date and status, to reconcile a replay."""
    return summarize(
        header_history,
        ["ds", "order_status"],
        order_cnt="count(*)",
        paid_cnt="count(pay_time)",
        postage=total_or_zero("sum(postage)"),
    )


def build_order_snapshot(
    headers: DataFrame, lines: DataFrame, users: DataFrame
) -> DataFrame:
    """Join line totals and user names after the header merge, so line-only and member-only changes are captured."""
    totals = summarize(
        lines,
        "order_no",
        itm_cnt="sum(nums)",
        itm_sku_cnt=F.count_distinct(key_or_default("sku_id")),
        itm_ord_amt=F.sum(extended_price("write_price", "nums")),
        itm_disc_amt="sum(discount_amount)",
    )
    orders = extend(
        headers.join(totals, "order_no", "left"),
        itm_cnt=number_or_zero("itm_cnt"),
        itm_sku_cnt=number_or_zero("itm_sku_cnt"),
        itm_ord_amt=as_amount("itm_ord_amt"),
        itm_disc_amt=as_amount("itm_disc_amt"),
    )
    return enrich(orders, users.select("user_id", "user_name"), "user_id")


SITE_ORDER_SNAPSHOT = Snapshot(
    "site_order_snapshot",
    build_order_snapshot,
    control="itm_ord_amt",
    headers=SITE_ORDER_HEADERS,
    lines=raw.ORDER_LINES,
    users=USER_PROFILES,
)


def site_order_snapshot(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish all site orders with their line totals as of the run date, using an initial load and daily merges."""
    run = StandaloneRun(spark, source_dir, config)
    run.write(SITE_ORDER_HEADERS)
    return run.publish(SITE_ORDER_SNAPSHOT).select(
        "order_no",
        "user_id",
        "user_name",
        "order_status",
        "del_flag",
        "pay_no",
        "destination",
        "order_currency",
        "shop_nm",
        "postage",
        "create_time",
        "pay_time",
        "update_time",
        "itm_cnt",
        "itm_sku_cnt",
        "itm_ord_amt",
        "itm_disc_amt",
    )


def build_conformed_lines(lines: DataFrame, config: RunConfig) -> DataFrame:
    """Conform order lines without joining other tables.

    A repacked line is assigned to its last parcel. Main links take precedence over supplementary links.
    """
    statuses = SITE_LINE_STATUS | {
        int(code): name for code, name in config.extra_line_statuses.items()
    }
    conformed = select_columns(
        lines,
        "item_no",
        "order_no",
        "goods_name",
        "category_id",
        "parent_no",
        "plugin_line_id",
        "volume",
        "create_time",
        "update_time",
        item_id=id_or_default(parse_integer("goods_id")),
        sku_id=id_or_default(parse_integer("sku_id")),
        goods_status=status_or_default("goods_status"),
        goods_status_nm=decode("goods_status", statuses, UNKNOWN_LINE_STATUS),
        nums=number_or_zero("nums"),
        prc=as_amount("unit_price"),
        pur_prc=as_amount("write_price"),
        inner_sales_prc=as_amount(parse_json_field("extend_field", "preferredAmount")),
        disc_amt=as_amount("discount_amount"),
        rtn_amt=as_amount("goods_return"),
        weight=as_amount("weight"),
        pkg_no=last_entry("package_nos"),
        bd_usr_nm=max_entry_by("links", "~entry.src", "entry.update_time")[
            "bd_user_name"
        ],
    )
    return extend(conformed, item_ord_amt=f"CAST(pur_prc * nums AS {MONEY_TYPE})")


def build_line_snapshot(
    lines: DataFrame,
    orders: DataFrame,
    users: DataFrame,
    warehouses: DataFrame,
    dropship_lines: DataFrame,
) -> DataFrame:
    """Enrich lines with buyer, warehouse and drop-ship order details.

    A line without an account manager falls back to the buyer's first account manager.
    """
    buyers = select_columns(orders, "order_no", "user_id", wh_id="storage_no")
    buyers = enrich(buyers, warehouses.select("wh_id", "wh_nm"), "wh_id")
    buyers = enrich(
        buyers,
        select_columns(
            users, "user_id", "user_name", "first_manager", buyer_email="email"
        ),
        "user_id",
    )
    dropship_orders = select_columns(
        dropship_lines, plugin_line_id="id", plugin_order_id="order_id"
    )
    enriched = enrich(
        lines.join(buyers, "order_no", "left"),
        dropship_orders,
        "plugin_line_id",
        spread_nulls_by="item_no",
    )
    return extend(
        enriched, bd_usr_nm=F.coalesce(non_blank("bd_usr_nm"), "first_manager")
    ).drop("first_manager")


_CONFORMED_LINES = View(build_conformed_lines, lines=raw.ORDER_LINES)
SITE_LINE_SNAPSHOT = Snapshot(
    "site_line_snapshot",
    build_line_snapshot,
    control="nums",
    bucketed_by="order_no",
    lines=_CONFORMED_LINES,
    orders=CURRENT_SITE_ORDERS,
    users=USER_PROFILES,
    warehouses=WAREHOUSES,
    dropship_lines=raw.DROPSHIP_LINES,
)
SITE_LINES = TableInput(SITE_LINE_SNAPSHOT, otherwise=_CONFORMED_LINES)


def site_line_snapshot(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish each site order line with its buyer, warehouse, latest parcel, drop-ship link and account manager."""
    lines = StandaloneRun(spark, source_dir, config).publish(SITE_LINE_SNAPSHOT)
    return lines.select(
        "item_no",
        "order_no",
        "user_id",
        "user_name",
        "wh_nm",
        "item_id",
        "sku_id",
        "goods_status",
        "nums",
        "pur_prc",
        "inner_sales_prc",
        "pkg_no",
        "plugin_line_id",
        "bd_usr_nm",
    )


def build_sold_lines(lines: DataFrame) -> DataFrame:
    """Exclude withdrawn lines and replace supplier product IDs with the site's product ID where available."""
    return select_columns(
        apply_deny_list(
            extend(lines, goods_status=status_or_default("goods_status")),
            "goods_status",
            WITHDRAWN_SITE_LINE,
        ),
        "item_no",
        "order_no",
        "category_id",
        goods_id=F.coalesce(
            null_if_empty(parse_json_field("extend_field", "siteGoodsId")), "goods_id"
        ),
        nums=number_or_zero("nums"),
        sold_price="coalesce(unit_price, write_price)",
    )


SOLD_LINES = View(build_sold_lines, lines=raw.ORDER_LINES)


def build_line_deltas(lines: DataFrame, days: DayRange) -> DataFrame:
    changed_lines = filter_by_days(lines, days, "create_time", "update_time")
    changed_lines = extend(
        changed_lines, created=day_key("create_time"), updated=day_key("update_time")
    )
    deltas = extend(
        changed_lines, ds=F.explode(F.expr("array(created, nullif(updated, created))"))
    ).where("ds IS NOT NULL")
    return select_columns(
        deltas,
        "item_no",
        "ds",
        is_created=flag("ds = created"),
        is_updated=flag("ds = updated"),
        order_no="order_no",
        goods_status="goods_status",
    )


LINE_DELTAS = DailyIncrementalJob(
    "daily_line_deltas",
    build_line_deltas,
    watch=ChangeTrackingSpec(["create_time", "update_time"]),
    lines=raw.ORDER_LINES,
)


def daily_line_deltas(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish each order line to the partitions for its creation date and last update date."""
    deltas = StandaloneRun(spark, source_dir, config).publish(LINE_DELTAS)
    return deltas.select(
        "item_no", "ds", "is_created", "is_updated", "order_no", "goods_status"
    )
