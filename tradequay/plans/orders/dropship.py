"""Drop-ship orders, submitted by merchants' stores and then purchased through site orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.days import DayRange
from tradequay.functions.choices import case_when
from tradequay.functions.defaults import as_amount, number_or_zero, status_or_default
from tradequay.functions.lists import (
    max_entry_by,
    entry_count,
    join_sorted,
    last_entry,
    latest_entry,
)
from tradequay.functions.payloads import parse_json_field
from tradequay.functions.text import is_blank
from tradequay.operators.aggregates import summarize
from tradequay.operators.joins import enrich
from tradequay.operators.lookups import convert_currency
from tradequay.operators.ranking import deduplicate_by_key
from tradequay.operators.shaping import select_columns, explode_entries, extend
from tradequay.operators.skew import SaltedGroups
from tradequay.operators.snapshots import (
    CHANGE_TIME,
    latest_daily_changes,
    collapse_daily_changes,
)
from tradequay.plans.incremental import AccumulatingSnapshot
from tradequay.plans.jobs import Snapshot, TableInput, View
from tradequay.plans.lookups.exchange_rates import EXCHANGE_RATES
from tradequay.plans.members.stores import AUTHORIZATIONS, SHOP_PLATFORMS
from tradequay.plans.members.users import USER_PROFILES
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw

# Maps each packaging label (minimal, then carton) to its packing option code. The first match takes precedence.
PACKAGING_OPTIONS = {"极简包装": "10", "纸箱包装": "11"}
UNKNOWN_PACKAGING = "未知包装"


def build_dropship_orders(changes: DataFrame, days: DayRange) -> DataFrame:
    daily_changes = extend(
        latest_daily_changes(changes, "order_id", days),
        parcel=max_entry_by("packages", "entry.create_time", "entry.package_no"),
    )
    packaging_conditions = {
        label: F.col("options").contains(f'"{option}"')
        for label, option in PACKAGING_OPTIONS.items()
    }
    conformed = select_columns(
        extend(
            daily_changes, options=parse_json_field("parcel.content", "incrementList")
        ),
        "order_id",
        "change_day",
        "user_id",
        status=status_or_default("status"),
        order_type=status_or_default("order_type"),
        del_flag=number_or_zero("del_flag"),
        pay_no="pay_no",
        outer_shop_id="outer_shop_id",
        outer_currency="outer_currency",
        country="country",
        purchase_amount=as_amount("purchase_amount"),
        pkg_cnt=entry_count("packages"),
        pkg_no_list=join_sorted("packages.package_no", ","),
        pkg_latest_no="parcel.package_no",
        pkg_wrap_cd=case_when(packaging_conditions, UNKNOWN_PACKAGING),
        create_time="create_time",
        pay_time="pay_time",
        update_time="update_time",
    )
    return collapse_daily_changes(conformed, "order_id", days)


DROPSHIP_ORDERS = AccumulatingSnapshot(
    "dropship_order_snapshot",
    build_dropship_orders,
    key="order_id",
    time=CHANGE_TIME,
    control="purchase_amount",
    bucketed_by="order_id",
    changes=raw.DROPSHIP_ORDERS,
)


def dropship_order_snapshot(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return all drop-ship orders and their parcels as of the run date, built from an initial load and daily merges."""
    return StandaloneRun(spark, source_dir, config).publish(DROPSHIP_ORDERS)


def with_order(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Add each line's order status, type and latest parcel. A null merchant, shop or currency is filled from the order."""
    inherited_cols = ("user_id", "outer_shop_id", "outer_currency")
    headers = select_columns(
        orders,
        "order_id",
        "order_type",
        "pkg_latest_no",
        ds_order_status="status",
        header=F.struct(*inherited_cols),
    )
    joined = lines.join(headers, "order_id", "left")
    return extend(
        joined, **{name: f"coalesce({name}, header.{name})" for name in inherited_cols}
    ).drop("header")


def build_best_links(site_lines: DataFrame) -> DataFrame:
    """Keep one site line link per drop-ship line, preferring one with an account manager, then a primary link, then the latest."""
    links = explode_entries(
        site_lines.where("plugin_line_id IS NOT NULL"),
        "links",
        "plugin_line_id",
        "item_no",
    )
    links = select_columns(
        links, "entry_no", "entry.*", id="plugin_line_id", site_line_no="item_no"
    )
    best_links = deduplicate_by_key(
        links,
        "id",
        is_blank("bd_user_name"),
        F.asc_nulls_last("src"),
        F.desc("update_time"),
        F.desc("site_line_no"),
        F.desc("entry_no"),
    )
    return select_columns(best_links, "id", "site_line_no", bd_usr_nm="bd_user_name")


def build_packed_lines(lines: DataFrame, site_lines: DataFrame) -> DataFrame:
    """Conform each drop-ship line and add the parcel number of the site line through which it was first purchased."""
    conformed = extend(
        extend(lines, purchase=latest_entry("purchases")),
        status=status_or_default("status"),
        purchase_amount=as_amount("purchase_amount"),
        pur_rate=as_amount("purchase.rate"),
        pur_line_no="purchase.item_no",
    ).drop("purchase", "purchases")
    parcels = select_columns(site_lines, "item_no", pkg_no=last_entry("package_nos"))
    return enrich(conformed, parcels, "item_no", spread_nulls_by="id")


def build_dropship_lines(
    lines: DataFrame,
    links: DataFrame,
    platforms: DataFrame,
    listings: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Enrich lines with shop, merchant, listing and site line. The shop join is salted because one shop can be a hot key."""
    listing_ids = summarize(
        select_columns(listings, "id", outer_goods_id="item_id"),
        "outer_goods_id",
        listing_id="max(id)",
    )
    shop_groups = SaltedGroups.of(lines, "outer_shop_id")
    enriched = shop_groups.with_header(
        shop_groups.salted(lines, "id"),
        platforms.withColumnRenamed("shop_id", "outer_shop_id"),
    )
    merchants = select_columns(
        users, "user_id", merchant_name="user_name", merchant_email="email"
    )
    enriched = enrich(enriched.drop("_salt"), merchants, "user_id")
    enriched = enrich(
        enriched, listing_ids, "outer_goods_id", spread_nulls_by="id"
    ).join(links, "id", "left")
    return extend(
        enriched,
        site_line_no="coalesce(site_line_no, pur_line_no)",
        shop_pltf_cd="coalesce(shop_pltf_cd, channel)",
    )


_BEST_LINKS = View(build_best_links, site_lines=raw.ORDER_LINES)
_PACKED_LINES = View(
    build_packed_lines, lines=raw.DROPSHIP_LINES, site_lines=raw.ORDER_LINES
)
DROPSHIP_LINE_SNAPSHOT = Snapshot(
    "dropship_line_snapshot",
    build_dropship_lines,
    control="purchase_amount",
    bucketed_by="order_id",
    lines=_PACKED_LINES,
    links=_BEST_LINKS,
    platforms=SHOP_PLATFORMS,
    listings=raw.LISTINGS,
    users=USER_PROFILES,
)
DROPSHIP_LINES = TableInput(DROPSHIP_LINE_SNAPSHOT, otherwise=_PACKED_LINES)
DROPSHIP_LINE_MANAGERS = TableInput(DROPSHIP_LINE_SNAPSHOT, otherwise=_BEST_LINKS)
ORDERED_DROPSHIP_LINES = View(
    with_order,
    lines=TableInput(DROPSHIP_LINE_SNAPSHOT, otherwise=raw.DROPSHIP_LINES),
    orders=DROPSHIP_ORDERS,
)


def dropship_line_snapshot(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each drop-ship line with its preferred site line, latest purchase, parcel, platform and listing."""
    lines = StandaloneRun(spark, source_dir, config).publish(DROPSHIP_LINE_SNAPSHOT)
    return lines.select(
        "id",
        "order_id",
        "status",
        "purchase_amount",
        "site_line_no",
        "bd_usr_nm",
        "pur_rate",
        "pkg_no",
        "shop_pltf_cd",
        "listing_id",
    )


def build_converted_amounts(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert line amounts to CNY at the run date's exchange rate, regardless of each line's own date."""
    amounts = select_columns(
        lines, "id", ccy="upper(outer_currency)", outer_amount="outer_amount"
    )
    return convert_currency(amounts, rates, "ccy", ds_item_amt_cny="outer_amount")


CONVERTED_AMOUNTS = Snapshot(
    "dropship_currency_conversion",
    build_converted_amounts,
    lines=ORDERED_DROPSHIP_LINES,
    rates=EXCHANGE_RATES,
)


def dropship_currency_conversion(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each drop-ship line's store sale amount in the base currency (CNY)."""
    return StandaloneRun(spark, source_dir, config).table(CONVERTED_AMOUNTS)


def build_best_authorizations(lines: DataFrame, authorizations: DataFrame) -> DataFrame:
    """Deduplicate authorizations before joining them to lines, preferring active over revoked, then the latest."""
    key_cols = ["user_id", "shop_id", "shop_pltf_cd"]
    best_auths = deduplicate_by_key(
        authorizations,
        key_cols,
        *map(F.desc, ("auth_stat", "update_time", "auth_rel_id", "entry_no")),
    )
    line_keys = select_columns(
        lines, "id", "user_id", shop_id="outer_shop_id", shop_pltf_cd="upper(channel)"
    )
    auth_cols = ["auth_rel_id", "auth_stat", "auth_revoke_time", "bd_usr_nm"]
    # Composite join key, null if any part is null. The length prefix disambiguates the shop id from the platform.
    shop_key = "concat(user_id, ':', length(shop_id), ':', shop_id, shop_pltf_cd)"
    keyed = extend(line_keys, shop_key=shop_key)
    shop_groups = SaltedGroups.of(keyed, "shop_key")
    joined = shop_groups.with_header(
        shop_groups.salted(keyed, "id"),
        select_columns(best_auths, *auth_cols, shop_key=shop_key),
    )
    return joined.select(*line_keys.columns, *auth_cols)


BEST_AUTHORIZATIONS = Snapshot(
    "dropship_best_authorization",
    build_best_authorizations,
    lines=ORDERED_DROPSHIP_LINES,
    authorizations=AUTHORIZATIONS,
)


def dropship_best_authorization(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each drop-ship line with its merchant's preferred authorization for the shop that sold it."""
    return StandaloneRun(spark, source_dir, config).table(BEST_AUTHORIZATIONS)
