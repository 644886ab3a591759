"""GMV by destination, category and account manager, and the best-selling products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.defaults import (
    code_or_default,
    id_or_default,
    as_label,
    total_or_zero,
)
from tradequay.functions.numbers import share
from tradequay.functions.text import is_valid_key, non_blank
from tradequay.functions.times import month_key
from tradequay.operators.aggregates import summarize
from tradequay.operators.joins import enrich, match
from tradequay.operators.ranking import top_k_per_group
from tradequay.operators.shaping import select_columns, extend
from tradequay.plans.catalog.categories import CATEGORIES, LEVELS
from tradequay.plans.jobs import Snapshot
from tradequay.plans.marts.gmv import DROPSHIP_LINE_MART, GMV_COLUMNS, SITE_GMV
from tradequay.plans.orders.dropship import DROPSHIP_LINE_MANAGERS
from tradequay.plans.orders.site import SOLD_LINES
from tradequay.plans.parcels.facts import PARCEL_ROUTES
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw
from tradequay.sources.scratch import materialize

TOP_PRODUCTS_LIMIT = 10


def build_gmv_by_country_month(lines: DataFrame, parcels: DataFrame) -> DataFrame:
    destinations = select_columns(parcels, "rcv_cntry_cd", pkg_no="package_no")
    lines_with_country = enrich(
        lines,
        destinations,
        "pkg_no",
        spread_nulls_by="item_no",
        stand_in=~is_valid_key("pkg_no"),
    )
    return summarize(
        extend(
            lines_with_country,
            rcv_cntry_cd=code_or_default("rcv_cntry_cd"),
            order_month=code_or_default(month_key("ord_crt_time")),
        ),
        ["rcv_cntry_cd", "order_month"],
        line_cnt="count(*)",
        abnormal_cnt="sum(is_gmv_abn)",
        order_cnt="count(DISTINCT order_no)",
        **{name: total_or_zero(f"sum({name})") for name in GMV_COLUMNS},
    )


GMV_BY_COUNTRY_MONTH = Snapshot(
    "gmv_by_country_month",
    build_gmv_by_country_month,
    lines=SITE_GMV,
    parcels=PARCEL_ROUTES,
)


def gmv_by_country_month(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return line counts, order counts and GMV by parcel destination country and order month."""
    return StandaloneRun(spark, source_dir, config).table(GMV_BY_COUNTRY_MONTH)


def build_gmv_by_category(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Pre-aggregate lines per category, then roll them up to each ancestor. Level 0 is the grand total.

    Lines without a known category are grouped under an additional top-level category, -99.
    """
    direct_totals = summarize(
        lines, "category_id", line_cnt="count(*)", tot_gmv="sum(tot_gmv)"
    )
    totals_with_hierarchy = enrich(
        direct_totals,
        categories.withColumnRenamed("ctgy_id", "category_id"),
        "category_id",
    )
    exploded_levels = select_columns(
        totals_with_hierarchy,
        "line_cnt",
        "tot_gmv",
        path=F.array(*(id_or_default(f"lvl{level}_ctgy_id") for level in LEVELS)),
        level=F.explode(F.expr("sequence(0, CAST(coalesce(ctgy_lvl, 1) AS int))")),
    )
    exploded_levels = extend(
        exploded_levels,
        ctgy_id="get(path, level - 1)",
        parent_id="get(path, level - 2)",
    )
    rollup_totals = summarize(
        exploded_levels,
        ["ctgy_id", "parent_id", "level"],
        line_cnt="sum(line_cnt)",
        tot_gmv=total_or_zero("sum(tot_gmv)"),
    )
    rollup_totals = materialize(rollup_totals, "category-totals")
    parent_totals = select_columns(
        rollup_totals, parent_id="ctgy_id", level="level + 1", parent_gmv="tot_gmv"
    )
    return select_columns(
        match(rollup_totals, parent_totals, ["parent_id", "level"], match_nulls=True),
        "ctgy_id",
        ctgy_lvl="CAST(level AS bigint)",
        line_cnt="line_cnt",
        tot_gmv="tot_gmv",
        parent_share=share("tot_gmv", "parent_gmv"),
    )


GMV_BY_CATEGORY = Snapshot(
    "gmv_by_category_level",
    build_gmv_by_category,
    lines=SITE_GMV,
    categories=CATEGORIES,
)


def gmv_by_category_level(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return GMV rolled up the four category levels, with each category's share of its parent."""
    return StandaloneRun(spark, source_dir, config).table(GMV_BY_CATEGORY)


def build_account_manager_gmv(
    mart: DataFrame, lines: DataFrame, managers: DataFrame
) -> DataFrame:
    lines_with_manager = mart.join(
        lines.select("id", "user_id", "create_time"), "id"
    ).join(managers.select("id", "bd_usr_nm"), "id", "left")
    monthly_totals = summarize(
        extend(
            lines_with_manager,
            bd_usr_nm=as_label(non_blank("bd_usr_nm")),
            line_month=code_or_default(month_key("create_time")),
        ),
        ["bd_usr_nm", "line_month"],
        line_cnt="count(*)",
        abnormal_cnt="sum(is_gmv_abn)",
        merchant_cnt="count(DISTINCT user_id)",
        tot_gmv=total_or_zero("sum(tot_gmv)"),
    )
    # Each window partition has only one row per account manager.
    return extend(
        monthly_totals,
        month_share=share(
            "tot_gmv", F.sum("tot_gmv").over(Window.partitionBy("line_month"))
        ),
    )


ACCOUNT_MANAGER_GMV = Snapshot(
    "account_manager_gmv",
    build_account_manager_gmv,
    mart=DROPSHIP_LINE_MART,
    lines=raw.DROPSHIP_LINES,
    managers=DROPSHIP_LINE_MANAGERS,
)


def account_manager_gmv(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each account manager's monthly drop-ship GMV, merchant count and abnormal line count."""
    return StandaloneRun(spark, source_dir, config).table(ACCOUNT_MANAGER_GMV)


def build_top_products(lines: DataFrame, categories: DataFrame) -> DataFrame:
    lines_with_category = match(
        lines,
        select_columns(categories, "lvl1_ctgy_id", category_id="ctgy_id"),
        "category_id",
    )
    # Exclude lines without a product using count_if rather than a filter, so each line's JSON is parsed only once.
    sales = summarize(
        lines_with_category,
        ["lvl1_ctgy_id", "goods_id"],
        units="sum(nums)",
        line_cnt="count_if(goods_id != '')",
    )
    top_products = top_k_per_group(
        sales.where("line_cnt > 0"),
        "lvl1_ctgy_id",
        TOP_PRODUCTS_LIMIT,
        F.desc("units"),
        F.desc("line_cnt"),
        "goods_id",
    )
    return top_products.select("lvl1_ctgy_id", "place", "goods_id", "units", "line_cnt")


BEST_SELLERS = Snapshot(
    "top_products_per_category",
    build_top_products,
    lines=SOLD_LINES,
    categories=CATEGORIES,
)


def top_products_per_category(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the top ten products by units sold in each top-level category."""
    return StandaloneRun(spark, source_dir, config).table(BEST_SELLERS)
