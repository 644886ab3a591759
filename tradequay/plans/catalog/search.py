"""Inputs to the product search index: the pool of recently sold products and the index fields of curated products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.choices import any_of, flag
from tradequay.functions.defaults import MONEY_TYPE, number_or_zero
from tradequay.functions.lists import latest_entry
from tradequay.functions.numbers import parse_integer
from tradequay.functions.payloads import parse_json_fields, to_json_with_nulls
from tradequay.functions.text import null_if_empty, split_loose_list
from tradequay.functions.times import format_timestamp
from tradequay.milestones import KEY_MILESTONES
from tradequay.operators.aggregates import summarize
from tradequay.operators.filters import (
    apply_deny_list,
    filter_valid_rows,
    filter_trailing_days,
)
from tradequay.operators.joins import match
from tradequay.operators.ranking import deduplicate_by_source_priority
from tradequay.operators.shaping import select_columns, extend
from tradequay.plans.jobs import View, FullRefreshJob
from tradequay.plans.orders.site import CURRENT_SITE_ORDERS, SOLD_LINES
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw

IS_SINGLE_PRODUCT = "assemble_status = 0"
IS_CURATED = "data_source IN ('PREFERRED', 'SHOP')"

# Maps search index language codes to the catalog's language names.
LANGUAGES = {
    "en": "ENGLISH",
    "es": "ES",
    "ko": "KOREA",
    "ms": "MS",
    "fr": "FR",
    "de": "DE",
}


def aggregate_recent_sales(
    lines: DataFrame, orders: DataFrame, operations: DataFrame, config: RunConfig
) -> DataFrame:
    """Aggregate, per product, the lines that were ordered in the sales window, paid for and received at a warehouse."""
    paid_orders = filter_trailing_days(
        orders.where("pay_time IS NOT NULL"),
        "create_time",
        config.run_date,
        config.sales_window_days,
    )
    is_stock_in = any_of(
        F.col("op_type").startswith(label)
        for label in KEY_MILESTONES["wh_stock_in_time"]
    )
    stocked_items = select_columns(
        operations.where(is_stock_in & F.isnotnull("create_time")), item_no="item_id"
    ).distinct()
    return summarize(
        match(
            lines.join(stocked_items, "item_no", "left_semi"),
            paid_orders.select("order_no"),
            "order_no",
        ),
        "goods_id",
        sale_cnt="count(*)",
        least_sold_price=F.min("sold_price").cast(MONEY_TYPE),
        greatest_sold_price=F.max("sold_price").cast(MONEY_TYPE),
    )


def build_sold_products(
    lines: DataFrame,
    orders: DataFrame,
    operations: DataFrame,
    own: DataFrame,
    external: DataFrame,
    config: RunConfig,
) -> DataFrame:
    """Return the full, deduplicated catalog record of each recently sold product, with the id and prices to index.

    The internal catalog takes priority over the external one. A curated product is indexed under its supplier's item
    id, and its prices never fall back to sold prices.
    """
    latest_first = map(F.desc, ("update_time", "create_time", "id"))
    catalog = deduplicate_by_source_priority(
        [own.where(IS_SINGLE_PRODUCT), filter_valid_rows(external, deleted="del_flag")],
        "item_id",
        *latest_first,
    )
    catalog = extend(
        catalog.withColumnRenamed("item_id", "goods_id"),
        supplier=latest_entry("suppliers"),
    )
    catalog = apply_deny_list(
        apply_deny_list(catalog, "shop_id", config.denied_supplier_shops),
        "goods_id",
        config.denied_products,
    )
    sold_products = extend(
        aggregate_recent_sales(lines, orders, operations, config).join(
            catalog, "goods_id"
        ),
        is_curated=f"(feed = 'internal' AND {IS_CURATED} AND supplier.provider_item_id IS NOT NULL) IS TRUE",
    )
    return extend(
        sold_products,
        item_id="if(is_curated, supplier.provider_item_id, goods_id)",
        price="if(is_curated, price, coalesce(price, least_sold_price))",
        max_price="if(is_curated, max_price, coalesce(max_price, greatest_sold_price))",
        trend_score=number_or_zero("array_max(trend_scores)"),
    )


_SOLD_PRODUCTS = View(
    build_sold_products,
    lines=SOLD_LINES,
    orders=CURRENT_SITE_ORDERS,
    operations=raw.ORDER_OPERATIONS,
    own=raw.OWN_PRODUCTS,
    external=raw.EXTERNAL_PRODUCTS,
)


def build_product_pool(products: DataFrame) -> DataFrame:
    return products.select(
        "goods_id",
        "item_id",
        "item_name",
        "price",
        "max_price",
        "sale_cnt",
        "trend_score",
    )


PRODUCT_POOL = FullRefreshJob(
    "trending_product_pool", build_product_pool, products=_SOLD_PRODUCTS
)


def trending_product_pool(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one catalog record per product sold in the sales window, with its sales count and trend score."""
    return StandaloneRun(spark, source_dir, config).publish(PRODUCT_POOL)


def _with_index_fields(products: DataFrame) -> DataFrame:
    parsed_products = extend(
        products,
        names=parse_json_fields("item_name_lang", *LANGUAGES.values()),
        pallet_ids="array_compact(filter(pallets, entry -> coalesce(entry.del_flag, 0) = 0).pallet_id)",
    )
    localized_names = F.struct(
        *(F.col("names")[field].alias(code) for code, field in LANGUAGES.items())
    )
    return extend(
        parsed_products,
        images_json=to_json_with_nulls(split_loose_list(null_if_empty("images"))),
        root_category_id=number_or_zero(
            parse_integer(F.get(split_loose_list("ancestors"), 2))
        ),
        name_lang_json=to_json_with_nulls(localized_names),
        pallet_list_json=to_json_with_nulls(
            "if(array_size(pallet_ids) > 0, sort_array(pallet_ids), NULL)"
        ),
    )


def build_search_documents(products: DataFrame) -> DataFrame:
    documents = _with_index_fields(products.where(IS_SINGLE_PRODUCT).where(IS_CURATED))
    return documents.select(
        "id", "images_json", "root_category_id", "name_lang_json", "pallet_list_json"
    )


SEARCH_DOCUMENTS = FullRefreshJob(
    "product_search_documents", build_search_documents, products=raw.OWN_PRODUCTS
)


def product_search_documents(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return curated products' images, localized names, root category and pallets as the index's JSON fields."""
    return StandaloneRun(spark, source_dir, config).publish(SEARCH_DOCUMENTS)


def build_search_index(products: DataFrame) -> DataFrame:
    """Only curated products get translations, a category, pallets and a level; others use their price as provider price."""

    def if_curated(value: str, otherwise: str = "NULL") -> str:
        return f"if(is_curated, {value}, {otherwise})"

    return select_columns(
        extend(
            _with_index_fields(products),
            curation=latest_entry("curations"),
            is_own="feed = 'internal'",
        ),
        "goods_id",
        "item_id",
        "item_name",
        name_lang_json=if_curated("name_lang_json"),
        images_json="images_json",
        price="double(price)",
        max_price="double(max_price)",
        provider_price=f"double({if_curated('supplier.price', 'price')})",
        shop_id="shop_id",
        platform="platform",
        data_source="coalesce(if(is_own, data_source, NULL), 'OUTER')",
        create_time=format_timestamp("create_time"),
        update_time=format_timestamp(
            "if(is_own, update_time, coalesce(update_time, create_time))"
        ),
        del_flag=if_curated("del_flag"),
        category_id=if_curated("category_id"),
        ancestors=if_curated("ancestors"),
        root_category_id=if_curated("string(root_category_id)"),
        owner_name=if_curated(
            "curation.owner_name", "if(is_own, supplier.shop_name, NULL)"
        ),
        level=if_curated("curation.grade"),
        pallet_list_json=if_curated("pallet_list_json"),
        has_active=flag("is_curated AND pallet_list_json IS NOT NULL"),
        trend_score="trend_score",
    )


SEARCH_INDEX = FullRefreshJob(
    "product_search_index", build_search_index, products=_SOLD_PRODUCTS
)


def product_search_index(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the search index record for each product in the pool."""
    return StandaloneRun(spark, source_dir, config).publish(SEARCH_INDEX)
