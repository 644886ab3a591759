"""The internal catalog: products, SKUs, tags and subscription pallet links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.codes import CURATION_LEVEL
from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.choices import decode, flag
from tradequay.functions.defaults import as_amount, key_or_default, number_or_zero
from tradequay.functions.lists import entry_count, latest_entry
from tradequay.operators.aggregates import summarize
from tradequay.operators.joins import enrich
from tradequay.operators.shaping import select_columns, explode_entries, extend
from tradequay.plans.jobs import Snapshot
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw


def build_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the product dimension, joining raw categories so that products below level 4 still get a category name."""
    product_details = extend(
        products,
        supplier=latest_entry("suppliers"),
        curation=latest_entry("curations"),
        is_curated=entry_count("curations") > 0,
    )
    category_lookup = select_columns(
        categories, category_id="id", ctgy_nm="name", parent_ctgy_id="parent_id"
    )
    return select_columns(
        enrich(product_details, category_lookup, "category_id"),
        "id",
        "item_id",
        "item_name",
        min_prc=as_amount("price"),
        max_prc=as_amount("max_price"),
        is_del=number_or_zero("del_flag"),
        ctgy_nm="ctgy_nm",
        parent_ctgy_id="parent_ctgy_id",
        splr_item_id="supplier.provider_item_id",
        splr_nm="supplier.shop_name",
        splr_prc=as_amount("supplier.price"),
        is_curated=flag("is_curated"),
        owner_name="curation.owner_name",
        cur_lvl=F.when(F.col("is_curated"), decode("curation.grade", CURATION_LEVEL)),
    )


PRODUCTS = Snapshot(
    "product_dimension",
    build_products,
    products=raw.OWN_PRODUCTS,
    categories=raw.get_lookup_source("category"),
)


def product_dimension(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per internal product, including deleted ones, with category and latest supplier and curation."""
    return StandaloneRun(spark, source_dir, config).publish(PRODUCTS)


def build_skus(products: DataFrame) -> DataFrame:
    """Explode SKUs, keyed by product row and array position because SKU ids are not unique in the source."""
    return select_columns(
        explode_entries(products, "skus", "id", "item_id"),
        product_row_id="id",
        entry_no="entry_no",
        sku_id="entry.sku_id",
        item_id=key_or_default("item_id"),
        prc=as_amount("entry.price"),
        inv=number_or_zero("entry.inventory"),
        is_del=number_or_zero("entry.del_flag"),
        attr_json="coalesce(entry.attr_json, '{}')",
    )


SKUS = Snapshot("sku_dimension", build_skus, products=raw.OWN_PRODUCTS)


def sku_dimension(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per variant of an internal product, with price and inventory."""
    return StandaloneRun(spark, source_dir, config).publish(SKUS)


def build_pallet_links(products: DataFrame) -> DataFrame:
    return select_columns(
        explode_entries(products, "pallets", "id", "item_id"),
        product_row_id="id",
        entry_no="entry_no",
        rel_biz_id="item_id",
        subs_plt_id="entry.pallet_id",
        rel_biz_type_cd="entry.biz_type",
        is_del="entry.del_flag",
        crt_time="entry.create_time",
    )


PALLET_LINKS = Snapshot(
    "pallet_item_links", build_pallet_links, products=raw.PRODUCT_FEEDS
)


def pallet_item_links(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per link between a subscription pallet and a product, including deleted and duplicate links."""
    return StandaloneRun(spark, source_dir, config).publish(PALLET_LINKS)


def build_tag_sets(products: DataFrame) -> DataFrame:
    """Collect distinct tags per product. Deduplication bounds each set by the size of the tag vocabulary."""
    tags = products.select("item_id", F.inline("tags")).where("label_id IS NOT NULL")
    return summarize(
        tags,
        "item_id",
        tag_id_list="sort_array(collect_set(label_id))",
        crt_time="min(create_time)",
        upd_time="max(update_time)",
    )


TAG_SETS = Snapshot("product_tag_sets", build_tag_sets, products=raw.OWN_PRODUCTS)


def product_tag_sets(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each tagged product's distinct tags, with the first and last time it was tagged."""
    return StandaloneRun(spark, source_dir, config).publish(TAG_SETS)
