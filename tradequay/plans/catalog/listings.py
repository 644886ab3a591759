"""Product listings in merchants' own stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.defaults import as_amount
from tradequay.functions.lists import latest_entry
from tradequay.functions.network import to_base_url
from tradequay.functions.payloads import parse_json
from tradequay.functions.text import null_if_empty
from tradequay.operators.aggregates import summarize
from tradequay.operators.joins import enrich
from tradequay.operators.shaping import select_columns, extend
from tradequay.plans.jobs import Snapshot
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw


def build_listings(listings: DataFrame, members: DataFrame) -> DataFrame:
    """Build the listing dimension. URLs come from the WooCommerce permalink, or the Shopify shop domain and handle."""
    shopify_shops = members.select(F.inline("stores")).where(
        "upper(shop_type) = 'SHOPIFY'"
    )
    domains = summarize(
        shopify_shops, "shop_id", domain=to_base_url(null_if_empty("max(shop_url)"))
    )
    parsed_listings = extend(
        listings,
        platform="upper(platform)",
        detail=parse_json(
            "detail", "struct<handle: string, product: struct<permalink: string>>"
        ),
        publish=latest_entry("publishes"),
    )
    permalink = null_if_empty("detail.product.permalink")
    shopify_url = F.concat(
        "domain", F.lit("/products/"), null_if_empty("detail.handle")
    )
    url = F.when(F.col("platform") == "WOOCOMMERCE", permalink).when(
        F.col("platform") == "SHOPIFY", shopify_url
    )
    return select_columns(
        enrich(parsed_listings, domains, "shop_id"),
        "id",
        "item_id",
        min_prc=as_amount("price"),
        site_item_id="coalesce(publish.product_id, '-1')",
        pub_src="coalesce(publish.data_source, '')",
        out_item_url=url,
    )


LISTINGS = Snapshot(
    "store_listing_dimension",
    build_listings,
    listings=raw.LISTINGS,
    members=raw.MEMBERS,
)


def store_listing_dimension(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per store listing, with its latest publish record and public URL."""
    return StandaloneRun(spark, source_dir, config).publish(LISTINGS)
