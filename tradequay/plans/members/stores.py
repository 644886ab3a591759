"""Merchant stores on external platforms and their authorizations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.choices import flag
from tradequay.functions.defaults import status_or_default
from tradequay.functions.lists import join_sorted
from tradequay.functions.network import strip_url_scheme
from tradequay.operators.aggregates import summarize
from tradequay.operators.filters import apply_deny_list
from tradequay.operators.joins import full_outer_join_registry, enrich, match
from tradequay.operators.ranking import deduplicate_by_key
from tradequay.operators.shaping import select_columns, explode_entries, extend
from tradequay.plans.jobs import Snapshot, View
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw

# A shop id is unique only within its platform.
SHOP_KEY = ["shop_pltf_cd", "shop_id"]


def explode_shop_entries(
    members: DataFrame, array_col: str, *passthrough_cols: str
) -> DataFrame:
    """Explode each member's ``stores`` or ``shop_auths`` array, dropping entries with a null platform or shop id."""
    exploded = (
        explode_entries(members, array_col, "user_id", *passthrough_cols)
        .select("*", "entry.*")
        .drop("entry")
    )
    return extend(exploded, shop_pltf_cd="upper(shop_type)").where(
        "shop_pltf_cd IS NOT NULL AND shop_id IS NOT NULL"
    )


def build_stores(members: DataFrame, services: DataFrame) -> DataFrame:
    """Combine shop attributes from the platform feeds with ownership from the authorization registry.

    TikTok's feed has no usable owner or status, so those come from the registry alone.
    """
    latest_first = (F.desc("user_id"), F.desc("entry_no"))
    feed = deduplicate_by_key(
        explode_shop_entries(members, "stores"), SHOP_KEY, *latest_first
    )
    registry = deduplicate_by_key(
        explode_shop_entries(members, "shop_auths"),
        SHOP_KEY,
        F.desc("update_time"),
        *latest_first,
    )
    registry = select_columns(
        registry, *SHOP_KEY, registered="struct(user_id, shop_name, status)"
    )
    services = deduplicate_by_key(services, "code", F.desc("update_time"), F.desc("id"))

    shops = full_outer_join_registry(feed, registry, SHOP_KEY, "in_feed")
    shops = enrich(
        shops,
        select_columns(services, service_code="code", flfl_service_nm="name"),
        "service_code",
    )
    return select_columns(
        extend(shops, trust_feed="in_feed AND shop_pltf_cd != 'TIKTOK'"),
        *SHOP_KEY,
        in_feed=flag("in_feed"),
        shop_nm="if(in_feed, shop_name, registered.shop_name)",
        shop_stat=status_or_default("if(trust_feed, status, registered.status)"),
        user_id="coalesce(registered.user_id, if(trust_feed, user_id, NULL))",
        shop_url="shop_url",
        email="email",
        is_shop_unreachable=flag("error_code != 0"),
        flfl_service_nm="flfl_service_nm",
    )


STORES = Snapshot(
    "store_dimension",
    build_stores,
    control="in_feed",
    members=raw.MEMBERS,
    services=raw.get_lookup_source("fulfilment_service"),
)


def store_dimension(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per shop found in a platform feed or the authorization registry."""
    return StandaloneRun(spark, source_dir, config).publish(STORES)


def build_shop_platforms(stores: DataFrame) -> DataFrame:
    """Select one platform and name per ``shop_id``, for fact tables that don't record the platform reliably."""
    return summarize(
        stores, "shop_id", shop="min(struct(shop_pltf_cd, shop_nm))"
    ).select("shop_id", "shop.*")


SHOP_PLATFORMS = View(build_shop_platforms, stores=STORES)


def build_authorizations(
    members: DataFrame, stores: DataFrame, config: RunConfig
) -> DataFrame:
    """Build shop authorizations, excluding test shops by e-mail domain on Shopify and by name on WooCommerce."""
    shops = stores.where("shop_pltf_cd IN ('SHOPIFY', 'WOOCOMMERCE')")
    shops = apply_deny_list(
        shops,
        "email",
        containing=config.test_shop_domains,
        among="shop_pltf_cd = 'SHOPIFY'",
    )
    shops = apply_deny_list(
        shops, "shop_nm", config.test_shop_names, among="shop_pltf_cd = 'WOOCOMMERCE'"
    )
    with_managers = extend(
        members,
        bd_usr_nm=join_sorted(
            "array_distinct(filter(managers, name -> trim(name) != ''))", "; "
        ),
    )
    return select_columns(
        match(
            explode_shop_entries(with_managers, "shop_auths", "bd_usr_nm"),
            shops.select(*SHOP_KEY, "shop_url"),
            SHOP_KEY,
        ),
        "user_id",
        "entry_no",
        auth_rel_id="id",
        shop_pltf_cd="shop_pltf_cd",
        shop_id="shop_id",
        shop_url=strip_url_scheme("shop_url"),
        auth_stat=status_or_default("status"),
        update_time="update_time",
        auth_revoke_time="if(status = 0, update_time, NULL)",
        bd_usr_nm="bd_usr_nm",
    )


AUTHORIZATIONS = Snapshot(
    "store_authorizations", build_authorizations, members=raw.MEMBERS, stores=STORES
)


def store_authorizations(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return all authorizations of non-test Shopify and WooCommerce shops, with account managers and revocation time."""
    return StandaloneRun(spark, source_dir, config).publish(AUTHORIZATIONS)
