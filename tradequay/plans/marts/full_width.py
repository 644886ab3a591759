"""Wide, denormalized order-line marts for reporting from a single table without joins.

All three marts share a naming convention. Site line columns, GMV, allocations, categories and milestones have no
prefix; ``order_`` is the site order, ``usr_`` the member, ``pkg_`` the parcel, ``ds_`` the drop-ship line and
``ds_order_`` its order. Where a join has no match, its columns stay null rather than being filled with defaults.

Each lookup is first joined to the lines' key columns only. The results are then combined in one shuffle on the line's
primary key and written without repartitioning, so wide rows are never shuffled, even when reconciling the two marts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay import codes
from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.choices import decode
from tradequay.functions.text import is_valid_key
from tradequay.operators.allocation import prorated_amount_sql
from tradequay.operators.joins import enrich, look_up, split_by_key_filter
from tradequay.operators.shaping import extend, prefix_columns
from tradequay.operators.sizing import repartition_by_key, task_count
from tradequay.plans.catalog.categories import CATEGORIES
from tradequay.plans.jobs import Snapshot
from tradequay.plans.marts.gmv import (
    DROPSHIP_LINE_MART,
    GMV_COLUMNS,
    SITE_GMV,
    build_reconciled_lines,
)
from tradequay.plans.members.users import USERS
from tradequay.plans.orders.dropship import (
    BEST_AUTHORIZATIONS,
    CONVERTED_AMOUNTS,
    DROPSHIP_LINE_SNAPSHOT,
    DROPSHIP_ORDERS,
)
from tradequay.plans.orders.operations import LINE_MILESTONES
from tradequay.plans.orders.site import (
    SITE_LINE_SNAPSHOT,
    SITE_ORDER_HEADERS,
    SITE_ORDER_SNAPSHOT,
)
from tradequay.plans.parcels.allocation import (
    DROPSHIP_PARCEL_FEES,
    FEE_ALLOCATION,
    PARCEL_AMOUNTS,
    PHYSICAL_ALLOCATION,
    allocate_by_volume,
    allocate_by_weight,
)
from tradequay.plans.parcels.facts import PARCEL_SNAPSHOT
from tradequay.plans.runs import Run, StandaloneRun
from tradequay.sources.buckets import BucketSpec
from tradequay.sources.scratch import materialize
from tradequay.sources.tables import StoredTable

# Number of regular rows that one wide row counts as when sizing tasks.
_WIDE_ROW_WEIGHT = 4


class WideSnapshot(Snapshot):
    """A snapshot with a hundred or more columns. It uses stronger compression because its data is denormalized.

    When ``bucketed_by`` is set, ``sized_by`` is a table with one row per key, used to compute the task count. The build
    function receives that count as ``tasks`` and partitions by the key, so each task writes one bucket. If the table
    fits in a single task, it is not bucketed and ``tasks`` is not passed.
    """

    def __init__(
        self,
        name: str,
        build: Callable[..., DataFrame],
        /,
        *,
        sized_by: Snapshot | None = None,
        **rest: Any,
    ):
        super().__init__(name, build, **rest)
        self.sized_by = sized_by

    def stored(self, run: Run) -> StoredTable:
        table = super().stored(run)
        return StoredTable(
            table.folder, table.file_format, table.controls, compression="zstd"
        )

    def write(self, run: Run, /, **kwargs: Any) -> None:
        buckets = None
        if self.sized_by and (
            tasks := task_count(
                run.spark, _WIDE_ROW_WEIGHT * run.table(self.sized_by).count()
            )
        ):
            buckets = BucketSpec(self.bucketed_by, tasks)
            kwargs = kwargs | {"tasks": tasks}
        self.stored(run).write_partition(
            self.compute(run, **kwargs), run.day, buckets=buckets, clustered=True
        )


def build_dropship_details(
    lines: DataFrame, orders: DataFrame, amounts: DataFrame, authorizations: DataFrame
) -> DataFrame:
    """Join drop-ship lines to their converted amounts, authorizations and order headers, keyed by line ``id``."""
    status_name = decode("status", codes.DROPSHIP_STATUS)
    amounts = amounts.select("id", "ccy", "pref_rate", "ds_item_amt_cny")
    authorizations = prefix_columns(
        authorizations.drop("user_id", "shop_id", "shop_pltf_cd"), "auth_", "id"
    )
    df = (
        extend(lines, status_nm=status_name)
        .join(amounts, "id", "left")
        .join(authorizations, "id", "left")
    )
    headers = prefix_columns(extend(orders, status_nm=status_name), "order_")
    return prefix_columns(enrich(df, headers, "order_id"), "ds_", "id")


DROPSHIP_DETAILS = Snapshot(
    "dropship_line_details",
    build_dropship_details,
    lines=DROPSHIP_LINE_SNAPSHOT,
    orders=DROPSHIP_ORDERS,
    amounts=CONVERTED_AMOUNTS,
    authorizations=BEST_AUTHORIZATIONS,
)


def _left_join_all(key: str, tasks: int | None, *dfs: DataFrame) -> DataFrame:
    """Left-join the first DataFrame to the others, which must have at most one row per key.

    Each input is shuffled once. Its non-key columns are packed into a struct so the joins don't copy them individually.
    """
    joined_df, *right_dfs = (
        repartition_by_key(
            df.select(key, F.struct(df.drop(key).columns).alias(f"_side_{i}")),
            tasks,
            key,
        )
        for i, df in enumerate(dfs)
    )
    for right_df in right_dfs:
        joined_df = joined_df.join(
            right_df.hint("merge") if tasks else right_df, key, "left"
        )
    return joined_df.select(key, *(f"_side_{i}.*" for i in range(len(dfs))))


def _lookup_line_dimensions(
    lookup_fn: Callable[..., DataFrame],
    orders: DataFrame,
    users: DataFrame,
    parcels: DataFrame,
    categories: DataFrame,
) -> list[DataFrame]:
    """Look up each line's member, order, parcel and category. ``lookup_fn`` is ``look_up`` bound to the lines."""
    orders = extend(
        orders.drop("user_name"),
        status_nm=decode("order_status", codes.SITE_ORDER_STATUS),
    )
    parcels = extend(
        parcels.withColumnRenamed("package_no", "pkg_no"),
        status_nm=decode("status", codes.PARCEL_STATUS, keep_null=True),
        pay_status_nm=decode("pay_status", codes.PARCEL_PAY_STATUS, keep_null=True),
        bag_status_nm=decode("bag_status", codes.PARCEL_RETURN_STATUS, keep_null=True),
    )
    return [
        lookup_fn(prefix_columns(users, "usr_", "user_id", "user_name"), "user_id"),
        lookup_fn(prefix_columns(orders, "order_"), "order_no"),
        lookup_fn(
            prefix_columns(parcels, "pkg_"), "pkg_no", stand_in=~is_valid_key("pkg_no")
        ),
        lookup_fn(
            categories.withColumnRenamed("ctgy_id", "category_id"), "category_id"
        ),
    ]


_DIMENSION_INPUTS = {
    "orders": SITE_ORDER_SNAPSHOT,
    "users": USERS,
    "parcels": PARCEL_SNAPSHOT,
    "categories": CATEGORIES,
}


def build_wide_site_lines(
    lines: DataFrame,
    gmv: DataFrame,
    fees: DataFrame,
    physical: DataFrame,
    milestones: DataFrame,
    dropship: DataFrame,
    tasks: int | None = None,
    **context: DataFrame,
) -> DataFrame:
    join_lookup = partial(look_up, lines, "item_no")
    return _left_join_all(
        "item_no",
        tasks,
        lines.drop("user_name"),
        gmv.select("item_no", "is_gmv_abn", *GMV_COLUMNS),
        fees.drop("pkg_no"),
        physical.drop("pkg_no"),
        milestones.withColumnRenamed("ord_line_no", "item_no"),
        join_lookup(
            dropship.withColumnRenamed("id", "plugin_line_id"), "plugin_line_id"
        ),
        *_lookup_line_dimensions(join_lookup, **context),
    )


WIDE_SITE_LINES = WideSnapshot(
    "site_lines_wide",
    build_wide_site_lines,
    bucketed_by="item_no",
    sized_by=SITE_LINE_SNAPSHOT,
    lines=SITE_LINE_SNAPSHOT,
    gmv=SITE_GMV,
    fees=FEE_ALLOCATION,
    physical=PHYSICAL_ALLOCATION,
    milestones=LINE_MILESTONES,
    dropship=DROPSHIP_DETAILS,
    **_DIMENSION_INPUTS,
)


def build_wide_dropship_lines(
    mart: DataFrame,
    details: DataFrame,
    shares: DataFrame,
    site_lines: DataFrame,
    milestones: DataFrame,
    tasks: int | None = None,
    **context: DataFrame,
) -> DataFrame:
    """Build the wide drop-ship line mart.

    Weight is allocated within each order and fees within each parcel. Both are null for lines not eligible for fees.
    """
    site_details = site_lines.drop("pkg_no", "plugin_line_id", "user_id", "user_name")
    site_details = site_details.withColumnRenamed("item_no", "site_line_no")
    site_keys = site_details.select("site_line_no", "order_no", "category_id")
    keyed_lines = extend(
        mart.join(
            details.select("id", "ds_user_id", "ds_order_user_id", "ds_site_line_no"),
            "id",
        ),
        user_id="coalesce(ds_user_id, ds_order_user_id)",
        ord_line_no="coalesce(site_line_no, ds_site_line_no)",
    ).select(*mart.columns, "user_id", "ord_line_no")
    keyed_lines = materialize(
        enrich(keyed_lines, site_keys, "site_line_no", spread_nulls_by="id"),
        "dropship-line-keys",
    )

    def join_lookup(lookup_df: DataFrame, on: str, **kwargs: Any) -> DataFrame:
        """Join a lookup table to the drop-ship line keys.

        Only some site lines, orders and parcels relate to drop-shipping; the rest are filtered out before the shuffle.
        """
        return look_up(
            keyed_lines,
            "id",
            split_by_key_filter(lookup_df, keyed_lines, on)[0],
            on,
            **kwargs,
        )

    joined_df = _left_join_all(
        "id",
        tasks,
        keyed_lines.select(mart.columns),
        details,
        shares.select("id", "wt_alloc_rate", "vol_alloc_rate"),
        join_lookup(site_details, "site_line_no"),
        keyed_lines.select("id", "user_id"),
        join_lookup(milestones, "ord_line_no"),
        *_lookup_line_dimensions(join_lookup, **context),
    )
    is_fee_eligible = F.isnotnull("fee_alloc_rate")
    return extend(
        joined_df,
        **{
            f"alloc_{amount}": prorated_amount_sql(f"pkg_{amount}", "fee_alloc_rate")
            for amount in PARCEL_AMOUNTS
        },
        alloc_wt=F.when(
            is_fee_eligible,
            allocate_by_weight("pkg_act_weight", "pkg_use_volume_weight"),
        ),
        alloc_vol=F.when(
            is_fee_eligible,
            allocate_by_volume("pkg_act_weight", "pkg_use_volume_weight"),
        ),
    )


WIDE_DROPSHIP_LINES = WideSnapshot(
    "dropship_lines_wide",
    build_wide_dropship_lines,
    bucketed_by="id",
    sized_by=DROPSHIP_DETAILS,
    mart=DROPSHIP_LINE_MART,
    details=DROPSHIP_DETAILS,
    shares=DROPSHIP_PARCEL_FEES,
    site_lines=SITE_LINE_SNAPSHOT,
    milestones=LINE_MILESTONES,
    **_DIMENSION_INPUTS,
)

WIDE_RECONCILED_LINES = WideSnapshot(
    "reconciled_lines_wide",
    partial(build_reconciled_lines, row_key=WIDE_SITE_LINES.bucketed_by),
    site=WIDE_SITE_LINES,
    dropship=WIDE_DROPSHIP_LINES,
)


def order_marts_full_width(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish the wide site, drop-ship and reconciled line marts, and return the reconciled mart."""
    run = StandaloneRun(spark, source_dir, replace(config, bootstrap_merge_days=0))
    shared_inputs = [
        SITE_ORDER_HEADERS,
        SITE_LINE_SNAPSHOT,
        DROPSHIP_ORDERS,
        DROPSHIP_DETAILS,
        LINE_MILESTONES,
        *_DIMENSION_INPUTS.values(),
    ]
    run.write_all([*shared_inputs, WIDE_SITE_LINES, WIDE_DROPSHIP_LINES])
    return run.publish(WIDE_RECONCILED_LINES)
