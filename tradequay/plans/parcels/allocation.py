"""Jobs that allocate parcel-level fees, weight and volume to order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tradequay.codes import STOCKING_ORDER_TYPES
from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.defaults import (
    as_amount,
    key_or_default,
    number_or_zero,
    status_or_default,
)
from tradequay.functions.numbers import box_volume, parse_unrounded_volume, parse_volume
from tradequay.functions.text import is_valid_key
from tradequay.operators.allocation import allocate, allocate_exact, add_group_shares
from tradequay.operators.shaping import select_columns, extend
from tradequay.operators.skew import SaltedGroups
from tradequay.plans.jobs import Snapshot
from tradequay.plans.orders.dropship import ORDERED_DROPSHIP_LINES
from tradequay.plans.orders.site import SITE_LINES
from tradequay.plans.parcels.facts import PARCELS
from tradequay.plans.runs import StandaloneRun
from tradequay.sources.scratch import materialize

# Parcel amount columns; "pre" means estimated and "act" means actual.
PARCEL_AMOUNTS = (
    "total_amount_pre",
    "total_amount_act",
    "service_fee_pre",
    "service_fee_act",
    "insurance",
    "difference",
    "success_difference",
    "coupon",
    "discount",
    "deposit",
    "act_deposit",
)
ALLOCATED_AMOUNTS = tuple(f"alloc_{amount}" for amount in PARCEL_AMOUNTS)


def allocate_by_weight(
    parcel_weight: str, volumetric_flag: str = "use_volume_weight"
) -> Column:
    """Allocate by ``wt_alloc_rate`` if the parcel is charged by weight (flag is 0 or null); otherwise return 0."""
    return as_amount(
        f"if(coalesce({volumetric_flag}, 0) = 0, wt_alloc_rate * {parcel_weight}, NULL)"
    )


def allocate_by_volume(
    parcel_measure: str, volumetric_flag: str = "use_volume_weight"
) -> Column:
    """Allocate by ``vol_alloc_rate`` if the parcel is charged by volume; otherwise return 0."""
    # A volume share is at most 1. Casting it to a narrower decimal preserves the product's scale until rounding.
    return as_amount(
        f"if({volumetric_flag} = 1, CAST(vol_alloc_rate AS decimal(5,4)) * {parcel_measure}, NULL)"
    )


def group_lines_by_parcel(
    lines: DataFrame,
    parcels: DataFrame,
    parcel_cols: Sequence[str],
    orders: DataFrame | None = None,
) -> tuple[DataFrame, SaltedGroups]:
    """Group site lines by parcel and join ``parcel_cols``. A blank or '-99' parcel number means not packed.

    ``orders`` is joined first, while the stored lines still share its bucketing.
    """
    groups = SaltedGroups.of(lines, "pkg_no", is_valid_key("pkg_no"))
    headers = select_columns(parcels, *parcel_cols, pkg_no="package_no")
    order_lines = lines if orders is None else lines.join(orders, "order_no", "left")
    return groups.with_header(groups.salted(order_lines, "item_no"), headers), groups


def build_fee_allocation(lines: DataFrame, parcels: DataFrame) -> DataFrame:
    parcel_lines, groups = group_lines_by_parcel(
        lines.select("item_no", "pkg_no", "item_ord_amt"), parcels, PARCEL_AMOUNTS
    )
    allocated = allocate_exact(
        parcel_lines, groups, "item_ord_amt", PARCEL_AMOUNTS, order="item_no"
    )
    return allocated.select("item_no", "pkg_no", "fee_alloc_rate", *ALLOCATED_AMOUNTS)


FEE_ALLOCATION = Snapshot(
    "parcel_fee_allocation", build_fee_allocation, lines=SITE_LINES, parcels=PARCELS
)


def parcel_fee_allocation(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Allocate each parcel's eleven amounts to its site lines by goods value, preserving the totals exactly."""
    return StandaloneRun(spark, source_dir, config).table(FEE_ALLOCATION)


def build_physical_allocation(lines: DataFrame, parcels: DataFrame) -> DataFrame:
    lines = select_columns(
        lines, "item_no", "pkg_no", "weight", line_vol=parse_volume("volume")
    )
    parcels = extend(parcels, box=box_volume("lengths", "width", "height"))
    parcel_lines, groups = group_lines_by_parcel(
        lines, parcels, ["use_volume_weight", "act_weight", "box"]
    )
    return select_columns(
        add_group_shares(
            parcel_lines, groups, wt_alloc_rate="weight", vol_alloc_rate="line_vol"
        ),
        "item_no",
        "pkg_no",
        "line_vol",
        "wt_alloc_rate",
        "vol_alloc_rate",
        alloc_wt=allocate_by_weight("act_weight"),
        alloc_vol=allocate_by_volume("box"),
    )


PHYSICAL_ALLOCATION = Snapshot(
    "parcel_weight_volume_allocation",
    build_physical_allocation,
    lines=SITE_LINES,
    parcels=PARCELS,
)


def parcel_weight_volume_allocation(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Allocate each parcel's weight or volume to its site lines in proportion to line weight or volume."""
    return StandaloneRun(spark, source_dir, config).table(PHYSICAL_ALLOCATION)


def is_parcel_fee_eligible() -> Column:
    """Return whether a drop-ship line ships to a customer: it is neither deleted nor part of a stocking order."""
    return (number_or_zero("del_flag") == 0) & ~status_or_default("order_type").isin(
        *STOCKING_ORDER_TYPES
    )


def build_dropship_parcel_fees(lines: DataFrame, parcels: DataFrame) -> DataFrame:
    """Allocate parcel fees and weight to eligible drop-ship lines.

    Fee shares are computed per parcel. Weight and volume shares are computed per order, and both are applied to the
    parcel's weight.
    """
    lines = select_columns(
        lines.where(is_parcel_fee_eligible()),
        "id",
        "pkg_latest_no",
        "purchase_amount",
        "weight",
        line_vol=parse_unrounded_volume("volume"),
        order_key="coalesce(CAST(order_id AS string), 'none')",
    )
    # Materialize because the lines are read three times: once per grouping to detect hot keys, then for allocation.
    lines = materialize(lines, "shipping-lines")
    by_order = SaltedGroups.of(lines, "order_key")
    by_parcel = SaltedGroups.of(lines, "pkg_latest_no")
    lines_with_shares = add_group_shares(
        by_order.salted(lines, "id"),
        by_order,
        wt_alloc_rate="weight",
        vol_alloc_rate="line_vol",
    )
    headers = select_columns(
        parcels,
        *PARCEL_AMOUNTS,
        "act_weight",
        "use_volume_weight",
        pkg_latest_no="package_no",
    )
    lines_with_shares = by_parcel.with_header(
        by_parcel.salted(lines_with_shares, "id"), headers
    )
    return select_columns(
        extend(
            allocate(lines_with_shares, by_parcel, "purchase_amount", PARCEL_AMOUNTS),
            pkg_no=key_or_default("pkg_latest_no"),
        ),
        "id",
        "pkg_no",
        "fee_alloc_rate",
        "wt_alloc_rate",
        "vol_alloc_rate",
        *ALLOCATED_AMOUNTS,
        line_wt=allocate_by_weight("act_weight"),
        line_vol_wt=allocate_by_volume("act_weight"),
    )


DROPSHIP_PARCEL_FEES = Snapshot(
    "dropship_parcel_fees",
    build_dropship_parcel_fees,
    lines=ORDERED_DROPSHIP_LINES,
    parcels=PARCELS,
)


def dropship_parcel_fees(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Allocate the fees and weight of each drop-ship order's latest parcel to the lines that ship to a customer."""
    return StandaloneRun(spark, source_dir, config).publish(DROPSHIP_PARCEL_FEES)
