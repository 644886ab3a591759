"""GMV per order line: goods value plus the allocated share of the estimated parcel fee, or 0 for abnormal lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay import codes
from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.choices import any_of, flag
from tradequay.functions.columns import ColumnOrName
from tradequay.functions.defaults import MONEY_TYPE
from tradequay.functions.text import surrogate_key
from tradequay.milestones import RETURN_MILESTONES
from tradequay.operators.allocation import allocate, allocate_exact
from tradequay.operators.joins import enrich, reconcile
from tradequay.operators.lookups import convert_currency
from tradequay.operators.ranking import deduplicate_by_key
from tradequay.operators.shaping import (
    select_columns,
    extend,
    flag_and_zero_measures,
    override_columns,
    prefix_columns,
)
from tradequay.operators.skew import SaltedGroups
from tradequay.plans.catalog.categories import CATEGORIES
from tradequay.plans.jobs import Snapshot, TableInput, View
from tradequay.plans.lookups.exchange_rates import EXCHANGE_RATES
from tradequay.plans.orders.dropship import (
    DROPSHIP_LINES,
    DROPSHIP_ORDERS,
    ORDERED_DROPSHIP_LINES,
    with_order,
)
from tradequay.plans.orders.operations import GATE_MILESTONES
from tradequay.plans.orders.site import SITE_LINES, SITE_ORDER_HEADERS
from tradequay.plans.parcels.allocation import (
    is_parcel_fee_eligible,
    group_lines_by_parcel,
)
from tradequay.plans.parcels.facts import PARCELS
from tradequay.plans.runs import StandaloneRun

GMV_COLUMNS = ("ord_gmv", "pkg_gmv", "tot_gmv")
GMV_FEE_COLUMN = "total_amount_pre"


def _has_status(**statuses: tuple[int, ...]) -> Column:
    """Return a predicate that is true if any named column has one of its listed statuses."""
    return any_of(F.col(name).isin(*values) for name, values in statuses.items())


def _site_line_is_abnormal() -> Column:
    return _has_status(
        goods_status=codes.ABNORMAL_SITE_LINE, order_status=codes.ABNORMAL_SITE_ORDER
    )


def _dropship_line_is_abnormal() -> Column:
    return _has_status(
        del_flag=(1,),
        status=codes.ABNORMAL_DROPSHIP,
        ds_order_status=codes.ABNORMAL_DROPSHIP,
    )


def _with_parcel_abnormal_flag(parcels: DataFrame) -> DataFrame:
    is_abnormal = _has_status(
        pay_status=codes.ABNORMAL_PARCEL_PAYMENT,
        bag_status=codes.ABNORMAL_PARCEL_RETURN,
    )
    return extend(parcels, parcel_abnormal=is_abnormal)


def _was_returned() -> Column:
    return any_of(map(F.isnotnull, RETURN_MILESTONES))


def _with_gmv(
    lines: DataFrame, goods_value: str, rules: list[ColumnOrName]
) -> DataFrame:
    flagged_df = flag_and_zero_measures(
        lines,
        "is_gmv_abn",
        rules,
        ord_gmv=goods_value,
        pkg_gmv=f"alloc_{GMV_FEE_COLUMN}",
    )
    return extend(flagged_df, tot_gmv=f"CAST(ord_gmv + pkg_gmv AS {MONEY_TYPE})")


def build_gated_site_lines(
    lines: DataFrame,
    parcels: DataFrame,
    orders: DataFrame,
    dropship_lines: DataFrame,
    milestones: DataFrame,
) -> DataFrame:
    """Allocate parcel fees to site lines, flag abnormal lines and compute GMV.

    A line is abnormal if it, its order, its parcel or its linked drop-ship line was cancelled, returned or refunded.
    Abnormal lines still receive their share of the parcel fee, but it is excluded from GMV. Join inputs are reduced
    to flags before joining to keep the shuffled rows narrow.
    """
    headers = select_columns(
        orders, "order_no", "order_status", ord_crt_time="create_time"
    )
    df, groups = group_lines_by_parcel(
        lines,
        _with_parcel_abnormal_flag(parcels),
        [GMV_FEE_COLUMN, "parcel_abnormal"],
        headers,
    )
    df = allocate_exact(df, groups, "item_ord_amt", [GMV_FEE_COLUMN], order="item_no")
    dropship_lookup = select_columns(
        dropship_lines,
        "outer_amount",
        "outer_currency",
        plugin_line_id="id",
        dropship_abnormal=_dropship_line_is_abnormal(),
    )
    df = enrich(df, dropship_lookup, "plugin_line_id", spread_nulls_by="item_no")
    line_milestones = select_columns(
        milestones, "wh_stock_in_time", item_no="ord_line_no", returned=_was_returned()
    )
    rules = [
        _site_line_is_abnormal(),
        "dropship_abnormal",
        "parcel_abnormal",
        "returned",
        "rtn_amt > 0",
    ]
    return _with_gmv(
        df.join(line_milestones, "item_no", "left"), "item_ord_amt - disc_amt", rules
    ).select(
        "item_no",
        "order_no",
        "plugin_line_id",
        "category_id",
        "pkg_no",
        f"alloc_{GMV_FEE_COLUMN}",
        "is_gmv_abn",
        *GMV_COLUMNS,
        "outer_amount",
        "outer_currency",
        "ord_crt_time",
        "wh_stock_in_time",
    )


def build_site_line_mart(
    lines: DataFrame, rates: DataFrame, categories: DataFrame
) -> DataFrame:
    converted_df = convert_currency(
        lines, rates, "outer_currency", ds_item_amt_cny="outer_amount"
    )
    df = enrich(
        converted_df,
        select_columns(categories, "lvl1_ctgy_id", category_id="ctgy_id"),
        "category_id",
    )
    return df.drop("outer_amount", "outer_currency", "pref_rate")


_GATED_SITE_LINES = View(
    build_gated_site_lines,
    lines=SITE_LINES,
    parcels=PARCELS,
    orders=SITE_ORDER_HEADERS,
    dropship_lines=ORDERED_DROPSHIP_LINES,
    milestones=GATE_MILESTONES,
)
SITE_LINE_MART = Snapshot(
    "site_line_gmv",
    build_site_line_mart,
    control="tot_gmv",
    lines=_GATED_SITE_LINES,
    rates=EXCHANGE_RATES,
    categories=CATEGORIES,
)
SITE_GMV = TableInput(SITE_LINE_MART, otherwise=_GATED_SITE_LINES)


def site_line_gmv(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish one row per site order line, with its exact parcel fee share, GMV, category and store-side amount."""
    mart = StandaloneRun(spark, source_dir, config).publish(SITE_LINE_MART)
    return mart.select(
        "item_no",
        "pkg_no",
        f"alloc_{GMV_FEE_COLUMN}",
        "is_gmv_abn",
        *GMV_COLUMNS,
        "ds_item_amt_cny",
        "lvl1_ctgy_id",
        "wh_stock_in_time",
    )


def build_dropship_fee_shares(
    lines: DataFrame, orders: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Prorate each parcel's fee across its drop-ship lines. The share is null for lines not eligible for fees."""
    groups = SaltedGroups.of(lines, "pkg_no")
    df = extend(with_order(lines, orders), bears_fees=is_parcel_fee_eligible())
    headers = select_columns(
        _with_parcel_abnormal_flag(parcels),
        GMV_FEE_COLUMN,
        "parcel_abnormal",
        pkg_no="package_no",
    )
    df = groups.with_header(groups.salted(df, "id"), headers)
    df = allocate(df, groups, "if(bears_fees, purchase_amount, NULL)", [GMV_FEE_COLUMN])
    return override_columns(
        df,
        "NOT bears_fees",
        **dict.fromkeys(["fee_alloc_rate", f"alloc_{GMV_FEE_COLUMN}"], "NULL"),
    )


def build_dropship_line_mart(
    lines: DataFrame,
    site_lines: DataFrame,
    site_orders: DataFrame,
    milestones: DataFrame,
) -> DataFrame:
    """Flag abnormal drop-ship lines and compute GMV.

    A line purchased several times is evaluated against its latest site line, falling back to its last purchase.
    """
    statuses = site_orders.select("order_no", "order_status")
    linked = site_lines.where("plugin_line_id IS NOT NULL").join(
        statuses, "order_no", "left"
    )
    latest = deduplicate_by_key(
        linked,
        "plugin_line_id",
        *map(F.desc, ("update_time", "create_time", "item_no")),
    )
    site_lookup = select_columns(
        latest,
        id="plugin_line_id",
        site_line_no="item_no",
        site_abnormal=_site_line_is_abnormal(),
    )
    df = lines.drop("site_line_no").join(site_lookup, "id", "left")
    df = extend(df, ord_line_no="coalesce(site_line_no, pur_line_no)")
    returns = select_columns(
        milestones.where(_was_returned()), "ord_line_no", returned="true"
    )
    df = enrich(df, returns, "ord_line_no", spread_nulls_by="id")

    is_refunded = "return_amount > 0 OR refund_nums > 0 OR refund_stock_nums > 0"
    rules = [
        _dropship_line_is_abnormal(),
        "site_abnormal",
        "parcel_abnormal",
        "returned",
        is_refunded,
    ]
    return _with_gmv(df, "purchase_amount", rules).select(
        "id",
        "pkg_no",
        "fee_alloc_rate",
        f"alloc_{GMV_FEE_COLUMN}",
        "site_line_no",
        "is_gmv_abn",
        *GMV_COLUMNS,
    )


_FEE_SHARES = View(
    build_dropship_fee_shares,
    lines=DROPSHIP_LINES,
    orders=DROPSHIP_ORDERS,
    parcels=PARCELS,
)
DROPSHIP_LINE_MART = Snapshot(
    "dropship_line_gmv",
    build_dropship_line_mart,
    control="tot_gmv",
    lines=_FEE_SHARES,
    site_lines=SITE_LINES,
    site_orders=SITE_ORDER_HEADERS,
    milestones=GATE_MILESTONES,
)
DROPSHIP_FEE_SHARES = TableInput(DROPSHIP_LINE_MART, otherwise=_FEE_SHARES)


def dropship_line_gmv(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish one row per drop-ship line, with its latest site line, prorated parcel fee and GMV."""
    return StandaloneRun(spark, source_dir, config).publish(DROPSHIP_LINE_MART)


def build_reconciled_lines(
    site: DataFrame, dropship: DataFrame, row_key: str | None = None
) -> DataFrame:
    """Reconcile the site and drop-ship marts, narrow or wide, keeping unmatched rows from both.

    A drop-ship line linked to several site lines appears once per site line. Shared columns take the site value,
    except that parcel columns fall back to the drop-ship line if the site line has no parcel. For GMV, the drop-ship
    value (what the merchant paid) takes precedence, unless the matched site line is abnormal, in which case it is 0.
    ``row_key`` is the bucketing column of a wide site mart.
    """
    linked = site.withColumnRenamed("plugin_line_id", "id")
    joined_df = reconcile(
        linked, prefix_columns(dropship, "dropship_", "id"), "id", row_key
    )

    def build_column_expr(name: str) -> str:
        if name not in dropship.columns:
            return name
        if name not in site.columns:
            return f"dropship_{name}"
        if name in GMV_COLUMNS:
            return f"CASE WHEN is_gmv_abn = 1 THEN 0 WHEN in_one THEN dropship_{name} ELSE {name} END"
        if name == "is_gmv_abn":
            return "greatest(is_gmv_abn, dropship_is_gmv_abn)"
        use_site_value = "pkg_no IS NOT NULL" if name.startswith("pkg_") else "in_many"
        return f"if({use_site_value}, {name}, dropship_{name})"

    names = dict.fromkeys([*site.columns, *dropship.columns])
    columns = {
        name: build_column_expr(name)
        for name in names
        if name not in ("item_no", "plugin_line_id", "id")
    }
    return select_columns(
        extend(joined_df, ds_line_id="if(in_one, id, NULL)"),
        "item_no",
        "ds_line_id",
        ord_rel_id=surrogate_key("item_no", "ds_line_id"),
        is_ds_ord=flag("in_one"),
        **columns,
    )


RECONCILED_LINES = Snapshot(
    "order_line_reconciliation",
    build_reconciled_lines,
    control="tot_gmv",
    site=SITE_LINE_MART,
    dropship=DROPSHIP_LINE_MART,
)


def order_line_reconciliation(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish matched site and drop-ship lines plus unmatched lines from both, with one reconciled GMV per row."""
    run = StandaloneRun(spark, source_dir, config)
    run.write_all([SITE_LINE_MART, DROPSHIP_LINE_MART])
    return run.publish(RECONCILED_LINES).select(
        "item_no", "ds_line_id", "ord_rel_id", "is_ds_ord", "pkg_no", *GMV_COLUMNS
    )
