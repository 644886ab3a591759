"""Follow-up worklist of stuck parcels (those overdue for delivery)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.codes import PARCEL_PAY_STATUS, PARCEL_RECEIVED, PARCEL_STATUS
from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.choices import decode, flag
from tradequay.functions.defaults import as_label, number_or_zero
from tradequay.functions.text import is_valid_key
from tradequay.functions.times import days_since, parse_strict_timestamp
from tradequay.operators.aggregates import concat_values, summarize
from tradequay.operators.filters import filter_valid_rows, filter_trailing_months
from tradequay.operators.joins import (
    enrich,
    exists,
    match,
    split_by_key_filter,
    anti_join,
)
from tradequay.operators.sequences import sequence_events, sequence_in_blocks
from tradequay.operators.shaping import select_columns, extend
from tradequay.operators.skew import HotKeySplit
from tradequay.plans.jobs import Snapshot, View
from tradequay.plans.marts.gmv import SITE_GMV
from tradequay.plans.members.users import USER_PROFILES
from tradequay.plans.orders.operations import GATE_MILESTONES
from tradequay.plans.orders.site import SITE_LINES
from tradequay.plans.parcels.facts import PARCEL_SNAPSHOT, PARCELS
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw
from tradequay.sources.scratch import materialize

# Timeline entries start with a timestamp, so a prefix of this length identifies the hour.
_HOUR_PREFIX_LENGTH = len("yyyy-MM-dd HH")


def build_follow_ups(parcels: DataFrame) -> DataFrame:
    """Return the waybill and parcel numbers that staff have followed up on, regardless of date."""
    return select_columns(
        parcels.select(F.inline("follow_ups")),
        express_no=F.when(is_valid_key("trk_no"), F.col("trk_no")),
        package_no=F.when(is_valid_key("pkg_no"), F.col("pkg_no")),
    )


def build_stuck_list(
    parcels: DataFrame, lines: DataFrame, follow_ups: DataFrame, config: RunConfig
) -> DataFrame:
    """Return recent undelivered parcels with no follow-up.

    Parcels with any abnormal line are excluded because the after-sales team handles them.
    """
    recent = filter_trailing_months(
        parcels, "create_time", config.as_of, config.stuck_window_months
    )
    undelivered = recent.where(
        f"bag_status = 0 AND status IS DISTINCT FROM {PARCEL_RECEIVED} AND trk_dly_time IS NULL"
    )
    line_summary = summarize(
        filter_valid_rows(lines, "pkg_no").withColumnRenamed("pkg_no", "package_no"),
        "package_no",
        ord_line_cnt="count(*)",
        abnormal_lines="sum(is_gmv_abn)",
        last_wh_stock_in_time="max(wh_stock_in_time)",
    )
    without_follow_up = anti_join(undelivered, follow_ups, "express_no", "package_no")
    return select_columns(
        without_follow_up.join(line_summary.where("abnormal_lines = 0"), "package_no"),
        "package_no",
        "express_no",
        "ord_line_cnt",
        "last_wh_stock_in_time",
        "send_time",
        abn_type_cd="if(send_time IS NULL, 'NOT_SND', 'NOT_RCV')",
        wait_days=days_since(
            "coalesce(send_time, last_wh_stock_in_time)", config.as_of
        ),
    )


STUCK_LIST = Snapshot(
    "stuck_parcel_list",
    build_stuck_list,
    parcels=PARCELS,
    lines=SITE_GMV,
    follow_ups=View(build_follow_ups, parcels=raw.PARCELS),
)


def _get_stuck_parcel_scans(stuck: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the scans for the stuck parcels' waybills, with a formatted timeline entry in ``line``."""
    trackable_parcels = filter_valid_rows(stuck, "express_no")
    parsed_scans = select_columns(
        exists(scans, trackable_parcels, "express_no"),
        "express_no",
        change_time=as_label("change_time"),
        trk_time=parse_strict_timestamp("change_time"),
        trk_pos=as_label("position"),
        trk_desc=as_label("description"),
        stored_at="create_time",
    )
    return extend(
        parsed_scans, line=F.concat_ws(" | ", "change_time", "trk_pos", "trk_desc")
    )


def _with_tracking_progress(stuck: DataFrame, waybills: DataFrame) -> DataFrame:
    return extend(
        enrich(stuck, waybills, "express_no"),
        trk_cnt=number_or_zero("trk_cnt"),
        last_trk_time="last_scan.trk_time",
        last_trk_pos=as_label("last_scan.trk_pos"),
        last_trk_desc=as_label("last_scan.trk_desc"),
    ).drop("last_scan")


_PROGRESS_AGGREGATES = {
    "trk_cnt": "count(*)",
    "last_scan": "max(struct(trk_time, trk_desc, trk_pos))",
}


def build_stuck_parcels(stuck: DataFrame, scans: DataFrame) -> DataFrame:
    """Add tracking progress and the full tracking timeline to each stuck parcel.

    A timeline is a single value, so one task must assemble it. Scans are first sorted and pre-aggregated into hourly
    blocks in parallel, leaving that task only the blocks to concatenate.
    """
    entries = extend(
        _get_stuck_parcel_scans(stuck, scans),
        block=f"left(line, {_HOUR_PREFIX_LENGTH})",
    )
    blocks = summarize(
        entries,
        ["express_no", "block"],
        text=concat_values("line", "；"),
        **_PROGRESS_AGGREGATES,
    )
    waybills = summarize(
        blocks,
        "express_no",
        trk_cnt="sum(trk_cnt)",
        last_scan="max(last_scan)",
        trk_dtl="array_join(sort_array(collect_list(struct(block, text))).text, '；')",
    )
    return extend(_with_tracking_progress(stuck, waybills), trk_dtl=as_label("trk_dtl"))


STUCK_PARCELS = Snapshot(
    "stuck_parcels",
    build_stuck_parcels,
    control="trk_cnt",
    stuck=STUCK_LIST,
    scans=raw.TRACK_POINTS,
)


def _publish_with_stuck_list(
    spark: SparkSession, source_dir: str, config: RunConfig, job: Snapshot
) -> DataFrame:
    """Write the stuck parcel list before publishing ``job``, so only those parcels' scans are shuffled."""
    run = StandaloneRun(spark, source_dir, config)
    run.write(STUCK_LIST)
    return run.publish(job)


def stuck_parcels(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish recent undelivered parcels that have no follow-up, with their wait time and tracking timeline."""
    stuck = _publish_with_stuck_list(spark, source_dir, config, STUCK_PARCELS)
    return stuck.select(
        "package_no", "abn_type_cd", "wait_days", "trk_cnt", "trk_dtl", "last_trk_desc"
    )


def build_stuck_scans(stuck: DataFrame, scans: DataFrame) -> DataFrame:
    """Assign sequence numbers to each stuck parcel's scans and flag the latest scan.

    Scans are sequenced once per waybill, even if several parcels share it. Hot keys are sequenced in blocks.
    """
    sequence_kwargs = {
        "key": "express_no",
        "order": ["line", "change_time", "trk_pos", "stored_at"],
        "carry": ["trk_time"],
    }
    sequence_fns = partial(sequence_events, **sequence_kwargs), partial(
        sequence_in_blocks, **sequence_kwargs
    )
    sequenced = HotKeySplit.of(
        _get_stuck_parcel_scans(stuck, scans), "express_no"
    ).transform(*sequence_fns)
    latest = summarize(
        sequenced.rows(),
        "express_no",
        latest_seq="max(struct(trk_time, trk_desc, event_seq)).event_seq",
    )
    df = match(
        sequenced.matched(latest).rows(),
        stuck.select("package_no", "express_no", "abn_type_cd"),
        "express_no",
    )
    return extend(
        df, trk_seq="event_seq", is_latest=flag("event_seq = latest_seq")
    ).select(
        "package_no",
        "trk_seq",
        "express_no",
        "abn_type_cd",
        "change_time",
        "trk_time",
        "trk_pos",
        "trk_desc",
        "is_latest",
    )


STUCK_SCANS = Snapshot(
    "stuck_parcel_scans", build_stuck_scans, stuck=STUCK_LIST, scans=raw.TRACK_POINTS
)


def stuck_parcel_scans(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish each stuck parcel's full timeline as one row per scan, with the latest scan flagged."""
    return _publish_with_stuck_list(spark, source_dir, config, STUCK_SCANS)


def build_stuck_lines(
    stuck: DataFrame, lines: DataFrame, milestones: DataFrame, config: RunConfig
) -> DataFrame:
    """Return the order lines of stuck parcels, with their stock-in status and days in stock.

    Only the stuck parcels' lines and milestones are shuffled. Parcels with very many lines are treated as hot keys
    so that their lines do not end up in a single partition.
    """
    parcel_lines = select_columns(
        lines, "item_no", "order_no", "goods_status", "nums", package_no="pkg_no"
    )
    headers = stuck.select("package_no", "abn_type_cd", "last_wh_stock_in_time")
    stuck_lines = (
        HotKeySplit.of(
            split_by_key_filter(parcel_lines, stuck, "package_no")[0], "package_no"
        )
        .matched(headers)
        .rows()
    )
    stuck_lines = materialize(stuck_lines, "stuck-lines")
    stock_in_times = split_by_key_filter(
        select_columns(milestones, "wh_stock_in_time", item_no="ord_line_no"),
        stuck_lines,
        "item_no",
    )[0]
    return select_columns(
        stuck_lines.join(stock_in_times, "item_no", "left"),
        "package_no",
        "item_no",
        "order_no",
        "abn_type_cd",
        "goods_status",
        "nums",
        "wh_stock_in_time",
        stock_days=F.when(
            F.isnotnull("wh_stock_in_time"),
            days_since("wh_stock_in_time", config.as_of),
        ),
        stock_state_cd="""CASE WHEN wh_stock_in_time IS NULL THEN 'NOT_IN'
            WHEN wh_stock_in_time = last_wh_stock_in_time THEN 'LAST_IN' ELSE 'IN' END""",
    )


STUCK_LINES = Snapshot(
    "stuck_parcel_lines",
    build_stuck_lines,
    control="nums",
    stuck=STUCK_LIST,
    lines=SITE_LINES,
    milestones=GATE_MILESTONES,
)


def stuck_parcel_lines(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish the stuck parcels' order lines, with days in stock and whether each was stocked last or is missing."""
    return _publish_with_stuck_list(spark, source_dir, config, STUCK_LINES)


def build_worklist(
    stuck: DataFrame,
    scans: DataFrame,
    parcels: DataFrame,
    lines: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Enrich stuck parcels with tracking progress, parcel details, order lines by status and customer email.

    Scans only need a count and a max, so they are aggregated map-side. Each list of order lines is bounded by what
    fits in one parcel.
    """
    stuck_lines = exists(
        lines.withColumnRenamed("pkg_no", "package_no"), stuck, "package_no"
    )
    by_status = summarize(
        stuck_lines,
        ["package_no", "goods_status_nm"],
        line_cnt="count(*)",
        numbers=concat_values("item_no", ","),
    )
    line_summary = summarize(
        by_status,
        "package_no",
        line_statuses=concat_values("goods_status_nm || ' ×' || line_cnt", "；"),
        lines_by_status=concat_values("goods_status_nm || ': ' || numbers", "；"),
    )
    details = select_columns(
        parcels,
        "package_no",
        "user_id",
        "user_name",
        "wh_nm",
        "exprs_nm",
        "line_nm",
        "rcv_cntry",
        pkg_stat_nm=decode("status", PARCEL_STATUS),
        pkg_pay_stat_nm=decode("pay_status", PARCEL_PAY_STATUS),
    )
    progress_df = _with_tracking_progress(
        stuck,
        summarize(
            _get_stuck_parcel_scans(stuck, scans), "express_no", **_PROGRESS_AGGREGATES
        ),
    )
    df = progress_df.join(details, "package_no").join(line_summary, "package_no")
    return enrich(df, users.select("user_id", "email"), "user_id")


WORKLIST = Snapshot(
    "stuck_parcel_worklist",
    build_worklist,
    stuck=STUCK_LIST,
    scans=raw.TRACK_POINTS,
    parcels=PARCEL_SNAPSHOT,
    lines=SITE_LINES,
    users=USER_PROFILES,
)


def stuck_parcel_worklist(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish the follow-up worklist of stuck parcels, with customer, route, order lines, times and latest scan."""
    return _publish_with_stuck_list(spark, source_dir, config, WORKLIST)
