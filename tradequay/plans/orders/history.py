"""Order status history as SCD Type 2 validity periods, for point-in-time lookups."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tradequay.days import DayRange
from tradequay.functions.choices import flag
from tradequay.functions.defaults import number_or_zero, status_or_default
from tradequay.functions.times import ds_in_range
from tradequay.operators.joins import split_by_key_filter, anti_join
from tradequay.operators.sequences import sequence_events, sequence_in_blocks
from tradequay.operators.shaping import select_columns, extend, union_with_source_tag
from tradequay.operators.skew import HotKeySplit
from tradequay.operators.snapshots import CHANGE_TIME
from tradequay.plans.incremental import RestatedSnapshot
from tradequay.plans.jobs import AppendOnlyJob, TableInput, View
from tradequay.sources import raw

_CHANGE_KEY = ["ord_src", "change_id"]
ORDER_KEY = "ord_src || ':' || ord_no"


def build_new_changes(
    site: DataFrame, dropship: DataFrame, cache: DataFrame | None = None
) -> DataFrame:
    """Return timestamped changes that have not been loaded yet. The input feeds may be full or incremental."""

    def select_status_changes(
        feed: DataFrame, order_col: str, status_col: str
    ) -> DataFrame:
        state_cols = {
            "ord_stat": status_or_default(status_col),
            "del_flag": number_or_zero("del_flag"),
        }
        return select_columns(
            feed,
            "change_id",
            ord_no=f"string({order_col})",
            change_time=CHANGE_TIME,
            **state_cols,
        )

    feeds = {
        "SITE": select_status_changes(site, "order_no", "order_status"),
        "DROPSHIP": select_status_changes(dropship, "order_id", "status"),
    }
    changes = (
        union_with_source_tag(feeds, "ord_src")
        .where("change_time IS NOT NULL")
        .distinct()
    )
    if cache is None:
        return changes
    return anti_join(
        changes, split_by_key_filter(cache, changes, _CHANGE_KEY)[0], _CHANGE_KEY
    )


STATE_CHANGES = AppendOnlyJob(
    "order_state_changes",
    build_new_changes,
    site=raw.SITE_ORDERS,
    dropship=raw.DROPSHIP_ORDERS,
)


def _sequence_rows(
    split: HotKeySplit, order_by: list[str], carry_cols: list[str]
) -> HotKeySplit:
    options = {"key": split.key, "order": order_by, "carry": carry_cols}
    return split.transform(
        partial(sequence_events, **options), partial(sequence_in_blocks, **options)
    )


def _derive_status_periods(changes: DataFrame) -> DataFrame:
    """Start a period at each state transition. A sentinel row after an order's last change bounds its final period."""

    def get_period_boundaries(sequenced: DataFrame) -> DataFrame:
        is_period_start = (
            "NOT (ord_stat <=> prev_ord_stat AND del_flag <=> prev_del_flag)"
        )
        positions = f"array_compact(array(if({is_period_start}, event_seq, NULL), if(next_ord_stat IS NULL, event_seq + 1, NULL)))"
        return select_columns(
            extend(sequenced, place=f"explode({positions})"),
            "order_key",
            "ord_src",
            "ord_no",
            "ord_stat",
            "del_flag",
            "place",
            valid_from="if(place = event_seq, change_time, NULL)",
        )

    sequenced = _sequence_rows(
        HotKeySplit.of(changes, "order_key"),
        ["change_time", "change_id"],
        ["ord_stat", "del_flag"],
    )
    boundaries = _sequence_rows(
        sequenced.transform(get_period_boundaries), ["place"], ["place", "valid_from"]
    )
    return select_columns(
        boundaries.rows().where("valid_from IS NOT NULL"),
        "order_key",
        "ord_src",
        "ord_no",
        version_no="event_seq",
        ord_stat="ord_stat",
        del_flag="del_flag",
        valid_from="valid_from",
        valid_to="next_valid_from",
        is_current=flag("next_valid_from IS NULL"),
        change_cnt="next_place - place",
    )


def build_periods(changes: DataFrame) -> DataFrame:
    """Collapse an order's consecutive changes with the same state into one row."""
    return _derive_status_periods(extend(changes, order_key=ORDER_KEY)).drop(
        "order_key"
    )


def build_status_history(changes: DataFrame, days: DayRange) -> DataFrame:
    """Build status periods from the changes loaded as of the run date."""
    return build_periods(changes.where(ds_in_range("ds", days)))


STATUS_HISTORY = RestatedSnapshot(
    "order_status_history",
    build_status_history,
    key=["ord_src", "ord_no"],
    changes=STATE_CHANGES,
)
STATUS_PERIODS = TableInput(
    STATUS_HISTORY, otherwise=View(build_periods, changes=STATE_CHANGES)
)
