"""First- and last-touch campaign attribution across a buyer's devices, including events before sign-in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.defaults import number_or_zero, total_or_zero
from tradequay.functions.times import truncate_to_seconds
from tradequay.operators.aggregates import summarize
from tradequay.operators.joins import enrich, match
from tradequay.operators.sequences import running_totals
from tradequay.operators.shaping import select_columns, extend, union_by_name
from tradequay.plans.clickstream.behavior import flatten_events
from tradequay.plans.clickstream.identity import IDENTITIES
from tradequay.plans.jobs import Snapshot
from tradequay.plans.marts.gmv import SITE_GMV
from tradequay.plans.orders.site import SITE_ORDER_HEADERS
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw
from tradequay.sources.scratch import materialize


def build_campaign_attribution(
    orders: DataFrame,
    lines: DataFrame,
    events: DataFrame,
    identities: DataFrame,
    config: RunConfig,
) -> DataFrame:
    """Attribute each paid order to its first and last campaign touch.

    Orders and touches are unioned into one timeline per identity and summarized with running aggregates, which
    avoids a many-to-many join.
    """
    devices = identities.select("user_pseudo_id", "identity_id")
    sign_ins = select_columns(
        events.where("user_id != '' AND user_pseudo_id != ''"),
        "user_pseudo_id",
        account="user_id",
    )
    accounts = match(
        summarize(sign_ins, "account", user_pseudo_id="min(user_pseudo_id)"),
        devices,
        "user_pseudo_id",
    )

    order_totals = summarize(lines, "order_no", gmv="sum(tot_gmv)")
    paid_orders = orders.where("pay_time IS NOT NULL").join(
        order_totals, "order_no", "left"
    )
    paid_orders = select_columns(
        paid_orders,
        "order_no",
        "user_id",
        "gmv",
        account="string(user_id)",
        moment=truncate_to_seconds("create_time"),
    )
    paid_orders = materialize(
        enrich(paid_orders, accounts.select("account", "identity_id"), "account"),
        "paid-orders",
    )

    flat_events = flatten_events(
        extend(events.where("user_pseudo_id != ''"), ds="event_date"), config
    )
    touches = flat_events.where(
        "campaign != '' AND event_time > TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    )
    touches = select_columns(
        match(
            touches.select("user_pseudo_id", "event_time", "campaign").distinct(),
            devices,
            "user_pseudo_id",
        ),
        "identity_id",
        moment="event_time",
        touch_cnt="1L",
        **dict.fromkeys(["first", "last"], "struct(event_time, campaign)"),
    )
    timeline = union_by_name(
        touches, paid_orders.select("identity_id", "moment").dropna()
    )
    cumulative_touches = running_totals(
        timeline, "identity_id", "moment", touch_cnt=F.sum, first=F.min, last=F.max
    )
    return select_columns(
        enrich(
            paid_orders,
            cumulative_touches,
            ["identity_id", "moment"],
            spread_nulls_by="order_no",
        ),
        "order_no",
        "user_id",
        "identity_id",
        tot_gmv=total_or_zero("gmv"),
        touch_cnt=number_or_zero("touch_cnt"),
        first_campaign="first.campaign",
        first_touch_time="first.event_time",
        last_campaign="last.campaign",
        last_touch_time="last.event_time",
    )


CAMPAIGN_ATTRIBUTION = Snapshot(
    "order_campaign_attribution",
    build_campaign_attribution,
    orders=SITE_ORDER_HEADERS,
    lines=SITE_GMV,
    events=raw.VALID_EVENTS,
    identities=IDENTITIES,
)


def order_campaign_attribution(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each paid site order's GMV with the buyer's first and last campaign touch before the order."""
    run = StandaloneRun(spark, source_dir, config)
    run.write(IDENTITIES)
    return run.table(CAMPAIGN_ATTRIBUTION)
