"""Identity resolution: group the devices and accounts that are linked by sign-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.operators.aggregates import summarize
from tradequay.operators.components import connected_components
from tradequay.operators.joins import enrich
from tradequay.operators.shaping import select_columns, union_by_name
from tradequay.plans.jobs import Snapshot
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw
from tradequay.sources.scratch import materialize


def build_identities(events: DataFrame) -> DataFrame:
    """Resolve each device to an identity using connected components.

    A device is represented by its minimum account ID, so only shared devices add edges to the iterative computation.
    """
    device_accounts_df = select_columns(
        events.where("user_pseudo_id != ''"),
        "user_pseudo_id",
        account="nullif(user_id, '')",
    )
    device_accounts_df = materialize(device_accounts_df.distinct(), "sign-ins")
    devices_df = summarize(device_accounts_df, "user_pseudo_id", node="min(account)")
    components_df = connected_components(
        enrich(device_accounts_df.dropna(), devices_df, "user_pseudo_id"),
        "account",
        "node",
    )

    anonymous_df = select_columns(devices_df.where("node IS NULL"), "user_pseudo_id")
    signed_in_df = enrich(devices_df.where("node IS NOT NULL"), components_df, "node")
    devices_df = select_columns(
        signed_in_df, "user_pseudo_id", first_user_id="coalesce(component, node)"
    )
    extra_accounts_df = summarize(
        select_columns(components_df, first_user_id="component"),
        "first_user_id",
        further_cnt="count(*)",
    )
    identities_df = summarize(
        devices_df,
        "first_user_id",
        identity_id="min(user_pseudo_id)",
        device_cnt="count(*)",
    )
    return select_columns(
        union_by_name(
            enrich(
                devices_df,
                identities_df.join(extra_accounts_df, "first_user_id", "left"),
                "first_user_id",
            ),
            anonymous_df,
        ),
        "user_pseudo_id",
        identity_id="coalesce(identity_id, user_pseudo_id)",
        device_cnt="coalesce(device_cnt, 1)",
        account_cnt="if(first_user_id IS NULL, 0, 1 + coalesce(further_cnt, 0))",
        first_user_id="first_user_id",
    )


IDENTITIES = Snapshot(
    "device_identity_graph", build_identities, events=raw.VALID_EVENTS
)


def device_identity_graph(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each device's resolved identity, so that events before a sign-in can be attributed to an account."""
    return StandaloneRun(spark, source_dir, config).table(IDENTITIES)
