"""Member referral hierarchy and downline metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.defaults import number_or_zero
from tradequay.operators.aggregates import summarize
from tradequay.operators.hierarchy import compute_tree_metrics
from tradequay.operators.joins import add_exists_flag
from tradequay.operators.shaping import select_columns
from tradequay.plans.jobs import Snapshot
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw


def build_referral_trees(members: DataFrame) -> DataFrame:
    """Build referral trees rooted at members whose promoter is not a member. Members in or below a cycle have no root."""
    flagged_members = add_exists_flag(
        members,
        select_columns(members, promoter_id="user_id"),
        "promoter_id",
        "has_promoter",
    )
    trees = compute_tree_metrics(
        select_columns(
            flagged_members,
            id="user_id",
            parent_id="if(has_promoter, promoter_id, NULL)",
        )
    )
    direct_counts = summarize(
        select_columns(members.where("promoter_id != user_id"), id="promoter_id"),
        "id",
        direct_cnt="count(*)",
    )
    return select_columns(
        trees.join(direct_counts, "id", "left"),
        user_id="id",
        root_user_id="root_id",
        depth="depth",
        direct_cnt=number_or_zero("direct_cnt"),
        downline_cnt="descendant_cnt",
    )


REFERRAL_TREES = Snapshot("referral_trees", build_referral_trees, members=raw.MEMBERS)


def referral_trees(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each member's root promoter, tree depth, direct referral count and total downline size."""
    return StandaloneRun(spark, source_dir, config).table(REFERRAL_TREES)
