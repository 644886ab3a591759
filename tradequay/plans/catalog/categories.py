"""Category hierarchy: a four-level reporting dimension, and a closure table for finding the categories it excludes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.codes import CATEGORY_ROOT_PARENTS
from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.choices import case_when, flag
from tradequay.functions.defaults import key_or_default
from tradequay.functions.lists import entry_count
from tradequay.operators.aggregates import summarize
from tradequay.operators.hierarchy import ancestor_closure, flatten_tree
from tradequay.operators.joins import enrich, add_exists_flag
from tradequay.operators.shaping import select_columns
from tradequay.plans.jobs import Snapshot
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw

LEVELS = range(1, 5)


def build_categories(categories: DataFrame) -> DataFrame:
    """Flatten the tree to four levels, padding short paths with the category itself. Drop deeper and rootless ones."""
    tree = flatten_tree(
        categories, CATEGORY_ROOT_PARENTS, depth=len(LEVELS), carry=["id", "name"]
    )
    level_columns = {
        f"lvl{level}_ctgy_{suffix}": f"element_at(path, least({level}, size(path))).{field}"
        for level in LEVELS
        for suffix, field in (("id", "id"), ("nm", "name"))
    }
    return select_columns(
        tree,
        ctgy_id="id",
        ctgy_lvl=entry_count("path"),
        is_leaf=flag("NOT has_child"),
        **level_columns,
        cstm_hs_cd=key_or_default("code"),
    )


CATEGORIES = Snapshot(
    "category_dimension",
    build_categories,
    control="is_leaf",
    categories=raw.get_lookup_source("category"),
)


def category_dimension(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per category in levels 1 to 4, with its ancestors, leaf flag and customs code."""
    return StandaloneRun(spark, source_dir, config).publish(CATEGORIES)


def build_category_closure(categories: DataFrame) -> DataFrame:
    """Build the closure table, deriving each category's ``state`` from the parent of its farthest ancestor."""
    is_root = F.col("parent_id").isin(*CATEGORY_ROOT_PARENTS)
    closure = ancestor_closure(
        select_columns(categories, "id", parent_id=F.when(~is_root, F.col("parent_id")))
    )
    with_parent_flag = add_exists_flag(
        categories,
        select_columns(categories, parent_id="id"),
        "parent_id",
        "has_parent",
    )
    terminal_states = select_columns(
        with_parent_flag,
        last_id="id",
        state=case_when({"ROOTED": is_root, "CYCLE": "has_parent"}, "ORPHAN"),
    )
    states = enrich(
        summarize(closure, "id", last_id="max_by(ancestor_id, distance)"),
        terminal_states,
        "last_id",
    )
    return enrich(closure, states, "id").selectExpr(
        "id AS ctgy_id", "ancestor_id", "distance", "state"
    )


CATEGORY_CLOSURE = Snapshot(
    "category_closure",
    build_category_closure,
    categories=raw.get_lookup_source("category"),
)


def category_closure(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each category's ancestors at any depth, and whether the category is rooted, orphaned or in a cycle."""
    return StandaloneRun(spark, source_dir, config).table(CATEGORY_CLOSURE)
