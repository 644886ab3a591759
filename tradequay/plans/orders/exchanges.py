"""Product exchange chains, in which each replacement line references the line it replaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradequay.config import DEFAULT_CONFIG, RunConfig
from tradequay.functions.choices import case_when
from tradequay.operators.hierarchy import find_roots
from tradequay.operators.joins import enrich
from tradequay.operators.shaping import select_columns
from tradequay.plans.jobs import Snapshot
from tradequay.plans.runs import StandaloneRun
from tradequay.sources import raw


def build_exchange_chains(lines: DataFrame) -> DataFrame:
    """Find chain roots by traversing only the small set of replacement lines, then join the roots to all lines once."""
    roots = find_roots(
        select_columns(
            lines.where("parent_no != ''"), id="item_no", parent_id="parent_no"
        )
    )
    root_lookup = select_columns(
        lines, root_id="item_no", root_item_no="item_no", root_order_no="order_no"
    )
    return select_columns(
        enrich(roots, root_lookup, "root_id"),
        item_no="id",
        state=case_when(
            {"CYCLE": "root_id IS NULL", "ORPHAN": "root_item_no IS NULL"}, "ROOTED"
        ),
        root_item_no="root_item_no",
        root_order_no="root_order_no",
        depth="if(root_item_no IS NULL, NULL, depth)",
    )


EXCHANGE_CHAINS = Snapshot(
    "exchange_chains", build_exchange_chains, lines=raw.ORDER_LINES
)


def exchange_chains(
    spark: SparkSession, source_dir: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Trace each replacement line to its original order line, or mark it as ORPHAN or CYCLE."""
    return StandaloneRun(spark, source_dir, config).table(EXCHANGE_CHAINS)
