"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never exceeds that of
the input, adjacency lists are never collected, and the number of iterations grows logarithmically with component size.
Throughout, edges are directed from the ``high`` node to the ``low`` node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradequay.operators.aggregates import summarize
from tradequay.operators.joins import enrich
from tradequay.operators.shaping import select_columns, union_by_name
from tradequay.sources.scratch import materialize


def connected_components(input_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``. The minimum nodes have no row of their own."""
    edges_df = select_columns(
        input_df,
        high=f"greatest({src_col}, {dst_col})",
        low=f"least({src_col}, {dst_col})",
    )
    edges_df = materialize(edges_df.where("high != low").distinct(), "components")
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), "components")
    return select_columns(edges_df, node="high", component="low")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a lower neighbour has no other neighbour."""
    endpoints_df = union_by_name(
        select_columns(edges_df, node="high", is_high="true"),
        select_columns(edges_df, node="low", is_high="false"),
    )
    return (
        summarize(endpoints_df, "node", unsettled="any(is_high) AND count(*) > 1")
        .where("unsettled")
        .isEmpty()
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = summarize(edges_df, "high", lowest="min(low)").withColumnRenamed(
        "high", "low"
    )
    return select_columns(
        enrich(edges_df, min_neighbour_df, "low"), "high", low="coalesce(lowest, low)"
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    min_neighbour_df = summarize(edges_df, "high", lowest="min(low)")
    return select_columns(
        enrich(edges_df, min_neighbour_df, "high"),
        high="if(low = lowest, high, low)",
        low="lowest",
    ).distinct()
