"""Operators for adjacency-list hierarchies with a unique ``id`` and a ``parent_id``. Cycles and orphans are expected.

Unbounded traversals use pointer jumping, so a chain of a million nodes takes twenty iterations.
Each iteration is written to the shared checkpoint directory, so losing an executor costs at most that iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradequay.operators.aggregates import summarize
from tradequay.operators.joins import enrich, add_exists_flag, match
from tradequay.operators.shaping import select_columns, extend, union_by_name
from tradequay.sources.scratch import materialize_with_metrics


def flatten_tree(
    nodes: DataFrame, root_parent_ids: Sequence[int], depth: int, carry: Sequence[str]
) -> DataFrame:
    """Return the nodes within ``depth`` levels of a root, with ``has_child`` and their ``path`` from that root.

    A root is a node whose parent is in ``root_parent_ids``. Path entries are structs of the ``carry`` columns.
    """
    parents = select_columns(
        nodes.where(~F.col("id").isin(*root_parent_ids)),
        _above="id",
        _next="parent_id",
        _entry=F.struct(*carry),
    )
    flagged = add_exists_flag(
        nodes, select_columns(nodes, id="parent_id"), "id", "has_child"
    )
    paths = extend(flagged, path=F.array(F.struct(*carry)), _above="parent_id")
    for _ in range(depth - 1):
        paths = extend(
            enrich(paths, parents, "_above"),
            path="if(_entry IS NULL, path, array_prepend(path, _entry))",
            _above="if(_entry IS NULL, _above, _next)",
        ).drop("_next", "_entry")
    return paths.where(F.col("_above").isin(*root_parent_ids)).drop("_above")


def ancestor_closure(nodes: DataFrame) -> DataFrame:
    """Return the transitive closure: each node's ``ancestor_id`` values, itself included, at minimum ``distance``."""
    edges = select_columns(nodes, "id", ancestor_id="parent_id", distance="1L")
    paths = union_by_name(
        select_columns(nodes, "id", ancestor_id="id", distance="0L"),
        match(edges, select_columns(nodes, ancestor_id="id"), "ancestor_id"),
    )
    stride = 1
    while True:
        frontier = select_columns(
            paths.where(f"distance = {stride}"), "id", via="ancestor_id"
        )
        next_hops = select_columns(
            paths, "ancestor_id", via="id", distance=f"distance + {stride}"
        )
        extended_paths = union_by_name(
            paths, match(frontier, next_hops, "via").drop("via")
        )
        shortest_paths = summarize(
            extended_paths, ["id", "ancestor_id"], distance="min(distance)"
        )
        stride *= 2
        paths, metrics = materialize_with_metrics(
            shortest_paths, "ancestors", unfinished=f"count_if(distance = {stride})"
        )
        if not metrics["unfinished"]:
            return paths


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each node's ``root_id`` and ``depth``, where the root is the first ancestor with no parent edge.

    Pass only nodes that have a parent. Both columns are null for a node that is on a cycle or leads into one.
    """
    paths = select_columns(edges, "id", top="parent_id", depth="1L", ended="false")
    prev_open_count = None
    while True:
        next_hops = select_columns(
            paths, top="id", next_top="top", next_depth="depth", next_ended="ended"
        )
        extended_paths = select_columns(
            enrich(paths.where("NOT ended"), next_hops, "top"),
            "id",
            top="coalesce(next_top, top)",
            depth="depth + coalesce(next_depth, 0)",
            ended="coalesce(next_ended, true)",
        )
        paths, metrics = materialize_with_metrics(
            union_by_name(paths.where("ended"), extended_paths),
            "walks",
            open="count_if(NOT ended)",
        )
        # Every acyclic chain resolves at least one more path per iteration, so no progress means only cycles remain.
        if metrics["open"] in (0, prev_open_count):
            return select_columns(
                paths,
                "id",
                root_id="if(ended, top, NULL)",
                depth="if(ended, depth, NULL)",
            )
        prev_open_count = metrics["open"]


def compute_tree_metrics(nodes: DataFrame) -> DataFrame:
    """Compute each node's ``root_id``, ``depth`` and ``descendant_cnt`` without building the transitive closure.

    ``parent_id`` must be null for a root and reference an existing node otherwise. Nodes on or leading into a cycle
    get a null root and depth; a node on a cycle counts the rest of its connected component as descendants.

    Loop invariant at stride ``r``: ``top`` is the ancestor ``depth <= r`` hops up, ``below`` counts the nodes fewer
    than ``r`` hops down, and ``least_id`` is the minimum id fewer than ``r`` hops up.
    """
    paths = select_columns(
        nodes,
        "id",
        top="coalesce(parent_id, id)",
        depth="if(parent_id IS NULL, 0L, 1L)",
        below="1L",
        least_id="id",
    )
    stride, prev_reached_count = 1, None
    while True:
        paths, metrics = materialize_with_metrics(
            _pointer_jump(paths, stride),
            "trees",
            reached="count_if(reached)",
            relabelled="count_if(relabelled)",
        )
        stride *= 2
        # Once doubling the stride no longer changes the set of reached nodes, that set is exactly the cycle nodes.
        if metrics["reached"] == 0 or (
            metrics["reached"] == prev_reached_count and not metrics["relabelled"]
        ):
            break
        prev_reached_count = metrics["reached"]

    paths = extend(paths, cycle_id=f"if(depth = {stride}, top_least_id, NULL)")
    component_sizes = summarize(paths, "cycle_id", component_size="count(*)")
    return select_columns(
        enrich(paths, component_sizes, "cycle_id"),
        "id",
        root_id="if(cycle_id IS NULL, top, NULL)",
        depth="if(cycle_id IS NULL, depth, NULL)",
        descendant_cnt="if(reached, component_size, below) - 1",
    )


def _pointer_jump(paths: DataFrame, stride: int) -> DataFrame:
    next_hops = select_columns(
        paths, top="id", next_top="top", next_depth="depth", top_least_id="least_id"
    )
    descendant_counts = summarize(
        select_columns(paths.where(f"depth = {stride}"), "below", id="top"),
        "id",
        further_below="sum(below)",
    )
    return select_columns(
        enrich(paths.drop("top_least_id"), next_hops, "top").join(
            descendant_counts, "id", "left"
        ),
        "id",
        "top_least_id",
        top="next_top",
        depth="depth + next_depth",
        below="below + coalesce(further_below, 0)",
        least_id="least(least_id, top_least_id)",
        reached="further_below IS NOT NULL",
        relabelled="top_least_id < least_id",
    )
