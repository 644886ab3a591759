"""Shortest paths in layered graphs, with ties broken by the lexicographic order of the arc labels.

Every layer has the same small set of states, and arcs either stay within a layer or lead to the next one. Dynamic
programming computes each node's minimum cost-to-go, which identifies the optimal arcs. Label sequences are never built
or compared. Instead, prefix doubling (as in suffix array construction) ranks nodes by the smallest sequence of
1, 2, 4, ... labels along their optimal arcs: each step pairs a node's rank with the rank at its pointer, then doubles
the pointer. The final ranks select one outgoing arc per node, and pointer jumping reconstructs the paths.

Graphs are concatenated along the layer axis and solved as one batch. Node ``layer * num_states + state`` has
``2 * num_states`` possible arcs, and arc ``j`` leads to node ``layer * num_states + j``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tradequay.llm.batches import lengths_to_offsets

UNREACHABLE_COST = 2**60
"""Sentinel cost for a missing arc, or for ending a path at a non-terminal node."""

_END = 0


class LayeredGraphs(NamedTuple):
    costs: np.ndarray
    """Arc costs, indexed by layer, state and arc. Intra-layer arcs must have a positive cost."""
    labels: np.ndarray
    """Positive arc labels, indexed like ``costs``. Intra-layer and inter-layer arcs never share a label."""
    may_stop: np.ndarray
    """Mask of terminal nodes, indexed by layer and state."""
    offsets: np.ndarray
    """Index of each graph's first layer, followed by the total layer count. No arc leaves a graph's last layer."""


class Paths(NamedTuple):
    """A batch of paths, where path ``i`` consists of the arcs in ``offsets[i]:offsets[i + 1]``."""

    costs: np.ndarray
    offsets: np.ndarray
    labels: np.ndarray
    from_states: np.ndarray
    to_states: np.ndarray


def shortest_paths(
    graphs: LayeredGraphs, graph_indices: np.ndarray, start_states: np.ndarray
) -> Paths:
    """Return the shortest path from a start state in the first layer of each selected graph.

    If no terminal node is reachable, the path is empty and has cost ``UNREACHABLE_COST``.
    """
    num_layers, num_states, _ = graphs.costs.shape
    targets = np.arange(num_layers * num_states)[
        :, None
    ] // num_states * num_states + np.arange(2 * num_states)
    cost_to_go = _costs_to_go(graphs).ravel()
    node_costs = cost_to_go[: num_layers * num_states]
    has_next = (node_costs < UNREACHABLE_COST) & ~graphs.may_stop.ravel()
    is_optimal = has_next[:, None] & (
        graphs.costs.reshape(targets.shape) + cost_to_go[targets] == node_costs[:, None]
    )
    labels = np.where(
        is_optimal, graphs.labels.reshape(targets.shape), UNREACHABLE_COST
    )
    first_labels = np.where(has_next, labels.min(axis=1), _END)
    best_arcs = labels == first_labels[:, None]

    ranks = np.append(
        _ranks(first_labels, best_arcs), np.full(num_states, UNREACHABLE_COST)
    )
    nodes = np.arange(num_layers * num_states)
    successors = np.where(
        has_next,
        targets[
            nodes, np.where(best_arcs, ranks[targets], UNREACHABLE_COST).argmin(axis=1)
        ],
        nodes,
    )

    start_nodes = graphs.offsets[graph_indices] * num_states + start_states
    visited, lengths = _trace_paths(start_nodes, successors, has_next)
    return Paths(
        node_costs[start_nodes],
        lengths_to_offsets(lengths),
        first_labels[visited],
        visited % num_states,
        successors[visited] % num_states,
    )


def _costs_to_go(graphs: LayeredGraphs) -> np.ndarray:
    """Compute each node's minimum cost-to-go in a backward pass, processing one layer of every graph per step."""
    num_layers, num_states, _ = graphs.costs.shape
    intra_layer_costs = np.where(
        np.eye(num_states, dtype=bool), 0, graphs.costs[:, :, :num_states]
    )
    for via in range(num_states):
        intra_layer_costs = np.minimum(
            intra_layer_costs,
            intra_layer_costs[:, :, via, None] + intra_layer_costs[:, None, via, :],
        )

    cost_to_go = np.full((num_layers + 1, num_states), UNREACHABLE_COST)
    first_layers = graphs.offsets[:-1]
    current_layers = graphs.offsets[1:] - 1
    while len(current_layers):
        next_layer_costs = (
            graphs.costs[current_layers, :, num_states:]
            + cost_to_go[current_layers + 1, None, :]
        ).min(axis=2)
        exit_costs = np.where(graphs.may_stop[current_layers], 0, next_layer_costs)
        cost_to_go[current_layers] = np.minimum(
            (intra_layer_costs[current_layers] + exit_costs[:, None, :]).min(axis=2),
            UNREACHABLE_COST,
        )
        is_active = current_layers > first_layers
        first_layers = first_layers[is_active]
        current_layers = current_layers[is_active] - 1
    return cost_to_go


def _ranks(first_labels: np.ndarray, best_arcs: np.ndarray) -> np.ndarray:
    """Rank nodes by their lexicographically smallest label sequence to a terminal node. The empty sequence has rank 0.

    Paths with the same labels end in the same layer, so each pointer is stored as a layer and a set of its states.
    """
    num_states = best_arcs.shape[1] // 2
    nodes = np.arange(len(first_labels))
    intra_layer_arcs = best_arcs[:, :num_states]
    inter_layer_arcs = best_arcs[:, num_states:]
    pointer_layers = nodes // num_states + inter_layer_arcs.any(axis=1)
    pointer_states = (
        intra_layer_arcs
        | inter_layer_arcs
        | (
            (first_labels == _END)[:, None]
            & (nodes[:, None] % num_states == np.arange(num_states))
        )
    )
    ranks = first_labels
    while True:
        candidate_nodes = pointer_layers[:, None] * num_states + np.arange(num_states)
        candidate_ranks = np.where(
            pointer_states, ranks[candidate_nodes], UNREACHABLE_COST
        )
        suffix_ranks = candidate_ranks.min(axis=1)
        if not suffix_ranks.any():
            return ranks
        is_min_rank = candidate_ranks == suffix_ranks[:, None]
        pointer_states = (
            pointer_states[candidate_nodes] & is_min_rank[:, :, None]
        ).any(axis=1)
        pointer_layers = pointer_layers[
            candidate_nodes[nodes, is_min_rank.argmax(axis=1)]
        ]
        ranks = np.unique(
            ranks * (ranks.max() + 1) + suffix_ranks, return_inverse=True
        )[1]


def _trace_paths(
    start_nodes: np.ndarray, successors: np.ndarray, has_next: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source node of every arc, grouped by path in traversal order, and the length of each path."""
    path_ids = np.flatnonzero(has_next[start_nodes])
    visited = start_nodes[path_ids]
    jump_pointers = successors
    while (can_extend := has_next[jump_pointers[visited]]).any():
        visited = np.append(visited, jump_pointers[visited[can_extend]])
        path_ids = np.append(path_ids, path_ids[can_extend])
        jump_pointers = jump_pointers[jump_pointers]
    return visited[np.argsort(path_ids, kind="stable")], np.bincount(
        path_ids, minlength=len(start_nodes)
    )
