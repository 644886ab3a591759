"""Find the minimum-cost edits that give a segment of turns a valid role order, using a shortest-path search.

A segment is encoded as a *shape* string with two characters per row: the role's initial and a defect code. Layer
``i`` of its graph lies between rows ``i - 1`` and ``i`` and has one node per grammar state. Keeping a row, reassigning
its role or deleting it advances to the next layer, while an insertion stays in the same layer. Each edge is labelled
with its edit's initial.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from tradequay.llm.batches import lengths_to_offsets, split_batches, concat_ranges
from tradequay.llm.least_paths import (
    UNREACHABLE_COST,
    LayeredGraphs,
    Paths,
    shortest_paths,
)

DELETE, INSERT, KEEP, REROLE = "DIKR"
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"

CLOSING = -1
"""Sentinel exit state that marks the last segment of a conversation."""

_SHAPE_BATCH_BYTES = 32_768


@dataclass(frozen=True)
class RepairRules:
    """The grammar of valid role orders and the cost of each edit. Roles are identified by their ASCII initials.

    By default a valid conversation is empty, or has an optional system turn followed by user/assistant turn pairs.
    """

    grammar: Sequence[Mapping[str, int]] = field(
        default_factory=lambda: ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
    )
    """Transition table: for each state, starting with the initial one, maps allowed role initials to the next state."""
    final_states: Sequence[int] = (0, 3)
    assignable_roles: Sequence[str] = ("user", "assistant")
    """The roles that can be given to a reassigned or inserted turn."""
    rerole_cost: int = 1
    delete_cost: int = 2
    insert_cost: int = 5
    truncation_cost: int = 5
    """Penalty for retaining a truncated turn."""

    def __post_init__(self) -> None:
        if (
            self.insert_cost <= 0
            or min(self.rerole_cost, self.delete_cost, self.truncation_cost) < 0
        ):
            raise ValueError(
                "no edit may cost less than nothing, and an insertion must cost something"
            )

    def initials(self) -> list[str]:
        return sorted(
            {initial for transitions in self.grammar for initial in transitions}
        )

    def legal_pairs(self) -> list[str]:
        """Return the pairs of role initials that may appear consecutively."""
        return sorted(
            {
                first + second
                for transitions in self.grammar
                for first in transitions
                for second in self.grammar[transitions[first]]
            }
        )

    def assigned_roles(self) -> np.ndarray:
        """Return a state-by-state matrix of the index of the first assignable role for each transition, or -1."""
        role_matrix = np.full((len(self.grammar),) * 2, -1)
        for role_index, role in reversed(list(enumerate(self.assignable_roles))):
            for state, transitions in enumerate(self.grammar):
                if role[0] in transitions:
                    role_matrix[state, transitions[role[0]]] = role_index
        return role_matrix


def plan_edits(
    rules: RepairRules, shapes: pa.Array, entry_states: pa.Array, exit_states: pa.Array
) -> pa.StructArray:
    """Return the ``edits`` that take each segment from its entry to its exit state, and their ``cost`` (null if infeasible).

    Each edit holds its initial, the segment ``row`` it applies to, and the ``role`` it would assign. Only a
    conversation's last segment may end with insertions, so for any other segment no audit trail is a prefix of another.
    """
    segments = pa.record_batch(
        {"shape": shapes, "entry": entry_states, "exit": exit_states}
    )
    plans = []
    for batch in split_batches([segments], "shape", _SHAPE_BATCH_BYTES):
        graph_keys, graph_id_by_key = (
            zip(batch["shape"].to_pylist(), batch["exit"].to_pylist()),
            {},
        )
        graph_ids = np.array(
            [
                graph_id_by_key.setdefault(key, len(graph_id_by_key))
                for key in graph_keys
            ]
        )
        paths = shortest_paths(
            _build_edit_graphs(rules, *zip(*graph_id_by_key)),
            graph_ids,
            batch["entry"].to_numpy(),
        )
        costs = pa.array(paths.costs, mask=paths.costs == UNREACHABLE_COST)
        plans.append(
            pa.StructArray.from_arrays(
                [costs, _paths_to_edits(rules, paths)], ["cost", "edits"]
            )
        )
    return pa.concat_arrays(plans)


def choose_entry_states(rules: RepairRules, transitions: pa.ListArray) -> pa.ListArray:
    """Return each segment's entry state in the optimal repair of a multi-segment conversation.

    A transition holds the ``cost`` of taking a segment (``part``) from an ``entry`` to an ``exit`` state, and the
    ``rank`` of its audit trail within that segment. The transitions form another layered graph, one layer per segment.
    """
    num_states = len(rules.grammar)
    edges = {
        column.name: transitions.flatten().field(column.name).to_numpy()
        for column in transitions.type.value_type
    }
    counts = transitions.value_lengths().to_numpy()
    offsets = lengths_to_offsets(
        np.maximum.reduceat(edges["part"], lengths_to_offsets(counts)[:-1]) + 2
    )
    costs, labels = np.full(
        (2, offsets[-1], num_states, 2 * num_states), UNREACHABLE_COST
    )
    edge_indices = (
        np.repeat(offsets[:-1], counts) + edges["part"],
        edges["entry"],
        num_states + np.maximum(edges["exit"], 0),
    )
    costs[edge_indices], labels[edge_indices] = edges["cost"], edges["rank"]
    is_terminal = np.zeros((offsets[-1], num_states), bool)
    is_terminal[offsets[1:] - 1] = True
    paths = shortest_paths(
        LayeredGraphs(costs, labels, is_terminal, offsets),
        np.arange(len(counts)),
        np.zeros(len(counts), int),
    )
    return pa.ListArray.from_arrays(
        paths.offsets.astype(np.int32), paths.from_states.astype(np.int32)
    )


def _build_edit_graphs(
    rules: RepairRules, shapes: Sequence[str], exit_states: Sequence[int]
) -> LayeredGraphs:
    num_states = len(rules.grammar)
    exit_states = np.array(exit_states)
    initials, defects = (
        np.frombuffer("".join(shapes).encode("ascii"), np.uint8).reshape(-1, 2).T
    )
    lengths = np.array([len(shape) // 2 for shape in shapes])
    offsets = lengths_to_offsets(lengths + 1)
    row_layers = concat_ranges(offsets[:-1], lengths)
    end_layers = offsets[1:] - 1

    has_transition = np.zeros((128, num_states, num_states), bool)
    for state, transitions in enumerate(rules.grammar):
        has_transition[
            list(map(ord, transitions)), state, list(transitions.values())
        ] = True
    is_assignable = rules.assigned_roles() >= 0
    keep_costs = np.select(
        [defects == ord(SOUND), defects == ord(TRUNCATED)],
        [0, rules.truncation_cost],
        UNREACHABLE_COST,
    )
    # Ordered by initial, so ties between equal-cost edits for the same pair of states are broken alphabetically.
    edit_costs = {
        DELETE: np.where(
            np.eye(num_states, dtype=bool), rules.delete_cost, UNREACHABLE_COST
        ),
        KEEP: np.where(
            has_transition[initials], keep_costs[:, None, None], UNREACHABLE_COST
        ),
        REROLE: np.where(
            is_assignable,
            keep_costs[:, None, None] + rules.rerole_cost,
            UNREACHABLE_COST,
        ),
    }
    candidate_costs = np.stack(np.broadcast_arrays(*edit_costs.values()))

    costs = np.full((offsets[-1], num_states, 2 * num_states), UNREACHABLE_COST)
    labels = np.full(costs.shape, ord(INSERT))
    costs[row_layers, :, num_states:] = candidate_costs.min(axis=0)
    labels[row_layers, :, num_states:] = np.array(list(map(ord, edit_costs)))[
        candidate_costs.argmin(axis=0)
    ]
    is_closing = exit_states == CLOSING
    costs[np.append(row_layers, end_layers[is_closing]), :, :num_states] = np.where(
        is_assignable, rules.insert_cost, UNREACHABLE_COST
    )
    is_terminal = np.zeros((offsets[-1], num_states), bool)
    is_terminal[end_layers[~is_closing], exit_states[~is_closing]] = True
    is_terminal[np.ix_(end_layers[is_closing], rules.final_states)] = True
    return LayeredGraphs(costs, labels, is_terminal, offsets)


def _paths_to_edits(rules: RepairRules, paths: Paths) -> pa.ListArray:
    is_insert = paths.labels == ord(INSERT)
    rows_consumed = lengths_to_offsets(~is_insert)
    row_indices = rows_consumed[:-1] - np.repeat(
        rows_consumed[paths.offsets[:-1]], np.diff(paths.offsets)
    )
    role_indices = rules.assigned_roles()[paths.from_states, paths.to_states]
    columns = {
        "edit": pa.array(list(map(chr, range(128)))).take(paths.labels),
        "row": pa.array(row_indices, pa.int32(), mask=is_insert),
        "role": pa.array(rules.assignable_roles, pa.string()).take(
            pa.array(role_indices, mask=role_indices < 0)
        ),
    }
    edits = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return pa.ListArray.from_arrays(paths.offsets.astype(np.int32), edits)
