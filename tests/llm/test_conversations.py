"""Test conversation repair against exhaustive search and a reference implementation. All turns are synthetic."""

import hashlib
import random
import re
from functools import cache
from itertools import groupby, pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import to_multiset, make_df, get_physical_plan, session_settings
from tradequay.llm.conversations import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from tradequay.llm.turn_edits import CLOSING, RepairRules, plan_edits
from tradequay.operators.skew import HOT_KEY_ROWS_SETTING

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
RULES = RepairRules()
# Either the user or the assistant may start, and a tool turn may follow an assistant turn. A single edit can
# therefore lead to several grammar states.
PERMISSIVE_RULES = RepairRules(
    grammar=({"u": 1, "a": 2}, {"a": 2}, {"u": 1, "t": 3}, {"t": 3, "a": 2}),
    final_states=(2,),
    assignable_roles=("user", "assistant", "tool"),
    delete_cost=1,
    insert_cost=1,
    truncation_cost=1,
)


def reference_repair(rules, initials, defects):
    """Return ``(cost, audit, assigned_roles)`` for the cheapest repair, using memoized recursion.

    Ties are broken by comparing full audit strings lexicographically.
    """

    @cache
    def solve(row, state, num_inserts):
        def apply_edit(cost, edit, role, *next_node):
            suffix = solve(*next_node)
            return cost + suffix[0], edit + suffix[1], (role, *suffix[2])

        transitions = rules.grammar[state]
        assignable = [
            (role, transitions[role[0]])
            for role in rules.assignable_roles
            if role[0] in transitions
        ]
        candidates = [
            (
                (
                    0
                    if row == len(initials) and state in rules.final_states
                    else float("inf")
                ),
                "",
                (),
            )
        ]
        if num_inserts < len(rules.grammar):
            candidates += [
                apply_edit(
                    rules.insert_cost, "I", role, row, next_state, num_inserts + 1
                )
                for role, next_state in assignable
            ]
        if row < len(initials):
            candidates.append(
                apply_edit(rules.delete_cost, "D", None, row + 1, state, 0)
            )
            if defects[row] in "-t":
                penalty = rules.truncation_cost * (defects[row] == "t")
                candidates += [
                    apply_edit(
                        penalty + rules.rerole_cost, "R", role, row + 1, next_state, 0
                    )
                    for role, next_state in assignable
                ]
                if initials[row] in transitions:
                    candidates.append(
                        apply_edit(
                            penalty, "K", None, row + 1, transitions[initials[row]], 0
                        )
                    )
        return min(candidates, key=lambda candidate: candidate[:2])

    for row in reversed(range(len(initials))):
        for state in range(len(rules.grammar)):
            solve(row, state, 0)
    return solve(0, 0, 0)


def reference_report(rows, rules=RULES):
    def nulls_first_key(value):
        return value is not None, value or 0

    filled_rows = [
        (conv_id, turn, *(" " if value is None else value for value in rest))
        for conv_id, turn, *rest in rows
    ]
    filled_rows.sort(
        key=lambda row: (nulls_first_key(row[0]), nulls_first_key(row[1]), *row[2:])
    )
    for conv_id, group in groupby(filled_rows, lambda row: row[0]):
        _, turns, roles, texts = zip(*group)
        messages, defects = list(zip(roles, texts)), []
        for index, (role, text) in enumerate(messages):
            last_char = text.rstrip(" \t\n\v\f\r")[-1:]
            defects.append(
                "b"
                if not last_char
                else (
                    "d"
                    if (role, text) in messages[:index]
                    else "t-"[last_char in ".!?"]
                )
            )
        initials = [role[:1] or "?" for role in roles]
        cost, audit, assigned_roles = reference_repair(rules, initials, defects)
        message_iter = iter(messages)
        edited_turns = [
            (edit, new_role, *(("", "") if edit == "I" else next(message_iter)))
            for edit, new_role in zip(audit, assigned_roles)
        ]
        transcript = "\n".join(
            f"{new_role or role}:{text}"
            for edit, new_role, role, text in edited_turns
            if edit != "D"
        )
        turn_numbers = set(turns) - {None}
        num_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        num_illegal_pairs = sum(
            previous + current not in rules.legal_pairs()
            for previous, current in pairwise(initials)
        )
        yield conv_id, num_gaps, *map(
            defects.count, "bdt"
        ), num_illegal_pairs, cost, audit, hashlib.sha256(
            transcript.encode()
        ).hexdigest()


def generate_random_rows(seed, num_conversations, max_turns):
    rng = random.Random(seed)
    roles = (
        ["user"] * 5 + ["assistant"] * 5 + ["system", "tool", "agent", "User", "", None]
    )
    endings = [".", ".", ".", "!", "?\n\t ", "", "…", ". "]

    def random_text():
        return rng.choice(
            [
                None,
                "",
                " \v\r",
                "Same.",
                *(f"{rng.randrange(max_turns * 3)}{ending}" for ending in endings),
            ]
        )

    def random_turn():
        return None if rng.random() < 0.05 else rng.randrange(-2, max_turns)

    lengths = {
        conv_id: rng.randint(1, max_turns)
        for conv_id in [None, *range(num_conversations)]
    }
    rows = [
        (conv_id, random_turn(), rng.choice(roles), random_text())
        for conv_id, length in lengths.items()
        for _ in range(length)
    ]
    return rows + rng.choices(rows, k=len(rows) // 10)


def compute_repair_plans(rules, shapes):
    plans = plan_edits(
        rules,
        pa.array(shapes),
        pa.array([0] * len(shapes)),
        pa.array([CLOSING] * len(shapes)),
    )
    return [
        (plan["cost"], "".join(step["edit"] for step in plan["edits"]))
        for plan in plans.to_pylist()
    ]


def test_short_conversation_plans_match_exhaustive_search():
    def generate_scripts(rows, max_inserts):
        if max_inserts:
            suffixes = list(generate_scripts(rows, max_inserts - 1))
            yield from (
                (cost + 5, "I" + audit, role + roles)
                for role in "ua"
                for cost, audit, roles in suffixes
            )
        if not rows:
            yield 0, "", ""
            return
        initial, defect = rows[0]
        penalty = 5 * (defect == "t")
        edits = [(2, "D", "")] + [
            (penalty, "K", initial),
            (penalty + 1, "R", "u"),
            (penalty + 1, "R", "a"),
        ] * (defect != "b")
        for (cost, edit, role), suffix in product(
            edits, generate_scripts(rows[1:], max_inserts)
        ):
            yield cost + suffix[0], edit + suffix[1], role + suffix[2]

    turn_types = list(map("".join, product("sua", "-tb")))
    cases = [rows for length in range(4) for rows in product(turn_types, repeat=length)]
    expected = [
        min(
            script[:2]
            for script in generate_scripts(rows, 2)
            if re.fullmatch("(s?(ua)+)?", script[2])
        )
        for rows in cases
    ]
    assert compute_repair_plans(RULES, list(map("".join, cases))) == expected


@pytest.mark.parametrize("rules", [RULES, PERMISSIVE_RULES, RepairRules(insert_cost=1)])
@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.sampled_from("suat?"), st.sampled_from("---tbd")), max_size=40
        ),
        min_size=1,
    )
)
def test_rank_tie_breaking_matches_full_audit_string_comparison(rules, cases):
    expected = [
        (
            reference_repair(rules, *zip(*rows))[:2]
            if rows
            else reference_repair(rules, "", "")[:2]
        )
        for rows in cases
    ]
    assert (
        compute_repair_plans(rules, ["".join(map("".join, rows)) for rows in cases])
        == expected
    )


def test_repairs_example_conversation(spark):
    rows = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Hello!"),
        (7, 1, "user", "Hello!"),
        (7, 2, "user", "Good day."),
        (7, 5, "user", None),
        (7, 6, "user", "And then"),
    ]
    parts_df = repair_conversations(make_df(spark, SCHEMA, rows))
    digest = hashlib.sha256(
        b"system:Be brief.\nuser:Hello!\nassistant:Good day."
    ).hexdigest()
    assert to_multiset(build_repair_report(parts_df)) == to_multiset(
        [(7, 2, 1, 1, 1, 4, 7, "KKDRDD", digest)]
    )
    assert to_multiset(
        explode_repaired_turns(parts_df).select("place", "turn", "role", "edit")
    ) == to_multiset(
        [(0, 0, "system", "K"), (1, 1, "user", "K"), (2, 2, "assistant", "R")]
    )


def test_inserted_turn_has_empty_text_and_null_turn_number(spark):
    parts_df = repair_conversations(
        make_df(spark, SCHEMA, [(1, 4, "assistant", "Yes.")]),
        RepairRules(insert_cost=1),
    )
    assert to_multiset(
        explode_repaired_turns(parts_df).drop("conv_id", "part")
    ) == to_multiset([(0, None, "user", "", "I"), (1, 4, "assistant", "Yes.", "K")])


def test_matches_reference_with_nulls_ties_duplicates_long_texts_and_conflicting_columns(
    spark,
):
    rows = [
        *generate_random_rows(1, 300, 12),
        (900, 0, "user", "word " * 400_000 + "?"),
        (900, 1, "assistant", "." * 10**6),
    ]
    conflicting_columns = {
        name: F.lit("extra")
        for name in ("key", "part", "rows", "seen", "copies", "shape", "event_seq")
    }
    report_df = build_repair_report(
        repair_conversations(
            make_df(spark, SCHEMA, rows).withColumns(conflicting_columns)
        )
    )
    assert to_multiset(report_df) == to_multiset(list(reference_report(rows)))


def test_unskewed_conversations_use_single_shuffle(spark):
    report_df = build_repair_report(
        repair_conversations(make_df(spark, SCHEMA, generate_random_rows(2, 3, 5)))
    )
    assert get_physical_plan(report_df).count("Exchange") == 1


@pytest.mark.parametrize("rules", [RepairRules(insert_cost=1), PERMISSIVE_RULES])
def test_split_conversations_match_unsplit_reference(spark, rules):
    rows = generate_random_rows(3, 12, 150) + [(0, 3, "user", "Again.")] * 500
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "40"}):
        parts_df = repair_conversations(
            make_df(spark, SCHEMA, rows).repartition(3), rules, part_rows=7
        )
        report = build_repair_report(parts_df).toArrow()
        max_part = parts_df.where("is_split").agg(F.max("part")).first()[0]
    # Under PERMISSIVE_RULES, identical audit strings may assign different roles, so skip the digest column.
    num_columns = 8 if rules is PERMISSIVE_RULES else 9
    assert to_multiset(report.select(range(num_columns))) == to_multiset(
        [row[:num_columns] for row in reference_report(rows, rules)]
    )
    assert max_part > 10


def test_conversations_without_rows_are_reported_as_empty(spark):
    empty_df = make_df(spark, SCHEMA, [])
    expected_ids_df = make_df(spark, "conv_id bigint", [(1,), (1,), (None,)])
    assert build_repair_report(repair_conversations(empty_df)).count() == 0
    assert to_multiset(
        build_repair_report(repair_conversations(empty_df), expected_ids_df)
    ) == to_multiset(
        [(conv_id, *[0] * 6, "", hashlib.sha256().hexdigest()) for conv_id in (1, None)]
    )


def test_gap_count_is_null_on_overflow(spark):
    rows = [
        (1, -(2**63), "user", "From here."),
        (1, 2**63 - 1, "assistant", "To there."),
    ]
    report_df = build_repair_report(repair_conversations(make_df(spark, SCHEMA, rows)))
    assert to_multiset(report_df.select("gaps", "audit")) == to_multiset([(None, "KK")])
