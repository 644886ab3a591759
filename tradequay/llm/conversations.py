"""Detect faults in chat transcripts and repair their role sequence with minimum-cost edits.

Spark sorts each conversation, flags its faults and encodes it as a ``shape`` string with two characters per row. Only
these strings are sent to Python, where ``turn_edits`` and ``least_paths`` plan the edits. Spark then applies the edits
to the text.

A typical conversation needs one shuffle and forms a single *part*. A skewed conversation, one with a large share of all
rows, is split into parts that separate tasks solve for every pair of entry and exit states. A search over those results
selects the pair for each part, so the repair is identical to that of the unsplit conversation.
"""

from __future__ import annotations

import hashlib
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tradequay.llm.batches import (
    Batches,
    map_batches,
    split_batches,
    ship_package_to_executors,
)
from tradequay.llm.documents import bind_once
from tradequay.llm.hot_joins import salted_join
from tradequay.llm.turn_edits import (
    BLANK,
    CLOSING,
    DELETE,
    DUPLICATE,
    KEEP,
    SOUND,
    TRUNCATED,
    RepairRules,
    choose_entry_states,
    plan_edits,
)
from tradequay.operators.aggregates import summarize
from tradequay.operators.sequences import sequence_events, sequence_in_blocks
from tradequay.operators.shaping import select_columns, extend
from tradequay.operators.skew import HotKeySplit
from tradequay.sources.scratch import materialize

ROWS_PER_PART = 2_048
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITESPACE = " \t\n\v\f\r"
_CONVERSATION_KEY_SQL = "nvl('#' || conv_id, '')"
_SEQUENCE_SPEC = {
    "key": "key",
    "order": ["turn", "role", "text"],
    "carry": ["turn", "initial"],
}


def repair_conversations(
    conversations: DataFrame,
    rules: RepairRules = RepairRules(),
    part_rows: int = ROWS_PER_PART,
) -> DataFrame:
    """Repair a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text``. Return one row per ``conv_id`` and ``part``.

    Rows are ordered by turn (nulls first), role and text. A null role or text is treated as a single space, and null
    IDs form one conversation. A row is flagged with the first fault that applies: ``blank``, ``duplicate`` (the same
    role and text appeared earlier, including exact duplicate rows) or ``truncated`` (the text does not end in ``.``,
    ``!`` or ``?``). Blank and duplicate rows are always deleted. ``gaps`` counts missing turn numbers and is null on
    64-bit overflow. ``illegal`` counts role transitions that the rules forbid.

    ``audit`` is the edit script, with one initial per edit: Keep, Rerole, Delete or Insert. Ties on minimum ``cost``
    are broken by the ASCII order of ``audit``. ``turns`` holds the repaired turns, each with its ``role``, ``text``,
    ``edit`` and original ``turn``. ``is_split`` indicates that the conversation may have other parts.
    """
    ship_package_to_executors(conversations.sparkSession)
    rows = select_columns(
        conversations,
        "conv_id",
        "turn",
        key=_CONVERSATION_KEY_SQL,
        role="nvl(role, ' ')",
        text="nvl(text, ' ')",
    )
    role_initial = F.left("role", F.lit(1))
    rows = extend(
        rows,
        initial=F.when(role_initial.isin(rules.initials()), role_initial).otherwise(
            "?"
        ),
    )
    hot_key_split = HotKeySplit.of(rows, "key")
    return hot_key_split.transform(
        partial(_repair_unsplit, rules), partial(_repair_in_parts, rules, part_rows)
    ).rows()


def explode_repaired_turns(parts_df: DataFrame) -> DataFrame:
    """Explode repaired conversations to one row per turn. ``part`` and ``place`` define the turn order."""
    turns_df = parts_df.select(
        "conv_id", "part", F.posexplode("turns").alias("place", "entry")
    )
    return turns_df.select("conv_id", "part", "place", "entry.*")


def build_repair_report(
    parts_df: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Report each conversation's fault counts, cost, audit and the ``repaired_sha256`` of its ``role:text`` lines.

    A ``conv_id`` in ``expected`` with no rows is reported as an empty conversation. Partial SHA-256 digests cannot be
    combined, so the parts of a split conversation are streamed through a single task, which buffers only their audits.
    """
    lines = F.expr(
        "array_join(transform(turns, t -> '\\n' || t.role || ':' || t.text), '')"
    )
    parts_df = parts_df.withColumn("lines", lines).drop("turns")
    unsplit_df = select_columns(
        parts_df.where("NOT is_split"),
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        digest="sha2(substr(lines, 2), 256)",
    )
    split_df = (
        parts_df.where("is_split")
        .drop("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = unsplit_df.schema.toNullable()
    report_df = unsplit_df.unionByName(
        map_batches(split_df, partial(_merge_parts, to_arrow_schema(schema)), schema)
    )
    if expected is not None:
        actual_df = select_columns(
            report_df,
            found_id="conv_id",
            found=F.struct(*report_df.drop("conv_id").columns),
        )
        joined_df = (
            expected.select("conv_id")
            .distinct()
            .join(actual_df, F.expr("conv_id <=> found_id"), "full")
        )
        defaults = dict.fromkeys(COUNT_COLUMNS, "0L") | {
            "audit": "''",
            "digest": "sha2('', 256)",
        }
        fill_exprs = {
            name: f"if(found IS NULL, {value}, found.{name})"
            for name, value in defaults.items()
        }
        report_df = select_columns(
            joined_df, conv_id="coalesce(conv_id, found_id)", **fill_exprs
        )
    return report_df.withColumnRenamed("digest", "repaired_sha256")


def _repair_unsplit(rules: RepairRules, rows: DataFrame) -> DataFrame:
    sequenced_df = sequence_events(rows, **_SEQUENCE_SPEC)
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("key", "role", "text").orderBy("event_seq")
        )
        > 1
    )
    parts_df = _aggregate_parts(
        rules, extend(sequenced_df, seen=is_duplicate, copies="1L", part="0L")
    )
    return _apply_edits(
        rules, extend(parts_df, entry="0", exit=F.lit(CLOSING))
    ).withColumn("is_split", F.lit(False))


def _repair_in_parts(rules: RepairRules, part_rows: int, rows: DataFrame) -> DataFrame:
    """Repair skewed conversations in parts, collapsing identical rows into one row with a ``copies`` count.

    This is safe because every copy after the first must be deleted, and the audit that sorts first deletes them
    immediately after it.
    """
    deduplicated_df = materialize(
        summarize(rows, rows.columns, copies="count(*)"), "distinct-turns"
    )
    sequenced_df = extend(
        sequence_in_blocks(deduplicated_df, **_SEQUENCE_SPEC),
        wording="sha2(sha2(role, 256) || text, 256)",
    )
    sequenced_df = materialize(sequenced_df, "numbered-turns")
    first_seen_df = materialize(
        summarize(
            sequenced_df, ["key", "wording"], count="count(*)", first="min(event_seq)"
        ),
        "wordings",
    )
    flagged_df = salted_join(
        sequenced_df,
        first_seen_df.drop("count"),
        ["key", "wording"],
        "event_seq",
        sizes=first_seen_df,
    )
    flagged_df = extend(
        flagged_df, seen="event_seq > first", part=f"(event_seq - 1) div {part_rows:d}"
    )
    parts_df = materialize(_aggregate_parts(rules, flagged_df), "conversation-parts")
    return _apply_edits(
        rules, parts_df.join(_compute_boundary_states(rules, parts_df), ["key", "part"])
    ).withColumn("is_split", F.lit(True))


def _aggregate_parts(rules: RepairRules, rows: DataFrame) -> DataFrame:
    """Aggregate to one row per part, with its fault counts, ordered ``rows`` array and ``shape`` string."""
    last_char = F.col("ending")
    fault = (
        F.when(last_char == "", BLANK)
        .when(F.col("seen"), DUPLICATE)
        .when(last_char.isin(*".!?"), SOUND)
    )
    with_last_char_df = extend(
        rows, ending=F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    )

    def is_illegal_transition(prev_initial_col: str) -> Column:
        return (
            (~F.concat(prev_initial_col, "initial").isin(rules.legal_pairs()))
            .eqNullSafe(True)
            .cast("long")
        )

    parts_df = summarize(
        extend(with_last_char_df, fault=fault.otherwise(TRUNCATED)),
        ["key", "conv_id", "part"],
        gaps="try_cast(sum(greatest(CAST(turn AS decimal(20)) - prev_turn - 1, 0)) AS bigint)",
        blank=f"sum(if(fault = '{BLANK}', copies, 0))",
        duplicate=f"sum(CASE fault WHEN '{BLANK}' THEN 0 WHEN '{DUPLICATE}' THEN copies ELSE copies - 1 END)",
        truncated=f"count_if(fault = '{TRUNCATED}')",
        illegal=F.sum(
            is_illegal_transition("prev_initial")
            + is_illegal_transition("initial") * (F.col("copies") - 1)
        ),
        is_last="bool_or(next_initial IS NULL)",
        rows="sort_array(collect_list(struct(event_seq, turn, role, text, copies, initial || fault AS shape)))",
    )
    return extend(parts_df, shape="array_join(rows.shape, '')")


def _plan_edits(rules: RepairRules) -> Column:
    def plan_batch(
        shapes: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        return plan_edits(rules, shapes, entry_states, exit_states)

    edits_type = "array<struct<edit: string, row: int, role: string>>"
    return F.arrow_udf(plan_batch, f"cost bigint, edits {edits_type}")(
        "shape", "entry", "exit"
    )


def _compute_boundary_states(rules: RepairRules, parts_df: DataFrame) -> DataFrame:
    """Select each part's ``entry`` and ``exit`` states, collecting just a few numbers per part into one row per key."""

    def select_entry_states(transitions: pa.Array) -> pa.Array:
        return choose_entry_states(rules, transitions)

    states_sql = f"sequence(0, {len(rules.grammar) - 1})"
    candidates_df = select_columns(
        parts_df,
        "key",
        "part",
        "shape",
        exit=f"explode(if(is_last, array({CLOSING}), {states_sql}))",
    )
    candidates_df = extend(
        extend(candidates_df, entry=f"explode({states_sql})"), plan=_plan_edits(rules)
    )
    candidates_df = select_columns(
        candidates_df,
        "key",
        "part",
        "entry",
        "exit",
        cost="plan.cost",
        audit="array_join(plan.edits.edit, '')",
    )
    feasible_df = materialize(candidates_df, "crossings").where("cost IS NOT NULL")
    ranked_df = extend(
        feasible_df,
        rank=F.dense_rank().over(Window.partitionBy("key", "part").orderBy("audit")),
    )
    transitions_df = summarize(
        ranked_df,
        "key",
        crossings="collect_list(struct(part, entry, exit, cost, rank))",
    )
    entry_states_df = select_columns(
        transitions_df,
        "key",
        entries=F.arrow_udf(select_entry_states, "array<int>")("crossings"),
    )
    boundary_sql = f"struct(bigint(n) AS part, state AS entry, nvl(get(entries, n + 1), {CLOSING}) AS exit)"
    return entry_states_df.selectExpr(
        "key", f"inline(transform(entries, (state, n) -> {boundary_sql}))"
    )


def _apply_edits(rules: RepairRules, parts_df: DataFrame) -> DataFrame:
    def get_source_row(step: Column) -> Column:
        return F.get("rows", step.row)

    def build_audit_codes(step: Column) -> Column:
        return F.concat_ws(
            "",
            step.edit,
            F.repeat(F.lit(DELETE), (get_source_row(step).copies - 1).cast("int")),
        )

    def build_turn(step: Column) -> Column:
        def apply_edit(row: Column) -> Column:
            role = F.when(step.edit == KEEP, row.role).otherwise(step.role)
            text = F.nvl(row.text, F.lit(""))
            return F.struct(
                row.turn.alias("turn"),
                role.alias("role"),
                text.alias("text"),
                step.edit.alias("edit"),
            )

        return bind_once(get_source_row(step), apply_edit)

    extra_copies = F.aggregate(
        "rows.copies", F.lit(0).cast("long"), lambda acc, copies: acc + copies - 1
    )
    return select_columns(
        extend(parts_df, plan=_plan_edits(rules)),
        "conv_id",
        "part",
        *COUNT_COLUMNS[:-1],
        cost=F.col("plan.cost") + extra_copies * rules.delete_cost,
        audit=F.array_join(F.transform("plan.edits", build_audit_codes), ""),
        turns=F.transform(
            F.filter("plan.edits", lambda step: step.edit != DELETE), build_turn
        ),
    )


def _merge_parts(schema: pa.Schema, batches: Batches) -> Batches:
    parts = (
        part for batch in split_batches(batches, "lines") for part in batch.to_pylist()
    )
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        totals, audits, digest, has_lines = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            False,
        )
        for part in conv_parts:
            totals = {
                name: _try_add(total, part[name]) for name, total in totals.items()
            }
            audits.append(part["audit"])
            digest.update(
                (
                    part["lines"] if has_lines else part["lines"].removeprefix("\n")
                ).encode()
            )
            has_lines = has_lines or bool(part["lines"])
        merged_row = {
            "conv_id": conv_id,
            **totals,
            "audit": "".join(audits),
            "digest": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([merged_row], schema)


def _try_add(left: int | None, right: int | None) -> int | None:
    return (
        None if left is None or right is None or left + right >= 2**63 else left + right
    )
