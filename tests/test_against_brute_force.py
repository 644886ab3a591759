"""Test the scalable operators against brute-force reference implementations."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, make_df, session_settings
from tradequay import masks
from tradequay.operators.components import connected_components
from tradequay.operators.hierarchy import (
    ancestor_closure,
    compute_tree_metrics,
    find_roots,
)
from tradequay.operators.lookups import lookup_contained_name
from tradequay.operators.ranges import range_lookup
from tradequay.operators.redaction import MaskRule, redact
from tradequay.operators.sequences import sequence_events, sequence_in_blocks


def make_edge_case_hierarchy() -> dict[int, int | None]:
    """Return a child-to-parent mapping that covers hierarchy edge cases.

    Includes a deep chain, a long cycle with a long tail, a four-node cycle, a self-loop, a star and random parents.
    """
    rng = random.Random(7)
    parents = {0: None} | {n: n - 1 for n in range(1, 70)}
    parents |= (
        {100 + n: 100 + (n + 1) % 37 for n in range(37)}
        | {200 + n: 199 + n for n in range(1, 20)}
        | {200: 120}
    )
    parents |= {
        300: 301,
        301: 302,
        302: 303,
        303: 300,
        310: 310,
        311: 310,
    } | dict.fromkeys(range(400, 450), 5)
    return parents | {n: rng.choice([None, *range(500, 560)]) for n in range(500, 560)}


def get_ancestor_path(parents: dict, node: int) -> list[int]:
    path = [node]
    while parents[path[-1]] not in (None, *path):
        path.append(parents[path[-1]])
    return path


@pytest.fixture(scope="module")
def forest(spark):
    parents = make_edge_case_hierarchy()
    paths = {node: get_ancestor_path(parents, node) for node in parents}
    roots = {
        node: (path[-1], len(path) - 1) if parents[path[-1]] is None else (None, None)
        for node, path in paths.items()
    }
    return (
        make_df(spark, "id bigint, parent_id bigint", list(parents.items())),
        paths,
        roots,
    )


def test_ancestor_closure(forest):
    nodes_df, paths, _ = forest
    expected = [
        (node, ancestor, distance)
        for node, path in paths.items()
        for distance, ancestor in enumerate(path)
    ]
    assert to_multiset(ancestor_closure(nodes_df)) == to_multiset(expected)


def test_find_roots(forest):
    nodes_df, _, roots = forest
    expected = [
        (node, root, depth) for node, (root, depth) in roots.items() if depth != 0
    ]
    assert to_multiset(find_roots(nodes_df.dropna())) == to_multiset(expected)


def test_compute_tree_metrics(forest):
    nodes_df, paths, roots = forest
    expected = [
        (node, *roots[node], sum(node in path for path in paths.values()) - 1)
        for node in paths
    ]
    assert to_multiset(compute_tree_metrics(nodes_df)) == to_multiset(expected)


def test_connected_components(spark):
    rng = random.Random(3)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((299, n) for n in range(200, 260)),
        (400, 400),
        (401, None),
    ]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(70)]
    component_by_node = {}
    for edge in edges:
        merged = set().union(
            *(component_by_node.get(node, {node}) for node in edge if node is not None)
        )
        component_by_node |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert to_multiset(
        connected_components(make_df(spark, "a int, b int", edges * 2), "a", "b")
    ) == to_multiset(expected)


def test_range_lookup_with_varying_range_widths(spark):
    rng = random.Random(5)
    starts = [rng.randrange(2**26) for _ in range(150)]
    ranges = [
        (n, start, start + 2 ** rng.randrange(22) - 1)
        for n, start in enumerate(starts + starts[:20])
    ]
    ranges += [
        (900, 2**31, 2**40),
        (901, -9, 3),
        (902, 50, 40),
        (903, None, 99),
        (904, 2**27, 2**27 + 2**28),
    ]
    addresses = [
        None,
        0,
        45,
        2**32 - 1,
        *(
            bound + offset
            for _, *bounds in ranges[:90] + ranges[-1:]
            for bound in bounds
            for offset in (-1, 0, 1)
        ),
    ]

    def find_range_id(address):
        matches = [
            (start, n)
            for n, start, end in ranges
            if None not in (address, start) and start <= address <= end
        ]
        return max(matches)[1] if matches else None

    result_df = range_lookup(
        make_df(spark, "ip bigint", [(address,) for address in addresses]),
        "ip",
        make_df(spark, "range_id bigint, start_ip bigint, end_ip bigint", ranges),
    )
    assert to_multiset(result_df.select("ip", "range_id")) == to_multiset(
        [(address, find_range_id(address)) for address in addresses]
    )


def test_lookup_contained_name_returns_longest_match(spark):
    rng = random.Random(11)
    texts = [
        None,
        *("".join(rng.choices("甲乙丙丁😀", k=rng.randrange(7))) for _ in range(200)),
    ]
    names = ["", "丁", "甲乙", "甲乙丙", "乙乙", "😀甲", "丙甲乙乙"]

    def find_longest_match(text):
        return min(
            (name for name in names if name and name in (text or "")),
            key=lambda n: (-len(n), n),
            default=None,
        )

    result_df = lookup_contained_name(
        make_df(spark, "text string", [(text,) for text in texts]),
        "text",
        make_df(spark, "name string", [(name,) for name in names]),
        F.length("name").desc(),
        "name",
    )
    assert to_multiset(result_df) == to_multiset(
        [(text, find_longest_match(text)) for text in texts]
    )


@pytest.mark.parametrize("sequence", [sequence_events, sequence_in_blocks])
def test_row_number_lag_and_lead_are_correct_across_blocks(spark, sequence):
    rng = random.Random(13)
    texts_by_key = {
        key: [rng.choice([None, "x", "y"]) for _ in range(size)]
        for key, size in [("a", 300), ("b", 1), ("c", 40)]
    }
    rows = [
        (key, time, text)
        for key, texts in texts_by_key.items()
        for time, text in enumerate(texts)
    ]
    padded = {key: [None, *texts, None] for key, texts in texts_by_key.items()}
    expected = [
        (key, time, text, time + 1, padded[key][time], padded[key][time + 2])
        for key, time, text in rows
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        events_df = make_df(
            spark, "key string, time int, text string", rng.sample(rows, len(rows))
        )
        assert to_multiset(
            sequence(events_df, "key", ["time"], ["text"])
        ) == to_multiset(expected)


def masked(spark, texts: list, rules=masks.MASK_RULES) -> list:
    redacted_df = redact(
        make_df(spark, "n int, text string", list(enumerate(texts))),
        "text",
        "masked",
        rules,
    )
    return [row.masked for row in sorted(redacted_df.collect())]


def test_redaction_preserves_labels_and_unlabelled_names(spark):
    # The names, numbers and addresses are synthetic test data.
    cases = {
        "Signed by Jo Doe, mail a@example.com": "signed by [NAME], mail [EMAIL]",
        "call  +1 202 555 0100": "call [PHONE]",
        "waybill 123456789012": "waybill [PHONE]",
        "签收人 某某，虚构市假街12号": "签收人：[NAME]，[ADDRESS]",
        "left at 12 Invented St. with Jo": "left at [ADDRESS] with Jo",
        None: None,
    }
    assert masked(spark, list(cases)) == list(cases.values())


def test_prefilters_and_regex_optimizations_do_not_change_results(spark):
    # Fragments of synthetic contact data, concatenated at random.
    fragments = [
        "a",
        "@b.cc",
        "1",
        "202 555 ",
        "+",
        " ",
        " ",
        ", ",
        ":",
        "某",
        "某某市",
        "路",
        "十号",
        " Rd",
        "Jo",
    ]
    fragments += [
        label.upper()
        for label in (
            *masks.SIGNATURE_LABELS,
            *masks.NAME_LABELS,
            *masks.ADDRESS_LABELS,
        )
    ]
    fragments += [*masks.CHINESE_NAME_LABELS, *masks.CHINESE_ADDRESS_LABELS]
    rng = random.Random(17)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 14))) for _ in range(4000)
    ]
    reference_patterns = [
        masks.EMAIL,
        *(rule.pattern for rule in masks.MASK_RULES[1:-1]),
        masks.HOUSE_NUMBER,
    ]

    def reference_redact(text):
        text = " ".join(text.split())
        for pattern, rule in zip(reference_patterns, masks.MASK_RULES, strict=True):
            text = re.sub(pattern.replace(r"\z", r"\Z"), rule.replacement, text)
        return text

    assert masked(spark, texts) == list(map(reference_redact, texts))


def test_very_long_texts_are_fully_redacted(spark):
    filler = "x" * 200_000 + " " + "货" * 200_000
    # The email address is synthetic test data.
    assert masked(spark, [f"{filler} jo@example.com"]) == [f"{filler} [EMAIL]"]


def test_custom_rules_apply_in_order_without_prefilters(spark):
    assert masked(spark, ["a b"], [MaskRule("a", "b"), MaskRule("b", "c")]) == ["c c"]
    assert masked(spark, [" a  b"], []) == ["a b"]
