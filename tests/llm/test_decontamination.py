import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import to_multiset, make_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tradequay.llm.decontamination import (
    ITEMS_PER_BATCH,
    TilingConfig,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
    greedy_tiles,
    word_hashes,
)


def reference_tiles(item: list, doc: list, min_match: int) -> list[tuple]:
    item, doc, tiles = [*item, "end of item"], [*doc, "end of document"], []

    def match_length(item_start: int, doc_start: int) -> int:
        return next(
            offset
            for offset in range(len(item))
            if item[item_start + offset] != doc[doc_start + offset]
        )

    while True:
        length, item_start, doc_start = min(
            (-match_length(i, j), i, j)
            for i in range(len(item))
            for j in range(len(doc))
        )
        if (length := -length) < min_match:
            return tiles
        item[item_start : item_start + length] = ["taken from item"] * length
        doc[doc_start : doc_start + length] = ["taken from document"] * length
        tiles.append((item_start, doc_start, length))


def benchmark(spark, texts):
    return make_df(spark, "item_id bigint, text string", list(enumerate(texts)))


@settings(deadline=None, max_examples=300)
@given(st.text("abc", max_size=25), st.text("abc", max_size=40), st.integers(1, 4))
def test_greedy_tiles_match_reference(item, doc, min_match):
    hash_arrays = (
        np.array(word_hashes(" ".join(letters)), np.uint64) for letters in (item, doc)
    )
    assert greedy_tiles(*hash_arrays, min_match) == reference_tiles(
        item, doc, min_match
    )


def test_seed_join_matches_brute_force_tiling(spark):
    rng = random.Random(2)
    items, docs = (
        [rng.choices("abcde", k=rng.randint(1, max_words)) for _ in range(25)]
        for max_words in (14, 90)
    )
    tiles_by_pair = {
        (doc_id, item_id): reference_tiles(item, doc, 3)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
    }
    coverage_by_pair = {
        pair: sum(length for *_, length in tiles) / len(items[pair[1]])
        for pair, tiles in tiles_by_pair.items()
    }
    expected = [
        (*pair, coverage, tiles_by_pair[pair])
        for pair, coverage in coverage_by_pair.items()
        if coverage >= 0.6
    ]
    input_dfs = documents(spark, list(map(" ".join, docs))), benchmark(
        spark, map(" ".join, items)
    )
    assert expected and to_multiset(
        find_leaks(*input_dfs, TilingConfig(3, 0.6))
    ) == to_multiset(expected)


def test_detects_reordered_and_reformatted_items_but_not_short_quotes(spark):
    a, b, c = (generate_text(seed, 10) for seed in range(3))
    chinese_text = "一个苹果加两个苹果是几个苹果"
    texts = [
        f"{generate_text(9, 40_000)} {a} {b} {c}",
        f"{c.upper()}! {generate_text(5, 30)}\n{a.replace(' ', ', ')} {b}",
        f"请问{chinese_text}？",
        f"{generate_text(6, 30)} {a}",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, texts)
    benchmark_df = benchmark(
        spark, [f"{a}. {b}. {c}.", None, "", "one", chinese_text, f"{a} {b} {c}"]
    )
    report = collect_by_doc_id(build_contamination_report(docs_df, benchmark_df))
    assert [report[doc_id][1:] for doc_id in range(3)] == [
        (True, 2, 0, 1.0, 1),
        (True, 2, 0, 1.0, 2),
        (True, 1, 4, 1.0, 1),
    ]
    assert {report[doc_id][1:] for doc_id in range(3, len(texts))} == {
        (False, 0, None, 0.0, 0)
    }
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        docs_df.where("doc_id >= 3")
    )


def test_shared_instruction_prefix_causes_no_false_negatives_or_positives(spark):
    instruction = generate_text(0, 14)
    questions = [generate_text(seed, 16) for seed in range(1, 21)]
    benchmark_df = benchmark(
        spark,
        [
            *(f"{instruction} {question}" for question in questions),
            f"{instruction} now",
        ],
    )
    docs_df = documents(
        spark,
        [
            f"{generate_text(3, 4)} and {instruction}",
            f"{instruction} {generate_text(99, 50)}",
        ],
    )
    expected = [(0, 2, 18 / 30), (0, 20, 14 / 15), (1, 20, 14 / 15)]
    assert to_multiset(find_leaks(docs_df, benchmark_df).drop("tiles")) == to_multiset(
        expected
    )


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(spark):
    leaked_text = generate_text(0, 20)
    clean_text = generate_text(1, 20)
    docs_df = documents(
        spark,
        [
            (1, leaked_text),
            (1, leaked_text),
            (1, clean_text),
            (None, leaked_text),
            (None, clean_text),
        ],
    )
    assert to_multiset(
        drop_contaminated(docs_df, benchmark(spark, [leaked_text]))
    ) == to_multiset([(1, clean_text), (None, clean_text)])
    assert to_multiset(drop_contaminated(docs_df, benchmark(spark, []))) == to_multiset(
        docs_df
    )


def test_counts_every_item_when_document_contains_entire_benchmark(spark):
    items = [generate_text(seed, 6) for seed in range(ITEMS_PER_BATCH + 20)]
    report_df = build_contamination_report(
        documents(spark, [" ".join(items)]), benchmark(spark, items)
    )
    assert to_multiset(report_df) == to_multiset([(0, True, len(items), 0, 1.0, 1)])
