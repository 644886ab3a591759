"""Test that salting spreads hot keys across tasks and that operator results do not depend on the hot key threshold."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, make_df, session_settings
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, generate_text
from tradequay.llm.decontamination import build_contamination_report
from tradequay.llm.hot_joins import salted_join
from tradequay.llm.repeats import remove_repeated_substrings
from tradequay.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from tradequay.llm.style_tree import extract_main_text
from tradequay.llm.surrogates import replace_personal_data
from tradequay.operators.skew import HOT_KEY_ROWS_SETTING

SHUFFLE_JOIN_ONLY_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    HOT_KEY_ROWS_SETTING: "10",
}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_across_tasks(spark, how):
    skewed_df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id div 5) AS k", "id")
    lookup_df = spark.range(8_000).selectExpr("id div 2 AS k", "id AS value")
    with session_settings(spark, SHUFFLE_JOIN_ONLY_CONF):
        joined = (
            salted_join(skewed_df, lookup_df, "k", "id", how)
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    assert max(to_multiset(joined.select(["task"])).values()) < 0.1 * len(joined)
    assert to_multiset(joined.drop_columns("task")) == to_multiset(
        skewed_df.join(lookup_df, "k", how)
    )


def test_results_are_unchanged_when_all_duplicate_keys_are_salted(spark):
    # The email address is synthetic.
    duplicate_text = f"{generate_text(0, 700)} write to desk@shop.example"
    texts = [
        *[duplicate_text] * 20,
        *(f"{duplicate_text} {generate_text(seed, seed % 4)}" for seed in range(1, 30)),
        generate_text(40, 90),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, texts)
    benchmark_df = make_df(
        spark, "item_id bigint, text string", [(0, generate_text(0, 12))]
    )
    page_template = "<div class=top>{}</div><div class=text><p>{}</p></div>"
    page_rows = [
        (
            i,
            f"//{min(i // 4, 2)}.example/{i}",
            page_template.format(generate_text(99, 9), generate_text(i, 60)),
        )
        for i in range(30)
    ]
    pages_df = make_df(spark, "page_id bigint, url string, html string", page_rows)
    jobs = [
        lambda: cluster_near_duplicates(docs_df),
        lambda: drop_near_duplicates(docs_df),
        lambda: remove_repeated_substrings(docs_df),
        lambda: build_contamination_report(docs_df, benchmark_df),
        lambda: replace_personal_data(docs_df, "made-up key"),
        lambda: extract_main_text(pages_df),
    ]

    def run_jobs() -> list:
        with ThreadPoolExecutor(len(jobs)) as pool:
            return list(pool.map(lambda job: to_multiset(job()), jobs))

    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "1"}):
        salted_results = run_jobs()
    assert salted_results == run_jobs()
