"""Test every job and pipeline stage on edge-case and empty tables, and the full pipeline on known bad records."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import to_multiset, make_df
from tests.llm.helpers import EDGE_CASE_TEXTS, write_table, generate_text
from tradequay.llm import queries

DOCUMENT_JOBS = [
    queries.personal_data_surrogates,
    queries.token_files,
    queries.simhash_groups,
    queries.domain_mixture,
    queries.quality_ledger,
    queries.benchmark_contamination,
    queries.licence_notices,
    queries.repeated_passages,
    queries.quality_scores,
    queries.byte_pair_round_trip,
]
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = """key KEY_ entry member copy fingerprint kept n_words score rate domain words features pattern host count
    start ids item spans held_out a.b""".split()

# The email address and the licence notice are synthetic.
DUPLICATE_TEXT = f"{generate_text(1, 80)} a.b@mail.example under the MIT license"
EDGE_CASE_ROWS = {
    "documents": [
        *((doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        *[(20, DUPLICATE_TEXT, "en")] * 2,
        (20, generate_text(2, 60), "de"),
        (None, DUPLICATE_TEXT, "en"),
        (None, None, None),
        (-(2**63), generate_text(3, 60_000), "fr"),
    ],
    "labels": [(20, 1), (20, 1), (20, 0), (0, 1), (1, None), (None, 0), (99, 1)],
    "benchmark": [
        *[(1, generate_text(2, 30))] * 2,
        (None, generate_text(2, 20)),
        (2, None),
    ],
    "pages": [
        *[(1, "//a.example", "<p>a")] * 3,
        (None, "//a.example", None),
        (2, None, "<"),
        (3, "no host", ""),
    ],
}


@pytest.fixture(scope="module", params=[EDGE_CASE_ROWS, {}], ids=["odd", "empty"])
def outcomes(request, spark, tmp_path_factory):
    """Return the input rows by table, the documents DataFrame passed to stages, and a future for each job and stage."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, schema in SCHEMAS.items():
        df = make_df(spark, schema, request.param.get(name, []))
        write_table(
            df.select(
                "*",
                *(F.lit("extra").alias(column) for column in CONFLICTING_COLUMN_NAMES),
            ),
            corpus_dir,
            name,
        )
    docs_df = queries.read_table(spark, corpus_dir, "documents")
    with ThreadPoolExecutor(6) as pool:
        futures = {
            job: pool.submit(lambda job: job(spark, str(corpus_dir)).toArrow(), job)
            for job in (*DOCUMENT_JOBS, queries.main_texts)
        } | {
            stage: pool.submit(
                lambda stage: stage(spark, docs_df, str(corpus_dir)).toArrow(), stage
            )
            for _, stage in corpus_pipeline.STAGES
        }
    return request.param, docs_df, futures


@pytest.mark.parametrize(
    "job", [*DOCUMENT_JOBS, queries.main_texts, corpus_pipeline.token_output]
)
def test_job_returns_one_row_per_input_row(outcomes, job):
    tables, _, futures = outcomes
    input_rows = tables.get("pages" if job is queries.main_texts else "documents", [])
    assert to_multiset(futures[job].result().select([0])) == to_multiset(
        [row[:1] for row in input_rows]
    )


@pytest.mark.parametrize(
    "job",
    sorted(
        set(DOCUMENT_JOBS) - {queries.token_files, queries.repeated_passages}, key=repr
    ),
)
def test_duplicate_rows_produce_identical_results(outcomes, job):
    tables, _, futures = outcomes
    duplicate_id_rows = [
        row for row in futures[job].result().to_pylist() if row["doc_id"] == 20
    ]
    assert max(to_multiset(duplicate_id_rows).values(), default=0) >= 2 * bool(tables)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_returns_subset_of_input_rows_with_all_columns(outcomes, stage):
    tables, docs_df, futures = outcomes
    result = futures[stage].result()
    assert result.column_names == docs_df.columns
    assert to_multiset(result) <= to_multiset(docs_df) and bool(len(result)) == bool(
        tables
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    consonants = {"en": "bdfg", "de": "klmn"}
    clean_rows = [
        (i, generate_text(i, 60, consonants[lang]), lang)
        for i in range(300)
        for lang in ["de" if i < 40 else "en"]
    ]
    benchmark_item = generate_text(900, 30, consonants["de"])
    bad_rows = [
        (301, clean_rows[0][1].upper(), "de"),
        (302, clean_rows[1][1], "de"),
        (303, f"{benchmark_item} {generate_text(901, 30)}", "de"),
    ]
    tables = {
        "documents": clean_rows + bad_rows,
        "labels": [(i, 1) for i in range(0, 300, 3)],
        "benchmark": [(0, benchmark_item)],
    }
    for name, rows in tables.items():
        write_table(make_df(spark, SCHEMAS[name], rows), tmp_path, name)
    index_rows = sorted(
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/output").collect()
    )
    assert spark.read.parquet(f"{tmp_path}/output/ledger").count() == len(
        clean_rows + bad_rows
    )
    ids = [row.doc_id for row in index_rows]
    # German is underrepresented, so all of it is kept and English is downsampled to a 45:20 English-to-German ratio.
    assert (
        ids[:40] == list(range(40))
        and max(ids) < 300
        and len(ids) == len(set(ids)) == pytest.approx(130, abs=20)
    )
    assert [row.start for row in index_rows[1:]] == [
        row.start + row.n_tokens for row in index_rows[:-1]
    ]
