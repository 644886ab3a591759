"""Corpus pipeline: quality filtering, near-deduplication, decontamination, language mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last returns rows of ``docs`` with all columns preserved, regardless of
their names. Null text is treated as empty, a null ID is treated as a regular ID, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tradequay.llm.decontamination import drop_contaminated
from tradequay.llm.mixing import resample_to_mixture
from tradequay.llm.quality_rules import filter_by_policy
from tradequay.llm.queries import (
    LANGUAGE_MIXTURE,
    train_language_classifier,
    read_table,
    write_and_digest_tokens,
)
from tradequay.llm.simhash import drop_near_duplicates
from tradequay.session import build_session
from tradequay.sources.scratch import materialize, create_scratch_path, scratch_scope


def quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Drop documents that fail the current quality policy, including empty texts.

    Duplicate rows are kept or dropped together. A ledger covering every row is written to ``folder`` (by default under
    the checkpoint directory) so that rejections can be audited.
    """
    return filter_by_policy(
        docs, ledger_path=folder or create_scratch_path(spark, "quality-ledger")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ID per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Duplicate rows are kept or dropped together."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the largest sample that matches the target language proportions.

    Upsampling is disabled because the corpus has just been deduplicated. Duplicate rows are kept or dropped together,
    and a text that matches several languages equally well counts proportionally towards each.
    """
    classifier = train_language_classifier(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return resample_to_mixture(
        docs, classifier, replace(LANGUAGE_MIXTURE, max_rate=1.0)
    )


def token_output(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token files and return each row's offset, token count and checksum.

    The files are written to ``folder``, by default under the checkpoint directory.
    """
    return write_and_digest_tokens(
        docs, folder or create_scratch_path(spark, "token-files")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage.

    Only the ``ledger``, ``tokens`` and ``index`` outputs are retained, in ``output_dir`` or, by default, under the
    checkpoint directory.
    """
    output_dir = output_dir or create_scratch_path(spark, "corpus")
    stage_dirs = {
        quality_rules: f"{output_dir}/ledger",
        token_output: f"{output_dir}/tokens",
    }
    with scratch_scope(spark):
        docs = read_table(spark, sf_dir, "documents")
        for name, stage in STAGES:
            stage_fn = (
                partial(stage, folder=stage_dirs[stage])
                if stage in stage_dirs
                else stage
            )
            docs = materialize(stage_fn(spark, docs, sf_dir), name)
        docs.write.parquet(f"{output_dir}/index")
    return spark.read.schema(docs.schema).parquet(f"{output_dir}/index")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Clean, mix and tokenize a corpus.")
    parser.add_argument(
        "sources", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output",
        help="new folder for the ledger and the token files, as an absolute path or a URL",
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    args = parser.parse_args(argv)
    index_df = run(build_session(args.master), args.sources, args.output)
    index_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
