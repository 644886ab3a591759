"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradequay.llm.byte_pairs import TOKEN_ID_DTYPE, Vocabulary, encode_and_decode
from tradequay.llm.decontamination import build_contamination_report
from tradequay.llm.documents import sample_labelled_documents
from tradequay.llm.domains import DomainClassifier, fit_domain_classifier
from tradequay.llm.licence_templates import BASE_PHRASES, TEMPLATES
from tradequay.llm.licences import scan_licences
from tradequay.llm.mixing import MixtureConfig, plan_mixture
from tradequay.llm.quality_rules import (
    BASE_RULES,
    compute_ablations,
    apply_policy,
    fails_any,
    write_ledger,
)
from tradequay.llm.repeats import remove_repeated_substrings
from tradequay.llm.rule_ensemble import fit_rule_ensemble, score_quality
from tradequay.llm.simhash import cluster_near_duplicates
from tradequay.llm.style_tree import extract_main_text
from tradequay.llm.surrogates import replace_personal_data
from tradequay.llm.token_files import read_token_files, write_token_files
from tradequay.llm.vector_codes import compress_vectors, with_group_errors
from tradequay.sources.scratch import create_scratch_path

SURROGATE_KEY_SETTING = "spark.tradequay.surrogateSecret"
# This key is public, so it is only suitable for trial runs.
TRIAL_SURROGATE_KEY = "trial"

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
BYTE_PAIR_FILE = "byte_bpe_50k.json"

LANGUAGE_MIXTURE = MixtureConfig({"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15})
MAX_DOMAIN_EXAMPLES = 20_000

QUALITY_FOLDS = 5
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def personal_data_surrogates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace PII and secrets in each document with surrogates, using the key from the session config."""
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_SURROGATE_KEY)
    if secret_key == TRIAL_SURROGATE_KEY:
        warnings.warn(
            f"surrogates are drawn under a public key; set {SURROGATE_KEY_SETTING}",
            stacklevel=2,
        )
    return replace_personal_data(read_table(spark, source_dir, "documents"), secret_key)


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write new token files and return each document's offset, token count and checksum."""
    return write_and_digest_tokens(
        read_table(spark, source_dir, "documents"),
        create_scratch_path(spark, "token-files"),
    )


def write_and_digest_tokens(
    docs: DataFrame, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read them back and checksum them. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, folder, tokenizer_path, END_OF_DOCUMENT_ID)
    tokens_df = read_token_files(docs.sparkSession, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum ID in its near-duplicate cluster."""
    clusters_df = cluster_near_duplicates(read_table(spark, source_dir, "documents"))
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def domain_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sampling rate and copy count per document that produce the target language mixture."""
    docs = read_table(spark, source_dir, "documents")
    plan_df = plan_mixture(
        docs,
        train_language_classifier(docs, read_table(spark, source_dir, "labels")),
        LANGUAGE_MIXTURE,
    )
    posterior_cols = {
        f"p_{lang}": F.coalesce(F.col("posterior")[lang], F.lit(0.0))
        for lang in LANGUAGE_MIXTURE.weights
    }
    return plan_df.withColumns(posterior_cols).drop("posterior")


def train_language_classifier(
    docs: DataFrame, labels_df: DataFrame, max_examples: int = MAX_DOMAIN_EXAMPLES
) -> DomainClassifier:
    """Train a classifier for ``lang`` on at most ``max_examples`` documents labelled as high quality."""
    high_quality_ids_df = labels_df.where("quality = 1").select("doc_id")
    examples = sample_labelled_documents(
        docs.selectExpr("doc_id", "text", "lang AS domain"),
        high_quality_ids_df,
        max_examples,
    )
    return fit_domain_classifier(examples, list(LANGUAGE_MIXTURE.weights))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which item has the highest coverage."""
    return build_contamination_report(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )


def quality_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's main text statistics, failed rules and result under the current policy."""
    ledger_df = write_ledger(
        read_table(spark, source_dir, "documents"),
        create_scratch_path(spark, "quality-ledger"),
    )
    stat_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    result_cols = (
        fails_any(BASE_RULES).alias("base_failed"),
        "kept",
        "failed_bits",
        "rejected_by",
        "policy_version",
    )
    return apply_policy(ledger_df).select("doc_id", *stat_cols, *result_cols)


def quality_rule_ablations(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each quality rule, count the documents and words that toggling only that rule would recover or remove."""
    return compute_ablations(
        write_ledger(
            read_table(spark, source_dir, "documents"),
            create_scratch_path(spark, "quality-ledger"),
        )
    )


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the main content of each web page and its length in characters."""
    extracted_df = extract_main_text(read_table(spark, source_dir, "pages"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def licence_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's detected licences, base phrase positions and highest notice score."""

    def format_labels(notices: Column) -> Column:
        return F.concat_ws(",", F.sort_array(F.array_distinct(notices.label)))

    notices = F.col("notices")
    base_template_ids = [TEMPLATES.index(template) for template in BASE_PHRASES]
    base_notices = F.filter(
        notices, lambda notice: notice.template.isin(base_template_ids)
    )
    return scan_licences(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices.word).alias("first_word"),
        F.array_max(base_notices.word).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(notices).alias("labels"),
        F.coalesce(F.array_max(notices.score), F.lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words across the corpus, keeping the first occurrence."""
    return remove_repeated_substrings(read_table(spark, source_dir, "documents"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a quality model and score every document. One of five label folds is held out for evaluation."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % QUALITY_FOLDS == 0, F.lit(True)
    )
    docs = read_table(spark, source_dir, "documents")
    model = fit_rule_ensemble(
        docs, read_table(spark, source_dir, "labels").where(~is_held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def byte_pair_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token IDs and decoded text."""
    vocabulary = Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_PAIR_FILE)
    )
    return encode_and_decode(
        read_table(spark, source_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        F.expr(f"octet_length(ids) div {TOKEN_ID_DTYPE.itemsize}").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each valid embedding's hex code, its quantization error and the total error for its label."""
    compressed = compress_vectors(
        read_table(spark, source_dir, "embeddings"), keep=["vec_id", "label"]
    )
    return with_group_errors(compressed.codes, "label", "label_error").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(compressed.codebooks_sha256()).alias("codebooks_sha256"),
    )
