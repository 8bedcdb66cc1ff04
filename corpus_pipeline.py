"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the previous stage's output and the corpus directory containing any other tables
it needs. All stages except the last return only the ``documents`` columns. Null text is treated as
empty, empty input produces empty output, and rows with a null ID are dropped because stage results
cannot be joined back to them.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, length, lit, row_number, size

from reelpulse.llm.decontamination import find_benchmark_matches
from reelpulse.llm.documents import drop_null_doc_ids, read_corpus
from reelpulse.llm.jobs import (
    QUALITY_THRESHOLD,
    find_corpus_secrets,
    with_quality_score,
)
from reelpulse.llm.piece_model import default_model_path
from reelpulse.llm.secret_scan import redacted
from reelpulse.llm.simhash import group_near_duplicates
from reelpulse.llm.tokenizing import encode
from reelpulse.operators.sizing import materialize_with_join_hint
from reelpulse.session import stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are rejected by a classifier trained on ``labels``.

    Duplicate rows are kept or dropped together. Without labels, all documents with words are kept.
    """
    scored_df = with_quality_score(
        _select_documents(docs), read_corpus(spark, sf_dir, "labels")
    )
    return scored_df.filter(col("score") >= QUALITY_THRESHOLD).select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each SimHash cluster, breaking ties by content."""
    clusters_df = group_near_duplicates(docs, shingle_words=4, max_distance=4)
    canonical_ids_df = clusters_df.filter("doc_id = component_id").select("doc_id")
    return (
        _select_documents(docs)
        .join(canonical_ids_df.hint("merge"), "doc_id", "semi")
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("doc_id").orderBy(*COLUMNS[1:])),
        )
        .filter("rank = 1")
        .select(*COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for IDs whose text contains an exact or fuzzy match of a ``benchmark`` item."""
    matches_df = find_benchmark_matches(docs, read_corpus(spark, sf_dir, "benchmark"))
    return _select_documents(docs).join(
        materialize_with_join_hint(matches_df.select("doc_id"), lit(32)),
        "doc_id",
        "anti",
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact detected secrets in every row and recompute ``n_chars``."""
    redacted_df = redacted(_select_documents(docs), find_corpus_secrets(docs))
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, SentencePiece ``ids`` and a ``lossless`` round-trip flag."""
    return encode(docs, default_model_path()).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("sentencepiece_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, writing each stage's output to the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _select_documents(docs: DataFrame) -> DataFrame:
    return drop_null_doc_ids(docs).select(*COLUMNS)
