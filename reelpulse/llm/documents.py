"""Corpus table schemas and document helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_replace,
    split,
)

from reelpulse.functions.columns import ColumnOrName

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def sanitize_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def drop_null_doc_ids(docs: DataFrame) -> DataFrame:
    """Drop documents with a null ``doc_id``, since results could not reference them."""
    return docs.filter(col("doc_id").isNotNull())


def select_versioned_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``version`` hash to distinguish texts that share an id."""
    return drop_null_doc_ids(docs).select(
        col("doc_id").cast("bigint"),
        F.hash(sanitize_text()).alias("version"),
        sanitize_text(),
    )


def split_on_whitespace(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` in an even, deterministic k-fold split."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)
