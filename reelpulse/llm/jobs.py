"""Jobs that run each operator on a full corpus table with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    length,
    lit,
    lower,
    lpad,
    nullifzero,
    sha2,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from reelpulse.llm import language, quality_classifier, quality_rules, secret_scan
from reelpulse.llm.decontamination import find_benchmark_matches
from reelpulse.llm.documents import drop_null_doc_ids, in_fold, read_corpus
from reelpulse.llm.piece_model import default_model_path
from reelpulse.llm.repeats import remove_duplicate_substrings
from reelpulse.llm.simhash import group_near_duplicates
from reelpulse.llm.tokenizing import encode
from reelpulse.llm.warc_pages import archive_pages, read_archived_pages
from reelpulse.session import new_run_folder, stored

QUALITY_THRESHOLD = 0.7


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes; return per-document stats and a hash of the result."""
    return remove_duplicate_substrings(
        read_corpus(spark, data_dir), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, with the span and score of each match."""
    return find_benchmark_matches(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, verdict and the ablation count for its only failed rule."""
    rule_results = stored(
        quality_rules.evaluate_quality_rules(read_corpus(spark, data_dir)),
        "rule-ledger",
    )
    # Safe to broadcast: there is at most one row per rule.
    ablation = quality_rules.compute_rule_ablation(rule_results).select(
        col("rule").alias("sole_reason"), "n_regained"
    )
    verdicts = quality_rules.apply_policy(rule_results).join(
        broadcast(ablation), "sole_reason", "left"
    )
    return verdicts.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (quality_rules.enforced_bits(quality_rules.BASE_POLICY) != 0).alias(
            "base_failed"
        ),
        *("kept", "policy", "failed_bits", "sole_reason", "n_regained"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, holding out 20% of documents from training."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(0, folds=5)
    predictions = language.detect_language(docs, language.train(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def find_corpus_secrets(docs: DataFrame) -> DataFrame:
    """Return reported secrets, using ``source`` as the owner and ``doc_id`` as the repository."""
    return secret_scan.find_secrets(docs, repository="doc_id", owner="source").filter(
        "reported"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, repeating likely live ones as ``live``.

    Rows with the same id share their findings, and rows with a null id are dropped.
    """
    docs = drop_null_doc_ids(read_corpus(spark, data_dir))
    base_kinds = secret_scan.BASE_KINDS
    is_live = col("verdict") == secret_scan.LIVE

    def build_span(kind: Column) -> Column:
        kind_rank = coalesce(
            nullifzero(array_position(lit(base_kinds), kind)), lit(len(base_kinds) + 1)
        )
        return struct(
            "start",
            kind_rank.alias("place"),
            concat_ws(":", kind, "start", "end").alias("text"),
        )

    def format_spans(spans: Column) -> Column:
        return coalesce(array_join(sort_array(spans).getField("text"), ","), lit(""))

    secrets_by_doc = (
        find_corpus_secrets(docs)
        .groupBy("doc_id")
        .agg(
            *(count_if(col("kind") == kind).alias(f"n_{kind}") for kind in base_kinds),
            count_if(is_live).alias("n_live"),
            count_if(col("verdict") == secret_scan.EXAMPLE).alias("n_example"),
            collect_list(build_span(col("kind"))).alias("matches"),
            collect_set(when(is_live, build_span(lit(secret_scan.LIVE)))).alias("live"),
        )
    )
    base_spans = F.filter("matches", lambda span: span.place <= len(base_kinds))
    return docs.join(secrets_by_doc.hint("merge"), "doc_id", "left").select(
        "doc_id",
        *(zeroifnull(f"n_{kind}").alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(concat("matches", "live")).alias("spans"),
        *(zeroifnull(name).alias(name) for name in ("n_live", "n_example")),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and group (Hamming distance up to 4)."""
    groups = group_near_duplicates(
        read_corpus(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to new WARC files in the shared folder and read them back."""
    output_dir = new_run_folder(spark, "page-archive")
    archive_pages(read_corpus(spark, data_dir, "pages"), output_dir)
    return read_archived_pages(spark, output_dir)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether its text round-trips."""
    encoded = encode(read_corpus(spark, data_dir), default_model_path())
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


def with_quality_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` and a ``held_out`` flag for the 25% of documents excluded from training."""
    held_out = in_fold(2, folds=4)
    model = quality_classifier.train(docs, labels.filter(~held_out))
    return quality_classifier.with_score(docs, model).withColumn("held_out", held_out)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    scored = with_quality_score(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select("doc_id", "held_out", "score", predicted.alias("predicted"))
