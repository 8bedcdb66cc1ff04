"""Merge, remove and replace byte ranges (spans) in documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    get,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from reelpulse.functions.columns import let
from reelpulse.llm.documents import drop_null_doc_ids, sanitize_text
from reelpulse.operators.sizing import with_join_hint, can_broadcast
from reelpulse.session import stored


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect a sorted array per document version.

    Expects the columns ``doc_id``, ``version``, ``start`` and ``end``.
    """
    window = Window.partitionBy("doc_id", "version").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    group_start = when(coalesce(col("start") > prev_max_end, lit(True)), col("start"))
    return (
        spans.withColumn("opens", group_start)
        .withColumn("start", F.max("opens").over(window))
        .groupBy("doc_id", "version", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc_id", "version")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def join_spans(docs: DataFrame, spans: DataFrame) -> tuple[DataFrame, Column]:
    """Left-join documents to their merged spans, returning the result and a non-null spans column.

    The added column is named so that it cannot collide with an existing document column.
    """
    merged = stored(merge_spans(spans), "spans")
    should_broadcast = can_broadcast(
        docs.sparkSession, merged.agg(F.sum(size("spans") * 96)).first()[0]
    )
    col_name = "spans" + "_" * max(map(len, docs.columns))
    spans_struct = col(col_name)
    joined = drop_null_doc_ids(docs).join(
        with_join_hint(merged.select(struct("*").alias(col_name)), should_broadcast),
        (col("doc_id") == spans_struct.doc_id)
        & (F.hash(sanitize_text()) == spans_struct.version),
        "left",
    )
    return joined, coalesce(spans_struct.spans, array())


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each span in ``text`` and return binary. Spans must be sorted and disjoint."""

    def replace_in_bytes(text_bytes: Column) -> Column:
        def get_gap_before(span_index: Column) -> Column:
            start = coalesce(get(spans, span_index - 1).end, lit(0))
            end = coalesce(get(spans, span_index).start, length(text_bytes))
            return substring(text_bytes, start + 1, end - start).cast("string")

        return array_join(
            transform(sequence(lit(0), size(spans)), get_gap_before), replacement
        )

    return let(text.cast("binary"), replace_in_bytes).cast("binary")
