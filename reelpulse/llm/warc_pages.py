"""Read and write web pages as WARC records, deduplicating identical payloads."""

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    sha2,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)

from reelpulse.functions.columns import prevent_inlining
from reelpulse.llm.warc_source import read_warc, write_warc
from reelpulse.operators.skew import broadcast_or_salted_join
from reelpulse.session import stored

RESPONSE, REVISIT = "response", "revisit"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row, with UTF-8 HTML as the payload.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the lowest
    ID is written as a response, and the rest as revisit records that refer to it and omit the
    payload. Null HTML is treated as empty, and a null URL is replaced with a URN. Duplicate rows
    produce identical records, and a page with a null ID is always a response. Three custom headers
    store the page ID, the referenced page ID and the payload length.
    """
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("identity"),
    )
    originals = stored(
        captures.filter(length("payload") >= min_revisit_bytes)
        .groupBy("identity")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .filter("original < last")
        .drop("last"),
        "original-pages",
    )
    original_id = when(col("original") < col("page_id"), col("original"))
    is_revisit = original_id.isNotNull()
    http_header = format_string(_HTTP_HEADER_TEMPLATE, length("payload")).cast("binary")
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    records = (
        broadcast_or_salted_join(captures, originals, "identity", lit(96), "left")
        .withColumn("sha1", prevent_inlining(F.sha1("payload")))
        .select(
            when(is_revisit, REVISIT).otherwise(RESPONSE).alias("warc_type"),
            _record_id(col("page_id")).alias("warc_record_id"),
            lit(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}").alias("warc_date"),
            coalesce("url", format_string("urn:page:%d", "page_id")).alias(
                "warc_target_uri"
            ),
            concat(lit("sha1:"), _hex_to_base32(col("sha1"))).alias(
                "warc_payload_digest"
            ),
            when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("warc_profile"),
            when(is_revisit, _record_id(original_id)).alias("warc_refers_to"),
            col("page_id"),
            original_id.alias("refers_to_page_id"),
            length("payload").alias("payload_length"),
            lit("application/http; msgtype=response").alias("content_type"),
            when(is_revisit, http_header)
            .otherwise(concat(http_header, "payload"))
            .alias("block"),
        )
    )
    write_warc(records, path)


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the metadata of each archived page.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    Size and digest are computed from the payload for responses and taken from headers for revisits.
    """
    base_schema = "page_id bigint, warc_type string"
    responses = (
        read_warc(spark, path, f"{base_schema}, payload binary")
        .filter(col("warc_type") == RESPONSE)
        .withColumn("sha1", prevent_inlining(F.sha1("payload")))
        .select(
            "page_id",
            length("payload").cast("bigint").alias("payload_bytes"),
            _hex_to_base32(col("sha1")).alias("payload_digest"),
            col("warc_type").alias("record_type"),
            lit(None).cast("bigint").alias("refers_to"),
        )
    )
    revisit_schema = (
        "payload_length bigint, warc_payload_digest string, refers_to_page_id bigint"
    )
    digest = substring_index("warc_payload_digest", ":", -1)
    revisits = (
        read_warc(spark, path, f"{base_schema}, {revisit_schema}")
        .filter(col("warc_type") == REVISIT)
        .select("page_id", "payload_length", digest, "warc_type", "refers_to_page_id")
    )
    return responses.union(revisits)


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID from the page ID and payload hash.

    The UUID is deterministic, so a revisit can compute the ID of the record it refers to.
    """
    digest = md5(concat_ws(":", page_id, F.hex("identity")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 Base32, ten hex digits at a time."""
    chunks = [
        lpad(conv(substring(sha1, pos, 10), 16, 32), 8, "0") for pos in range(1, 40, 10)
    ]
    conv_alphabet = (string.digits + string.ascii_uppercase)[:32]
    return translate(concat(*chunks), conv_alphabet, string.ascii_uppercase + "234567")
