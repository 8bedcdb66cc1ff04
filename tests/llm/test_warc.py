"""Test WARC round trips, splitting, filtering and corruption handling. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from reelpulse.llm import jobs
from reelpulse.llm.documents import SCHEMAS
from reelpulse.llm.warc_pages import archive_pages, read_archived_pages
from reelpulse.llm.warc_records import (
    build_gzip_member,
    parse_http_payload,
    serialize_record,
    scan_records,
)
from reelpulse.llm.warc_source import HEADER_COLUMNS, read_warc, write_warc
from tests.llm.samples import random_text, table, with_conflicting_columns
from tests.support import make_df, collect_sorted

NESTED_RECORD = serialize_record({"WARC-Type": "resource"}, b"inner")
RECORDS = [
    serialize_record({"WARC-Type": "request", "Size": 3}, b""),
    serialize_record({"WARC-Type": "resource", "Size": "large"}, NESTED_RECORD * 999),
    b"WARC/1.0\r\nwarc-type: metadata\r\nNote: a\r\n b\r\nNote: c\r\n"
    b"Content-Length: 1\r\n\r\nx\r\n\r\n",
]
LAYOUTS = {
    "plain": b"".join(RECORDS),
    "sized": b"".join(build_gzip_member(record, 6) for record in RECORDS),
    "members": b"".join(map(gzip.compress, RECORDS)),
    "whole": gzip.compress(b"".join(RECORDS)),
}


def _payload_length_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_any_block_can_be_read_or_skipped(layout):
    content = LAYOUTS[layout]
    blocks = [b"", NESTED_RECORD * 999, b"x"]
    for target_index in range(3):
        actual = [
            (headers.get("note"), read_block() if index == target_index else None)
            for index, (_, headers, read_block) in enumerate(
                scan_records(io.BytesIO(content), 0, len(content))
            )
        ]
        assert (
            len(actual) == 3
            and actual[target_index][1] == blocks[target_index]
            and actual[2][0] == "a b, c"
        )
    with pytest.raises(ValueError, match="cut off"):
        [
            read_block()
            for _, _, read_block in scan_records(
                io.BytesIO(content[:-5]), 0, len(content)
            )
        ]


def test_decodes_chunked_http_bodies():
    http_headers = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert parse_http_payload(http_headers + b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n") == (
        404,
        b"abc",
    )
    assert parse_http_payload(http_headers + b"<html>") == (404, b"<html>")


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    random_record = serialize_record(
        {"WARC-Type": "response"}, random.Random(1).randbytes(50_000)
    )
    # Deliberately corrupt the middle of the first record.
    corrupt_member = bytearray(build_gzip_member(random_record, 6))
    corrupt_member[20_000:20_010] = bytes(10)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_member + LAYOUTS["sized"])
    assert (
        read_warc(spark, str(tmp_path)).filter("warc_type != 'response'").count() == 3
    )
    assert read_warc(spark, str(tmp_path), HEADER_COLUMNS).count() == 4
    assert read_warc(spark, str(tmp_path), ignoreCorruptFiles=True).isEmpty()
    with pytest.raises(Exception, match="not a readable archive"):
        read_warc(spark, str(tmp_path)).collect()


def test_predicate_pushdown_preserves_sql_semantics(spark, tmp_path, capsys):
    (tmp_path / "a.warc").write_bytes(LAYOUTS["plain"])
    records_df = read_warc(
        spark, str(tmp_path / "a.warc"), "warc_type string, size bigint"
    )
    expected_by_predicate = {
        "size >= 3": ["request"],
        "size != 4": ["request"],
        "NOT size <=> 3": ["metadata", "resource"],
        "size IS NULL AND warc_type LIKE 're%'": ["resource"],
        "warc_type NOT IN ('request', 'x')": ["metadata", "resource"],
        "size = 3 OR warc_type LIKE '%data'": ["metadata", "request"],
        "true": ["metadata", "request", "resource"],
    }
    for predicate, expected_types in expected_by_predicate.items():
        assert [
            warc_type for warc_type, _ in collect_sorted(records_df.filter(predicate))
        ] == expected_types, predicate
    records_df.filter("warc_type = 'request'").explain()
    assert "Filter (" not in capsys.readouterr().out


@pytest.mark.parametrize("level", [0, 1])
def test_splits_large_file_at_record_boundaries(spark, tmp_path, level):
    rng = random.Random(2)
    rows = [
        (n, rng.randbytes(100_000) + LAYOUTS["sized"] + NESTED_RECORD)
        for n in range(50)
    ]
    write_warc(
        make_df(spark, "n bigint, block binary", rows).coalesce(1),
        str(tmp_path),
        compressionLevel=level,
    )
    records_df = read_warc(spark, str(tmp_path), "n bigint, payload binary")
    assert (
        len(list(tmp_path.glob("*.offsets"))) == 1
        and collect_sorted(records_df) == rows
    )
    assert records_df.select(spark_partition_id()).distinct().count() >= 2


@pytest.mark.parametrize("least", [0, 1])
def test_deduplicates_payloads_with_revisit_records(spark, tmp_path, least):
    long_text = random_text(1, 200_000)
    nested_text = NESTED_RECORD.decode()
    pages = [
        (3, "http://a.invalid/\r\nWARC-Type: x", long_text),
        *[(2, None, long_text)] * 2,
        (None, "", long_text),
        (4, "é", nested_text),
        (5, "b", None),
        (6, "c", ""),
    ]
    archive_pages(
        with_conflicting_columns(make_df(spark, SCHEMAS["pages"], pages)),
        str(tmp_path),
        least,
    )
    assert collect_sorted(read_archived_pages(spark, str(tmp_path))) == [
        *(
            (page_id, *_payload_length_and_digest(long_text), "response", None)
            for page_id in (None, 2, 2)
        ),
        (3, *_payload_length_and_digest(long_text), "revisit", 2),
        (4, *_payload_length_and_digest(nested_text), "response", None),
        (5, *_payload_length_and_digest(""), "response", None),
        (
            6,
            *_payload_length_and_digest(""),
            *(("response", None) if least else ("revisit", 5)),
        ),
    ]
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.gz")
    )
    headers_by_page_id = {
        headers.get("page-id"): headers
        for _, headers, _ in scan_records(io.BytesIO(warc_bytes), 0, len(warc_bytes))
    }
    assert warc_bytes.count(long_text.encode()) == 3
    assert (
        headers_by_page_id["3"]["warc-refers-to"]
        == headers_by_page_id["2"]["warc-record-id"]
    )


def test_sample_pages_round_trip(spark, sample_dir):
    expected = sorted(
        (row["page_id"], *_payload_length_and_digest(row["html"]))
        for row in table(sample_dir, "pages")
    )
    assert [
        row[:3] for row in collect_sorted(jobs.page_archive(spark, sample_dir))
    ] == expected
