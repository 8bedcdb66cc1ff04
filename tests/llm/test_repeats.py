"""Test suffix sorting and substring deduplication against brute-force references."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelpulse.llm import jobs, repeats
from reelpulse.llm.suffix_array import DIFFERENCE_COVER, PERIOD, iter_sorted_buckets
from tests.llm.samples import documents, random_text, read_corpus_texts
from tests.support import sort_rows, collect_sorted


def _brute_force(rows: list[tuple], window: int) -> list[tuple]:
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ]
    first_seen = {}
    for doc_id, content in encoded_docs:
        for pos in range(len(content) - window + 1):
            substring = content[pos : pos + window]
            first_seen[substring] = min(
                first_seen.get(substring, (doc_id, pos)), (doc_id, pos)
            )
    results = []
    for doc_id, content in encoded_docs:
        duplicate_mask = bytearray(len(content))
        for pos in range(len(content) - window + 1):
            if first_seen[content[pos : pos + window]] < (doc_id, pos):
                duplicate_mask[pos : pos + window] = b"x" * window
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append((doc_id, len(content), deduplicated, spans))
    return sort_rows(results)


def _found(spark, rows: list[tuple], window: int) -> list[tuple]:
    result_df = repeats.remove_duplicate_substrings(documents(spark, rows), window)
    return collect_sorted(result_df.select("doc_id", "n_bytes", "kept", "spans"))


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"\0", b"a", b"ab", b"\xffa\0"]), st.integers(1, 150)
        ),
        max_size=6,
    ),
    st.sampled_from([1, 20, 1000]),
)
def test_sorts_suffixes_with_long_common_prefixes(runs, bucket_size):
    text = b"".join(pattern * repeat_count for pattern, repeat_count in runs)
    buckets = iter_sorted_buckets(
        np.frombuffer(text, np.uint8), np.arange(len(text)), bucket_size
    )
    assert [pos for bucket in buckets for pos in bucket] == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )


@pytest.mark.parametrize("window", [100, 9])
def test_removes_only_previously_seen_substrings_in_edge_cases(spark, window):
    passage = random_text(1, 60)
    ascii_text = random_text(2, 40, "abcdefgh")
    rows = [
        *(
            (5, None),
            (6, ""),
            (None, passage),
            (7, "a" * 100),
            (8, "b" * 101),
            (9, "ab" * 50_000),
        ),
        *(
            (12, passage + "!"),
            (-3, f"{random_text(3, 9)} {passage}"),
            (13, f"{passage} 𝔸 {passage}"),
        ),
        *(
            (20, ascii_text),
            (21, ascii_text[:99]),
            (22, ascii_text[50:150]),
            (23, ascii_text[:60]),
            (24, ascii_text[60:120]),
        ),
        *[(30, random_text(4, 50))] * 2,
        *(
            (31, random_text(5, 30)),
            (31, random_text(6, 40) + passage),
            (32, "\0" * 99),
            (33, "\0" * 150),
        ),
        (40, random_text(7, 30_000) + random_text(7, 15_000)),
    ]
    assert _found(spark, rows, window) == _brute_force(rows, window)


def test_finds_duplicates_when_hot_keys_are_split(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_PROBED", 1)
    small_batch_spark = spark.newSession()
    small_batch_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [
        (
            n,
            f"{random_text(n % 90, 12)} {random_text(999, 50)} {random_text(n % 70, 12)}",
        )
        for n in range(200)
    ]
    assert len(repeats._find_hot_keys(documents(small_batch_spark, rows), 100))
    assert _found(small_batch_spark, rows, 100) == _brute_force(rows, 100)


def test_sample_corpus_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert collect_sorted(jobs.repeated_passages(spark, data_dir)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, deduplicated, spans in _brute_force(
            read_corpus_texts(data_dir), 100
        )
    ]
