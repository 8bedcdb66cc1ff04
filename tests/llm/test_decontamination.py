"""Decontamination tests: alignment against reference Smith-Waterman, and end-to-end detection."""

import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelpulse.llm import jobs
from reelpulse.llm.alignment import compute_local_alignments
from reelpulse.llm.decontamination import find_benchmark_matches
from tests.llm.samples import (
    documents,
    random_text,
    table,
    read_corpus_texts,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=15)


def _reference_alignment_score(query: list[int], passage: list[int]) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(query) + 1)]
    for i, query_word in enumerate(query):
        for j, passage_word in enumerate(passage):
            diagonal = scores[i][j] + (2 if query_word == passage_word else -1)
            gap = max(scores[i][j + 1], scores[i + 1][j]) - 1
            scores[i + 1][j + 1] = max(0, diagonal, gap)
    return max(map(max, scores))


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=5))
def test_alignments_match_reference_implementation(pairs):
    actual = compute_local_alignments(*map(pa.array, zip(*pairs, strict=True)))
    for (query, passage), score, start, end in zip(pairs, *actual, strict=True):
        assert (
            score
            == _reference_alignment_score(query, passage)
            == _reference_alignment_score(query, passage[start:end])
        )


def test_finds_exact_edited_and_high_frequency_copies(spark, either_join):
    item = random_text(1, 40).split()
    frequent_item = random_text(2, 20)
    long_item = random_text(3, 640).split()
    with_substitutions = [
        "zz" if n % 4 == 3 and n < 39 else word for n, word in enumerate(item)
    ]
    with_gaps = [*item[:10], "zz", "zz", *item[10:25], *item[26:]]
    rows = [
        *((1, None), (2, ""), (None, " ".join(item)), (3, random_text(9, 500))),
        *[(4, f"{random_text(8, 100_000)} {', '.join(item).upper()}!")] * 2,
        *(
            (5, " ".join(with_substitutions)),
            (6, " ".join(with_gaps)),
            (7, " ".join(item[:20])),
        ),
        *(
            (8, " ".join(item[:19])),
            (9, " ".join(item[::-1])),
            (10, " ".join(long_item[128:192])),
        ),
        *((n, f"{random_text(n, 5)} {frequent_item}") for n in range(100, 400)),
    ]
    items = [
        (1, " ".join(item)),
        *[(2, frequent_item)] * 2,
        (3, " ".join(long_item)),
        (4, None),
        (5, "zz zz"),
    ]
    items = with_conflicting_columns(
        make_df(spark, "item_id bigint, text string", [*items, (None, frequent_item)])
    )
    assert collect_sorted(find_benchmark_matches(documents(spark, rows), items)) == [
        (4, 1, 1.0, 100_000, 100_040),
        (5, 1, pytest.approx(53 / 80), 0, 40),
        (6, 1, pytest.approx(75 / 80), 0, 41),
        (7, 1, 0.5, 0, 20),
        (10, 3, 1.0, 0, 64),
        *((n, 2, 1.0, 5, 25) for n in range(100, 400)),
    ]


def test_finds_edited_copy_in_hundreds_of_documents(spark):
    item = random_text(1, 40).split()
    # Synthetic edits: replace every fourth word.
    edited = " ".join("zz" if n % 4 == 2 else word for n, word in enumerate(item))
    docs = documents(
        spark, [(n, f"{random_text(n, n, 'klmnop')} {edited}") for n in range(500)]
    )
    items = make_df(spark, "item_id bigint, text string", [(1, " ".join(item))])
    assert collect_sorted(find_benchmark_matches(docs, items)) == [
        (n, 1, 0.625, n, n + 40) for n in range(500)
    ]


def test_finds_passage_of_long_item_at_any_offset(spark):
    item = [f"w{n}" for n in range(128)]
    # Synthetic edits: replace every fourth word.
    edited = ["zz" if n % 4 == 2 else word for n, word in enumerate(item[17:81])]
    rows = [(n, item[n : n + 32]) for n in range(97)]
    rows += [(100, item[33:95]), (101, edited), (102, item[50:81])]
    docs = documents(spark, [(n, " ".join(words)) for n, words in rows])
    items = make_df(spark, "item_id bigint, text string", [(1, " ".join(item))])
    assert collect_sorted(find_benchmark_matches(docs, items)) == [
        *((n, 1, 0.5, 0, 32) for n in range(97)),
        (100, 1, 62 / 64, 0, 62),
        (101, 1, 0.625, 0, 64),
    ]


def test_seeded_search_matches_brute_force_alignment(spark):
    rng = random.Random(1)
    items = [
        [f"w{rng.randrange(200)}" for _ in range(size)]
        for size in (3, 9, 16, 40, 64, 70)
    ]
    # Synthetic edits: evenly spaced first, then random.
    copies = []
    for item in items:
        copies.append(["zz" if n % 3 == 2 else word for n, word in enumerate(item)])
        copies.append([word for n, word in enumerate(item) if n % 3 != 2])
        copies.append(" zz ".join(item).split())
        for keep_weight in range(2, 10):
            edits = (
                rng.choice([word] * keep_weight + ["", "zz", f"zz {word}"])
                for word in item
            )
            copies.append(" ".join(edits).split())
    expected = []
    for (doc_id, copy), (item_id, item) in product(enumerate(copies), enumerate(items)):
        size = len(item) if len(item) <= 64 else len(item) // 2
        score = max(
            _reference_alignment_score(item[n : n + size], copy)
            for n in range(len(item) - size + 1)
        )
        if score >= max(size, 2 * min(size, 8)):
            expected.append((doc_id, item_id, score / (2 * size)))
    rows = [
        (n, " ".join(["pad"] * rng.randrange(600) + copy))
        for n, copy in enumerate(copies)
    ]
    items_df = make_df(
        spark, "item_id bigint, text string", list(enumerate(map(" ".join, items)))
    )
    actual = collect_sorted(find_benchmark_matches(documents(spark, rows), items_df))
    assert expected and [row[:3] for row in actual] == expected


def test_finds_exactly_the_injected_items_in_sample_corpus(spark, sample_dir):
    def normalize(text: str) -> str:
        return " ".join(
            "".join(c if c.isalnum() else " " for c in text.lower()).split()
        )

    items = {
        row["item_id"]: normalize(row["text"]) for row in table(sample_dir, "benchmark")
    }
    docs = [(doc_id, normalize(text)) for doc_id, text in read_corpus_texts(sample_dir)]
    expected = [
        (doc_id, n) for doc_id, text in docs for n in sorted(items) if items[n] in text
    ]
    actual = collect_sorted(jobs.benchmark_leaks(spark, sample_dir))
    assert expected and [row[:2] for row in actual] == expected
