"""Test SimHash near-duplicate grouping against an all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from reelpulse.llm import jobs, simhash
from reelpulse.operators.components import union_roots
from tests.llm.samples import documents, random_text, read_corpus_texts
from tests.support import make_df, sort_rows, collect_sorted


def _fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[pos : pos + 4])
        for pos in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def _component_labels(fingerprints: list[int], max_distance: int) -> list[int]:
    """Return the smallest list index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        labels != (next_labels := np.where(adjacency, labels, len(values)).min(axis=1))
    ).any():
        labels = next_labels
    return labels.tolist()


def _expected_groups(rows: list[tuple]) -> list[tuple]:
    rows = sort_rows({row for row in rows if row[0] is not None})
    fingerprints = [_fingerprint(text) for _, text in rows]
    return sorted(
        (rows[i][0], fingerprints[i], rows[label][0])
        for i, label in enumerate(_component_labels(fingerprints, 4))
    )


@pytest.mark.parametrize("length", [1, 2, 3, 4, 5])
def test_four_bit_differences_match_a_key_and_pass_its_chain_filter(length):
    ring = simhash.SegmentRing(4)
    bit_positions = np.array(list(combinations(range(0, 64, 2), 4)), np.uint64)
    differences = (np.uint64(1) << bit_positions).sum(axis=1)
    passed = np.zeros(len(differences), bool)
    for start, mask in ring.keys(length):
        bit_counts = [
            np.bitwise_count(differences & np.uint64(chain))
            for chain in ring.chains(start)
        ]
        passed |= (differences & np.uint64(mask) == 0) & (
            np.array(bit_counts).T <= range(5)
        ).all(axis=1)
    assert passed.all()
    assert [ring.key_length(10**power) for power in (3, 10, 12)] == [3, 4, 5]


@pytest.mark.parametrize(
    "distance, block_size", [(4, 2048), (4, 16), (1, 16), (6, 2048)]
)
def test_spanning_edges_yield_same_components_as_all_pairs(spark, distance, block_size):
    rng = random.Random(distance)
    fingerprints = {0, 2**64 - 1}
    fingerprints |= {rng.getrandbits(17) << 40 for _ in range(400)}
    while len(fingerprints) < 1200:
        flipped_bits = rng.sample(
            range(64), rng.choice([distance, distance, distance + 1])
        )
        fingerprints.add(
            rng.choice(sorted(fingerprints)) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_fingerprints = (
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = make_df(spark, "fingerprint bigint", zip(signed_fingerprints))
    edges = collect_sorted(
        simhash.find_spanning_edges(
            fingerprints_df, simhash.SegmentRing(distance), block_size
        )
    )
    edge_indices = np.array(
        [[signed_fingerprints.index(vertex) for vertex in edge] for edge in edges]
    )
    assert union_roots(np.arange(1200), edge_indices).tolist() == _component_labels(
        list(fingerprints), distance
    )


def test_edge_case_groups_match_reference(spark, either_join):
    long_text = random_text(1, 50_000)
    rows = [
        *(
            (5, None),
            (4, ""),
            (6, " \n"),
            (None, long_text),
            (7, "A b"),
            (8, "a\tB"),
            (9, "É"),
            (10, "é"),
        ),
        *(
            (12, long_text),
            (-2, long_text + " more"),
            (12, long_text),
            (13, random_text(2, 9)),
            (13, random_text(3, 9)),
        ),
        *((doc_id, "a b c d e f") for doc_id in range(100, 400)),
    ]
    actual = collect_sorted(simhash.group_near_duplicates(documents(spark, rows)))
    assert sorted(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ) == _expected_groups(rows)


def test_sample_corpus_groups_match_reference(spark, sample_dir):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in _expected_groups(
            read_corpus_texts(sample_dir)
        )
    ]
    assert collect_sorted(jobs.near_duplicates(spark, sample_dir)) == expected
