"""Near-duplicate detection using SimHash and the pigeonring filter (Qin and Xiao, 2018).

Fingerprints are split into a ring of ``d + 1`` segments. For any pair within Hamming distance
``d``, some segment starts a chain whose first ``n`` segments differ in fewer than ``n`` bits, for
every ``n``. Chain prefixes serve as blocking keys: each allocation of the error budget to
half-segments leaves a mask of bits that must match. Within a bucket of fingerprints that match
under a mask, the chain is checked segment by segment, and only pairs that stay within the budget
get the full Hamming distance check. Identical fingerprints are deduplicated first, and tasks emit
a spanning forest of the edges they find rather than every matching pair.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

from reelpulse.functions.columns import prevent_inlining
from reelpulse.llm.arrays import Batches, mark_run_starts, map_batches, get_run_offsets
from reelpulse.llm.documents import split_on_whitespace, select_versioned_texts
from reelpulse.operators.components import union_roots, with_component
from reelpulse.operators.sizing import materialize_with_join_hint
from reelpulse.operators.skew import broadcast_or_salted_join
from reelpulse.session import stored

FINGERPRINT_BITS = 64
# Keys cover a minimum number of segments, and more if unrelated fingerprints would overfill buckets.
_LEAST_KEY_SEGMENTS, _USUAL_BUCKET = 3, 64
# Bucket sizes are estimated from a 1-in-N sample. This affects only partitioning, not the results.
_PROBED = 32
_EDGES_PER_BATCH = 2**18


@dataclass(frozen=True)
class SegmentRing:
    """The segment layout used to find fingerprints within Hamming distance ``distance``."""

    distance: int

    def __post_init__(self):
        if not 0 <= self.distance < FINGERPRINT_BITS // 2:
            raise ValueError(
                f"the distance must be from 0 to {FINGERPRINT_BITS // 2 - 1} bits"
            )

    @property
    def segments(self) -> int:
        """The number of segments: the maximum Hamming distance plus one."""
        return self.distance + 1

    def halves(self, start: int) -> list[int]:
        """Return the bitmasks of all half-segments in ring order, beginning at segment ``start``."""
        num_halves = 2 * self.segments
        masks = [
            2 ** (FINGERPRINT_BITS * (n + 1) // num_halves)
            - 2 ** (FINGERPRINT_BITS * n // num_halves)
            for n in range(num_halves)
        ]
        return masks[2 * start :] + masks[: 2 * start]

    def chains(self, start: int) -> list[int]:
        """Return the bitmasks of chains beginning at ``start``, from one segment to the full ring."""
        return list(accumulate(self.halves(start)))[1::2]

    def keys(self, length: int) -> list[tuple[int, int]]:
        """Return ``(start, mask)`` for each chain of ``length`` segments and each budget allocation.

        The mask selects the bits that must match.
        """
        return [
            (
                start,
                self.chains(start)[length - 1]
                - sum(self.halves(start)[n] for n in excluded_halves),
            )
            for start in range(self.segments)
            for excluded_halves in combinations(range(2 * length), length - 1)
            if all(half >= 2 * budget for budget, half in enumerate(excluded_halves, 1))
        ]

    def key_length(self, num_fingerprints: int) -> int:
        """Choose the number of segments per key for the input size. Every length finds all edges."""
        lengths = range(_LEAST_KEY_SEGMENTS, self.segments)
        bits_per_half = FINGERPRINT_BITS / (2 * self.segments)
        sufficient_lengths = (
            n
            for n in lengths
            if num_fingerprints <= _USUAL_BUCKET * 2 ** (bits_per_half * (n + 1))
        )
        return next(sufficient_lengths, self.segments)


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the component's minimum ``doc_id``.
    Two fingerprints share an edge if they differ in at most ``max_distance`` bits. Texts with no
    words all have the same fingerprint and are clustered together. Duplicate rows produce one
    result, different texts with the same ID produce one each, and rows with a null ID are dropped.
    """
    doc_fingerprints = stored(fingerprints(docs, shingle_words), "fingerprints")
    id_range_aggs = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    distinct_fingerprints = stored(
        doc_fingerprints.groupBy("fingerprint").agg(*id_range_aggs),
        "distinct-fingerprints",
    )
    edges = stored(
        find_spanning_edges(
            distinct_fingerprints.select("fingerprint"), SegmentRing(max_distance)
        ),
        "links",
    )
    endpoints = edges.select(explode(array("a", "b")).alias("fingerprint"))
    matched_fingerprints = endpoints.union(
        distinct_fingerprints.filter("first < last").select("fingerprint")
    ).distinct()
    members = stored(
        with_component(
            distinct_fingerprints.join(
                matched_fingerprints.hint("merge"), "fingerprint"
            ),
            "fingerprint",
            edges,
        ),
        "members",
    )
    min_doc_ids = members.groupBy("component").agg(F.min("first").alias("least"))
    labelled = broadcast_or_salted_join(members, min_doc_ids, "component", lit(48))
    component_ids = stored(labelled.select("fingerprint", "least"), "groups")
    return broadcast_or_salted_join(
        doc_fingerprints, component_ids, "fingerprint", lit(48), "left"
    ).select("doc_id", "fingerprint", coalesce("least", "doc_id").alias("component_id"))


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each document's ``doc_id`` and SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split on
    ASCII whitespace, only A-Z is lowercased, and every occurrence of a shingle counts. A text
    shorter than ``shingle_words`` is a single shingle, and a text with no words gets zero.
    """
    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    num_shingles = greatest(size("words") - shingle_words + 1, lit(1))
    word_cols = [f"word{position}" for position in range(shingle_words)]
    shifted_words = [
        F.slice("words", start, num_shingles).alias(name)
        for start, name in enumerate(word_cols, 1)
    ]
    shingle_hash = when(col("word0").isNotNull(), xxhash64(concat_ws(" ", *word_cols)))
    # Each 64-bit sum packs the counts for two bit positions, one in each 32-bit half.
    packed_counts = [
        F.sum(shiftrightunsigned("hash", bit).bitwiseAND(2**32 + 1))
        for bit in range(32)
    ]

    def compute_majority_bit(bit: int) -> Column:
        votes = shiftright(col("tallies")[bit % 32], bit // 32 * 32).bitwiseAND(
            2**32 - 1
        )
        return shiftleft((2 * votes > col("shingles")).cast("bigint"), bit)

    fingerprint = coalesce(
        reduce(
            lambda a, b: a.bitwiseOR(b),
            map(compute_majority_bit, range(FINGERPRINT_BITS)),
        ),
        lit(0),
    )
    return (
        select_versioned_texts(docs)
        .select(
            "doc_id",
            "version",
            prevent_inlining(split_on_whitespace(lowercase_text)).alias("words"),
        )
        .select("doc_id", "version", inline_outer(arrays_zip(*shifted_words)))
        .select("doc_id", "version", shingle_hash.alias("hash"))
        .groupBy("doc_id", "version")
        .agg(count("hash").alias("shingles"), array(*packed_counts).alias("tallies"))
        .select("doc_id", fingerprint.alias("fingerprint"))
    )


def find_spanning_edges(
    distinct_fingerprints: DataFrame, ring: SegmentRing, block_size: int = 2048
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the full similarity graph.

    To handle skew, buckets larger than two blocks are split into tiles, one per pair of blocks,
    which can be processed by separate tasks.
    """
    starts, masks = zip(
        *ring.keys(ring.key_length(distinct_fingerprints.count())), strict=True
    )
    signed_masks = array(
        *(lit(mask - 2 * (mask & 2**63)).cast("bigint") for mask in masks)
    )
    keyed = distinct_fingerprints.select(
        "fingerprint", posexplode(signed_masks).alias("table", "mask")
    ).select(
        "fingerprint", "table", col("fingerprint").bitwiseAND(col("mask")).alias("key")
    )
    skewed_buckets = (
        keyed.filter(pmod(F.hash("fingerprint"), lit(_PROBED)) == 0)
        .groupBy("table", "key")
        .agg(ceil(count("*") * _PROBED / block_size).alias("blocks"))
        .filter("blocks > 2")
    )
    block_id = pmod(xxhash64("fingerprint"), col("blocks"))
    tile_ids = transform(
        array_remove(sequence(lit(0), col("blocks") - 1), block_id),
        lambda other_id: least(block_id, other_id) * col("blocks")
        + greatest(block_id, other_id),
    )
    buckets = (
        keyed.join(
            materialize_with_join_hint(skewed_buckets, lit(64)),
            ["table", "key"],
            "left",
        )
        .withColumn("tile", explode(coalesce(tile_ids, array(lit(0)))))
        .select("key", "table", "tile", "fingerprint")
        .repartition("key", "table", "tile")
        .sortWithinPartitions("key", "table", "tile")
    )
    chains = np.array([ring.chains(start) for start in starts], np.uint64).T
    return map_batches(
        buckets, partial(_build_spanning_forests, chains=chains), "a bigint, b bigint"
    ).distinct()


def _build_spanning_forests(
    batches: Batches, chains: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield forests for complete buckets, buffering the last as it may continue in the next batch."""
    pending_rows = None
    for batch in batches:
        rows = (
            batch if pending_rows is None else pa.concat_batches([pending_rows, batch])
        )
        run_starts = [
            mark_run_starts(rows[name].to_numpy()) for name in ("key", "table", "tile")
        ]
        offsets = get_run_offsets(np.any(run_starts, axis=0))
        pending_rows = rows[int(offsets[-2]) :]
        yield _build_spanning_forest(rows, offsets[:-1], chains)
    if pending_rows is not None:
        yield _build_spanning_forest(
            pending_rows, np.array([0, len(pending_rows)]), chains
        )


def _build_spanning_forest(
    rows: pa.RecordBatch, offsets: np.ndarray, chains: np.ndarray
) -> pa.RecordBatch:
    """Build a spanning forest of the matching fingerprints in each bucket.

    Each fingerprint is compared with the one ``gap`` rows ahead in its bucket, for every gap.
    """
    simhashes = rows["fingerprint"].to_numpy()
    table_ids = rows["table"].to_numpy()
    bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
    roots = active_rows = np.arange(offsets[-1])
    edges, num_pending, gap = [], 0, 1
    while len(active_rows := active_rows[active_rows + gap < bucket_ends[active_rows]]):
        candidates = active_rows[roots[active_rows] != roots[active_rows + gap]]
        diff_bits = (simhashes[candidates] ^ simhashes[candidates + gap]).view(
            np.uint64
        )
        # The last chain covers the whole ring, so it is the full Hamming distance check.
        for budget, chain in enumerate(chains[1:], 1):
            within_budget = (
                np.bitwise_count(diff_bits & chain[table_ids[candidates]]) <= budget
            )
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        edges.append(np.column_stack([candidates, candidates + gap]))
        num_pending = num_pending + len(candidates)
        gap = gap + 1
        if num_pending >= min(_EDGES_PER_BATCH, len(roots)):
            roots = union_roots(roots, np.concatenate(edges))
            edges = []
            num_pending = 0
    if edges:
        roots = union_roots(roots, np.concatenate(edges))
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    endpoints = np.sort([simhashes[roots[non_roots]], simhashes[non_roots]], axis=0)
    return pa.record_batch({"a": endpoints[0], "b": endpoints[1]})
