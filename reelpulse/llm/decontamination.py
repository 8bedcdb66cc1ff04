"""Benchmark decontamination: detect exact and edited copies of test items in training text.

After its first word, an alignment gains points only from links: pairs of matching words with at
most one edit between them. The items' links are represented as skip-grams (bigrams with an optional
gap) and counted across the corpus. Each item's most frequent skip-grams are pruned, but never
enough to form a match on their own, and the rest become its seeds. Every match must therefore get
its remaining points from seeds, and all passages with enough seed hits are scored by Smith-Waterman
alignment. The counts affect only the number of candidates, never the results. A fixed-size Bloom
filter discards skip-grams that occur in no item.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_set,
    dense_rank,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from reelpulse.llm.alignment import EDIT, MATCH, align_batches
from reelpulse.llm.arrays import (
    MULTIPLIER,
    Batches,
    lengths_to_offsets,
    mark_run_starts,
    to_list_array,
    map_batches,
    mix64,
    offsets_to_parent_indices,
    ranges,
    get_run_offsets,
    slice_text_batches,
)
from reelpulse.llm.documents import drop_null_doc_ids, sanitize_text
from reelpulse.llm.words import DIGIT, LETTER, MARK, Words
from reelpulse.operators.skew import broadcast_or_salted_join
from reelpulse.session import stored

# Longer items are split evenly into parts. Any window of a part's length can match on its own.
PIECE_WORDS = 64
# A match must score as much as this many matching words, or the whole piece if that is shorter.
MIN_WORDS = 8
# Passage stride and overlap, in words. The overlap covers the longest possible alignment.
_STRETCH = 256
_REACH = PIECE_WORDS + PIECE_WORDS * MATCH // EDIT
# Allowed distances between a skip-gram's words. Beyond these, edit costs cancel the match score.
_SKIPGRAM_DISTANCES = (1, 2)
# Score that a match must get from seeds. Random hits rarely add up to this much.
_SEED_SCORE = 3 * MATCH


@dataclass(frozen=True)
class GramFilter:
    """A blocked Bloom filter of at most 32 MiB. Each n-gram sets three bits in one slot."""

    slots: np.ndarray

    SHIFTS, MOST_SLOTS = (58, 52, 46), 2**22

    @classmethod
    def of(cls, grams: DataFrame) -> "GramFilter":
        """Build a filter from the ``gram`` column, with no false negatives at any input size."""
        size = min(cls.MOST_SLOTS, 4 << grams.count().bit_length())
        bits = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(gram, {n})))" for n in cls.SHIFTS
        )
        slot = col("gram").bitwiseAND(size - 1).alias("slot")
        slot_masks = grams.groupBy(slot).agg(bit_or(expr(bits)).alias("bits")).toArrow()
        slots = np.zeros(size, np.uint64)
        slots[slot_masks["slot"].to_numpy()] = (
            slot_masks["bits"].to_numpy().view(np.uint64)
        )
        return cls(slots)

    def passing(self, grams: np.ndarray) -> np.ndarray:
        """Return the indices of the n-grams that may be in the filter."""
        slots = self.slots[(grams & np.uint64(len(self.slots) - 1)).view(np.int64)]
        indices = np.flatnonzero(slots)
        for shift in self.SHIFTS:
            indices = indices[
                (slots[indices] >> (grams[indices] >> shift & 63)) & 1 == 1
            ]
        return indices


def find_benchmark_matches(
    docs: DataFrame, items: DataFrame, min_score: float = 0.5, min_words: int = 3
) -> DataFrame:
    """Return one row per document and matching item in ``items`` (``item_id``, ``text``).

    Words are lowercased runs of letters and digits. A matching word scores two points and an edit
    costs one. ``score`` is the best alignment's points as a fraction of an exact match's, so the
    default accepts half of an item, or all of it with a third of the words replaced. ``start_word``
    and ``end_word`` (exclusive) locate the alignment in the document. An item longer than
    ``PIECE_WORDS`` words gets the score of its best window, which may start at any word.

    Every match with enough points is found, regardless of edit positions or how often it occurs.
    Items with fewer than ``min_words`` words never match. Rows with the same id count as one, and
    rows with a null id are dropped.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2, the words of one link")
    texts = (
        drop_null_doc_ids(docs)
        .select(col("doc_id").cast("bigint"), sanitize_text())
        .withColumn("text_id", xxhash64("doc_id", "text"))
    )
    item_texts = items.select(col("item_id").cast("bigint"), sanitize_text()).dropna()
    min_points = greatest(
        floor(min_score * MATCH * col("words")), MATCH * least("words", lit(MIN_WORDS))
    )
    item_pieces = stored(
        map_batches(
            item_texts,
            partial(_pieces, min_words=min_words),
            "item_id bigint, piece array<int>, words int",
        ).withColumns(
            {"piece_id": xxhash64("piece", "words"), "least_points": min_points}
        ),
        "item-pieces",
    )
    pieces = item_pieces.drop("item_id").dropDuplicates(["piece_id"])
    candidates = stored(
        _find_candidates(texts, stored(_select_seeds(pieces, texts), "seeds")),
        "candidates",
    )
    pairs = broadcast_or_salted_join(
        candidates, pieces, "piece_id", 64 + 4 * F.size("piece")
    ).join(_extract_passages(texts, candidates).hint("merge"), ["text_id", "offset"])
    matches = (
        _align_windows(pairs.drop("text_id"))
        .withColumn("score", col("points") / (MATCH * col("words")))
        .filter(col("score") >= min_score)
    )
    scored_span = struct(
        "score",
        (col("offset") + col("start")).alias("start_word"),
        (col("offset") + col("end")).alias("end_word"),
    )
    item_lookup = item_pieces.select("piece_id", "item_id")
    return (
        broadcast_or_salted_join(
            stored(matches, "copies"), item_lookup, "piece_id", lit(48)
        )
        .groupBy("doc_id", "item_id")
        .agg(F.max(scored_span).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def _select_seeds(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Select the seeds that occur in the corpus, with their ``gain`` and the total ``needed``.

    An alignment has at most one skip-gram ending at each position (``place``) of a piece, so
    pruning all skip-grams at a position loses at most one word's points.
    """
    schema = (
        "piece_id bigint, least_points bigint, place bigint, gram bigint, gain bigint"
    )
    skipgrams = stored(map_batches(pieces, _extract_piece_skipgrams, schema), "links")
    count_fn = partial(_count_skipgrams, wanted=GramFilter.of(skipgrams))
    partial_counts = map_batches(
        texts.select("text"), count_fn, "gram bigint, hits bigint"
    )
    counts = stored(
        partial_counts.groupBy("gram")
        .agg(F.sum("hits").alias("hits"))
        .join(skipgrams.groupBy("gram").count(), "gram")
        .select("gram", (col("hits") * col("count")).alias("pairs")),
        "gram-counts",
    )
    frequency_window = Window.partitionBy("piece_id").orderBy(desc("pairs"), "place")
    min_skipgram_points = col("least_points") - MATCH
    n_pruned = greatest(floor((min_skipgram_points - _SEED_SCORE) / MATCH), lit(0))
    return (
        broadcast_or_salted_join(skipgrams, counts, "gram", lit(48))
        .repartition("piece_id")
        .withColumn(
            "pairs", F.sum("pairs").over(Window.partitionBy("piece_id", "place"))
        )
        .withColumn("rank", dense_rank().over(frequency_window))
        .filter(col("rank") > n_pruned)
        .select(
            "gram",
            "piece_id",
            "gain",
            (min_skipgram_points - MATCH * n_pruned).alias("needed"),
        )
    )


def _find_candidates(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Pair each passage (``text_id``, ``offset``) with every ``piece_id`` sharing enough seeds."""
    hits = map_batches(
        texts.select("text_id", "text"),
        partial(_find_seed_hits, seeds=GramFilter.of(seeds)),
        "text_id bigint, offset bigint, grams array<bigint>",
    ).select("text_id", "offset", explode("grams").alias("gram"))
    return (
        broadcast_or_salted_join(hits, seeds, "gram", lit(64))
        .groupBy("text_id", "offset", "piece_id", "needed")
        .agg(F.sum("gain").alias("gain"))
        .filter("gain >= needed")
        .select("text_id", "offset", "piece_id")
    )


def _extract_passages(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the encoded words of each candidate passage."""
    offsets_by_text = candidates.groupBy("text_id").agg(
        collect_set("offset").alias("offsets")
    )
    return map_batches(
        broadcast_or_salted_join(
            texts, offsets_by_text, "text_id", 64 + 8 * F.size("offsets")
        ),
        _slice_passages,
        "doc_id bigint, text_id bigint, offset bigint, passage array<int>",
    )


def _align_windows(pairs: DataFrame) -> DataFrame:
    """Align each window of a piece, prefiltering on the whole piece's score (an upper bound)."""
    candidates = _align_pairs(
        pairs.withColumns({"whole": col("piece"), "text": col("passage")})
    )
    window_starts = sequence(lit(1), F.size("whole") - col("words") + 1)
    return _align_pairs(
        candidates.withColumn("first", explode(window_starts))
        .withColumns(
            {"piece": F.slice("whole", "first", "words"), "passage": col("text")}
        )
        .drop("whole", "text", "first", "points", "start", "end")
    )


def _align_pairs(pairs: DataFrame) -> DataFrame:
    """Replace ``piece`` and ``passage`` with their alignment; drop rows below ``least_points``."""
    schema = f"{pairs.drop('piece', 'passage').schema.toDDL()}, points int, start int, end int"
    return map_batches(pairs, align_batches, schema).filter("points >= least_points")


class _EncodedTexts:
    """A batch of texts with each word encoded as an integer hash."""

    def __init__(self, texts: pa.Array):
        words = Words.of(pc.utf8_lower(texts), LETTER | MARK | DIGIT)
        self.words = (words.hashes() >> 33).astype(np.int32)
        self.bounds = words.bounds

    def found(self, wanted: GramFilter) -> tuple[np.ndarray, ...]:
        """Return the text index, word offset and hash of each skip-gram that passes the filter."""
        parts = []
        for distance in _SKIPGRAM_DISTANCES:
            grams = _hash_skipgrams(
                self.words[:-distance], self.words[distance:], distance
            )
            hit_idx = wanted.passing(grams)
            text_idx = np.searchsorted(self.bounds, hit_idx, "right") - 1
            in_bounds = hit_idx + distance < self.bounds[text_idx + 1]
            text_idx = text_idx[in_bounds]
            hit_idx = hit_idx[in_bounds]
            parts.append(
                (
                    text_idx,
                    hit_idx - self.bounds[text_idx],
                    grams[hit_idx].view(np.int64),
                )
            )
        return tuple(map(np.concatenate, zip(*parts, strict=True)))


def _hash_skipgrams(first: np.ndarray, second: np.ndarray, distance: int) -> np.ndarray:
    """Hash pairs of words that are ``distance`` positions apart in a document."""
    packed = first.astype(np.uint64) << 33 | second.astype(np.uint64) << 2 | distance
    return mix64(packed * MULTIPLIER)


def _gather_ranges(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    lengths = np.maximum(ends - starts, 0)
    return to_list_array(values[ranges(starts, lengths)], lengths_to_offsets(lengths))


def _pieces(batches: Batches, min_words: int) -> Iterator[pa.RecordBatch]:
    """Split items into overlapping pieces.

    A piece is one part of length ``words`` plus the next, covering all windows starting in the first.
    """
    for batch in slice_text_batches(batches):
        texts = _EncodedTexts(batch["text"])
        n_words = np.diff(texts.bounds)
        n_parts = np.where(n_words >= min_words, -(-n_words // PIECE_WORDS), 0)
        item_idx, part_idx = offsets_to_parent_indices(
            lengths_to_offsets(n_parts)
        ), ranges(np.zeros_like(n_parts), n_parts)
        starts, part_ends, ends = (
            texts.bounds[item_idx] + n_words[item_idx] * boundary // n_parts[item_idx]
            for boundary in (
                part_idx,
                part_idx + 1,
                np.minimum(part_idx + 2, n_parts[item_idx]),
            )
        )
        yield pa.record_batch(
            {
                "item_id": batch["item_id"].take(item_idx),
                "piece": _gather_ranges(texts.words, starts, ends),
                "words": (part_ends - starts).astype(np.int32),
            }
        )


def _extract_piece_skipgrams(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch["piece"].flatten().to_numpy()
        lengths = pc.list_value_length(batch["piece"]).to_numpy()
        piece_idx = offsets_to_parent_indices(lengths_to_offsets(lengths))
        positions = ranges(np.zeros_like(lengths), lengths)
        for piece_distance, text_distance in product(_SKIPGRAM_DISTANCES, repeat=2):
            end_idx = np.flatnonzero(positions >= piece_distance)
            yield pa.record_batch(
                {
                    "piece_id": batch["piece_id"].take(piece_idx[end_idx]),
                    "least_points": batch["least_points"].take(piece_idx[end_idx]),
                    "place": positions[end_idx],
                    "gram": _hash_skipgrams(
                        words[end_idx - piece_distance], words[end_idx], text_distance
                    ).view(np.int64),
                    "gain": np.full(
                        len(end_idx),
                        MATCH - EDIT * (max(piece_distance, text_distance) - 1),
                    ),
                }
            )


def _count_skipgrams(batches: Batches, wanted: GramFilter) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        grams = [
            _EncodedTexts(part["text"]).found(wanted)[2]
            for part in slice_text_batches([batch])
        ]
        yield pa.record_batch(
            [*np.unique(np.concatenate(grams), return_counts=True)], ["gram", "hits"]
        )


def _find_seed_hits(batches: Batches, seeds: GramFilter) -> Iterator[pa.RecordBatch]:
    """Yield the distinct seeds in each passage. A seed in an overlap counts for both passages."""
    for batch in slice_text_batches(batches):
        text_idx, positions, grams = _EncodedTexts(batch["text"]).found(seeds)
        passage_idx, local_offsets = np.divmod(positions, _STRETCH)
        in_overlap = (passage_idx > 0) & (local_offsets < _REACH)
        text_idx = np.append(text_idx, text_idx[in_overlap])
        grams = np.append(grams, grams[in_overlap])
        passage_idx = np.append(passage_idx, passage_idx[in_overlap] - 1)
        order = np.lexsort((grams, passage_idx, text_idx))
        is_new_passage = mark_run_starts(text_idx[order]) | mark_run_starts(
            passage_idx[order]
        )
        is_distinct = is_new_passage | mark_run_starts(grams[order])
        yield pa.record_batch(
            {
                "text_id": batch["text_id"].take(text_idx[order[is_new_passage]]),
                "offset": passage_idx[order[is_new_passage]] * _STRETCH,
                "grams": to_list_array(
                    grams[order[is_distinct]],
                    get_run_offsets(is_new_passage[is_distinct]),
                ),
            }
        )


def _slice_passages(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts = _EncodedTexts(batch["text"])
        offsets = batch["offsets"].flatten().to_numpy()
        text_idx = offsets_to_parent_indices(
            lengths_to_offsets(pc.list_value_length(batch["offsets"]).to_numpy())
        )
        starts = texts.bounds[text_idx] + offsets
        ends = np.minimum(starts + _STRETCH + _REACH, texts.bounds[text_idx + 1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_idx),
                "text_id": batch["text_id"].take(text_idx),
                "offset": offsets,
                "passage": _gather_ranges(texts.words, starts, ends),
            }
        )
