"""Exact substring deduplication using suffix arrays.

The corpus does not fit on one executor, so it is sharded such that identical windows (substrings
of the minimum match length) always land in the same shard. A window's key is its minimizer, the
smallest hash of its short substrings. Adjacent windows usually share a minimizer, and a run of such
windows forms a segment. Segments with a unique key cannot contain duplicates and are filtered out.
The rest are shuffled by key, and identical windows end up adjacent in each shard's suffix array.
Hashes are only used for partitioning; every match is verified on the actual bytes.

Two measures limit skew from very common passages: identical segments within a batch are shuffled
only once, and hot keys with many distinct segments are split into individually keyed windows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    transform,
    xxhash64,
)

from reelpulse.functions.columns import let
from reelpulse.llm.arrays import (
    MULTIPLIER,
    Batches,
    mark_run_starts,
    flatten_strings,
    map_batches,
    mix64,
    offsets_to_parent_indices,
    ranges,
    get_run_offsets,
)
from reelpulse.llm.documents import select_versioned_texts, sanitize_text
from reelpulse.llm.spans import join_spans, replace_spans
from reelpulse.llm.suffix_array import prefixes, iter_sorted_buckets
from reelpulse.session import stored

_SEGMENT_SCHEMA = (
    "key bigint, doc_id bigint, version int, start int, length int, is_copy boolean"
)
_SPAN_SCHEMA = "doc_id bigint, version int, start int, end int"
_SEGMENT_DTYPE = np.dtype([("key", np.uint64), ("at", np.int64), ("length", np.int32)])

_CHUNK_BYTES = 2**16
# A key is hot if it has at least _CROWD distinct segments in a 1-in-_PROBED document sample. The
# top _MOST_SPLIT hot keys are split, which only affects partitioning and never the results.
_PROBED, _CROWD, _MOST_SPLIT = 100, 16, 2**20


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that has an earlier occurrence.

    An occurrence is earlier if it has a smaller document id, or a smaller offset in the same
    document. Matches may overlap, never cross documents, and are evaluated against the original
    input rather than the text left after removal.

    Each output row has ``doc_id``, ``n_bytes``, the removed ``spans`` as end-exclusive byte ranges,
    and the remaining bytes as ``kept``, which may contain partial characters. Nothing is removed
    from null or short texts. Rows with the same id have equal precedence, so duplicate rows get
    identical results. Rows with a null id are dropped.
    """
    joined, spans = join_spans(docs, find_duplicate_spans(docs, min_bytes))
    return joined.select(
        "doc_id",
        octet_length(sanitize_text()).cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        replace_spans(sanitize_text(), spans).alias("kept"),
    )


def find_duplicate_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return possibly overlapping byte ranges covering substrings with an earlier occurrence."""
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = select_versioned_texts(docs)
    extract_segments = partial(
        _extract_segments, window=min_bytes, crowded=_find_hot_keys(texts, min_bytes)
    )
    candidates = stored(
        map_batches(texts, extract_segments, _SEGMENT_SCHEMA)
        .withColumn("meets_others", count("*").over(Window.partitionBy("key")) > 1)
        .filter("is_copy OR meets_others")
        .drop("meets_others"),
        "repeat-candidates",
    )
    shards = _with_content(candidates.filter("NOT is_copy"), texts)
    matched_spans = map_batches(
        shards.repartition("key").sortWithinPartitions("key"),
        partial(_search_shards, window=min_bytes),
        _SPAN_SCHEMA,
    )
    batch_duplicates = candidates.filter("is_copy").selectExpr(
        "doc_id", "version", "start", "start + length"
    )
    return matched_spans.union(batch_duplicates)


def _find_hot_keys(texts: DataFrame, window: int) -> np.ndarray:
    sample = texts.filter(pmod(xxhash64("doc_id"), lit(_PROBED)) == 0)
    hot_keys = (
        map_batches(
            sample, partial(_hash_segments, window=window), "key bigint, digest bigint"
        )
        .groupBy("key")
        .agg(count_distinct("digest").alias("segments"))
        .filter(col("segments") >= _CROWD)
        .orderBy(desc("segments"), "key")
        .limit(_MOST_SPLIT)
    )
    return np.sort(hot_keys.toArrow()["key"].to_numpy().view(np.uint64))


def _with_content(segments: DataFrame, texts: DataFrame) -> DataFrame:
    segments_by_doc = segments.groupBy("doc_id", "version").agg(
        collect_list(struct("key", "start", "length")).alias("wanted")
    )
    segment_structs = let(
        col("text").cast("binary"),
        lambda content: transform(
            "wanted",
            lambda segment: struct(
                segment.key.alias("key"),
                segment.start.alias("start"),
                substring(content, segment.start + 1, segment.length).alias("content"),
            ),
        ),
    )
    joined = texts.join(segments_by_doc.hint("merge"), ["doc_id", "version"])
    return joined.select("doc_id", "version", inline(segment_structs))


def _extract_segments(
    batches: Batches, window: int, crowded: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each text's segments, flagging duplicates of an earlier segment in the same batch."""
    for batch in batches:
        content, offsets = flatten_strings(batch["text"])
        doc_positions = _encode_positions(batch["doc_id"].to_numpy(), 0)
        split_duplicates = partial(
            _split_duplicate_segments,
            content=content,
            offsets=offsets,
            first_places=doc_positions,
        )
        chunks = [
            split_duplicates(chunk)
            for chunk in _split_into_segments(content, offsets, window, crowded)
        ]
        if chunks:
            originals, duplicates = split_duplicates(
                np.concatenate([originals for originals, _ in chunks])
            )
            segments = np.concatenate(
                [originals, duplicates, *(duplicates for _, duplicates in chunks)]
            )
            row_indices = np.searchsorted(offsets, segments["at"], "right") - 1
            yield pa.record_batch(
                {
                    "key": segments["key"].astype(np.int64),
                    "doc_id": batch["doc_id"].take(row_indices),
                    "version": batch["version"].take(row_indices),
                    "start": (segments["at"] - offsets[row_indices]).astype(np.int32),
                    "length": segments["length"],
                    "is_copy": np.arange(len(segments)) >= len(originals),
                }
            )


def _hash_segments(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Yield each segment's key and an approximate fingerprint from its first and last 8 bytes."""
    for batch in batches:
        content, offsets = flatten_strings(batch["text"])
        for segments in _split_into_segments(
            content, offsets, window, np.empty(0, np.uint64)
        ):
            digest_offsets = (segments["at"], segments["at"] + segments["length"] - 8)
            first, last = (
                prefixes(content, 8)[starts].view(np.uint64)
                for starts in digest_offsets
            )
            columns = {"key": segments["key"], "digest": mix64(first) + last}
            yield pa.record_batch(
                {name: values.astype(np.int64) for name, values in columns.items()}
            )


def _split_into_segments(
    content: np.ndarray, offsets: np.ndarray, window: int, crowded: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the segments of the concatenated texts in ``content``, one chunk at a time.

    ``crowded`` holds the sorted hot keys, whose segments are split into single windows.
    """
    anchor_length = max(8, window // 3 // 8 * 8)
    for base in range(0, len(content) - window + 1, _CHUNK_BYTES):
        chunk = content[base : base + _CHUNK_BYTES + window - 1]
        hashes = _hash_substrings(chunk, anchor_length)
        minimizers = _find_minimizers(hashes, window - anchor_length + 1)
        doc_boundaries = (
            offsets[(offsets > base) & (offsets < base + len(chunk))] - base
        )
        cross_doc_starts = np.subtract.outer(doc_boundaries, np.arange(1, window))
        minimizers[
            cross_doc_starts[
                (cross_doc_starts >= 0) & (cross_doc_starts < len(minimizers))
            ]
        ] = -1

        run_offsets = get_run_offsets(mark_run_starts(minimizers))
        is_valid = minimizers[run_offsets[:-1]] >= 0
        starts = run_offsets[:-1][is_valid]
        window_counts = np.diff(run_offsets)[is_valid]
        keys = hashes[minimizers[starts]]
        if len(crowded):
            is_hot = crowded.take(np.searchsorted(crowded, keys), mode="clip") == keys
            hot_starts = ranges(starts[is_hot], window_counts[is_hot])
            hot_bytes = prefixes(chunk, window)[hot_starts].view(np.uint8)
            if len(hot_starts):
                keys = np.append(
                    keys[~is_hot], _hash_substrings(hot_bytes, window)[::window]
                )
                starts = np.append(starts[~is_hot], hot_starts)
                window_counts = np.append(
                    window_counts[~is_hot], np.ones_like(hot_starts)
                )
        yield np.rec.fromarrays(
            [keys, base + starts, window_counts + window - 1], _SEGMENT_DTYPE
        )


def _hash_substrings(content: np.ndarray, length: int) -> np.ndarray:
    hashes = mix64(prefixes(content, 8).view(np.uint64).copy())
    covered = 8
    while step := min(covered, length - covered):
        hashes = hashes[:-step] * (MULTIPLIER + np.uint64(2 * covered)) + hashes[step:]
        covered += step
    return hashes


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes.

    Only the upper 32 bits are compared, and ties resolve to the leftmost hash.
    """
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.int32)


def _split_duplicate_segments(
    segments: np.ndarray,
    content: np.ndarray,
    offsets: np.ndarray,
    first_places: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Split segments into first occurrences and merged runs of duplicates with salted keys."""
    _, group_ids, group_sizes = np.unique(
        segments["key"], return_inverse=True, return_counts=True
    )
    candidates = np.flatnonzero(group_sizes[group_ids] > 1)
    candidates = candidates[np.argsort(segments["at"][candidates])]
    starts = segments["at"][candidates]
    ends = starts + segments["length"][candidates]
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    view = memoryview(content)
    # Copy to bytes: Arrow never releases a memoryview passed to it, which would leak the batch.
    contents = [
        view[span].tobytes() for span in map(slice, starts.tolist(), ends.tolist())
    ]
    is_duplicate = _mark_duplicates(
        pa.array(contents, pa.binary()),
        first_places[row_indices] + starts - offsets[row_indices],
    )

    starts, ends = starts[is_duplicate], ends[is_duplicate]
    run_starts = np.flatnonzero(starts >= np.append(0, ends[:-1]))
    starts, ends = starts[run_starts], np.maximum.reduceat(ends, run_starts)
    salted_keys = mix64(
        segments["key"][candidates[is_duplicate][run_starts]] + starts.astype(np.uint64)
    )
    duplicate_runs = np.rec.fromarrays(
        [salted_keys, starts, ends - starts], _SEGMENT_DTYPE
    )
    return np.delete(segments, candidates[is_duplicate]), duplicate_runs


def _search_shards(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Split key-sorted segments into shards at key boundaries and search each for duplicates."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        keys = rows["key"].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        pending = rows[last_key_start:]
        if last_key_start:
            yield _search_shard(rows[:last_key_start], window)
        else:
            # A single key fills the batch. Emit and drop its duplicates to limit buffer growth.
            is_duplicate = _mark_duplicates(
                pending["content"], _encode_shard_positions(pending)
            )
            _, offsets = flatten_strings(pending["content"])
            yield _to_document_spans(
                pending, offsets, offsets[:-1][is_duplicate], offsets[1:][is_duplicate]
            )
            pending = pending.filter(~is_duplicate)
    if pending is not None:
        yield _search_shard(pending, window)


def _search_shard(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Use the shard's suffix array to find runs of windows that have an earlier occurrence."""
    text, offsets = flatten_strings(shard["content"])
    row_indices = offsets_to_parent_indices(offsets).astype(np.int32)
    base_positions = _encode_shard_positions(shard) - offsets[:-1]
    is_duplicate = np.zeros(len(text), np.int8)
    for bucket in iter_sorted_buckets(
        text, ranges(offsets[:-1], np.diff(offsets) - window + 1)
    ):
        group_ids = np.cumsum(mark_run_starts(prefixes(text, window)[bucket])) - 1
        is_duplicate[bucket] = _mark_later_occurrences(
            group_ids, base_positions[row_indices[bucket]] + bucket
        )
    run_boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=np.int8(0)))
    return _to_document_spans(
        shard, offsets, run_boundaries[::2], run_boundaries[1::2] + window - 1
    )


def _to_document_spans(
    shard: pa.RecordBatch, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Convert shard-relative byte ranges to document-relative spans."""
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    shift = shard["start"].to_numpy()[row_indices] - offsets[row_indices]
    return pa.record_batch(
        {
            "doc_id": shard["doc_id"].take(row_indices),
            "version": shard["version"].take(row_indices),
            "start": (starts + shift).astype(np.int32),
            "end": (ends + shift).astype(np.int32),
        }
    )


def _encode_positions(doc_ids: np.ndarray, starts: np.ndarray | int) -> np.ndarray:
    """Encode positions as integers that sort by document id, then by offset."""
    return (np.unique(doc_ids, return_inverse=True)[1] << 32) + starts


def _encode_shard_positions(shard: pa.RecordBatch) -> np.ndarray:
    return _encode_positions(shard["doc_id"].to_numpy(), shard["start"].to_numpy())


def _mark_duplicates(contents: pa.Array, positions: np.ndarray) -> np.ndarray:
    return _mark_later_occurrences(
        contents.dictionary_encode().indices.to_numpy(), positions
    )


def _mark_later_occurrences(group_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    min_positions = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_positions, group_ids, positions)
    return positions > min_positions[group_ids]
