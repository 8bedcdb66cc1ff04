"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), for one shard of text.

Suffixes that start in the cover (9 of every 64 positions) are ranked first. For any two positions,
some shift below 64 puts both in the cover, so two suffixes with the same 64-byte prefix can be
ordered by a single rank comparison, however long their common prefix is. This allows sorting one
bucket at a time without materializing the full suffix array.
"""

from collections.abc import Iterator

import numpy as np

from reelpulse.llm.arrays import mark_run_starts, get_run_offsets

# Every remainder modulo the period is the difference of two members of the cover.
PERIOD = 64
DIFFERENCE_COVER = (1, 2, 3, 6, 15, 17, 35, 43, 60)

_COVERED = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
# For each pair of remainders, the smallest shift that puts both in the cover.
_STEPS = (_COVERED[:, None] & _COVERED[None, :]).argmax(axis=2)


def iter_sorted_buckets(
    text: np.ndarray, suffixes: np.ndarray, bucket_size: int = 2**13
) -> Iterator[np.ndarray]:
    """Yield the given suffixes of a byte array in sorted order, in buckets of about ``bucket_size``.

    Suffixes with the same eight-byte prefix are always in the same bucket.
    """
    padded = np.concatenate([text, np.zeros(PERIOD, np.uint8)])
    ranks = _compute_cover_ranks(padded, bucket_size)
    for bucket, run_starts in _bucket_by_prefix(padded, suffixes, bucket_size):
        yield _break_ties(bucket, run_starts, ranks)


def prefixes(text: np.ndarray, length: int) -> np.ndarray:
    """Return a sliding-window view of ``text`` as comparable strings of ``length`` bytes."""
    return np.ndarray(len(text) - length + 1, f"S{length}", text, strides=(1,))


def _bucket_by_prefix(
    padded: np.ndarray, suffixes: np.ndarray, bucket_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield buckets sorted by ``PERIOD``-byte prefix, each with a mask of where the prefix changes."""
    if not len(suffixes):
        return
    prefix_keys = prefixes(padded, 8)[suffixes].view(">u8").astype(np.uint64)
    stride = max(1, bucket_size // 16)
    splitters = np.unique(np.sort(prefix_keys[::stride])[:: bucket_size // stride])
    bucket_ids = np.searchsorted(splitters, prefix_keys).astype(
        np.min_scalar_type(len(splitters))
    )
    for bucket_id in range(len(splitters) + 1):
        indices = np.flatnonzero(bucket_ids == bucket_id)
        if len(indices):
            # Presorting by integer key is cheap and leaves little work for the full-prefix sort.
            bucket = suffixes[indices[np.argsort(prefix_keys[indices])]]
            full_prefixes = prefixes(padded, PERIOD)[bucket]
            order = np.argsort(full_prefixes, kind="stable")
            yield bucket[order], mark_run_starts(full_prefixes[order])


def _compute_cover_ranks(padded: np.ndarray, bucket_size: int) -> np.ndarray:
    """Rank the suffixes in the cover by prefix doubling. On ties, shorter suffixes sort first."""
    text_length = len(padded) - PERIOD
    ranks = (text_length - 1 - np.arange(len(padded))).astype(np.int32)
    sample = np.flatnonzero(np.resize(_COVERED[0], text_length))
    if not len(sample):
        return ranks
    buckets = _bucket_by_prefix(padded, sample, bucket_size)
    sample, run_starts = map(np.concatenate, zip(*buckets, strict=True))
    indices = np.arange(len(sample))
    prefix_length = PERIOD
    while len(sample):
        ranks[sample] = np.maximum.accumulate(np.where(run_starts, indices, 0))
        is_tied = _mark_ties(run_starts)
        sample = sample[is_tied]
        indices = indices[is_tied]
        shifted = sample + prefix_length
        shifted_ranks = np.where(
            shifted < text_length,
            ranks.take(shifted, mode="clip"),
            text_length - 1 - shifted,
        )
        keys = (ranks[sample].astype(np.int64) << 32) + shifted_ranks
        order = np.argsort(keys, kind="stable")
        sample = sample[order]
        run_starts = mark_run_starts(keys[order])
        prefix_length = 2 * prefix_length
    return ranks


def _break_ties(
    bucket: np.ndarray, run_starts: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Quicksort all runs of equal prefixes at once, comparing suffixes by their cover ranks."""
    rng = np.random.default_rng(0)
    indices = np.arange(len(bucket))
    while (is_tied := _mark_ties(run_starts)).any():
        indices = indices[is_tied]
        run_starts = run_starts[is_tied]
        suffixes = bucket[indices]
        run_ids = np.cumsum(run_starts) - 1
        offsets = get_run_offsets(run_starts)
        pivots = suffixes[rng.integers(offsets[:-1], offsets[1:])][run_ids]
        shifts = _STEPS[suffixes % PERIOD, pivots % PERIOD]
        keys = 3 * run_ids + np.sign(ranks[suffixes + shifts] - ranks[pivots + shifts])
        order = np.argsort(keys, kind="stable")
        bucket[indices], run_starts = suffixes[order], mark_run_starts(keys[order])
    return bucket


def _mark_ties(run_starts: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that belong to a run longer than one."""
    return ~(run_starts & np.append(run_starts[1:], True))
