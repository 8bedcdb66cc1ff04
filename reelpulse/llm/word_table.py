"""A static hash table for exact lookup of short words, costing a few array reads per word."""

import numpy as np
import pyarrow as pa

from reelpulse.llm.arrays import MULTIPLIER, flatten_strings, mix64

# The longest word that can be packed into two 64-bit integers along with its length.
MAX_WORD_BYTES = 15

_SLOTS_PER_WORD = 8
_BYTE_MASKS = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


class WordTable:
    """A hash table of ``words``. When candidates collide on a slot, only the first is kept."""

    def __init__(self, candidates: pa.Array):
        self._bits = (_SLOTS_PER_WORD * max(1, len(candidates)) - 1).bit_length()
        low, high = _pack_words(candidates)
        slots, first_indices = np.unique(self._slots(low, high), return_index=True)
        sorted_indices = np.sort(first_indices)
        self.words = candidates.take(sorted_indices)
        # Empty slots point to a trailing sentinel entry that matches no word.
        self._low, self._high = (
            np.append(half[sorted_indices], _BYTE_MASKS[-1]) for half in (low, high)
        )
        self._entries = np.full(2**self._bits, -1, np.int32)
        self._entries[slots] = np.searchsorted(sorted_indices, first_indices)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in ``self.words``, or -1 if it is not found."""
        low, high = _pack_words(words)
        entries = self._entries.take(self._slots(low, high)).astype(np.int64)
        return np.where(
            (self._low[entries] == low) & (self._high[entries] == high), entries, -1
        )

    def _slots(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return ((mix64(low) + high) * MULTIPLIER >> 64 - self._bits).view(np.int64)


def _pack_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    content, offsets = flatten_strings(words)
    padded = np.concatenate([content, np.zeros(16, np.uint8)])
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), MAX_WORD_BYTES + 1)
    low = uint64_windows[starts] & _BYTE_MASKS.take(lengths, mode="clip")
    high = uint64_windows[starts + 8] & _BYTE_MASKS[:-1].take(lengths - 8, mode="clip")
    return low, high | lengths.view(np.uint64) << 56
