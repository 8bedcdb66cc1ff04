"""Vectorized word tokenization of text batches into arrays of offsets and hashes."""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from reelpulse.llm.arrays import (
    MULTIPLIER,
    lengths_to_offsets,
    split_by_weight,
    mix64,
    offsets_to_parent_indices,
    ranges,
)

# Character class bit flags. Ideographs are also letters, but each is tokenized as its own word.
LETTER = 1
MARK = 2
DIGIT = 4
SYMBOL = 8
_IDEOGRAPH = 16
_IDEOGRAPH_RANGES = (
    (0x3400, 0x4DBF),
    (0x4E00, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)

_MULTIPLIER_INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 2**64))
_WORD_BOUNDARY = 0x110000
_CODE_POINTS_PER_CHUNK = 2**17


def _build_char_class_table() -> np.ndarray:
    """Classify each code point up to the last ideograph. Higher code points count as symbols."""
    class_by_category = {"L": LETTER, "M": MARK, "N": DIGIT}
    chars = map(chr, range(_IDEOGRAPH_RANGES[-1][1] + 1))
    char_classes = [
        (
            0
            if char.isspace()
            else class_by_category.get(unicodedata.category(char)[0], SYMBOL)
        )
        for char in chars
    ]
    table = np.array([*char_classes, SYMBOL], np.uint8)
    for first, last in _IDEOGRAPH_RANGES:
        table[first : last + 1] |= _IDEOGRAPH
    return table


_CHAR_CLASSES = _build_char_class_table()


@dataclass(frozen=True)
class Words:
    """Word spans over ``points``, the concatenated code points of texts starting at ``origins``."""

    points: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, class_mask: int) -> "Words":
        """Tokenize texts into maximal runs of characters that match ``class_mask``."""
        strings = texts.to_pylist()
        code_points = np.frombuffer(
            " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        text_offsets = 1 + lengths_to_offsets(
            np.fromiter(map(len, strings), np.int64) + 1
        )
        char_classes = _CHAR_CLASSES.take(code_points, mode="clip")
        in_word = (char_classes & class_mask) != 0
        can_join = in_word & (char_classes < _IDEOGRAPH)
        is_break = ~(can_join[:-1] & can_join[1:])
        starts, ends = (
            np.flatnonzero(mask & is_break) + 1 for mask in (in_word[1:], in_word[:-1])
        )
        return cls(code_points, text_offsets, starts, ends)

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index: np.ndarray | slice) -> "Words":
        return replace(self, starts=self.starts[index], ends=self.ends[index])

    @property
    def lengths(self) -> np.ndarray:
        """The number of code points in each word."""
        return self.ends - self.starts

    @property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.origins)

    def containing(self, class_mask: int) -> "Words":
        """Return the words with at least one character that matches ``class_mask``."""
        prefix_counts = np.cumsum(
            (_CHAR_CLASSES.take(self.points, mode="clip") & class_mask) != 0,
            dtype=np.int32,
        )
        return self[prefix_counts[self.ends - 1] > prefix_counts[self.starts - 1]]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit polynomial hash of each word from differences of prefix sums."""
        hashes = np.empty(len(self), np.uint64)
        for chunk in split_by_weight(
            np.diff(self.starts, append=len(self.points)), _CODE_POINTS_PER_CHUNK
        ):
            offset = self.starts[chunk.start] - 1
            starts, ends = self.starts[chunk] - offset, self.ends[chunk] - offset
            powers, inverses = (
                np.cumprod(np.full(ends[-1], base))
                for base in (MULTIPLIER, _MULTIPLIER_INVERSE)
            )
            prefix_sums = np.cumsum(
                (self.points[offset : offset + ends[-1]] + 1) * powers
            )
            hashes[chunk] = (
                prefix_sums[ends - 1] - prefix_sums[starts - 1]
            ) * inverses[starts]
        return mix64(hashes)

    def distinct(self) -> tuple["Vocabulary", np.ndarray]:
        """Return the vocabulary of distinct words and each word's index in it."""
        encoded = pa.array(self.hashes()).dictionary_encode()
        vocab_indices = encoded.indices.to_numpy()
        unique_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_indices[vocab_indices] = np.arange(len(self))
        return (
            Vocabulary(self[unique_indices], encoded.dictionary.to_numpy()),
            vocab_indices,
        )


@dataclass(frozen=True)
class Vocabulary:
    """Distinct words and their hashes."""

    words: Words
    hashes: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "Vocabulary":
        return Vocabulary(self.words[index], self.hashes[index])

    def features(
        self, ngram_sizes: Sequence[int], num_buckets: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Hash each word and its character n-grams, including boundary markers, into buckets.

        Yields one slice of words at a time, with each feature's slice-local word index and bucket.
        """
        for chunk in split_by_weight(self.words.lengths + 2, _CODE_POINTS_PER_CHUNK):
            words = self.words[chunk]
            offsets = lengths_to_offsets(words.lengths + 2)
            code_points = words.points[
                ranges(words.starts - 1, words.lengths + 2)
            ].astype(np.uint64)
            code_points[offsets[:-1]] = code_points[offsets[1:] - 1] = _WORD_BOUNDARY
            word_ids = offsets_to_parent_indices(offsets)
            ngrams = np.ones(len(code_points) + 1, np.uint64)
            features = [(np.arange(len(words)), self.hashes[chunk])]
            for size in range(1, max(ngram_sizes) + 1):
                ngrams = (ngrams[:-1] + code_points[size - 1 :]) * MULTIPLIER
                if size in ngram_sizes:
                    valid_starts = np.flatnonzero(
                        word_ids[: len(ngrams)] == word_ids[size - 1 :]
                    )
                    features.append(
                        (word_ids[valid_starts], mix64(ngrams[valid_starts]))
                    )
            word_ids, hashes = map(np.concatenate, zip(*features, strict=True))
            yield chunk, word_ids, ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(
                np.int64
            )

    def feature_sums(
        self, ngram_sizes: Sequence[int], weights: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Sum each word's feature weights, returning one column per array of bucket weights."""
        sums = np.empty((len(self.hashes), len(weights)), np.float32)
        for chunk, word_ids, bucket_ids in self.features(ngram_sizes, len(weights[0])):
            for column, bucket_weights in enumerate(weights):
                sums[chunk, column] = np.bincount(word_ids, bucket_weights[bucket_ids])
        return sums
