"""Word-level language identification.

A word's script determines its candidate languages. Each candidate scores the word by its character
n-grams, and Viterbi decoding picks the highest-scoring label sequence, with a penalty for each
language switch. As a result, an isolated foreign word gets the surrounding language, while a quoted
sentence keeps its own.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from reelpulse.llm.arrays import (
    Batches,
    lengths_to_offsets,
    mark_run_starts,
    to_list_array,
    map_batches,
    offsets_to_parent_indices,
    get_run_offsets,
    slice_text_batches,
)
from reelpulse.llm.documents import sanitize_text
from reelpulse.llm.words import LETTER, MARK, Vocabulary, Words

UNDETERMINED = "und"
# Caps the model at 64 MiB, since it is sent to every executor.
MAX_LANGUAGES = 256

# Unicode blocks of the supported scripts. All other letters are treated as one extra script.
SCRIPTS = {
    "Latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

_GRAM_SIZES, _BUCKETS = (1, 2, 3, 4), 2**16
# A language uses a script if at least this fraction of its words are in that script.
_MIN_SCRIPT_SHARE = 0.02
# Weight of the background n-gram distribution, and the maximum per-word penalty for a language.
_SMOOTHING, _MOST_DOUBT = 0.05, 5.0
_TRAINING_PARTS, _SCORES_AT_ONCE = 8, 2**21


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed n-grams for each language, and the scripts it uses."""

    languages: tuple[str, ...]
    weights: np.ndarray
    written_in: np.ndarray

    def word_scores(self, vocabulary: Vocabulary) -> np.ndarray:
        """Score each word per language: 0 for the best, ``-inf`` if ruled out by the script."""
        scores = np.full(
            (len(vocabulary.hashes), len(self.languages)), -np.inf, np.float32
        )
        scripts = _detect_scripts(vocabulary.words)
        for script in np.unique(scripts):
            word_idx = np.flatnonzero(scripts == script)
            candidates = np.flatnonzero(self.written_in[:, script])
            if len(candidates) > 1:
                log_probs = vocabulary[word_idx].feature_sums(
                    _GRAM_SIZES, [self.weights[n] for n in candidates]
                )
                penalties = (log_probs.max(axis=1, keepdims=True) - log_probs) / len(
                    _GRAM_SIZES
                )
                scores[np.ix_(word_idx, candidates)] = -np.minimum(
                    penalties, _MOST_DOUBT
                )
            elif len(candidates):
                scores[word_idx, candidates[0]] = 0
            else:
                scores[word_idx] = 0
        return scores


def train(docs: DataFrame, max_docs_per_language: int = 4000) -> LanguageModel:
    """Train on ``text`` and ``lang``, using a hash-based sample of each language's documents.

    Rows with a null ``lang`` are skipped. If no row is labelled, the model contains only ``und``.
    """
    labelled = docs.filter(col("lang").isNotNull())
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model can have at most {MAX_LANGUAGES} languages")
    doc_counts = doc_counts or {UNDETERMINED: 1}
    language_idx = array_position(lit(list(doc_counts)), col("lang")) - 1
    sample_key = pmod(
        xxhash64("doc_id"),
        get(lit(list(doc_counts.values())), language_idx.cast("int")),
    )
    sampled = (
        labelled.select(
            language_idx.cast("int").alias("language"),
            sample_key.alias("lot"),
            sanitize_text(),
        )
        .filter(col("lot") < max_docs_per_language)
        .withColumn("part", col("lot") % _TRAINING_PARTS)
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("language", "part").orderBy("lot", "text")
            ),
        )
        .filter(
            (col("rank") - 1) * _TRAINING_PARTS + col("part") < max_docs_per_language
        )
    )
    totals = (
        map_batches(
            sampled.select("language", "text"),
            _count_features,
            "language int, feature int, n bigint",
        )
        .groupBy("language", "feature")
        .agg(F.sum("n"))
        .toArrow()
    )
    language, feature, count = (column.to_numpy() for column in totals.columns)
    counts = np.zeros((len(doc_counts), _BUCKETS + len(SCRIPTS) + 1), np.float32)
    counts[language, feature] = count
    parts = np.hsplit(counts, [_BUCKETS])
    gram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True).clip(1) for part in parts
    )
    weights = np.log(gram_freqs + _SMOOTHING * (gram_freqs.mean(axis=0) + 1 / _BUCKETS))
    return LanguageModel(tuple(doc_counts), weights, script_freqs >= _MIN_SCRIPT_SHARE)


def detect_language(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for every input row.

    Rows with duplicate or null ids are kept. Each span has a ``lang`` and code point offsets
    ``start`` and ``end`` (exclusive). ``lang_pred`` is the language whose spans cover the most
    letters, with ties broken alphabetically. ``score`` is its mean per-word probability, weighted
    by word length. A text with no letters gets ``und``, a score of zero and no spans.
    """
    return map_batches(
        docs.select(col("doc_id").cast("bigint"), sanitize_text()),
        partial(_predict_batches, model=model, penalty=switch_penalty),
        "doc_id bigint, lang_pred string, score double,"
        " spans array<struct<start: int, end: int, lang: string>>",
    )


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Run Viterbi decoding, vectorized across the texts delimited by ``bounds``."""
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths)
    starts = bounds[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    ).tolist()
    path_scores = scores.copy()
    for step in range(1, len(active_counts)):
        idx = starts[: active_counts[step]] + step
        prev_scores = path_scores[idx - 1]
        path_scores[idx] += np.maximum(
            prev_scores - prev_scores.max(axis=1, keepdims=True), -penalty
        )

    labels = path_scores.argmax(axis=1)
    keep_label = path_scores >= path_scores.max(axis=1, keepdims=True) - penalty
    for step in range(len(active_counts) - 1, 0, -1):
        idx = starts[: active_counts[step]] + step
        idx = idx[keep_label[idx - 1, labels[idx]]]
        labels[idx - 1] = labels[idx]
    return labels


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), LETTER | MARK).containing(LETTER)


def _detect_scripts(words: Words) -> np.ndarray:
    """Return the script index of each word's first character."""
    blocks = sorted(
        (*block, n) for n, script in enumerate(SCRIPTS.values()) for block in script
    )
    block_starts, block_ends, scripts = np.array(blocks).T
    code_points = words.points[words.starts]
    block = np.searchsorted(block_starts, code_points, "right") - 1
    return np.where(code_points <= block_ends[block], scripts[block], len(SCRIPTS))


def _count_features(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Count n-gram buckets and scripts per language. Scripts are indexed after the buckets."""
    counts_by_language = {}
    for batch in slice_text_batches(batches):
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            vocabulary, word_ids = _tokenize(texts).distinct()
            word_counts = np.bincount(word_ids)
            counts = counts_by_language.setdefault(
                language.as_py(), np.zeros(_BUCKETS + len(SCRIPTS) + 1, np.int64)
            )
            np.add.at(counts, _BUCKETS + _detect_scripts(vocabulary.words), word_counts)
            for part, word_idx, bucket in vocabulary.features(_GRAM_SIZES, _BUCKETS):
                np.add.at(counts, bucket, word_counts[part][word_idx])
    for language, counts in counts_by_language.items():
        features = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "language": np.full_like(features, language),
                "feature": features,
                "n": counts[features],
            }
        )


def _predict_batches(
    batches: Batches, model: LanguageModel, penalty: float
) -> Iterator[pa.RecordBatch]:
    # Batch texts of similar length together, since the longest sets the number of Viterbi steps.
    sorted_batches = (
        batch.take(pc.sort_indices(pc.binary_length(batch["text"])))
        for batch in batches
    )
    languages = pa.array([*model.languages, UNDETERMINED])
    for batch in slice_text_batches(
        sorted_batches, 8 * _SCORES_AT_ONCE // max(4, len(model.languages))
    ):
        parts = [
            _score_words(part["text"], model) for part in slice_text_batches([batch])
        ]
        n_words, starts, ends, scores = map(np.concatenate, zip(*parts, strict=True))
        bounds = lengths_to_offsets(n_words)
        labels = viterbi_decode(scores, bounds, penalty)
        text_idx = offsets_to_parent_indices(bounds)
        word_lengths = ends - starts

        n_bins = len(batch) * len(languages)
        letter_counts = np.bincount(
            text_idx * len(languages) + labels, word_lengths, n_bins
        ).reshape(len(batch), -1)
        predicted = np.where(
            n_words > 0, letter_counts.argmax(axis=1), len(model.languages)
        )
        likelihoods = np.exp(scores)
        word_probs = likelihoods[
            np.arange(len(text_idx)), predicted[text_idx]
        ] / likelihoods.sum(axis=1)
        score = np.bincount(
            text_idx, word_probs * word_lengths, len(batch)
        ) / letter_counts.sum(axis=1).clip(1)

        runs = get_run_offsets(mark_run_starts(text_idx) | mark_run_starts(labels))
        spans = pa.StructArray.from_arrays(
            [starts[runs[:-1]], ends[runs[1:] - 1], languages.take(labels[runs[:-1]])],
            ["start", "end", "lang"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": languages.take(predicted),
                "score": score.clip(0, 1),
                "spans": to_list_array(spans, np.searchsorted(runs, bounds)),
            }
        )


def _score_words(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, ...]:
    """Return the word count per text, and each word's start, end and language scores."""
    words = _tokenize(texts)
    vocabulary, word_ids = words.distinct()
    text_starts = words.origins[offsets_to_parent_indices(words.bounds)]
    starts, ends = (
        (offsets - text_starts).astype(np.int32)
        for offsets in (words.starts, words.ends)
    )
    return (
        np.diff(words.bounds),
        starts,
        ends,
        model.word_scores(vocabulary).take(word_ids, axis=0),
    )
