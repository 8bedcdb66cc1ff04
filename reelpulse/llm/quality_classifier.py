"""A quality classifier on learned subword embeddings (Joulin et al., 2017).

Words and their character n-grams are hashed to vectors. A document is the average of its vectors,
and a softmax layer turns that into the probabilities of the two labels. Vectors and layer are
learned together by stochastic gradient descent, on a bounded sample. Case and punctuation stay part
of the words, since they are much of what marks junk. An average knows nothing of order, so a word
that has occurred before in its text also gets a vector for how long ago that was.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from reelpulse.llm.arrays import (
    Batches,
    limit_arrow_batch_size,
    map_batches,
    offsets_to_parent_indices,
    slice_text_batches,
)
from reelpulse.llm.documents import select_versioned_texts, sanitize_text
from reelpulse.llm.words import DIGIT, LETTER, MARK, SYMBOL, Words

GRAM_SIZES = (2, 3, 4)
BUCKETS = 2**18
DIMENSIONS = 8
# A word's repeat counts as so many features, or its many n-grams would drown it.
_REPEAT_WEIGHT = 4
_NON_WHITESPACE = LETTER | MARK | DIGIT | SYMBOL
# Until labels say otherwise a text is presumed good, by these logits.
_PRIOR = (0.0, 2.0)

# A text's packed features, and its label. Unpacked, they take several times the text's memory.
Example = tuple[pa.Buffer, int]


@dataclass(frozen=True)
class QualityModel:
    """A vector per bucket, and the layer from their average to the logits of the labels."""

    embeddings: np.ndarray
    layer: np.ndarray
    bias: np.ndarray


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 12 * 2**20,
    steps: int = 10_000,
    learning_rate: float = 0.1,
) -> QualityModel:
    """Learn from the documents for which ``labels`` (``doc_id``, ``quality``) has a 0 or a 1.

    They are taken in a fixed pseudo-random order, until there are ``max_rows`` of them or
    ``max_bytes`` of whole texts. A document labelled both ways counts as 0, and a repeated row
    counts once. Without any labels, the model gives all texts with words the same high score.
    """
    texts = select_versioned_texts(docs)
    known = labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality")
    candidates = (
        texts.select("doc_id", "version", octet_length("text").alias("bytes"))
        .filter(col("bytes").between(1, max_bytes // 16))
        .join(known.hint("merge"), "doc_id")
        .groupBy("doc_id", "version", "bytes")
        .agg(F.min("quality").cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id", "version")
        .limit(max_rows)
        .toArrow()
    )
    chosen = candidates.filter(np.cumsum(candidates["bytes"].to_numpy()) <= max_bytes)
    sample = texts.join(
        broadcast(docs.sparkSession.createDataFrame(chosen)), ["doc_id", "version"]
    )
    features = map_batches(
        sample.dropDuplicates(["doc_id", "version"]).select(
            "doc_id", "version", "label", "text"
        ),
        _extract_features,
        "doc_id bigint, version int, label int, packed binary",
    ).toArrow()
    rows = sorted(
        zip(*features.columns, strict=True),
        key=lambda row: (row[0].as_py(), row[1].as_py()),
    )
    examples = [(packed.as_buffer(), label.as_py()) for _, _, label, packed in rows]
    return _fit_sgd(examples, steps, learning_rate)


def with_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Every row, repeated or without an id, with ``score``: the probability of the label 1.

    A text without words scores zero. A column that is already called ``score`` is replaced.
    """
    # The layer is linear, so it may be applied to the vectors before they are averaged.
    leanings = model.embeddings @ (model.layer[:, 1] - model.layer[:, 0])
    bias = model.bias[1] - model.bias[0]

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [_predict_scores(part["text"], leanings, bias) for part in parts]
            )
        )

    limit_arrow_batch_size(docs.sparkSession)
    # Marked so, it is not copied into a filter on its result, which would score the texts twice.
    return docs.withColumn("score", score.asNondeterministic()(sanitize_text()))


def _predict_scores(texts: pa.Array, leanings: np.ndarray, bias: float) -> np.ndarray:
    words = Words.of(texts, _NON_WHITESPACE)
    vocabulary, numbers = words.distinct()
    features = 1 + sum(
        (vocabulary.words.lengths + 3 - size).clip(0) for size in GRAM_SIZES
    )
    text = offsets_to_parent_indices(words.bounds)
    total, count = (
        np.bincount(text, per_word[numbers], len(texts))
        for per_word in (
            vocabulary.feature_sums(GRAM_SIZES, [leanings])[:, 0],
            features,
        )
    )
    repeats, buckets = _extract_repeat_features(numbers, text)
    total = total + _REPEAT_WEIGHT * np.bincount(
        text[repeats], leanings[buckets], len(texts)
    )
    count = count + _REPEAT_WEIGHT * np.bincount(text[repeats], minlength=len(texts))
    logits = np.column_stack([np.zeros(len(texts)), total / count.clip(1) + bias])
    return np.where(count > 0, _softmax(logits)[:, 1], 0.0)


def _extract_repeat_features(
    numbers: np.ndarray, text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The words that repeat one of their text, and as bucket the logarithm of the distance."""
    order = np.argsort(numbers, kind="stable")
    again = (np.diff(numbers[order]) == 0) & (np.diff(text[order]) == 0)
    return order[1:][again], np.log2(np.diff(order)[again]).astype(np.int64)


def _extract_features(batches: Batches) -> Iterator[pa.RecordBatch]:
    """The rows whose text has features, with these ``packed`` in its stead."""
    for batch in slice_text_batches(batches):
        found = [
            _count_buckets(batch["text"].slice(row, 1)) for row in range(len(batch))
        ]
        packed = pa.array(
            [_pack_features(buckets, counts) for buckets, counts in found], pa.binary()
        )
        rows = batch.drop_columns("text").append_column("packed", packed)
        yield rows.filter([len(buckets) > 0 for buckets, _ in found])


def _pack_features(buckets: np.ndarray, counts: np.ndarray) -> bytes:
    """Counts and the gaps between sorted buckets are small, so their high bytes compress away."""
    numbers = np.concatenate([np.diff(buckets, prepend=0), counts]).astype(np.int32)
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack_features(packed: pa.Buffer) -> tuple[np.ndarray, np.ndarray]:
    """What ``bucket_shares`` gives for the text of these features."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    gaps, counts = np.column_stack(planes).view(np.int32).reshape(2, -1)
    return np.cumsum(gaps), _normalize_counts(counts)


def compute_bucket_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the features in the texts, and the share of the features that each has."""
    buckets, counts = _count_buckets(texts)
    return buckets, _normalize_counts(counts)


def _count_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    vocabulary, numbers = Words.of(texts, _NON_WHITESPACE).distinct()
    _, repeats = _extract_repeat_features(numbers, np.zeros_like(numbers))
    uses = np.bincount(numbers)
    buckets = [repeats]
    counts = [np.full(len(repeats), _REPEAT_WEIGHT)]
    for part, word, bucket in vocabulary.features(GRAM_SIZES, BUCKETS):
        buckets.append(bucket)
        counts.append(uses[part][word])
    distinct, which = np.unique(np.concatenate(buckets), return_inverse=True)
    return distinct.astype(np.int32), np.bincount(which, np.concatenate(counts))


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return (counts / max(1, counts.sum())).astype(np.float32)


def _fit_sgd(
    examples: Sequence[Example], steps: int, learning_rate: float
) -> QualityModel:
    """Minimise the cross entropy one example at a time, at a rate that falls to zero."""
    random = np.random.default_rng(0)
    embeddings = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    layer = random.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.array(_PRIOR, np.float32)
    if not examples:
        return QualityModel(embeddings, layer, bias)

    # An average of thousands of vectors hardly moves with a plain step, so steps are scaled up
    # until that of a usual text moves as a single vector would.
    features = (_unpack_features(packed) for packed, _ in examples)
    inertia = np.array([shares @ shares for _, shares in features])
    gains = 1 / np.maximum(inertia, np.median(inertia))
    passes = [random.permutation(len(examples)) for _ in range(0, steps, len(examples))]
    for step, number in enumerate(np.concatenate(passes)[:steps]):
        packed, label = examples[number]
        buckets, shares = _unpack_features(packed)
        vectors = embeddings.take(buckets, axis=0)
        average = shares @ vectors
        error = _softmax(average @ layer + bias)
        error[label] -= 1
        error *= learning_rate * (1 - step / steps)
        embeddings[buckets] = vectors - np.outer(
            shares, gains[number] * (layer @ error)
        )
        layer -= np.outer(average, error)
        bias -= error
    return QualityModel(embeddings, layer, bias)


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)
