"""Quality classifier tests: scoring, training limits, edge cases and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from reelpulse.llm import jobs
from reelpulse.llm.quality_classifier import (
    compute_bucket_frequencies,
    train,
    with_score,
)
from tests.llm.samples import documents, random_text, table, with_conflicting_columns
from tests.support import make_df, collect_sorted


def _make_text(seed: int, num_words: int = 60) -> str:
    """Generate synthetic text: clean for odd seeds, low-quality for even seeds."""
    return (
        random_text(seed, num_words)
        if seed % 2
        else random_text(seed, num_words).replace(" ", "$$$ ")
    )


def _make_labels_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "doc_id bigint, quality int", rows))


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark,
        [
            *((n, _make_text(n)) for n in [*range(40), 1]),
            (40, None),
            (41, " "),
            (None, "x"),
        ],
    )


@pytest.fixture(scope="module")
def labels(spark):
    return _make_labels_df(
        spark, [*((n, n % 2) for n in range(45)), (None, 1), (3, None), (2, 1), (5, 7)]
    )


def test_score_matches_softmax_of_projected_mean_embedding(spark, docs, labels):
    model = train(docs, labels, steps=1000)
    rows = [
        (None, _make_text(101)),
        (1, None),
        (2, " \n"),
        *[(3, _make_text(102))] * 2,
        (4, _make_text(103, 100_000)),
    ]
    scores = [
        score
        for _, score in collect_sorted(
            with_score(documents(spark, rows), model).select("doc_id", "score")
        )
    ]
    assert [round(score) for score in scores] == [1, 0, 0, 0, 0, 1] and scores[1:3] == [
        0,
        0,
    ]
    buckets, frequencies = compute_bucket_frequencies(pa.array([_make_text(101)]))
    exp_logits = np.exp(
        frequencies @ model.embeddings[buckets] @ model.layer + model.bias
    )
    assert scores[0] == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5)


def test_training_respects_row_and_byte_limits(docs, labels):
    limits = {}, {"max_rows": 3}, {"max_bytes": 9000}
    baseline, row_limited, byte_limited = (
        train(docs, labels, steps=50, **limit).embeddings.any(axis=1).sum()
        for limit in limits
    )
    assert 0 < row_limited < byte_limited < baseline


def test_bytes_collected_for_training_are_bounded_by_text_size(
    docs, labels, monkeypatch
):
    collected = []
    original_to_arrow = type(docs).toArrow

    def spy_to_arrow(df):
        collected.append(original_to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(docs), "toArrow", spy_to_arrow)
    train(docs, labels, steps=50)
    text_bytes = sum(len(_make_text(n).encode()) for n in range(40))
    assert 0 < sum(arrow_table.nbytes for arrow_table in collected) < 4 * text_bytes


def test_held_out_labels_are_excluded_from_training(spark, docs):
    held_out = [n for n in range(40) if zlib.crc32(str(n).encode()) % 4 == 2]
    scored = jobs.with_quality_score(
        docs, _make_labels_df(spark, [(n, 0) for n in held_out])
    ).filter("doc_id < 40")
    assert collect_sorted(scored.filter("held_out").select("doc_id")) == list(
        zip(held_out)
    )
    assert collect_sorted(scored.select("score").distinct()) == [
        (pytest.approx(0.88, abs=0.01),)
    ]


def test_held_out_accuracy_meets_threshold_per_class(spark, sample_dir):
    true_labels = {row["doc_id"]: row["quality"] for row in table(sample_dir, "labels")}
    predictions = jobs.document_quality(spark, sample_dir).collect()
    assert all(
        row.predicted == (row.score >= 0.7) and 0 <= row.score <= 1
        for row in predictions
    )
    for label in (0, 1):
        rows = [
            row
            for row in predictions
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in rows]) >= 0.95
