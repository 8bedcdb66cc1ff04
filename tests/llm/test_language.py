"""Language detection tests: Viterbi vs. brute force, synthetic languages and held-out accuracy."""

from itertools import pairwise, product

import numpy as np
import pytest

from reelpulse.llm import jobs, language
from reelpulse.llm.arrays import lengths_to_offsets
from tests.llm.samples import documents, random_text, table, with_conflicting_columns
from tests.support import make_df, collect_sorted

ALPHABETS = {"front": "abcdefg", "back": "efgtuvw", "greek": "αβγδε", "han": "山川日月"}


def _random_text_in_language(lang: str, num_words: int, seed: int = 0) -> str:
    return random_text(seed, num_words, ALPHABETS[lang])


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rows = [
        (n, _random_text_in_language(lang, 200, n), lang)
        for n, lang in enumerate([*ALPHABETS] * 5, 1)
    ]
    rows += [(90, None, "front"), (None, "", "back"), (91, "שלום", None)]
    return language.train(
        with_conflicting_columns(
            make_df(spark, "doc_id bigint, text string, lang string", rows)
        )
    )


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets([0, 1, 6, 0, 3, 6, 2] * 6)
    scores = rng.uniform(-3, 0, (offsets[-1], 3))
    scores[rng.random(len(scores)) < 0.2, 0] = -np.inf
    labels = language.viterbi_decode(scores, offsets, penalty=1.5)

    def score_path(start: int, path: tuple) -> float:
        return scores[start + np.arange(len(path)), list(path)].sum() - 1.5 * sum(
            a != b for a, b in pairwise(path)
        )

    for start, end in pairwise(np.unique(offsets)):
        best_score = max(
            score_path(start, path) for path in product(range(3), repeat=end - start)
        )
        assert score_path(start, labels[start:end]) == pytest.approx(best_score)


def test_splits_mixed_text_into_spans_and_ignores_isolated_same_script_words(
    spark, model
):
    front = _random_text_in_language("front", 40) + " abc"
    back = "tuv " + _random_text_in_language("back", 15) + " tuv"
    rows = [
        (1, f"𝟙 {front}. {back}"),
        (2, f"{front} tuvw {front}"),
        (3, f"{front} αβγ 山川"),
    ]
    actual = {
        row.doc_id: row
        for row in language.detect_language(documents(spark, rows), model).collect()
    }
    end = len(front)
    assert actual[1].spans == [
        (2, end + 2, "front"),
        (end + 4, end + 4 + len(back), "back"),
    ]
    assert actual[2].spans == [(0, 2 * end + 6, "front")]
    assert actual[3].spans[1:] == [
        (end + 1, end + 4, "greek"),
        (end + 5, end + 7, "han"),
    ]
    assert {row.lang_pred for row in actual.values()} == {"front"}
    assert 0.5 < actual[1].score < actual[2].score < 1


def test_labels_every_edge_case_row(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ́"),
        (None, "αβ"),
        *[(4, _random_text_in_language("back", 50_000))] * 2,
        (5, "שלום"),
    ]
    actual = collect_sorted(
        language.detect_language(documents(spark, rows), model).drop("spans")
    )
    assert [row[:2] for row in actual] == [
        (None, "greek"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "back"),
        (4, "back"),
        (5, "back"),
    ]
    assert [row[2] for row in actual[:4]] == [1, 0, 0, 0] and actual[-1][2] == 0.25


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in table(sample_dir)}
    predictions = jobs.document_languages(spark, sample_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert (
        len(predictions) == len(true_labels)
        and 0.15 < len(held_out) / len(predictions) < 0.25
    )
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) >= 0.97
    )
