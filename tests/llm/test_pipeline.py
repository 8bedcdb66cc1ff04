"""Tests for each corpus pipeline stage and for jobs on empty tables. All data is synthetic."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from reelpulse.llm import jobs
from reelpulse.llm.documents import SCHEMAS
from reelpulse.llm.piece_model import default_model_path
from reelpulse.session import stored
from tests.llm.samples import random_text, with_conflicting_columns
from tests.support import make_df, collect_sorted

JOBS = [
    jobs.repeated_passages,
    jobs.rule_verdicts,
    jobs.document_languages,
    jobs.document_secrets,
    jobs.page_archive,
    corpus_pipeline.run,
]


def _write_corpus(spark, folder, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        make_df(spark, schema, tables.get(name, [])).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return _write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"))


def test_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    clean = {n: random_text(n, 80) for n in range(30)} | {30: random_text(30, 30_000)}
    low_quality = {
        n: random_text(n, 80).replace(" ", "$$$ ") for n in range(40, 60)
    } | {60: None, 61: ""}
    duplicates = {70: clean[1], 71: clean[30] + " abc"}
    contaminated = {80: f"{random_text(80, 40)} {random_text(999, 30)}"}
    secret_template = random_text(90, 80) + ' token = "{}"'
    texts = (
        clean
        | low_quality
        | duplicates
        | contaminated
        | {90: secret_template.format("madeUp7Qz41LmX")}
    )
    labels = [(n, int(n in clean), 0) for n in clean | low_quality]
    data_dir = _write_corpus(
        spark, tmp_path, labels=labels, benchmark=[(1, random_text(80, 40) + " x")]
    )

    rows = [
        (n, text, None, None, None)
        for n, text in [*texts.items(), (2, clean[2]), (None, "abc")]
    ]
    docs, expected_ids = make_df(spark, SCHEMAS["documents"], rows), set(texts)
    for (name, stage), dropped in zip(
        corpus_pipeline.PIPELINE_STAGES,
        (low_quality, duplicates, contaminated, {}, {}),
        strict=True,
    ):
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        docs, expected_ids = stored(
            stage(spark, with_conflicting_columns(docs), data_dir), name
        ), expected_ids - set(dropped)
        assert {
            doc_id for (doc_id,) in collect_sorted(docs.select("doc_id"))
        } == expected_ids
    tokenizer = SentencePieceProcessor(model_file=default_model_path())
    decoded = [
        (doc_id, tokenizer.decode(ids))
        for doc_id, ids in collect_sorted(docs.select("doc_id", "ids"))
    ]
    assert decoded == [*clean.items(), (90, secret_template.format("[SECRET]"))]


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_give_empty_results(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
