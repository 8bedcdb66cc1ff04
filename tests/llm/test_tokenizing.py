"""Test token encoding and decoding against the SentencePiece library."""

import random
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from reelpulse.llm import jobs
from reelpulse.llm.piece_model import default_model_path, load_model
from reelpulse.llm.tokenizing import decode, encode
from reelpulse.session import defaults
from tests.llm.samples import (
    documents,
    random_text,
    read_corpus_texts,
    with_conflicting_columns,
)
from tests.support import make_df, sort_rows, collect_sorted

Piece = ModelProto.SentencePiece
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "a▁b",
        " Hello,  world!\r\n\tint x = f();\r",
        "𝔸😀\x00\U0010ffff 山川",
        "<s> <0x41> <unk>",
    ),
    *(
        " " * 70 + "x",
        "-" * 99,
        "a" * 20_000,
        random_text(1, 5000).replace(" ", ""),
        random_text(2, 30_000),
    ),
]


def _expected(rows: list[tuple], model_path: str) -> list[tuple]:
    processor = SentencePieceProcessor(model_file=model_path)
    encoded = [
        (doc_id, processor.encode(text or ""), text or "")
        for doc_id, text in rows
        if doc_id is not None
    ]
    return sort_rows(
        (doc_id, ids, processor.decode(ids) == text) for doc_id, ids, text in encoded
    )


def _make_unigram_model() -> ModelProto:
    """Build a small unigram model with synthetic scores and no byte fallback."""
    rng, model = random.Random(1), ModelProto()
    model.pieces.add(piece="<unk>", type=Piece.UNKNOWN)
    multichar_pieces = [
        "".join(letters)
        for size in (2, 3)
        for letters in product("▁abcdeé", repeat=size)
    ]
    for piece in [*"▁abcdefé", *rng.sample(multichar_pieces, 200)]:
        model.pieces.add(piece=piece, score=-rng.randrange(8, 40) / 4)
    return model


def test_bpe_ids_match_sentencepiece(spark):
    processor = SentencePieceProcessor(model_file=default_model_path())
    rng = random.Random(3)
    random_piece_texts = [
        processor.decode(rng.choices(range(259, size), k=60))
        for size in (900, 32_000) * 100
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + random_piece_texts),
        (4, EDGE_CASE_TEXTS[4]),
        (4, "another text"),
        (None, "no id"),
    ]
    encoded_df = encode(documents(spark, rows), default_model_path(), frequent_words=50)
    assert collect_sorted(encoded_df) == _expected(rows, default_model_path())


def test_unsplittable_words_are_encoded_whole(spark):
    rows = [
        (length, "a" * length) for length in (1022, 1023, 1024, 1025, 2047, 300_001)
    ]
    encoded_df = encode(documents(spark, rows), default_model_path())
    assert collect_sorted(encoded_df) == _expected(rows, default_model_path())


def test_unigram_ids_match_sentencepiece(spark, tmp_path):
    (path := tmp_path / "unigram.model").write_bytes(
        _make_unigram_model().SerializeToString()
    )
    rows = list(enumerate(EDGE_CASE_TEXTS))
    assert collect_sorted(encode(documents(spark, rows), str(path))) == _expected(
        rows, str(path)
    )


def test_bpe_ids_wider_than_16_bits_are_not_truncated(spark, tmp_path):
    model = ModelProto(trainer_spec=TrainerSpec(model_type=TrainerSpec.BPE))
    model.pieces.add(piece="<unk>", type=Piece.UNKNOWN)
    model.pieces.extend(
        Piece(piece=f"<{n}>", type=Piece.CONTROL) for n in range(70_100)
    )
    for rank, piece in enumerate(["ab", "▁ab", "cd", "abcd", *"▁abcd"]):
        model.pieces.add(piece=piece, score=-rank)
    (path := tmp_path / "wide.model").write_bytes(model.SerializeToString())
    rows = [(1, random_text(1, 300, "abcde"))]
    assert collect_sorted(encode(documents(spark, rows), str(path))) == _expected(
        rows, str(path)
    )


def test_piece_table_fits_within_small_broadcast_limit(spark):
    rows = [(n, random_text(n, 20)) for n in range(30)]
    with defaults(spark, {"spark.sql.maxBroadcastTableSize": "16m"}):
        actual = collect_sorted(encode(documents(spark, rows), default_model_path()))
    assert actual == _expected(rows, default_model_path())


def test_rejects_model_with_user_defined_symbols(tmp_path):
    model = _make_unigram_model()
    model.pieces.add(piece="<mask>", type=Piece.USER_DEFINED)
    (path := tmp_path / "symbols.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="not a plain"):
        load_model(str(path))


def test_decoding_arbitrary_ids_matches_sentencepiece(spark):
    processor = SentencePieceProcessor(model_file=default_model_path())
    rng = random.Random(4)
    id_lists = [
        rng.choices([0, 1, 2, *range(150, 400), 35], k=rng.randrange(6))
        for _ in range(500)
    ]
    rows = [*enumerate(id_lists), (500, None), (501, [None, -1, 32_000])]
    decoded_df = decode(
        with_conflicting_columns(make_df(spark, "n int, ids array<int>", rows)),
        default_model_path(),
    )
    expected = [*map(processor.decode, id_lists), "", processor.decode([0, 0, 0])]
    assert collect_sorted(decoded_df.select("n", "text")) == list(enumerate(expected))


def test_sample_corpus_tokens_match_sentencepiece(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = _expected(read_corpus_texts(data_dir), default_model_path())
    assert collect_sorted(jobs.document_tokens(spark, data_dir)) == [
        (*row, len(row[1])) for row in expected
    ]
