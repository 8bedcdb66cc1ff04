"""Load a SentencePiece model into lookup tables: lattice edges for encoding, bytes for decoding.

For a unigram model, the best path maximizes the sum of scores. BPE scores only define merge
priority, so maximizing their sum would give a different tokenization than the model was trained
for. Each BPE edge instead has a constraint on the last piece of the best path to its split point:
the edge's left half must be that piece, or a suffix of it that is still unmerged when the edge's
own merge is applied. BPE produces the longest edge that satisfies its constraint. Numbering the
pieces in preorder over the tree of right halves turns each constraint into a range check.
"""

import os
from bisect import bisect_left
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from reelpulse.llm.arrays import (
    lengths_to_offsets,
    unflatten_strings,
    flatten_strings,
    to_list_array,
)

# Lattice edge fields for unigram and BPE models, respectively.
SCORED_EDGE = ("id", "length", "score")
MERGE_EDGE = ("id", "length", "state", "middle", "least", "beyond")

_SPACE_SYMBOL = "▁"
_Piece = ModelProto.SentencePiece


def default_model_path() -> str:
    """Return the path of the 32,000-piece model under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_model(path: str) -> tuple["Codec", pa.Table]:
    """Load a unigram or BPE model and return its codec and piece table.

    Both use plain spaces instead of the SentencePiece space symbol. Models with unsupported
    features raise ``ValueError`` rather than silently producing a different encoding.
    """
    model_bytes = Path(path).read_bytes()
    model = ModelProto.FromString(model_bytes)
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    tokens = [piece.piece.replace(_SPACE_SYMBOL, " ") for piece in model.pieces]
    ids = {
        tokens[i]: i
        for i, piece in enumerate(model.pieces)
        if piece.type == _Piece.NORMAL
    }
    scores = {token: model.pieces[i].score for token, i in ids.items()}
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or trainer.treat_whitespace_as_suffix
        or not normalizer.escape_whitespaces
        or any(
            piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED) for piece in model.pieces
        )
        or not ids.keys() >= set("".join(ids))
    ):
        raise ValueError(f"{path} is not a plain unigram or BPE model")

    build_edges = (
        _build_merge_edges
        if trainer.model_type == TrainerSpec.BPE
        else _build_scored_edges
    )
    table = _build_suffix_table(list(ids), build_edges(ids, scores))
    surface_encoders = {
        _Piece.NORMAL: str.encode,
        _Piece.BYTE: lambda token: bytes.fromhex(token[3:5]),
        _Piece.UNKNOWN: lambda _: trainer.unk_surface.encode(),
        _Piece.CONTROL: lambda _: b"",
    }
    has_rules = normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
    codec = Codec(
        pieces=ids,
        surfaces=[
            surface_encoders[piece.type](tokens[i])
            for i, piece in enumerate(model.pieces)
        ],
        unknown_id=next(
            i for i, piece in enumerate(model.pieces) if piece.type == _Piece.UNKNOWN
        ),
        byte_ids=[
            tokens.index(f"<0x{byte:02X}>")
            for byte in range(256 * trainer.byte_fallback)
        ],
        leading_blank=normalizer.add_dummy_prefix,
        rules=model_bytes if has_rules else b"",
    )
    return codec, table


def _build_suffix_table(pieces: list[str], edges: np.ndarray) -> pa.Table:
    """Build a table with one row per piece suffix, stored reversed as UTF-8 in ``backwards``.

    ``edges`` lists the pieces that the suffix itself ends with, shortest first. Their fields are
    flattened because each struct field would take eight bytes in the broadcast table. ``goes_on``
    holds the bytes that extend the suffix to a longer entry, used to detect the longest match.
    """
    piece_index = {piece[::-1].encode(): i for i, piece in enumerate(pieces)}
    suffixes = {
        piece[:length]: b""
        for piece in piece_index
        for length in range(1, len(piece) + 1)
    }
    matches = {b"": []}
    for suffix in suffixes:
        matches[suffix] = matches[suffix[:-1]] + (
            [piece_index[suffix]] if suffix in piece_index else []
        )
        if len(suffix) > 1:
            suffixes[suffix[:-1]] += suffix[-1:]
    # Drop entries that are only a partial UTF-8 character, since they match no piece.
    suffixes = {
        suffix: next_bytes for suffix, next_bytes in suffixes.items() if matches[suffix]
    }
    edge_indices = pa.array([matches[suffix] for suffix in suffixes])
    flat_edges = edges[edge_indices.values.to_numpy()].ravel()
    return pa.table(
        {
            "backwards": list(suffixes),
            "goes_on": list(suffixes.values()),
            "edges": to_list_array(
                flat_edges, edge_indices.offsets.to_numpy() * edges.shape[1]
            ),
        }
    )


def _build_scored_edges(ids: dict[str, int], scores: dict[str, float]) -> np.ndarray:
    """Return one ``SCORED_EDGE`` row per piece."""
    return np.array(
        [(piece_id, len(piece), scores[piece]) for piece, piece_id in ids.items()],
        np.float64,
    )


def _build_merge_edges(ids: dict[str, int], scores: dict[str, float]) -> np.ndarray:
    """Return one ``MERGE_EDGE`` row per piece, downcast to int16 if all values fit."""
    last_merges = {
        piece: _find_last_merge(piece, scores) for piece in sorted(scores, key=len)
    }
    paths = {"": ()}
    for piece, (left, right) in last_merges.items():
        paths[piece] = (*paths[right if left else ""], (scores[piece], piece))
    sorted_paths = sorted(paths.values())
    states = {path: i for i, path in enumerate(sorted_paths)}
    edges = np.empty((len(ids), len(MERGE_EDGE)), np.int32)
    for row, (piece, piece_id) in enumerate(ids.items()):
        left, right = last_merges[piece]
        state_start = states[paths[left]]
        state_end = bisect_left(sorted_paths, (*paths[left], (scores[piece], "")))
        edges[row] = (
            piece_id,
            len(piece),
            states[paths[piece]],
            len(right) - 1,
            state_start,
            state_end,
        )
    return edges.astype(np.int16) if edges.max() < 2**15 else edges


def _find_last_merge(piece: str, scores: dict[str, float]) -> tuple[str, str]:
    """Return the pair that BPE merges to form a piece. A single character's left half is empty."""
    symbols = list(piece)
    pair = ("", piece)
    previous_score = np.inf
    while len(symbols) > 1:
        merge_scores = [
            scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
        ]
        best = merge_scores.index(max(merge_scores))
        if not -np.inf < merge_scores[best] <= previous_score:
            raise ValueError(f"the model's merges do not lead to {piece!r} in order")
        pair = (symbols[best], symbols[best + 1])
        previous_score = merge_scores[best]
        symbols[best : best + 2] = ["".join(pair)]
    return pair


class Codec:
    """Pre-tokenizes texts, assembles per-word token ids into per-text lists, and decodes ids."""

    def __init__(
        self,
        pieces: dict[str, int],
        surfaces: list[bytes],
        unknown_id: int,
        byte_ids: list[int],
        leading_blank: bool,
        rules: bytes,
    ):
        self._unknown_id = unknown_id
        self._byte_ids = np.array(byte_ids, np.int32)
        self._leading_blank = leading_blank
        self._rules = rules
        # The second half of the table omits the dummy prefix and is used for a text's first piece.
        strip_prefix_ids = set(pieces.values()) if leading_blank else ()
        initial_surfaces = [
            text.removeprefix(b" ") if i in strip_prefix_ids else text
            for i, text in enumerate(surfaces)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())

        bigrams = {
            (ord(left), ord(right))
            for piece in pieces
            for left, right in pairwise(piece)
        }
        code_points, char_indices = np.unique(
            np.array(sorted(bigrams), np.int64), return_inverse=True
        )
        self._letters = np.zeros(code_points.max(initial=0) + 2, np.int32)
        self._letters[code_points] = np.arange(1, len(code_points) + 1)
        self._bound = np.zeros((len(code_points) + 1,) * 2, bool)
        self._bound[*(char_indices.reshape(-1, 2).T + 1)] = True

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize and split texts, returning the words and each text's offsets into them.

        Texts are split between any two characters that are never adjacent within a piece. No
        lattice edge can cross such a boundary, so words can be encoded independently.
        """
        content, offsets = flatten_strings(self._normalized(texts))
        code_points = np.frombuffer(
            str(content, "utf-8").encode("utf-32-le"), np.uint32
        )
        char_ids = self._letters.take(code_points, mode="clip")
        can_split = ~self._bound.take(char_ids[:-1] * len(self._bound) + char_ids[1:])
        is_boundary = np.append(content & 0xC0 != 0x80, True)
        is_boundary[1:-1][is_boundary[1:-1].copy()] = can_split
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        return unflatten_strings(content, starts).view(pa.string()), np.searchsorted(
            starts, offsets
        )

    def spelled(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each binary string of packed token ids into its word."""
        id_bytes, offsets = flatten_strings(packed_ids)
        return self._joined(id_bytes.view(np.int32), offsets // 4).view(pa.string())

    def fallback(self, characters: pa.Array) -> pa.Array:
        """Pack out-of-vocabulary characters as byte ids if available, or as the unknown id."""
        content, offsets = flatten_strings(characters)
        if len(self._byte_ids):
            return unflatten_strings(self._byte_ids[content], 4 * offsets)
        unknown_ids = np.full(len(characters), self._unknown_id, np.int32)
        return unflatten_strings(unknown_ids, 4 * np.arange(len(offsets)))

    def id_lists(self, packed_ids: pa.Array, text_offsets: np.ndarray) -> pa.Array:
        """Combine per-word packed ids into one list per text, collapsing runs of unknown ids."""
        id_bytes, offsets = flatten_strings(packed_ids)
        ids = id_bytes.view(np.int32)
        text_offsets = offsets[text_offsets] // 4
        unknown_indices = np.flatnonzero(ids == self._unknown_id)
        to_drop = np.setdiff1d(
            unknown_indices[1:][np.diff(unknown_indices) == 1], text_offsets
        )
        return to_list_array(
            np.delete(ids, to_drop),
            text_offsets - np.searchsorted(to_drop, text_offsets),
        )

    def decoded(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids into text."""
        vocab_size = len(self._surfaces) // 2
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)
        id_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        nonempty_indices = np.flatnonzero(
            pc.binary_length(self._surfaces).to_numpy()[ids]
        )
        nonempty_offsets = np.searchsorted(nonempty_indices, id_offsets)
        ids[
            nonempty_indices[nonempty_offsets[:-1][np.diff(nonempty_offsets) > 0]]
        ] += vocab_size
        content = self._joined(ids, id_offsets)
        try:
            return content.cast(pa.string())
        except pa.ArrowInvalid:
            surrogate_replacements = dict.fromkeys(range(0xDC80, 0xDD00), "�")
            texts = (
                text.decode(errors="surrogateescape") for text in content.to_pylist()
            )
            return pa.array([text.translate(surrogate_replacements) for text in texts])

    def _joined(self, ids: np.ndarray, id_offsets: np.ndarray) -> pa.Array:
        content, offsets = flatten_strings(self._surfaces.take(ids))
        return unflatten_strings(content, offsets[id_offsets])

    def _normalized(self, texts: pa.Array) -> pa.Array:
        if self._rules:
            normalizer = SentencePieceProcessor(model_proto=self._rules)
            texts = pa.array(map(normalizer.normalize, texts.to_pylist()), pa.string())
        elif self._leading_blank:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, _SPACE_SYMBOL, " ")
