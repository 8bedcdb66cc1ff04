"""Vectorized Smith-Waterman alignment for batches of word sequence pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelpulse.llm.arrays import Batches

# Score for a matching word, and penalty for a substitution, insertion or deletion.
MATCH, EDIT = 2, 1

_PAIRS_PER_BATCH = 256
# Each matrix cell stores score * _SCORE_SCALE plus the alignment's start index in the passage.
_SCORE_SCALE = 2**16


def align_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Replace list columns ``piece`` and ``passage`` with ``compute_local_alignments`` results."""
    for batch in batches:
        sorted_batch = batch.take(
            pc.sort_indices(pc.list_value_length(batch["passage"]))
        )
        for offset in range(0, len(batch), _PAIRS_PER_BATCH):
            pairs = sorted_batch.slice(offset, _PAIRS_PER_BATCH)
            passthrough = pairs.drop_columns(["piece", "passage"])
            yield pa.record_batch(
                [
                    *passthrough.columns,
                    *compute_local_alignments(pairs["piece"], pairs["passage"]),
                ],
                [*passthrough.column_names, "points", "start", "end"],
            )


def compute_local_alignments(
    queries: pa.Array, passages: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's best local alignment score and its start and end offsets in the passage.

    Words are non-negative integer IDs. The scoring matrix is filled row by row for all pairs.
    """
    padded_queries = _pad_sequences(queries, -1)
    padded_passages = _pad_sequences(passages, -2)
    initial_row = np.arange(padded_passages.shape[1] + 1, dtype=np.int32)
    gap_costs = initial_row * (EDIT * _SCORE_SCALE)
    row = np.tile(initial_row, (len(padded_passages), 1))
    best_scores = row.copy()
    for word_ids in padded_queries.T:
        match_scores = (
            np.where(
                padded_passages == word_ids[:, None], np.int32(MATCH), np.int32(-EDIT)
            )
            * _SCORE_SCALE
        )
        row[:, 1:] = np.maximum(
            row[:, :-1] + match_scores, row[:, 1:] - EDIT * _SCORE_SCALE
        )
        # Horizontal gaps reduce to a running maximum after factoring out the linear gap penalty.
        row = (
            np.maximum.accumulate(np.maximum(row, initial_row) + gap_costs, axis=1)
            - gap_costs
        )
        np.maximum(best_scores, row, out=best_scores)
    end_offsets = best_scores.argmax(axis=1).astype(np.int32)
    return *np.divmod(best_scores.max(axis=1), _SCORE_SCALE), end_offsets


def _pad_sequences(sequences: pa.Array, pad_value: int) -> np.ndarray:
    lengths = pc.list_value_length(sequences).to_numpy()
    padded = np.full((len(lengths), lengths.max()), pad_value, np.int32)
    padded[np.arange(lengths.max()) < lengths[:, None]] = sequences.flatten().to_numpy()
    return padded
