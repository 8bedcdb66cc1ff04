"""Helpers for processing partitions as Arrow and NumPy arrays in size-limited batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from reelpulse.session import set_defaults

Batches = Iterable[pa.RecordBatch]

# Sized so that a slice of text and its derived arrays fit in the CPU cache.
SLICE_BYTES = 2**19
# Odd constants with well-mixed bits, from the SplitMix64 generator.
MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MB, unless a size is already configured."""
    set_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"})


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a limited batch size."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_text_batches(
    batches: Batches, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``target_bytes`` of ``text``, splitting only at row boundaries."""
    for batch in batches:
        for row_slice in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def split_by_weight(weights: np.ndarray, target_weight: int) -> list[slice]:
    """Return consecutive slices, each weighing at most ``target_weight`` plus its last element."""
    starts = np.flatnonzero(
        mark_run_starts((np.cumsum(weights) - weights) // target_weight)
    )
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)])]


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their start offsets, plus the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_strings(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_strings``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def get_run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to offsets, including the final end offset."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * _SECOND_MULTIPLIER
    return values ^ (values >> np.uint64(29))
