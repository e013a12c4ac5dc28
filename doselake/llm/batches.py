"""Conversions between Arrow batches and flat NumPy arrays inside a task.

A list column is represented by its flattened ``values`` and the ``lengths`` of its rows.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIB = 1 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", n_bytes: int = MIB
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``n_bytes`` of a text or binary column.

    This bounds a task's working memory regardless of Spark's batch size.
    """
    for batch in batches:
        byte_offsets = lengths_to_starts(pc.binary_length(batch[column]).to_numpy())
        slice_starts = np.flatnonzero(np.diff(byte_offsets // n_bytes, prepend=-1))
        for start, end in itertools.pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)
        # Python workers outlive their tasks, so release freed memory for the executor's other
        # work.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row in the flattened values."""
    return lengths_to_offsets(lengths)[:-1]


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values of each row. An empty row sums to 0."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and lengths of a column with no null lists. Null elements become NaN."""
    lengths = pc.list_value_length(column).to_numpy().astype(np.int64)
    return pc.list_flatten(column).to_numpy(zero_copy_only=False), lengths


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list column from flattened values and row lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_binary_column(
    column: pa.Array, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and lengths of a non-null text or binary column, read as ``dtype``."""
    concatenated = pc.binary_join(
        to_lists(column.cast(pa.binary()), [len(column)]), b""
    )[0]
    values = np.frombuffer(concatenated.as_py(), dtype)
    return (
        values,
        pc.binary_length(column).to_numpy().astype(np.int64) // values.itemsize,
    )


def to_binaries(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of flattened values and their row lengths."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(values)]
    )
