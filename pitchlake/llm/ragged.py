"""Helpers for ragged arrays: variable-length rows stored as a flat array of values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets, where row i spans `offsets[i]:offsets[i + 1]`."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_rows(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its row."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the elements of each row. An empty row sums to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def iter_bounded_spans(lengths: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of rows with at most `limit` elements each. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(lengths)
    start = 0
    while start < len(lengths):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap the rows as an Arrow binary array without copying the values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(
    rows: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary array to flat values and offsets. Nulls become empty rows."""
    rows = rows.cast(pa.large_binary())
    if rows.null_count:
        rows = rows.fill_null(b"")
    if not len(rows):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(rows) + 1, 8 * rows.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def iter_bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most `limit` bytes of `column`. An oversized value gets its own batch."""
    for batch in batches:
        for span in iter_bounded_spans(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), limit
        ):
            yield batch[span]
