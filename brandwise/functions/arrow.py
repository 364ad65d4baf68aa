"""Vectorized conversions between Arrow batches and numpy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix with one row per list."""
    lengths, values = to_ragged(vectors)
    if (lengths != lengths[0]).any():
        raise ValueError("vectors of one model must all have the same length")
    return values.astype(np.float64, copy=False).reshape(len(lengths), lengths[0])


def to_ragged(lists: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Convert a list column to (list lengths, flattened values). Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return np.asarray(lengths, dtype=np.int64), np.asarray(pc.list_flatten(lists))


def from_ragged(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build a list array from list lengths and flattened values. Inverse of :func:`to_ragged`."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per matrix row. Inverse of :func:`to_matrix`."""
    return from_ragged(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flattened values of a ragged column."""
    return np.cumsum(lengths) - lengths


def find(
    sorted_ids: np.ndarray, query_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search ``sorted_ids``, which must be non-empty, for each query id and return (indices, found mask)."""
    index = np.minimum(np.searchsorted(sorted_ids, query_ids), len(sorted_ids) - 1)
    return index, sorted_ids[index] == query_ids


def find_id_positions(
    id_lists: ArrowColumn, sorted_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row indices, indices into ``sorted_ids``) for the ids in ``id_lists``, skipping unknown ids."""
    lengths, ids = to_ragged(id_lists)
    index, found = find(sorted_ids, ids)
    return np.repeat(np.arange(len(lengths)), lengths)[found], index[found]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 32 << 20
) -> Iterator[pa.Table]:
    """Combine batches into non-empty tables of about ``target_bytes``, to pre-aggregate more rows at a time."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if batch.num_rows:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
        if buffer and buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
