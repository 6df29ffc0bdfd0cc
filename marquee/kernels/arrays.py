"""Conversions between Arrow columns and NumPy arrays, and small array helpers."""

import pickle
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]
Rows = pa.RecordBatch | pa.Table

SIMILARITY_DECIMALS = 6


def column_to_numpy(batch: Rows, col_name: str) -> np.ndarray:
    """Convert a numeric column to a NumPy array. The column must not contain nulls."""
    return np.asarray(batch[col_name])


def elements(batch: Rows, col_name: str) -> np.ndarray:
    """Flatten an array column into a 1-D NumPy array in row order."""
    return np.asarray(pc.list_flatten(batch[col_name]))


def array_lengths(batch: Rows, col_name: str) -> np.ndarray:
    """Return the length of each row's array, or 0 for nulls."""
    return np.asarray(
        pc.list_value_length(batch[col_name]).fill_null(0), dtype=np.int64
    )


def matrix(batch: Rows, col_name: str = "features") -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a float64 matrix with one row per array."""
    return (
        elements(batch, col_name)
        .astype(np.float64, copy=False)
        .reshape(batch.num_rows, -1)
    )


def matrix_to_array_column(vectors: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    return pa.ListArray.from_arrays(offsets, vectors.ravel())


def serialize_arrays(*arrays: object) -> bytes:
    """Serialize arrays into one binary value so that Spark can shuffle them without per-element conversion."""
    return pickle.dumps(arrays, pickle.HIGHEST_PROTOCOL)


def deserialize_arrays(payload: pa.Scalar) -> tuple:
    """Deserialize a payload produced by :func:`serialize_arrays` in an earlier stage of the same job."""
    return pickle.loads(payload.as_buffer())


def sum_by_id(
    partials: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``(ids, values)`` partial sums into sorted IDs and totals. IDs must be unique within each partial."""
    all_ids = np.sort(np.concatenate([ids for ids, _ in partials]))
    all_ids = all_ids[positions_within_groups(all_ids) == 0]
    sums = np.zeros((len(all_ids), partials[0][1].shape[1]))
    for ids, values in partials:
        sums[np.searchsorted(all_ids, ids)] += values
    return all_ids, sums


def positions_within_groups(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group of equal keys. ``keys`` must be sorted."""
    indices = np.arange(len(keys))
    run_starts = indices.copy()
    run_starts[1:] *= keys[1:] != keys[:-1]
    return indices - np.maximum.accumulate(run_starts)


def rounded_similarity(cosines: np.ndarray) -> np.ndarray:
    """Round cosine similarities half away from zero, tolerating floating-point error just short of a half."""
    scale = 10.0**SIMILARITY_DECIMALS
    return (
        np.copysign(np.floor(np.abs(cosines) * scale + (0.5 + 1e-9)), cosines) / scale
        + 0.0
    )
