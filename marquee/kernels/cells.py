"""Clustering kernels that assign vectors to their nearest centroid."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from marquee.kernels.arrays import Batches, matrix_to_array_column, matrix

# Maximum number of vector-to-centroid distances held in memory at once.
CHUNK_SCORES = 1 << 20


def nearest_centre(batches: Batches, *, centres: np.ndarray) -> Batches:
    """Append ``segment``, the 1-based index of the centroid nearest to ``features`` by Euclidean distance."""
    for chunk, cluster_ids in _assign_clusters(batches, centres):
        yield chunk.append_column("segment", pa.array(cluster_ids + 1, pa.int32()))


def cell_sums(batches: Batches, *, centres: np.ndarray, unit: float) -> Batches:
    """Compute each cluster's size and vector sum for this partition, with sums in integer multiples of ``unit``."""
    sizes = np.zeros(len(centres), np.int64)
    sums = np.zeros(centres.shape, np.int64)
    for chunk, cluster_ids in _assign_clusters(batches, centres):
        sizes += np.bincount(cluster_ids, minlength=len(centres))
        np.add.at(sums, cluster_ids, np.rint(matrix(chunk) / unit).astype(np.int64))
    yield pa.record_batch(
        {
            "cell": np.arange(len(centres)),
            "size": sizes,
            "sums": matrix_to_array_column(sums),
        }
    )


def _assign_clusters(
    batches: Batches, centres: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    chunk_size = max(1, CHUNK_SCORES // len(centres))
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(start, chunk_size)
            # Unlike matmul, einsum rounds identically in every row, so equal vectors get the same cluster.
            distances = np.square(centres).sum(axis=1) - 2 * np.einsum(
                "nd,kd->nk", matrix(chunk), centres
            )
            yield chunk, distances.argmin(axis=1)
