"""A hierarchical k-means tree (Muja and Lowe, 2009), and exact distances between blocks of vectors."""

import heapq
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

from marquee.kernels.arrays import (
    Batches,
    matrix,
    column_to_numpy,
    serialize_arrays,
    positions_within_groups,
    deserialize_arrays,
)

# An (ids, vectors) pair with one vector per id.
Block = tuple[np.ndarray, np.ndarray]

# Lloyd's algorithm stops when the relative decrease in cost falls below this threshold.
TOLERANCE = 1e-3
# Upper bound on the relative rounding error of a distance computed by matrix multiplication.
ROUNDING_TOLERANCE = 1e-11
PAIR_BATCH_SIZE = 8192
MATCHES_AT_ONCE = 500_000


class KMeansTree:
    """A tree split by k-means until each leaf has at most ``leaf_size`` sample vectors, or only identical ones."""

    def __init__(
        self, sample: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> None:
        rng = np.random.default_rng(seed)
        centroids = [sample.mean(axis=0)]
        queue = deque([sample])
        self._children: list[range] = []
        while queue:
            vectors = queue.popleft()
            clusters = _kmeans_split(
                vectors, min(branching, -(-len(vectors) // leaf_size)), rng
            )
            self._children.append(range(len(centroids), len(centroids) + len(clusters)))
            centroids += [cluster.mean(axis=0) for cluster in clusters]
            queue += clusters
        self._centres = np.array(centroids)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if len(rows) and (children := self._children[node]):
                nearest = _squared_distances(
                    vectors[rows], self._centres[children]
                ).argmin(axis=1)
                stack += [
                    (child, rows[nearest == i]) for i, child in enumerate(children)
                ]
        return leaves

    def best_bin_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, prioritising unexplored branches by distance to their centroid."""
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            if children := self._children[node]:
                diffs = self._centres[children.start : children.stop] - query
                for branch in zip(_squared_norms(diffs).tolist(), children):
                    heapq.heappush(heap, branch)
            else:
                yield node


def route(batches: Batches, tree: KMeansTree, visits: int) -> Batches:
    """For each batch of queries, yield one row per ``leaf`` with the ``queries`` that probe it."""
    for batch in batches:
        ids = column_to_numpy(batch, "id")
        vectors = matrix(batch, "vector")
        rows_by_leaf = defaultdict(list)
        for row, query in enumerate(vectors):
            for leaf in islice(tree.best_bin_first(query), visits):
                rows_by_leaf[leaf].append(row)
        for leaf, rows in rows_by_leaf.items():
            yield pa.record_batch(
                {
                    "leaf": pa.array([leaf], pa.int32()),
                    "queries": [serialize_arrays(ids[rows], vectors[rows])],
                }
            )


def search_cells(batches: Batches, k: int, queries: Block | None = None) -> Batches:
    """Find each query's ``k`` nearest neighbours in a partition's cells. ``queries`` defaults to each cell's own."""
    buffer, num_buffered = [], 0
    for batch in batches:
        for row, leaf in enumerate(column_to_numpy(batch, "leaf")):
            ids = np.asarray(batch["ids"][row].values)
            vectors = np.asarray(batch["vectors"][row].values, np.float64).reshape(
                len(ids), -1
            )
            matches = _find_nearest_in_cell(
                queries or deserialize_arrays(batch["queries"][row]), (ids, vectors), k
            )
            buffer.append((*matches, np.full(len(matches[0]), leaf)))
            num_buffered += len(matches[0])
            if num_buffered > MATCHES_AT_ONCE:
                yield _merge_top_k(buffer, k)
                buffer, num_buffered = [], 0
    if buffer:
        yield _merge_top_k(buffer, k)


def _find_nearest_in_cell(
    queries: Block, cell: Block, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select candidates by matrix multiplication, allowing for rounding error, then compute their exact distances."""
    (query_ids, query_vectors), (ids, vectors) = queries, cell
    not_self = query_ids[:, None] != ids
    approx = np.where(not_self, _squared_distances(query_vectors, vectors), np.inf)
    kth = min(k, len(ids)) - 1
    margins = ROUNDING_TOLERANCE * (
        _squared_norms(query_vectors) + _squared_norms(vectors).max()
    )
    rows, columns = np.nonzero(
        not_self
        & (approx <= (np.partition(approx, kth, axis=1)[:, kth] + margins)[:, None])
    )
    distances = np.empty(len(rows))
    for start in range(0, len(rows), PAIR_BATCH_SIZE):
        chunk = slice(start, start + PAIR_BATCH_SIZE)
        distances[chunk] = np.sqrt(
            _squared_norms(query_vectors[rows[chunk]] - vectors[columns[chunk]])
        )
    return query_ids[rows], ids[columns], distances


def _merge_top_k(
    candidates: Iterable[tuple[np.ndarray, ...]], k: int
) -> pa.RecordBatch:
    query_ids, ids, distances, leaves = map(np.concatenate, zip(*candidates))
    order = np.lexsort((ids, distances, query_ids))
    matches = pa.record_batch(
        {"query_id": query_ids, "vec_id": ids, "score": distances, "leaf": leaves}
    )
    return matches.take(order[positions_within_groups(query_ids[order]) < k])


def _kmeans_split(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return at most ``k`` clusters using k-means++ initialisation, or an empty list if the vectors are not split."""
    centroids = [vectors[rng.integers(len(vectors))]]
    min_sq_distances = _squared_norms(vectors - centroids[0])
    while len(centroids) < k and min_sq_distances.any():
        centroids.append(
            vectors[
                rng.choice(len(vectors), p=min_sq_distances / min_sq_distances.sum())
            ]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, _squared_norms(vectors - centroids[-1])
        )
    cost = np.inf
    while len(centroids) > 1:
        distances = _squared_distances(vectors, np.array(centroids))
        labels = distances.argmin(axis=1)
        clusters = [vectors[labels == label] for label in np.unique(labels)]
        centroids = [cluster.mean(axis=0) for cluster in clusters]
        cost, prev_cost = np.maximum(distances.min(axis=1), 0).sum(), cost
        if len(clusters) > 1 and cost >= (1 - TOLERANCE) * prev_cost:
            return clusters
    return []


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors).sum(axis=1)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _squared_norms(left)[:, None] - 2 * left @ right.T + _squared_norms(right)
