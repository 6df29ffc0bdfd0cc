"""Find the edges between near-duplicate clusters within one tile of highly similar texts."""

import numpy as np
import pyarrow as pa

from marquee.kernels.arrays import elements, column_to_numpy
from marquee.llm.kernels.shingles import TOLERANCE
from marquee.llm.kernels.texts import lengths_to_offsets, flatten_column, concat_ranges


class DeltaIndex:
    """Inverted index of vectors, delta-encoded against a baseline of the shingles that most of them contain.

    Subtracting the same baseline from every vector preserves distances. For near duplicates only the edits remain,
    so a lookup scans just the entries of texts that share an edit with the query.
    """

    def __init__(self, vectors: pa.Table) -> None:
        (keys, offsets), (weights, _) = flatten_column(
            vectors["keys"], np.uint64
        ), flatten_column(vectors["weights"], np.float64)
        vector_ids = np.repeat(np.arange(len(vectors)), np.diff(offsets))
        _, first_idx, shingle_ids, counts = np.unique(
            keys, return_index=True, return_inverse=True, return_counts=True
        )
        baseline_ids = np.flatnonzero(2 * counts > len(vectors))
        in_baseline = 2 * counts[shingle_ids] > len(vectors)
        deltas = np.tile(-weights[first_idx[baseline_ids]], (len(vectors), 1))
        deltas[
            vector_ids[in_baseline],
            np.searchsorted(baseline_ids, shingle_ids[in_baseline]),
        ] += weights[in_baseline]
        rows, columns = np.nonzero(deltas)
        # Positive and negative deltas of a shingle are indexed as separate terms.
        self._terms = np.append(
            2 * shingle_ids[~in_baseline],
            2 * baseline_ids[columns] + (deltas[rows, columns] < 0),
        )
        self._sizes = np.append(weights[~in_baseline], np.abs(deltas[rows, columns]))
        self._owners = np.append(vector_ids[~in_baseline], rows)
        self._totals = np.bincount(self._owners, self._sizes, len(vectors))
        self._by_owner, self._owner_bounds = _index(self._owners, len(vectors))
        self._by_term, self._term_bounds = _index(self._terms, 2 * len(counts))

    def distances(self, vector_id: int) -> np.ndarray:
        """Return the L1 distance from the given vector to every indexed vector."""
        query_entries = self._by_owner[
            self._owner_bounds[vector_id] : self._owner_bounds[vector_id + 1]
        ]
        starts = self._term_bounds[self._terms[query_entries]]
        lengths = self._term_bounds[self._terms[query_entries] + 1] - starts
        postings = self._by_term[concat_ranges(starts, lengths)]
        overlaps = np.minimum(
            self._sizes[postings], np.repeat(self._sizes[query_entries], lengths)
        )
        return (
            self._totals[vector_id]
            + self._totals
            - 2 * np.bincount(self._owners[postings], overlaps, len(self._totals))
        )


def link_classes(tile: pa.Table, threshold: float) -> pa.Table:
    """Return enough edges between cluster roots to connect each ``stray`` row to all similar texts in its buckets."""
    delta_index = DeltaIndex(tile)
    roots = column_to_numpy(tile, "root").copy()
    weights = column_to_numpy(tile, "weight")
    shared_weights = column_to_numpy(tile, "shared_weight")
    buckets = elements(tile, "buckets").reshape(len(tile), -1)
    edges = []
    for query_idx in np.flatnonzero(column_to_numpy(tile, "stray")):
        overlaps = (
            shared_weights[query_idx]
            + shared_weights
            - delta_index.distances(query_idx)
        ) / 2
        is_similar = overlaps >= (threshold - TOLERANCE) * (
            weights[query_idx] + weights - overlaps
        )
        candidates = np.flatnonzero(is_similar & (roots != roots[query_idx]))
        if len(
            matched_roots := np.unique(
                roots[
                    candidates[(buckets[candidates] == buckets[query_idx]).any(axis=1)]
                ]
            )
        ):
            edges += [(roots[query_idx], root) for root in matched_roots]
            roots[np.isin(roots, matched_roots)] = roots[query_idx]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _index(values: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    return np.argsort(values, kind="stable"), lengths_to_offsets(
        np.bincount(values, minlength=count)
    )
