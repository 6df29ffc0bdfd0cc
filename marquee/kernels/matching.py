"""Top-``k`` vector search between one block of queries and one block of candidates.

Scores are first approximated with a single-precision matrix product. Only the pairs that could still
be in the top ``k`` are then rescored exactly, so the result matches an exact brute-force search.

A query has ``query_id`` and ``features``, and optionally ``excluded``, an array of candidate ids, and
``mask``, a bitmask of accepted candidate tags. A candidate has ``match_id``, ``features`` and optionally ``tag``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from marquee.kernels.arrays import (
    SIMILARITY_DECIMALS,
    Batches,
    Rows,
    array_lengths,
    elements,
    matrix,
    column_to_numpy,
    positions_within_groups,
    rounded_similarity,
)

# Score types. Pairs are ranked by the reported score, that is, after any rounding.
DOT = "dot"
FLOAT_DOT = "float_dot"
ROUNDED_DOT = "rounded_dot"
COSINE = "cosine"

# Number of approximate scores held in memory at once.
CHUNK_SCORES = 1 << 20


class SearchSpec(NamedTuple):
    """Parameters of a top-k search."""

    k: int
    score: str = DOT
    skip_self: bool = False


class CandidateIndex:
    """A search index over one block of candidates, deduplicated by id."""

    def __init__(self, rows: Rows, search: SearchSpec):
        self.search = search
        self.ids, unique_indices = np.unique(
            column_to_numpy(rows, "match_id"), return_index=True
        )
        self.tags = (
            column_to_numpy(rows, "tag")[unique_indices]
            if "tag" in rows.column_names
            else None
        )
        self.vectors = matrix(rows)[unique_indices]
        self.norms = _norms(self.vectors)
        scale = (
            self.norms[:, None] if search.score == COSINE else self.norms.max() or 1.0
        )
        # Pad to a multiple of the lane count: per-lane maxima give a cheap lower bound on the k-th highest score.
        self.lanes = max(64, 4 * search.k)
        self.rough = np.zeros(
            (self.vectors.shape[1], -(-len(unique_indices) // self.lanes) * self.lanes),
            np.float32,
        )
        self.rough[:, : len(unique_indices)] = (self.vectors / scale).T
        # Approximate scores lie within [-1, 1], so their error bound is independent of the data.
        self.slack = (len(self.rough) + 4) * np.finfo(
            np.float32
        ).eps + 10.0**-SIMILARITY_DECIMALS

    def best_for(self, queries: Rows) -> pa.Table:
        """Return each query's top-k matches as its keys plus ``list_rank, match_id, score``; ties go to the lower id."""
        vectors = matrix(queries)
        norms = _norms(vectors)
        masks = (
            column_to_numpy(queries, "mask") if "mask" in queries.column_names else None
        )
        chunk_size = max(1, CHUNK_SCORES // self.rough.shape[1])
        matches = []
        for start in range(0, len(vectors), chunk_size):
            chunk = slice(start, start + chunk_size)
            approx_scores = self._rough_scores(
                vectors[chunk], norms[chunk], None if masks is None else masks[chunk]
            )
            approx_scores[self._banned(queries[chunk])] = -np.inf
            rows, columns = self._contenders(approx_scores, norms[chunk])
            scores = self._exact_scores(vectors[chunk], norms[chunk], rows, columns)
            matches.append(
                top_k_per_key(rows + start, self.ids[columns], scores, self.search.k)
            )
        rows, match_ids, scores = map(np.concatenate, zip(*matches))
        keys = {
            name: column_to_numpy(queries, name)[rows]
            for name in ("query_id", "mask")
            if name in queries.column_names
        }
        ranks = (positions_within_groups(rows) + 1).astype(np.int32)
        return pa.table(
            {**keys, "list_rank": ranks, "match_id": match_ids, "score": scores}
        )

    def _banned(self, queries: Rows) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the excluded pairs, ordered by query."""
        if self.search.skip_self:
            rows = np.arange(queries.num_rows)
            ids = column_to_numpy(queries, "query_id")
        elif "excluded" in queries.column_names:
            rows = np.repeat(
                np.arange(queries.num_rows), array_lengths(queries, "excluded")
            )
            ids = elements(queries, "excluded")
        else:
            rows = ids = np.empty(0, dtype=np.int64)
        columns = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        present = self.ids[columns] == ids
        return rows[present], columns[present]

    def _rough_scores(
        self, vectors: np.ndarray, norms: np.ndarray, masks: np.ndarray | None
    ) -> np.ndarray:
        scores = (vectors / np.where(norms > 0, norms, 1)[:, None]).astype(
            np.float32
        ) @ self.rough
        # All candidates tie for a zero query vector, so rank them by id.
        scores[norms == 0] = -np.arange(scores.shape[1])
        scores[:, len(self.ids) :] = -np.inf
        if masks is not None:
            accepted = masks[:, None] >> np.arange(self.tags.max() + 1) & 1
            scores[:, : len(self.ids)] += (
                np.where(accepted, 0, -np.inf)
                .astype(np.float32)
                .take(self.tags, axis=1)
            )
        return scores

    def _contenders(
        self, approx_scores: np.ndarray, norms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lane_max = approx_scores.reshape(len(approx_scores), -1, self.lanes).max(axis=1)
        threshold = np.partition(lane_max, -self.search.k, axis=1)[
            :, -self.search.k
        ] - np.float32(self.slack)
        if self.search.score == ROUNDED_DOT:
            # Smaller norms produce more ties after rounding.
            threshold -= 1 / np.maximum(
                norms * self.norms.max() * 10.0**SIMILARITY_DECIMALS, 0.5
            )
        threshold = np.maximum(threshold, np.finfo(np.float32).min)
        return np.divmod(
            np.flatnonzero(approx_scores >= threshold[:, None]), approx_scores.shape[1]
        )

    def _exact_scores(
        self,
        vectors: np.ndarray,
        norms: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
    ) -> np.ndarray:
        # Sum in a fixed order so that identical vectors get identical scores regardless of their position in a block.
        scores = np.zeros(len(rows))
        for query_component, candidate_component in zip(vectors.T, self.vectors.T):
            scores += query_component[rows] * candidate_component[columns]
        if self.search.score == COSINE:
            return rounded_similarity(scores / (norms[rows] * self.norms[columns]))
        if self.search.score == ROUNDED_DOT:
            return rounded_similarity(scores)
        return (
            scores.astype(np.float32).astype(np.float64)
            if self.search.score == FLOAT_DOT
            else scores
        )


def top_k_per_key(
    keys: np.ndarray, match_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top ``k`` pairs per key, sorted by key, descending score and id."""
    order = np.lexsort((match_ids, -scores, keys))
    top_indices = order[positions_within_groups(keys[order]) < k]
    return keys[top_indices], match_ids[top_indices], scores[top_indices]


def match_queries(
    batches: Batches, *, candidates: Broadcast[pa.Table], search: SearchSpec
) -> Batches:
    """Match a stream of query batches against a broadcast block of candidates."""
    index = (
        CandidateIndex(candidates.value, search) if candidates.value.num_rows else None
    )
    for queries in batches:
        if index and queries.num_rows:
            yield from index.best_for(queries).to_batches()


def match_candidates(
    batches: Batches, *, queries: Broadcast[pa.Table], search: SearchSpec
) -> Batches:
    """Match a stream of candidate batches against a broadcast block of queries, keeping a running top-k."""
    names = ["query_id", "match_id", "score"]
    top_k = None
    for candidates in batches:
        if queries.value.num_rows and candidates.num_rows:
            pruned = _prune_duplicate_vectors(candidates, search.k + search.skip_self)
            matches = (
                CandidateIndex(pruned, search).best_for(queries.value).select(names)
            )
            combined = matches if top_k is None else pa.concat_tables([top_k, matches])
            top_k = pa.table(
                list(
                    top_k_per_key(
                        *(column_to_numpy(combined, name) for name in names), search.k
                    )
                ),
                names,
            )
    if top_k is not None:
        yield from top_k.to_batches()


def match_blocks(
    queries: pa.Table, candidates: pa.Table, *, search: SearchSpec
) -> pa.Table:
    """Match one block of queries against one block of candidates."""
    if not queries.num_rows or not candidates.num_rows:
        return pa.table({})
    return CandidateIndex(candidates, search).best_for(queries)


def _prune_duplicate_vectors(
    candidates: pa.RecordBatch, max_copies: int
) -> pa.RecordBatch:
    """Keep the ``max_copies`` lowest ids among identical vectors. The rest would be rescored but lose the tie-break."""
    vectors = matrix(candidates)
    order = np.lexsort(
        (column_to_numpy(candidates, "match_id"), vectors[:, 0], _norms(vectors))
    )
    is_group_start = np.append(
        True, (vectors[order[1:]] != vectors[order[:-1]]).any(axis=1)
    )
    return candidates.take(
        order[positions_within_groups(np.cumsum(is_group_start)) < max_copies]
    )


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.cumsum(vectors * vectors, axis=1)[:, -1])
