"""Item-item co-occurrence aggregation over one shard of users.

A shard consists of user rows with the array columns ``movie_id`` and ``value``. When several tasks process the
same shard, each handles one ``stripe`` of its source movies. Each source's sums are accumulated in memory, so a
user's movie pairs are never exploded into rows.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa

from marquee.kernels.arrays import (
    Batches,
    array_lengths,
    elements,
    column_to_numpy,
    serialize_arrays,
    rounded_similarity,
    sum_by_id,
    deserialize_arrays,
)

# Source movie ID, co-occurring movie IDs, and a two-column matrix of their (shared user count, total).
SourceSums = tuple[int, np.ndarray, np.ndarray]

# Source movies per output batch, partial sums per merge, and entries gathered per chunk.
BATCH_SOURCES = 128
MERGE_PARTS = 64
CHUNK_ENTRIES = 1 << 20


def partial_sums(batches: Batches, *, stripes: int, cosine: bool) -> Batches:
    """Emit one row per source movie in the shard, containing its serialized partial sums."""
    source_sums = _compute_source_sums(batches, stripes, cosine)
    while batch_sums := list(islice(source_sums, BATCH_SOURCES)):
        payloads = [serialize_arrays(ids, values) for _, ids, values in batch_sums]
        yield pa.record_batch(
            {
                "source_id": [source_id for source_id, _, _ in batch_sums],
                "payload": payloads,
            }
        )


def rank_partial_sums(batches: Batches, *, k: int, cosine: bool) -> Batches:
    """Merge the shards' partial sums and keep each source's top ``k`` neighbours. Input must be sorted by source."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["source_id"].to_pylist(), batch["payload"])
    )
    source_sums = (
        (source_id, *_merge_partial_sums(group))
        for source_id, group in groupby(rows, itemgetter(0))
    )
    return _top_k_neighbours(source_sums, k, cosine)


def rank_shard(batches: Batches, *, stripes: int, k: int, cosine: bool) -> Batches:
    """Return each source's top ``k`` neighbours in the single-shard case, where no merge is needed."""
    return _top_k_neighbours(_compute_source_sums(batches, stripes, cosine), k, cosine)


def _compute_source_sums(
    batches: Batches, stripes: int, cosine: bool
) -> Iterator[SourceSums]:
    """Count shared users and sum each neighbour's values per source, weighted by the source's values if ``cosine``."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    movie_ids, source_indices, movie_indices, values, row_lengths = _read_shard(
        chain([first_batch], batches)
    )
    row_ends = np.cumsum(row_lengths)
    user_indices = np.repeat(
        np.arange(len(row_lengths), dtype=np.min_scalar_type(len(row_lengths))),
        row_lengths,
    )
    movie_ends = np.cumsum(np.bincount(movie_indices))
    entries_by_movie = np.split(
        np.argsort(movie_indices, kind="stable"), movie_ends[:-1]
    )
    for source_index in source_indices[
        column_to_numpy(first_batch, "stripe")[0] :: stripes
    ]:
        entries = entries_by_movie[source_index]
        partials = []
        for chunk in _chunk_entries(entries, row_lengths[user_indices[entries]]):
            # Build the flat indices of all entries belonging to this chunk's users, in row order.
            sizes = row_lengths[user_indices[chunk]]
            end_offsets = np.cumsum(sizes)
            indices = np.arange(end_offsets[-1]) + np.repeat(
                row_ends[user_indices[chunk]] - end_offsets, sizes
            )
            terms = (
                values.take(indices) * np.repeat(values[chunk], sizes)
                if cosine
                else values.take(indices)
            )
            partials.append(
                _aggregate_by_movie(
                    movie_indices.take(indices).astype(np.intp), terms, len(movie_ids)
                )
            )
        neighbours, sums = partials[0] if len(partials) == 1 else sum_by_id(partials)
        yield int(movie_ids[source_index]), movie_ids[neighbours], sums


def _read_shard(batches: Batches) -> tuple[np.ndarray, ...]:
    """Return a shard's distinct movie IDs, source indices, per-entry movie indices and values, and row lengths.

    Each batch is dictionary-encoded on arrival, so the 64-bit IDs of all entries are never held or sorted together.
    """
    encoded = []
    source_ids = []
    values = []
    row_lengths = []
    for batch in batches:
        ids, codes = np.unique(elements(batch, "movie_id"), return_inverse=True)
        has_source_mask = "is_source" in batch.schema.names
        source_ids.append(
            ids[np.unique(codes[elements(batch, "is_source")])]
            if has_source_mask
            else ids
        )
        encoded.append((ids, codes.astype(np.min_scalar_type(len(ids)))))
        # Copy the values, since a view would keep the whole batch in memory.
        values.append(elements(batch, "value").copy())
        row_lengths.append(array_lengths(batch, "value"))
    movie_ids = np.unique(np.concatenate([ids for ids, _ in encoded]))
    dtype = np.min_scalar_type(len(movie_ids))
    movie_indices = np.concatenate(
        [np.searchsorted(movie_ids, ids).astype(dtype)[codes] for ids, codes in encoded]
    )
    source_indices = np.searchsorted(movie_ids, np.unique(np.concatenate(source_ids)))
    return (
        movie_ids,
        source_indices,
        movie_indices,
        np.concatenate(values),
        np.concatenate(row_lengths),
    )


def _chunk_entries(entries: np.ndarray, row_lengths: np.ndarray) -> list[np.ndarray]:
    """Split a source's entries into chunks to bound memory use when gathering their users' rows."""
    if row_lengths.sum() <= CHUNK_ENTRIES:
        return [entries]
    return np.split(
        entries, np.flatnonzero(np.diff(np.cumsum(row_lengths) // CHUNK_ENTRIES)) + 1
    )


def _aggregate_by_movie(
    movie_indices: np.ndarray, terms: np.ndarray, num_movies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count and sum ``terms`` by movie. Sparse inputs use sort-based aggregation to keep rare movies cheap."""
    if len(movie_indices) * 16 < num_movies:
        neighbours, inverse, counts = np.unique(
            movie_indices, return_inverse=True, return_counts=True
        )
        return neighbours, np.column_stack([counts, np.bincount(inverse, terms)])
    counts = np.bincount(movie_indices)
    neighbours = np.flatnonzero(counts > 0)
    return neighbours, np.column_stack(
        [counts[neighbours], np.bincount(movie_indices, terms)[neighbours]]
    )


def _merge_partial_sums(
    rows: Iterator[tuple[int, pa.Scalar]],
) -> tuple[np.ndarray, np.ndarray]:
    merged = []
    while partials := [
        deserialize_arrays(payload) for _, payload in islice(rows, MERGE_PARTS)
    ]:
        merged = [sum_by_id(merged + partials)]
    return merged[0]


def _top_k_neighbours(
    source_sums: Iterable[SourceSums], k: int, cosine: bool
) -> Batches:
    col_names = [
        "source_id",
        "audience",
        "list_rank",
        "movie_id",
        "shared_users",
        "total",
    ]
    rankings = (_rank_source_neighbours(*sums, k, cosine) for sums in source_sums)
    while batch_rankings := list(islice(rankings, BATCH_SOURCES)):
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*batch_rankings)], col_names
        )


def _rank_source_neighbours(
    source_id: int, ids: np.ndarray, sums: np.ndarray, k: int, cosine: bool
) -> tuple[np.ndarray, ...]:
    counts = sums[:, 0].astype(np.int64)
    totals = sums[:, 1]
    scores = rounded_similarity(totals) if cosine else counts
    threshold = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k else -np.inf
    top_k = np.flatnonzero((scores >= threshold) & (ids != source_id))
    top_k = top_k[np.argsort(-scores[top_k], kind="stable")[:k]]
    num_users = counts[np.searchsorted(ids, source_id)]
    ranks = np.arange(1, len(top_k) + 1, dtype=np.int32)
    return (
        np.full(len(top_k), source_id),
        np.full(len(top_k), num_users),
        ranks,
        ids[top_k],
        counts[top_k],
        totals[top_k],
    )
