"""Storage layout for one block of the rating matrix: a subset of users with all their entries.

A block has one row per *sub-block*, and each user belongs to a single sub-block. Tasks build and decode one sub-block
at a time, so their working memory is independent of the block size.

Spark passes all rows of a block to a task at once, so a sub-block stores its entries only once, grouped by user and
compressed. They are regrouped by movie on read. Groups of equal length are contiguous, so NumPy can process many of
them in one vectorized call.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marquee.kernels.arrays import (
    Batches,
    matrix_to_array_column,
    array_lengths,
    elements,
    column_to_numpy,
    serialize_arrays,
    sum_by_id,
    deserialize_arrays,
)

# Target number of entries per sub-block, which is built or decoded as a unit.
PIECE_ENTRIES = 300_000
# Number of entries per matrix multiplication; their vectors should fit in the CPU cache.
CHUNK_ENTRIES = 4096
# Optional per-entry columns used to compute error metrics.
ERROR_COLUMNS = ("held_out", "num_rows", "rating_sum", "square_sum")
CODEC = "zstd"


class GroupedRatings(NamedTuple):
    """A sub-block's entries grouped by user or by movie, in ascending order of group length."""

    # Per group: the user or movie id, the number of entries, and the number of ratings they represent.
    ids: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray
    # Per entry: the index of its group on the opposite side, and its terms in the least-squares problem.
    partners: np.ndarray
    weights: np.ndarray
    targets: np.ndarray


def pack_blocks(
    user_rows: Batches, *, max_entries: int, max_movies: int, max_users: float = np.inf
) -> Batches:
    """Split a task's user rows into blocks of about ``max_entries`` entries, within ``max_movies`` and ``max_users``.

    Each sub-block row has its block's ``serial`` and the ``movie_ids`` not seen earlier in that block.
    """
    serial = 0
    num_entries = 0
    num_users = 0
    seen_ids = np.empty(0, np.int64)
    for rows in _batch_user_rows(user_rows, min(max_entries, PIECE_ENTRIES)):
        for users, movie_ids, payload in _build_sub_blocks(rows, max_movies, max_users):
            new_ids = np.setdiff1d(movie_ids, seen_ids, assume_unique=True)
            exceeds_limits = (
                len(seen_ids) + len(new_ids) > max_movies
                or num_users + len(users.ids) > max_users
            )
            if num_entries and (num_entries >= max_entries or exceeds_limits):
                serial = serial + 1
                num_entries = 0
                num_users = 0
                seen_ids = seen_ids[:0]
                new_ids = movie_ids
            num_entries = num_entries + len(users.partners)
            num_users = num_users + len(users.ids)
            seen_ids = np.append(seen_ids, new_ids)
            yield pa.record_batch(
                {
                    "serial": [serial],
                    "movie_ids": matrix_to_array_column(new_ids[None]),
                    "payload": [payload],
                }
            )


def iter_sub_blocks(
    block: pa.Table,
) -> Iterator[tuple[GroupedRatings, GroupedRatings, Iterator[np.ndarray]]]:
    """Yield each sub-block grouped by user and by movie, plus any :data:`ERROR_COLUMNS` in user order.

    The error columns are decompressed lazily, as training iterations never read them.
    """
    for payload in block["payload"]:
        input_order, movie_groups, user_columns, error_columns = deserialize_arrays(
            payload
        )
        users = GroupedRatings(*map(_decompress, user_columns))
        yield users, GroupedRatings(
            *map(_decompress, movie_groups), *_group_by_movie(users, input_order)
        ), map(_decompress, error_columns)


def block_sizes(block: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    """Return a block's user count, its movie ids in ascending order, and the entry count per movie."""
    num_users, totals = 0, []
    for payload in block["payload"]:
        input_order, (ids, lengths, _), *_ = deserialize_arrays(payload)
        num_users += len(input_order)
        totals = [
            sum_by_id([*totals, (_decompress(ids), _decompress(lengths)[:, None])])
        ]
    movie_ids, lengths = totals[0]
    return num_users, movie_ids, lengths[:, 0]


def prune_partner_vectors(
    ratings: GroupedRatings, partner_vectors: np.ndarray
) -> tuple[GroupedRatings, np.ndarray]:
    """Drop the partner vectors that ``ratings`` does not reference, and reindex its entries to match."""
    referenced, indices = np.unique(ratings.partners, return_inverse=True)
    return (
        ratings._replace(partners=indices.astype(np.min_scalar_type(len(referenced)))),
        partner_vectors[referenced],
    )


def merge_grouped_ratings(
    parts: Sequence[tuple[GroupedRatings, np.ndarray]],
) -> tuple[GroupedRatings, np.ndarray]:
    """Merge several (ratings, partner vectors) pairs into one, with a single group per id."""
    ratings, vectors = zip(*parts)
    offsets = np.cumsum([0, *map(len, vectors)])
    shifted = (
        part._replace(partners=part.partners.astype(np.int64) + offset)
        for part, offset in zip(ratings, offsets)
    )
    combined = GroupedRatings(*map(np.concatenate, zip(*shifted)))
    unique_ids, groups = np.unique(combined.ids, return_inverse=True)
    ids, lengths, indices = _sort_ids_by_count(
        unique_ids, np.repeat(groups, combined.lengths)
    )
    counts = np.bincount(groups, combined.counts).astype(np.int64)[
        np.searchsorted(unique_ids, ids)
    ]
    order = np.argsort(indices, kind="stable")
    return GroupedRatings(
        ids, lengths, counts, *(column[order] for column in combined[3:])
    ), np.concatenate(vectors)


def select_groups(
    ratings: GroupedRatings, selections: Iterable[np.ndarray]
) -> Iterator[GroupedRatings]:
    """Yield the groups and entries for each array of group indices. Ascending indices preserve the length order."""
    ends = np.cumsum(ratings.lengths)
    for groups in selections:
        lengths = ratings.lengths[groups]
        entries = np.arange(lengths.sum()) + np.repeat(
            ends[groups] - np.cumsum(lengths), lengths
        )
        yield GroupedRatings(
            *(column[groups] for column in ratings[:3]),
            *(column[entries] for column in ratings[3:]),
        )


def chunks(
    ratings: GroupedRatings, partner_vectors: np.ndarray
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield chunks of equal-length groups: group slice, entry slice, and partner vectors as (group, entry, rank)."""
    lengths, num_groups = np.unique(ratings.lengths, return_counts=True)
    group_offset = entry_offset = 0
    for length, remaining in zip(lengths.tolist(), num_groups.tolist()):
        while remaining:
            size = min(remaining, max(1, CHUNK_ENTRIES // length))
            groups = slice(group_offset, group_offset + size)
            entries = slice(entry_offset, entry_offset + size * length)
            yield groups, entries, partner_vectors.take(
                ratings.partners[entries], axis=0
            ).reshape(size, length, -1)
            group_offset = groups.stop
            entry_offset = entries.stop
            remaining = remaining - size


def _batch_user_rows(user_rows: Batches, max_entries: int) -> Iterator[pa.Table]:
    """Rebatch user rows, flushing after the row that brings a batch to at least ``max_entries`` entries."""
    pending, num_entries = [], 0
    for batch in user_rows:
        ends = num_entries + np.cumsum(array_lengths(batch, "movie_id"))
        while (split_index := np.searchsorted(ends, max_entries) + 1) <= len(ends):
            yield pa.Table.from_batches([*pending, batch[:split_index]])
            pending = []
            batch = batch[split_index:]
            ends = ends[split_index:] - ends[split_index - 1]
        pending.append(batch)
        num_entries = ends.max(initial=0)
    if num_entries:
        yield pa.Table.from_batches(pending)


def _build_sub_blocks(
    rows: pa.Table, max_movies: int, max_users: float
) -> Iterator[tuple[GroupedRatings, np.ndarray, bytes]]:
    """Yield (users, movie ids, payload) per sub-block, recursively halving ``rows`` if it exceeds either limit."""
    movie_ids, movie_indices = np.unique(
        elements(rows, "movie_id"), return_inverse=True
    )
    if (len(movie_ids) > max_movies or rows.num_rows > max_users) and rows.num_rows > 1:
        yield from _build_sub_blocks(rows[: rows.num_rows // 2], max_movies, max_users)
        yield from _build_sub_blocks(rows[rows.num_rows // 2 :], max_movies, max_users)
        return
    user_indices = np.repeat(np.arange(rows.num_rows), array_lengths(rows, "movie_id"))
    user_ids, user_lengths, user_indices = _sort_ids_by_count(
        column_to_numpy(rows, "user_id"), user_indices
    )
    movie_ids, movie_lengths, movie_indices = _sort_ids_by_count(
        movie_ids, movie_indices
    )
    weights = _downcast(elements(rows, "weight"))
    targets = _downcast(elements(rows, "target"))
    counts = elements(rows, "count") if "count" in rows.column_names else weights
    user_counts, movie_counts = (
        np.bincount(indices, counts).astype(np.int64)
        for indices in (user_indices, movie_indices)
    )
    user_order = np.argsort(user_indices, kind="stable")
    users = GroupedRatings(
        user_ids,
        user_lengths,
        user_counts,
        movie_indices[user_order],
        weights[user_order],
        targets[user_order],
    )
    error_columns = (
        _downcast(elements(rows, name))[user_order]
        for name in ERROR_COLUMNS
        if name in rows.column_names
    )
    compressed = (
        list(map(_compress, part))
        for part in ((movie_ids, movie_lengths, movie_counts), users, error_columns)
    )
    input_order = user_indices[np.cumsum(array_lengths(rows, "movie_id")) - 1]
    yield users, movie_ids, serialize_arrays(input_order, *compressed)


def _group_by_movie(users: GroupedRatings, input_order: np.ndarray) -> list[np.ndarray]:
    """Group the entries' user indices, weights and targets by movie, keeping each movie's users in ``input_order``."""
    (reordered,) = select_groups(users, [input_order])
    order = np.argsort(reordered.partners, kind="stable")
    return [
        column.take(order)
        for column in (
            np.repeat(input_order, reordered.lengths),
            reordered.weights,
            reordered.targets,
        )
    ]


def _sort_ids_by_count(
    ids: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort ``ids`` by entry count and return the sorted ids, their counts, and the remapped ``indices``."""
    lengths = np.bincount(indices)
    order = np.argsort(lengths, kind="stable")
    inverse_order = np.argsort(order).astype(np.min_scalar_type(len(order)))
    return ids[order], lengths[order], inverse_order[indices]


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast ``values`` to the smallest lossless dtype. Whole- and half-star ratings need one or two bytes."""
    with np.errstate(over="ignore", invalid="ignore"):
        candidates = (
            values.astype(dtype) for dtype in (np.uint8, np.float16, np.float32)
        )
        return next(
            (
                candidate
                for candidate in candidates
                if np.array_equal(candidate, values)
            ),
            values,
        )


def _compress(values: np.ndarray) -> tuple:
    """Compress a column, first splitting it into byte planes (byte stream split) so that similar bytes are adjacent.

    Low-cardinality doubles, such as mean ratings, are dictionary-encoded.
    """
    dictionary = None
    if values.dtype == np.float64 and len(
        uniques := np.unique(values)
    ) * values.itemsize <= len(values):
        dictionary = uniques
        values = np.searchsorted(uniques, values).astype(
            np.min_scalar_type(len(uniques))
        )
    planes = values.view(np.uint8).reshape(len(values), -1).T.tobytes()
    return (
        values.dtype.str,
        len(values),
        pa.compress(planes, CODEC, asbytes=True),
        dictionary,
    )


def _decompress(column: tuple) -> np.ndarray:
    """Restore a column compressed by :func:`_compress`."""
    dtype, length, planes, dictionary = column
    values = np.empty(length, dtype)
    planes = np.frombuffer(
        pa.decompress(planes, values.nbytes, CODEC, asbytes=True), np.uint8
    )
    for byte_offset, plane in enumerate(planes.reshape(-1, length)):
        values.view(np.uint8)[byte_offset :: values.itemsize] = plane
    return values if dictionary is None else dictionary.take(values)
