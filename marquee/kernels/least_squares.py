"""Alternating least squares (ALS) kernels for one block of users or one slice of movies.

A factor vector ``x`` solves the normal equations ``(gram + reg_param * count * I) x = moment``. ``gram`` is the sum
of ``weight * y y'`` and ``moment`` is the sum of ``target * y`` over its entries, where ``y`` is the factor vector on
the opposite side of an entry. With implicit feedback, ``gram`` also includes the global Gram matrix (``background``):
the sum of ``y y'`` over all vectors of the opposite side. With explicit feedback that term is 0.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marquee.kernels.arrays import (
    Batches,
    matrix_to_array_column,
    matrix,
    column_to_numpy,
    serialize_arrays,
    sum_by_id,
    deserialize_arrays,
)
from marquee.kernels.rating_blocks import (
    GroupedRatings,
    block_sizes,
    chunks,
    merge_grouped_ratings,
    iter_sub_blocks,
    select_groups,
    prune_partner_vectors,
)

# Sentinel block id for the canonical copy of the movie factors: one row per movie.
RECORD_BLOCK = -1
# Shuffle size of one entry's user index, weight and target.
ENTRY_BYTES = 10
# A slice merges its deserialized equations once they exceed this many values.
MERGE_NUMBERS = 8_000_000
ONE_VECTOR_EACH = "Every rated movie needs exactly one vector"


class ShuffleSettings(NamedTuple):
    """The number of movie ``slices``, whether to send the global Gram matrix (``implicit``), and the factor ``dtype``."""

    slices: int
    implicit: bool
    dtype: str


class BlockFactors:
    """The factors and rating counts of a block's movies, plus the global Gram matrix."""

    def __init__(self, rows: pa.Table):
        movie_rows = rows.filter(rows["movie_id"].is_valid()).sort_by("movie_id")
        self.ids = column_to_numpy(movie_rows, "movie_id")
        self.counts = column_to_numpy(movie_rows, "num_ratings")
        if not movie_rows.num_rows or (self.ids[1:] == self.ids[:-1]).any():
            raise ValueError(ONE_VECTOR_EACH)
        self.vectors = matrix(movie_rows)
        self.rank = self.vectors.shape[1]
        gram_rows = rows.filter(rows["movie_id"].is_null())
        self.background = (
            matrix(gram_rows).sum(axis=0).reshape(self.rank, -1)
            if gram_rows.num_rows
            else 0
        )

    def places(self, movies: GroupedRatings) -> np.ndarray:
        """Return the indices of a sub-block's movies in the factor matrix."""
        indices = np.searchsorted(self.ids, movies.ids)
        if not np.array_equal(self.ids.take(indices, mode="clip"), movies.ids):
            raise ValueError(ONE_VECTOR_EACH)
        return indices

    def user_vectors(
        self, users: GroupedRatings, movies: GroupedRatings, reg_param: float
    ) -> np.ndarray:
        """Solve for the user factors of a sub-block."""
        return _solve_side(
            users, self.vectors[self.places(movies)], self.background, reg_param
        )


def start_equations(
    block: pa.Table, *, rank: int, seed: int, sharing: ShuffleSettings
) -> pa.Table:
    """Build a block's partial movie equations from randomly initialized user factors."""
    sub_blocks = (
        (movies, _random_vectors(users.ids, rank, seed))
        for users, movies, _ in iter_sub_blocks(block)
    )
    return _build_movie_equations(block, sub_blocks, rank, sharing)


def next_equations(
    block: pa.Table, inbox: pa.Table, *, reg_param: float, sharing: ShuffleSettings
) -> pa.Table:
    """Solve a block's user factors from the movie factors in ``inbox`` and return its partial movie equations."""
    factors = BlockFactors(inbox)
    sub_blocks = (
        (movies, factors.user_vectors(users, movies, reg_param))
        for users, movies, _ in iter_sub_blocks(block)
    )
    return _build_movie_equations(block, sub_blocks, factors.rank, sharing)


def solve_movies(
    shares: Batches, *, rank: int, reg_param: float, implicit: bool
) -> Batches:
    """Sum all blocks' partial equations for a slice of movies, solve them, and route the factors back to the blocks."""
    partials = []
    unmerged_size = 0
    global_gram = 0
    movies_by_block = []
    for batch in shares:
        for block, payload in zip(batch["block"].to_pylist(), batch["payload"]):
            movie_ids, equations, block_gram = _deserialize_equations(payload)
            partials.append((movie_ids, equations))
            movies_by_block.append((block, movie_ids))
            global_gram += block_gram
            unmerged_size += equations.size
            if unmerged_size > MERGE_NUMBERS:
                partials, unmerged_size = [sum_by_id(partials)], 0
    if not movies_by_block:
        return
    ids, equations = sum_by_id(partials)
    grams, moments, counts = _unpack_equations(equations, rank)
    vectors = _solve_normal_equations(grams + global_gram, moments, counts, reg_param)
    for block, requested_ids in [(RECORD_BLOCK, ids), *movies_by_block]:
        indices = np.searchsorted(ids, requested_ids)
        yield _build_factor_batch(
            block, pa.array(requested_ids), counts[indices], vectors[indices]
        )
        if implicit and block != RECORD_BLOCK:
            # A row with a null movie_id carries this slice's contribution to the global Gram matrix.
            yield _build_factor_batch(
                block,
                pa.nulls(1, pa.int64()),
                [0],
                (vectors.T @ vectors).reshape(1, -1),
            )


def solve_users(block: pa.Table, inbox: pa.Table, *, reg_param: float) -> pa.Table:
    """Solve for a block's user factors, given the movie factors in ``inbox``."""
    factors, tables = BlockFactors(inbox), []
    for users, movies, _ in iter_sub_blocks(block):
        vectors = matrix_to_array_column(factors.user_vectors(users, movies, reg_param))
        tables.append(
            pa.table(
                {"user_id": users.ids, "num_ratings": users.counts, "features": vectors}
            )
        )
    return pa.concat_tables(tables)


def measure_errors(block: pa.Table, inboxes: pa.Table, *, reg_param: float) -> pa.Table:
    """Compute each sub-block's squared error on training and held-out rows, per ``iteration`` in ``inboxes``."""
    iterations = column_to_numpy(inboxes, "iteration")
    metrics = []
    for iteration in np.unique(iterations):
        factors = BlockFactors(inboxes.filter(iterations == iteration))
        for users, movies, error_columns in iter_sub_blocks(block):
            held_out, num_rows, rating_sum, square_sum = (
                column.astype(np.float64) for column in error_columns
            )
            indices = factors.places(movies)
            predicted = _predict(
                users,
                factors.user_vectors(users, movies, reg_param),
                factors.vectors[indices],
            )
            squared_errors = np.maximum(
                square_sum - predicted * (2 * rating_sum - num_rows * predicted), 0
            )
            is_trained = (
                np.repeat(users.counts > 0, users.lengths)
                & (factors.counts[indices] > 0)[users.partners]
            )
            for is_held_out in (False, True):
                mask = is_trained & (held_out == is_held_out)
                metrics.append(
                    (
                        iteration,
                        is_held_out,
                        int(num_rows[mask].sum()),
                        squared_errors[mask].sum(),
                    )
                )
    return pa.table(
        list(map(np.array, zip(*metrics))),
        ["iteration", "held_out", "num_rows", "squared_error"],
    )


def _iter_grams_and_moments(
    ratings: GroupedRatings, partner_vectors: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the Gram matrix and moment vector of every group, one chunk of groups at a time."""
    for groups, entries, partners in chunks(ratings, partner_vectors):
        weighted = partners * ratings.weights[entries].astype(np.float64).reshape(
            len(partners), -1, 1
        )
        targets = (
            ratings.targets[entries].astype(np.float64).reshape(len(partners), 1, -1)
        )
        yield groups, weighted.transpose(0, 2, 1) @ partners, (targets @ partners)[:, 0]


def _solve_normal_equations(
    grams: np.ndarray, moments: np.ndarray, counts: np.ndarray, reg_param: float
) -> np.ndarray:
    """Solve for each group's factors, modifying ``grams`` in place. Groups with only held-out entries get zeros."""
    diagonals = np.einsum("nii->ni", grams)
    diagonals += reg_param * np.maximum(counts, 1)[:, None]
    return np.linalg.solve(grams, moments[:, :, None])[:, :, 0]


def _solve_side(
    ratings: GroupedRatings,
    partner_vectors: np.ndarray,
    global_gram: np.ndarray | int,
    reg_param: float,
) -> np.ndarray:
    terms = _iter_grams_and_moments(ratings, partner_vectors)
    return np.concatenate(
        [
            _solve_normal_equations(
                grams + global_gram, moments, ratings.counts[groups], reg_param
            )
            for groups, grams, moments in terms
        ]
    )


def _predict(
    users: GroupedRatings, user_vectors: np.ndarray, movie_vectors: np.ndarray
) -> np.ndarray:
    user_chunks = chunks(users, movie_vectors)
    return np.concatenate(
        [
            (vectors @ user_vectors[groups, :, None]).ravel()
            for groups, _, vectors in user_chunks
        ]
    )


def _build_movie_equations(
    block: pa.Table,
    sub_blocks: Iterator[tuple[GroupedRatings, np.ndarray]],
    rank: int,
    sharing: ShuffleSettings,
) -> pa.Table:
    """Build the block's partial equations, one row per movie slice.

    With implicit feedback every slice gets a row, since each needs the global Gram matrix.

    ``sub_blocks`` yields each sub-block's movies and user factors. They are aggregated map-side, so more sub-blocks
    do not increase the shuffle size. For a movie with few entries, the raw entries and user factors are smaller than
    its equations, so it is aggregated reduce-side. Both paths round the factors identically, so the choice does not
    affect the result.
    """
    num_slices, implicit, dtype = sharing
    num_users, movie_ids, lengths = block_sizes(block)
    width = (rank + 1) * (rank + 2) // 2
    # Each user's factors are sent to a slice at most once.
    entry_bytes = ENTRY_BYTES + rank * np.dtype(dtype).itemsize * min(
        1, num_users * num_slices / lengths.sum()
    )
    frequent_ids = movie_ids[
        lengths * entry_bytes > width * np.dtype(np.float64).itemsize
    ]
    equations = np.zeros((len(frequent_ids), width))
    block_gram = 0
    rare_parts = []
    for movies, user_vectors in sub_blocks:
        shuffle_vectors = user_vectors.astype(dtype)
        user_vectors = shuffle_vectors.astype(np.float64)
        is_frequent = np.isin(movies.ids, frequent_ids, assume_unique=True)
        frequent, remaining = select_groups(
            movies, map(np.flatnonzero, [is_frequent, ~is_frequent])
        )
        equations[np.searchsorted(frequent_ids, frequent.ids)] += _pack_equations(
            frequent, user_vectors
        )
        block_gram += user_vectors.T @ user_vectors if implicit else 0
        rare_parts.append(prune_partner_vectors(remaining, shuffle_vectors))
    rare, shuffle_vectors = merge_grouped_ratings(rare_parts)
    frequent_slices, rare_slices = (
        (_splitmix64(ids) % num_slices).astype(np.int32)
        for ids in (frequent_ids, rare.ids)
    )
    slice_ids = (
        np.arange(num_slices, dtype=np.int32)
        if implicit
        else np.union1d(frequent_slices, rare_slices)
    )
    payloads = []
    for slice_id, entries in zip(
        slice_ids,
        select_groups(rare, (np.flatnonzero(rare_slices == i) for i in slice_ids)),
    ):
        (entries, partner_vectors), in_slice = (
            prune_partner_vectors(entries, shuffle_vectors),
            frequent_slices == slice_id,
        )
        payloads.append(
            serialize_arrays(
                frequent_ids[in_slice],
                equations[in_slice],
                tuple(entries),
                partner_vectors,
                block_gram,
            )
        )
    block_ids = pa.repeat(block["block"][0], len(slice_ids))
    return pa.table({"slice": slice_ids, "block": block_ids, "payload": payloads})


def _deserialize_equations(
    payload: pa.Scalar,
) -> tuple[np.ndarray, np.ndarray, np.ndarray | int]:
    """Decode a :func:`_build_movie_equations` payload into movie ids, their equations and the block's Gram matrix."""
    ids, equations, entries, user_vectors, block_gram = deserialize_arrays(payload)
    entries = GroupedRatings(*entries)
    return (
        np.append(ids, entries.ids),
        np.vstack([equations, _pack_equations(entries, np.float64(user_vectors))]),
        block_gram,
    )


def _pack_equations(ratings: GroupedRatings, partner_vectors: np.ndarray) -> np.ndarray:
    """Pack the equations into summable rows. Gram matrices are symmetric, so only the lower triangle is stored."""
    rank = partner_vectors.shape[1]
    tril_indices = np.flatnonzero(np.tri(rank, dtype=bool))
    equations = np.empty((len(ratings.ids), len(tril_indices) + rank + 1))
    for groups, grams, moments in _iter_grams_and_moments(ratings, partner_vectors):
        equations[groups, : len(tril_indices)] = grams.reshape(len(grams), -1).take(
            tril_indices, axis=1
        )
        equations[groups, len(tril_indices) : -1] = moments
    equations[:, -1] = ratings.counts
    return equations


def _unpack_equations(
    equations: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    indices = np.zeros((rank, rank), dtype=np.int64)
    indices[np.tri(rank, dtype=bool)] = np.arange(rank * (rank + 1) // 2)
    grams = equations.take(np.maximum(indices, indices.T), axis=1)
    return grams, equations[:, -1 - rank : -1], equations[:, -1].astype(np.int64)


def _build_factor_batch(
    block: int, movie_ids: pa.Array, counts: np.ndarray, vectors: np.ndarray
) -> pa.RecordBatch:
    block_ids = np.full(len(vectors), block, dtype=np.int32)
    columns = {
        "block": block_ids,
        "movie_id": movie_ids,
        "num_ratings": counts,
        "features": matrix_to_array_column(vectors),
    }
    return pa.record_batch(columns)


def _random_vectors(ids: np.ndarray, rank: int, seed: int) -> np.ndarray:
    """Return a pseudorandom unit vector for each id, determined only by the id and the seed."""
    salts = np.random.default_rng(abs(seed)).integers(2**64, size=rank, dtype=np.uint64)
    vectors = _splitmix64(_splitmix64(ids)[:, None] ^ salts) / 2.0**63 - 1
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
