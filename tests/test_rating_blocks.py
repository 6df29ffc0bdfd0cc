"""Tests that processing rating matrix blocks in sub-blocks bounds memory without changing results."""

import numpy as np
import pyarrow as pa
import pytest

from marquee.kernels import least_squares, rating_blocks
from marquee.kernels.arrays import matrix_to_array_column, elements
from tests.memory import (
    ENTRIES_PER_USER,
    NUM_MOVIES,
    measure_peak_bytes,
    make_user_batches,
)

RANK = 8
COLUMNS = ("weight", "target", *rating_blocks.ERROR_COLUMNS)


def build_single_block(batches):
    sub_blocks = pa.Table.from_batches(
        rating_blocks.pack_blocks(
            iter(batches), max_entries=10**9, max_movies=NUM_MOVIES
        )
    )
    return sub_blocks.append_column("block", sub_blocks["serial"].cast("int32"))


def build_inbox(partial_equations, implicit):
    factor_batches = least_squares.solve_movies(
        iter(partial_equations.to_batches()),
        rank=RANK,
        reg_param=0.1,
        implicit=implicit,
    )
    movie_factors = pa.Table.from_batches(factor_batches)
    movie_factors = movie_factors.filter(np.asarray(movie_factors["block"]) == 0)
    return movie_factors.append_column("iteration", movie_factors["block"])


def steps(num_entries, implicit):
    batches = make_user_batches(num_entries, *COLUMNS)
    shuffle_settings = least_squares.ShuffleSettings(1, implicit, "float64")
    block = build_single_block(batches)
    movie_factors = build_inbox(
        least_squares.start_equations(
            block, rank=RANK, seed=1, sharing=shuffle_settings
        ),
        implicit,
    )
    return {
        "layout": lambda: build_single_block(batches),
        "iteration": lambda: least_squares.next_equations(
            block, movie_factors, reg_param=0.1, sharing=shuffle_settings
        ),
        "users": lambda: least_squares.solve_users(block, movie_factors, reg_param=0.1),
        "errors": lambda: least_squares.measure_errors(
            block, movie_factors, reg_param=0.1
        ),
    }


@pytest.mark.parametrize("implicit", [False, True])
def test_peak_memory_does_not_scale_with_block_size(implicit):
    small = steps(600_000, implicit)
    large = steps(2_400_000, implicit)
    growth = {
        name: measure_peak_bytes(large[name]) / measure_peak_bytes(small[name])
        for name in small
    }
    assert max(growth.values()) < 1.5, growth


@pytest.mark.parametrize("implicit", [False, True])
@pytest.mark.parametrize("entries", [3_000, 17_000, 60_000])
def test_chunking_preserves_factors_and_shuffle_size(monkeypatch, implicit, entries):
    baseline = steps(entries, implicit)["iteration"]()
    monkeypatch.setattr(rating_blocks, "PIECE_ENTRIES", 950)
    chunked = steps(entries, implicit)["iteration"]()
    expected, actual = (
        build_inbox(equations, implicit).sort_by("movie_id")
        for equations in (baseline, chunked)
    )
    assert actual.drop_columns("features") == expected.drop_columns("features")
    np.testing.assert_allclose(
        elements(actual, "features"), elements(expected, "features"), atol=1e-9
    )
    assert chunked.nbytes == pytest.approx(baseline.nbytes, rel=0.01)


def get_rating_entries(sparse_rows, column_ids):
    fields = (
        np.repeat(sparse_rows.ids, sparse_rows.lengths),
        column_ids[sparse_rows.partners],
        sparse_rows.weights,
        sparse_rows.targets,
    )
    return list(zip(*(field.tolist() for field in fields)))


def assert_block_matches_batches(block, batches):
    rows = pa.Table.from_batches(batches).to_pylist()
    by_user = []
    by_movie = []
    expected = [
        (row["user_id"], *entry)
        for row in rows
        for entry in zip(row["movie_id"], row["weight"], row["target"])
    ]
    for users, movies, _ in rating_blocks.iter_sub_blocks(block):
        by_user += get_rating_entries(users, movies.ids)
        by_movie += [
            (user, movie, *terms)
            for movie, user, *terms in get_rating_entries(movies, users.ids)
        ]
    assert sorted(by_user) == sorted(by_movie) == sorted(expected)


def test_block_payload_is_under_three_bytes_per_entry():
    batches = make_user_batches(400_000, "weight", "target")
    block = build_single_block(batches)
    assert block["payload"].nbytes < 3 * 400_000
    assert_block_matches_batches(block, batches)


def build_batches_with_mean_ratings(means):
    table = pa.Table.from_batches(make_user_batches(len(means)))
    means = means.reshape(-1, ENTRIES_PER_USER)
    table = table.append_column("weight", matrix_to_array_column(means)).append_column(
        "target", matrix_to_array_column(1 + means)
    )
    return table.to_batches()


def test_low_cardinality_mean_ratings_are_encoded_compactly():
    batches = build_batches_with_mean_ratings(
        np.random.default_rng(0).integers(3, 16, 100_000) / 3
    )
    block = build_single_block(batches)
    assert block["payload"].nbytes < 3 * 100_000
    assert_block_matches_batches(block, batches)


def test_high_cardinality_mean_ratings_are_encoded_losslessly():
    batches = build_batches_with_mean_ratings(
        np.random.default_rng(0).uniform(1, 5, 10_000)
    )
    assert_block_matches_batches(build_single_block(batches), batches)


def test_error_columns_are_decoded_lazily():
    baseline, with_error_cols = (
        build_single_block(make_user_batches(300_000, *cols))
        for cols in (COLUMNS[:2], COLUMNS)
    )

    def measure_decode_memory(block):
        return measure_peak_bytes(
            lambda: [next(rating_blocks.iter_sub_blocks(block)) for _ in range(10)]
        )

    assert measure_decode_memory(with_error_cols) < 1.2 * measure_decode_memory(
        baseline
    )
