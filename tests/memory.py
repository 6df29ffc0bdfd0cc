"""Helpers for measuring the memory allocated by code that runs inside a task."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from marquee.kernels.arrays import matrix_to_array_column

NUM_MOVIES = 500
ENTRIES_PER_USER = 100


def measure_peak_bytes(func: Callable[[], object]) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while ``func`` runs."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_user_batches(num_entries: int, *value_columns: str) -> list[pa.RecordBatch]:
    """Generate batches of random user rows with ``num_entries`` user-movie entries in total.

    Each of ``value_columns`` is an array column of random ones and twos.
    """
    rng = np.random.default_rng(0)
    num_users = num_entries // ENTRIES_PER_USER
    movie_ids = (
        rng.integers(NUM_MOVIES, size=(num_users, 1)) + np.arange(ENTRIES_PER_USER)
    ) % NUM_MOVIES
    values = {
        name: matrix_to_array_column(rng.choice([1.0, 2.0], movie_ids.shape))
        for name in value_columns
    }
    return pa.table(
        {
            "user_id": np.arange(num_users),
            "movie_id": matrix_to_array_column(movie_ids),
            **values,
        }
    ).to_batches(700)
