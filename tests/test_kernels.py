"""Unit tests for executor-side kernels, run without a Spark session."""

import inspect
import pkgutil
import subprocess
import sys
from importlib import import_module

import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark import cloudpickle

from marquee import kernels
from marquee.kernels.arrays import matrix_to_array_column, rounded_similarity, sum_by_id
from marquee.kernels.matching import CandidateIndex, SearchSpec
from marquee.kernels.text import title_case


def small_vectors(max_rows: int) -> st.SearchStrategy:
    """Return a strategy for integer-valued vectors with frequent ties, duplicates and zeros."""
    return arrays(
        np.float64,
        st.tuples(st.integers(1, max_rows), st.just(3)),
        elements=st.integers(-2, 2),
    )


def test_kernels_unpickle_without_marquee_installed():
    modules = [
        import_module(module.name)
        for module in pkgutil.iter_modules(kernels.__path__, "marquee.kernels.")
    ]
    functions = [
        value
        for module in modules
        for value in vars(module).values()
        if inspect.isfunction(value)
    ]
    unpickle_script = "import pickle, sys; sys.modules['marquee'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(functions),
        check=True,
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    queries=small_vectors(5),
    candidates=small_vectors(200),
    k=st.integers(1, 40),
    seed=st.integers(0, 99),
)
def test_top_k_search_matches_full_sort(queries, candidates, k, seed):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(len(candidates)) * 2
    tags = rng.integers(3, size=len(candidates))
    masks = rng.integers(8, size=len(queries))
    excluded = rng.integers(2 * len(ids), size=(len(queries), 30))
    expected = []
    for query_id, vector in enumerate(queries):
        allowed = (masks[query_id] >> tags & 1).astype(bool) & ~np.isin(
            ids, excluded[query_id]
        )
        top_k = sorted(zip(-(candidates @ vector)[allowed], ids[allowed]))[:k]
        expected += [
            (query_id, rank, match_id, -neg_score)
            for rank, (neg_score, match_id) in enumerate(top_k, start=1)
        ]

    block = pa.table(
        {"match_id": ids, "features": matrix_to_array_column(candidates), "tag": tags}
    )
    query_cols = {
        "features": matrix_to_array_column(queries),
        "mask": masks,
        "excluded": matrix_to_array_column(excluded),
    }
    actual = CandidateIndex(block, SearchSpec(k)).best_for(
        pa.table({"query_id": np.arange(len(queries)), **query_cols})
    )
    assert [
        tuple(row.values()) for row in actual.drop_columns("mask").to_pylist()
    ] == expected


def test_cosine_similarity_rounds_half_away_from_zero():
    just_below_midpoint = np.nextafter(25 / 128, 0)
    cosines = np.array(
        [25 / 128, just_below_midpoint, -25 / 128, 0.19531249, 1.0000000000000002]
    )
    assert rounded_similarity(cosines).tolist() == [
        0.195313,
        0.195313,
        -0.195313,
        0.195312,
        1.0,
    ]


def test_sum_by_id_merges_partial_sums():
    partial_sums = [
        (np.array([9, -1]), np.array([[1.0], [2.0]])),
        (np.array([2**62, 9]), np.array([[4.0], [8.0]])),
    ]
    ids, sums = sum_by_id(partial_sums)
    assert (ids.tolist(), sums.tolist()) == ([-1, 9, 2**62], [[2.0], [9.0], [4.0]])


def test_title_case_preserves_all_null_batch():
    assert title_case(pd.Series([None, None])).isna().all()
