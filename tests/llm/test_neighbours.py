"""Tests for approximate nearest-neighbour search against a brute-force baseline."""

import math
from collections import defaultdict

import numpy as np
import pytest

from marquee.llm import neighbours, queries
from marquee.llm.corpus import read_corpus_table
from marquee.llm.kernels.kmeans_tree import KMeansTree
from tests.comparing import rows
from tests.llm import samples

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def validate_and_compute_recall(result_df, vectors, query_ids, k=10):
    """Validate the ranks, scores and ordering of each query's neighbours, and return recall@k."""
    neighbours_by_query, hits = defaultdict(list), []
    for query_id, rank, vec_id, score in rows(result_df):
        assert rank == len(neighbours_by_query[query_id]) + 1 and vec_id != query_id
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
        neighbours_by_query[query_id].append((score, vec_id))
    assert set(neighbours_by_query) == set(query_ids)
    for query_id, actual in neighbours_by_query.items():
        expected = sorted(
            (math.dist(vectors[query_id], vector), n)
            for n, vector in vectors.items()
            if n != query_id
        )[:k]
        assert actual == sorted(set(actual)) and len(actual) == len(expected)
        hits += [n in {vec_id for _, vec_id in actual} for _, n in expected]
    return sum(hits) / len(hits)


def test_sample_embeddings_meet_recall_target(spark, medium_dir):
    vectors = dict(
        rows(read_corpus_table(spark, medium_dir, "embeddings"), "vec_id", "embedding")
    )
    query_ids = [n for n in vectors if n % 100 == 0]
    assert (
        validate_and_compute_recall(
            queries.similar_embeddings(spark, medium_dir), vectors, query_ids
        )
        >= 0.9
    )


def test_recall_holds_for_uncalibrated_queries_with_few_leaves_visited(spark, caplog):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 12))[rng.integers(40, size=4000)] + 0.3 * rng.normal(
        size=(4000, 12)
    )
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    embeddings_df = spark.createDataFrame(vectors.items(), EMBEDDINGS_SCHEMA)
    settings = neighbours.SearchSettings(
        sample_values=12 * 1500, calibration_queries=80
    )
    with caplog.at_level("INFO", neighbours.__name__):
        result_df = neighbours.nearest_neighbours(
            embeddings_df, embeddings_df.filter("vec_id % 10 = 0"), settings=settings
        )
    assert validate_and_compute_recall(result_df, vectors, range(0, 4000, 10)) >= 0.92
    num_visited, num_leaves, _ = caplog.records[-1].args
    assert num_visited < num_leaves / 5


def test_full_recall_with_duplicate_vectors_and_ties_in_small_cells(
    spark, as_if_huge_corpus
):
    vectors = {
        n: [1.0, 1.0] if n % 3 == 0 else [float(n % 11), float(n % 7 + 1)]
        for n in range(150)
    }
    embeddings_df = spark.createDataFrame(vectors.items(), EMBEDDINGS_SCHEMA)
    result_df = neighbours.nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id < 50"),
        4,
        neighbours.SearchSettings(recall=1.0),
    )
    assert validate_and_compute_recall(result_df, vectors, range(50), k=4) == 1


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [0.0, -2.0], 2**62: [2.0**100, 1.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    input_rows = [
        *valid_vectors.items(),
        (1, [1.0, 0.0]),
        (2, [5.0, 5.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings_df = samples.with_conflicting_columns(
        spark.createDataFrame(input_rows, EMBEDDINGS_SCHEMA)
    )
    assert (
        validate_and_compute_recall(
            neighbours.nearest_neighbours(embeddings_df, embeddings_df),
            valid_vectors,
            valid_vectors,
        )
        == 1
    )


@pytest.mark.parametrize("given_rows", [[], [(1, None)], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, given_rows):
    embeddings_df = spark.createDataFrame(given_rows, EMBEDDINGS_SCHEMA)
    result_df = neighbours.nearest_neighbours(embeddings_df, embeddings_df)
    assert result_df.isEmpty()
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]


def test_best_bin_first_visits_every_leaf_once():
    sample = np.random.default_rng(2).normal(size=(600, 5))
    tree = KMeansTree(sample, branching=3, leaf_size=10, seed=1)
    leaves, leaf_sizes = np.unique(tree.leaves_of(sample), return_counts=True)
    visit_order = list(tree.best_bin_first(sample[0]))
    assert (
        len(visit_order) == len(set(visit_order))
        and set(leaves) <= set(visit_order)
        and leaf_sizes.max() <= 15
    )
