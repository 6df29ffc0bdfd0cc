"""Tests for the peak memory usage of Python tasks in model training queries."""

import numpy as np
import pyarrow as pa
import pytest

from marquee.jobs import recommender, training
from marquee.kernels.arrays import matrix_to_array_column
from marquee.kernels.matching import CandidateIndex, SearchSpec
from marquee.kernels.rating_blocks import block_sizes
from marquee.model.matrix import AlsSettings, RatingMatrix
from marquee.queries import accuracy, recommendations
from tests import samples
from tests.limits import simulate_cluster
from tests.memory import measure_peak_bytes

NUM_RATINGS = 40_000
TRAINING_QUERIES = [
    accuracy.temporal_holdout_metrics,
    recommendations.implicit_feedback_recommendations,
    training.retrain_and_recommend_unseen,
    training.train_factor_model,
    accuracy.model_comparison,
    accuracy.learning_curve,
    accuracy.holdout_predictions,
    recommender.research_study_job,
]


@pytest.fixture(scope="module")
def dense_dir(tmp_path_factory):
    """Write a dataset with about 100 random ratings per user and return its directory."""
    random_rows = (
        np.random.default_rng(0)
        .integers(1, [401, 501, 6, 10**9], (NUM_RATINGS, 4))
        .tolist()
    )
    ratings = [
        (user_id, movie_id, float(rating), timestamp)
        for user_id, movie_id, rating, timestamp in random_rows
    ]
    return samples.write_tables(
        tmp_path_factory.mktemp("dense"),
        **{**samples.make_edge_case_tables(), "ratings": ratings},
    )


@pytest.mark.parametrize("query", TRAINING_QUERIES)
def test_training_blocks_use_under_three_bytes_per_rating(
    spark, dense_dir, monkeypatch, query
):
    original_iterate, sizes = RatingMatrix.iterate, []

    def record_size_and_iterate(matrix, *args):
        sizes.append(matrix._blocks.toArrow().nbytes)
        return original_iterate(matrix, *args)

    monkeypatch.setattr(RatingMatrix, "iterate", record_size_and_iterate)
    with simulate_cluster(spark, 1):
        assert query(spark, dense_dir, settings=AlsSettings(max_iter=1)).collect()
    assert max(sizes) < 3 * NUM_RATINGS


def test_excluding_seen_movies_uses_bounded_memory():
    rng = np.random.default_rng(0)
    ids = np.arange(4000)
    results = []
    vectors = matrix_to_array_column(rng.normal(size=(len(ids), 8)))
    seen = (ids[:, None] + np.arange(1000)) % len(ids)
    users = pa.record_batch(
        {"query_id": ids, "features": vectors, "excluded": matrix_to_array_column(seen)}
    )
    movie_index = CandidateIndex(
        pa.table({"match_id": ids, "features": vectors}), SearchSpec(10)
    )
    assert (
        measure_peak_bytes(lambda: results.append(movie_index.best_for(users)))
        < seen.nbytes
    )
    assert results[0].num_rows == 10 * len(ids)
    assert (
        np.subtract(results[0]["match_id"], results[0]["query_id"]) % len(ids)
    ).min() >= 1000


def test_many_low_activity_users_are_split_across_blocks(spark):
    ratings = spark.range(450_000).selectExpr(
        "id AS user_id", "id % 50 AS movie_id", "4F AS rating"
    )
    with simulate_cluster(spark, 1):
        chunks = RatingMatrix(ratings, AlsSettings())._blocks.toArrow()
    block_ids = np.asarray(chunks["block"])
    users_per_block = [
        block_sizes(chunks.filter(block_ids == block_id))[0]
        for block_id in np.unique(block_ids)
    ]
    assert sum(users_per_block) == 450_000 and max(users_per_block) <= 200_000
