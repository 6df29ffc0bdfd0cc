"""Tests for exact and approximate vector search and for user clustering."""

from collections import defaultdict

import numpy as np
import pytest

from marquee.inputs import InputTables
from marquee.kernels.matching import SearchSpec
from marquee.model import approximate, recommend
from marquee.model.factors import FactorModel
from marquee.model.segments import cluster_users
from marquee.operators import cooccurrence, matching
from marquee.queries import recommendations
from tests import brute_force
from tests.comparing import rows
from tests.limits import simulate_cluster, lowered_limits
from tests.samples import write_tables


def create_factors_df(spark, vectors: np.ndarray, id_col: str):
    return spark.createDataFrame(
        enumerate(vectors.tolist()), f"{id_col} bigint, features array<float>"
    )


def recall(results: list[tuple], get_exact_scores, k: int = 10) -> float:
    """Assert that each user's results are complete, sorted and correctly scored, then return recall@k."""
    by_user, hits = defaultdict(list), 0
    for user_id, rank, match_id, score in results:
        by_user[user_id].append((-score, match_id))
        assert rank == len(by_user[user_id])
    for user_id, entries in by_user.items():
        scores = get_exact_scores(user_id)
        assert entries == sorted(set(entries)) and len(entries) == min(k, len(scores))
        assert [-neg_score for neg_score, _ in entries] == pytest.approx(
            [scores[match_id] for _, match_id in entries], abs=1e-12
        )
        top_k_threshold = sorted(scores.values())[-len(entries)]
        hits += sum(scores[match_id] >= top_k_threshold for _, match_id in entries)
    return hits / len(results)


@pytest.fixture(scope="module")
def shapeless_dir(tmp_path_factory) -> str:
    """Write hard-to-index factors with no clusters or popularity bias. A third of the user vectors are identical."""
    rng = np.random.default_rng(5)
    users = rng.normal(size=(2400, 20))
    movies = rng.normal(size=(1500, 20))
    users[::3] = users[0]
    movies /= np.linalg.norm(movies, axis=1, keepdims=True)
    tables = {
        "user_factors": enumerate(users.tolist()),
        "movie_factors": enumerate(movies.tolist()),
    }
    return write_tables(tmp_path_factory.mktemp("shapeless"), **tables)


@pytest.mark.parametrize(
    "search", [matching.top_matches, matching.top_matches_among_many]
)
@pytest.mark.parametrize("scale", [1e-25, 1.0, 1e25])
def test_ranking_is_exact_for_score_gaps_below_float32_precision(
    spark, either_size, search, scale
):
    rng = np.random.default_rng(3)
    queries = (rng.normal(size=(20, 5)) * scale).astype(np.float32).astype(np.float64)
    candidates = (
        ((1 + rng.normal(size=(150, 5)) * 1e-7) * scale)
        .astype(np.float32)
        .astype(np.float64)
    )
    expected = []
    for query_id, query in enumerate(queries):
        scores = np.cumsum(candidates * query, axis=1)[:, -1]
        top_k = np.argsort(-scores, kind="stable")[:7]
        expected += [
            (query_id, rank, match_id, scores[match_id])
            for rank, match_id in enumerate(top_k, start=1)
        ]
    actual = search(
        create_factors_df(spark, queries, "query_id"),
        create_factors_df(spark, candidates, "match_id"),
        SearchSpec(7),
    )
    assert rows(actual) == expected


def test_score_ties_are_broken_by_lowest_id(spark, either_size):
    candidates = np.tile([[1.0, 2.0], [1.0, -2.0], [3.0, 3.0]], (40, 1))
    actual = matching.top_matches_among_many(
        create_factors_df(spark, np.array([[1.0, 1.0], [0.0, -1.0]]), "query_id"),
        create_factors_df(spark, candidates, "match_id").coalesce(1),
        SearchSpec(3),
    )
    assert rows(actual, "query_id", "match_id") == [
        (0, 2),
        (0, 5),
        (0, 8),
        (1, 1),
        (1, 4),
        (1, 7),
    ]


def test_recommends_only_remaining_unseen_movie(spark):
    model = FactorModel(
        create_factors_df(spark, np.ones((1, 2)), "user_id"),
        create_factors_df(spark, np.ones((40, 2)), "movie_id"),
    )
    seen = spark.createDataFrame(
        [(0, n) for n in range(39)], "user_id bigint, movie_id bigint"
    )
    assert rows(recommend.recommend_for_users(model, seen=seen)) == [(0, 1, 39, 2.0)]


def test_genre_filter_is_applied_before_top_n_limit(spark, small_dir):
    recs = recommendations.recommend_unseen(
        spark, small_dir, n=5, genres=["Western", "War"]
    )
    inputs = InputTables(spark, small_dir)
    assert recs.count() == 5 * inputs.model.user_factors.count()
    assert set(rows(recs.join(inputs.catalog, "movie_id"), "primary_genre")) <= {
        ("Western",),
        ("War",),
    }


def test_similar_items_excludes_zero_vectors_and_self_matches(spark):
    factors = create_factors_df(
        spark, np.array([[1.0, 0], [2, 0], [0, 3], [0, 0], [-1, 0]]), "movie_id"
    )
    assert rows(recommend.similar_items(factors, movie_ids=[0, 3])) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 0.0),
        (0, 3, 4, -1.0),
    ]


def test_single_seed_cooccurrence_matches_all_seeds_result(spark, awkward_dir):
    inputs = InputTables(spark, awkward_dir)
    single_seed = cooccurrence.find_co_recommended_for_movie(
        inputs.stored_recs, inputs.catalog, 50
    )
    all_seeds = cooccurrence.find_co_recommended(inputs.stored_recs, inputs.catalog)
    assert len(rows(single_seed)) == 15
    assert rows(single_seed) == rows(
        all_seeds.filter("seed_movie_id = 50"), *single_seed.columns
    )


@pytest.mark.parametrize(
    "folder", ["awkward_dir", "small_dir", "medium_dir", "shapeless_dir"]
)
def test_approx_recommendations_recall_is_at_least_90_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    users, movies = (
        brute_force.vectors(data_dir, table)
        for table in ("user_factors", "movie_factors")
    )
    matrix = np.array(list(movies.values()))
    recs = rows(recommendations.approx_recommendations(spark, data_dir))
    assert {row[0] for row in recs} == users.keys()
    assert (
        recall(recs, lambda user_id: dict(zip(movies, matrix @ users[user_id]))) >= 0.9
    )


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_approx_recommendations_prunes_most_candidates(
    spark, request, folder, monkeypatch
):
    candidate_sets = []

    def recommend_spy(model, n, among=None):
        candidate_sets.append(among)
        return recommend.recommend_for_users(model, n, among)

    monkeypatch.setattr(approximate, "recommend_for_users", recommend_spy)
    model = InputTables(spark, request.getfixturevalue(folder)).model
    approximate.approx_recommendations(model)
    assert candidate_sets[-1].count() < model.movie_factors.count() / 5


@pytest.mark.parametrize(
    "folder", ["awkward_dir", "small_dir", "medium_dir", "shapeless_dir"]
)
def test_approx_similar_users_recall_is_at_least_80_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    vectors = brute_force.vectors(data_dir, "user_factors")
    users = {
        user_id: vector / np.linalg.norm(vector)
        for user_id, vector in vectors.items()
        if vector.any()
    }
    matrix = np.array(list(users.values()))

    def get_cosine_similarities(user_id):
        return {
            other_id: score
            for other_id, score in zip(users, (matrix @ users[user_id]).round(6))
            if other_id != user_id
        }

    neighbours = rows(recommendations.approx_similar_users(spark, data_dir))
    assert {row[0] for row in neighbours} == users.keys()
    assert recall(neighbours, get_cosine_similarities) >= 0.8


def test_approx_similar_users_is_unchanged_when_pivots_cannot_be_broadcast(spark):
    users = create_factors_df(
        spark, np.random.default_rng(4).normal(size=(60, 4)), "user_id"
    )
    with lowered_limits(spark):
        blockwise_result = rows(
            approximate.approx_similar_users(users.repartition(3), k=3)
        )
    assert blockwise_result == rows(approximate.approx_similar_users(users, k=3))


def test_clustering_is_independent_of_parallelism(spark):
    users = create_factors_df(
        spark, np.random.default_rng(6).normal(size=(600, 5)), "user_id"
    )
    results = []
    for cores in (2, 5):
        with simulate_cluster(spark, cores):
            results.append(
                rows(
                    cluster_users(users.repartition(cores)),
                    "user_id",
                    "segment",
                    "segment_size",
                )
            )
    assert results[0] == results[1]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_clustering_recovers_well_separated_imbalanced_clusters(spark, seed):
    rng = np.random.default_rng(seed)
    labels = np.repeat(
        np.arange(12), [700, 400, 300, 200, 100, 100, 50, 50, 30, 20, 15, 15]
    )
    vectors = rng.normal(size=(12, 20))[labels] + 0.3 * rng.normal(
        size=(len(labels), 20)
    )
    actual = rows(
        cluster_users(create_factors_df(spark, vectors, "user_id"), seed=seed),
        "user_id",
        "segment",
    )
    assert (
        len({(labels[user_id], segment) for user_id, segment in actual})
        == len({row[1] for row in actual})
        == 12
    )


def test_identical_vectors_form_one_segment(spark):
    assert rows(
        cluster_users(create_factors_df(spark, np.full((2, 3), 0.1), "user_id"))
    ) == [(0, 1, 2, 0), (1, 1, 2, 0)]


def test_fewer_distinct_vectors_than_segments(spark):
    vectors = np.array([[0.0, 0], [1, 1], [0, 0], [1, 1], [0, 0]])
    actual = cluster_users(create_factors_df(spark, vectors, "user_id"))
    assert rows(actual, "user_id", "segment_size", "distance") == [
        (n, 3 - n % 2, 0) for n in range(5)
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "shapeless_dir"])
def test_clustering_inertia_is_close_to_converged_k_means(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    vectors = brute_force.vectors(data_dir, "user_factors")
    result = rows(recommendations.taste_segments(spark, data_dir))
    user_ids, segments, sizes, distances = map(np.array, zip(*result))
    points = np.array([vectors[user_id] for user_id in user_ids])
    assert list(user_ids) == sorted(vectors) and set(segments) <= set(range(1, 13))
    for segment in set(segments):
        members = segments == segment
        assert set(sizes[members]) == {members.sum()}
        assert distances[members] == pytest.approx(
            np.linalg.norm(points[members] - points[members].mean(0), axis=1)
        )

    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[:12]
    for _ in range(100):
        squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
        centroids = np.array(
            [
                points[squared_distances.argmin(axis=1) == n].mean(axis=0)
                for n in range(12)
            ]
        )
    assert np.square(distances).sum() <= 1.1 * squared_distances.min(axis=1).sum()
    assert rows(recommendations.taste_segments(spark, data_dir)) == result
