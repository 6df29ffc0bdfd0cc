"""Test queries on small datasets against hand-calculated expected results."""

import math
from itertools import count, islice

import pytest

from marquee.queries import accuracy, lists, pages, ratings, recommendations, users
from tests.brute_force import bucket
from tests.comparing import rows
from tests.samples import movie, write_tables


def close(*expected: tuple) -> list:
    return [pytest.approx(row) for row in expected]


def find_movie_ids(predicate, limit: int) -> list[int]:
    return list(islice(filter(predicate, count(1)), limit))


def is_in_test_split(user_id: int, movie_id: int) -> bool:
    return bucket(user_id, movie_id) >= 80


@pytest.fixture(scope="module")
def club(tmp_path_factory):
    """Write a dataset with three users and four movies. User ID 9 and movie ID 99 are orphaned foreign keys."""
    return write_tables(
        tmp_path_factory.mktemp("club"),
        movies=[
            movie(1, "A", "Action", "Drama"),
            movie(2, "B", "Drama"),
            movie(3, "A"),
            movie(4, "D", "Drama"),
        ],
        users=[
            (1, 18, "M", "cook", "1"),
            (2, 19, "f", "cook", "2"),
            (3, None, "F", None, None),
        ],
        ratings=[
            (1, 1, 4.0, 10),
            (1, 1, 4.0, 10),
            (1, 2, 2.5, None),
            (2, 1, 3.0, 11),
            (2, 2, 6.0, 12),
            (2, 2, None, 13),
            (9, 99, 1.0, 14),
            (None, 2, 5.0, 15),
            (9, None, 2.0, 16),
        ],
        user_factors=[(1, [1.0, 1.0]), (9, [1.0, 0.0])],
        movie_factors=[(1, [1.0, 2.0]), (2, [4.0, 0.5]), (99, [1.0, 1.0])],
        stored_recs=[
            (1, 1, 5.0),
            (1, 2, 4.0),
            (1, 99, 3.0),
            (2, 1, 1.0),
            (2, 2, 2.0),
            (2, 3, 3.0),
            (3, 1, 2.0),
        ],
        page_requests=[
            (n, 0, "similar", None, None, None, title)
            for n, title in [(1, "A"), (1, "A"), (2, "a")]
        ],
    )


def test_audit_ratings(spark, club):
    single_violation_checks = "null_user null_movie null_rating null_time off_scale fractional repeated_row unknown_movie idle_user"
    expected = dict.fromkeys(single_violation_checks.split(), 1) | {
        "repeated_pair": 2,
        "unknown_user": 2,
        "unrated_movie": 2,
    }
    assert dict(rows(ratings.audit_ratings(spark, club))) == expected


def test_error_by_segment(spark, club):
    # User 1's predicted ratings are 3 for movie 1 (actual 4, rated twice) and 4.5 for movie 2 (actual 2.5).
    metrics_by_genre = {
        "Action": (2, -1, 1, 1),
        "All": (3, 0, math.sqrt(2), 4 / 3),
        "Drama": (1, 2, 2, 2),
    }
    expected = [
        (genre, activity, *metrics)
        for genre, metrics in metrics_by_genre.items()
        for activity in ("All", "light")
    ]
    assert rows(accuracy.error_by_segment(spark, club)) == close(*expected)


def test_cold_start_recommendations(spark, club):
    user_2_recs = [(2, 1, 3, "A", 0), (2, 2, 4, "D", 0)]
    user_3_recs = [
        (3, 1, 1, "A", 3),
        (3, 2, 2, "B", 3),
        (3, 3, 3, "A", 0),
        (3, 4, 4, "D", 0),
    ]
    assert (
        rows(recommendations.cold_start_recommendations(spark, club))
        == user_2_recs + user_3_recs
    )


def test_movie_exposure(spark, club):
    assert rows(lists.movie_exposure(spark, club)) == close(
        (1, "A", 3, 3, 50, 50, 1),
        (2, "B", 2, 3, 100 / 3, 50, 2 / 3),
        (3, "A", 1, 0, 100 / 6, 0, None),
        (4, "D", 0, 0, 0, 0, None),
    )


def test_genre_coverage(spark, club):
    assert rows(lists.genre_coverage(spark, club)) == [
        (1, "Action", 3, 3),
        (2, "Drama", 2, 3),
    ]


def test_genre_ratings_by_demographic(spark, club):
    assert rows(users.genre_taste_by_demographic(spark, club)) == close(
        ("Male", "<18", "Action", 2, 1, 4, 11 / 3),
        ("Male", "<18", "Drama", 1, 1, 2.5, 4.25),
        ("Other", "18-24", "Action", 1, 1, 3, 11 / 3),
        ("Other", "18-24", "Drama", 1, 1, 6, 4.25),
    )


def test_similar_movies_by_ratings(spark, club):
    # The rating vectors (4, 3) and (2.5, 6) have L2 norms of 5 and 6.5 and a dot product of 28.
    expected = [(1, 1, 2, 2, 0.861538), (2, 1, 1, 2, 0.861538)]
    assert rows(recommendations.similar_movies_by_ratings(spark, club)) == expected


def test_serve_similar_movie_requests(spark, club):
    expected = [
        (1, 1, 1, 2, "B", "Drama", 2, 3.0, 66),
        (1, 2, 1, 3, "A", "Unknown", 1, 3.0, 33),
    ]
    assert rows(pages.serve_similar_movie_requests(spark, club)) == expected


def test_recommendation_diversity(spark, tmp_path):
    vectors = [(1, [3.0, 0.0]), (2, [-1.0, 0.0]), (3, [0.0, 2.0]), (4, [0.0, 0.0])]
    recs = [(1, movie_id, 1.0) for movie_id in range(1, 6)] + [(2, 1, 1.0), (2, 4, 1.0)]
    result = lists.recommendation_diversity(
        spark, write_tables(tmp_path, movie_factors=vectors, stored_recs=recs)
    )
    assert rows(result) == [(1, 5, 3, -0.333333, 1.333333), (2, 2, 1, None, None)]


def test_recommend_by_movie_neighbours(spark, tmp_path):
    # Movie rating vectors over users 1 to 3 are (3, 4, 0), (0, 3, 4) and (0, 0, 5),
    # with pairwise cosine similarities of 0.48, 0.8 and 0.
    rating_rows = [
        (1, 1, 2.0),
        (1, 1, 4.0),
        (2, 1, 4.0),
        (2, 2, 3.0),
        (3, 2, 4.0),
        (3, 3, 5.0),
    ]
    data_dir = write_tables(tmp_path, ratings=[(*row, 0) for row in rating_rows])
    expected = [(1, 1, 2, 1.44, 1, 1), (2, 1, 3, 2.4, 1, 2), (3, 1, 1, 1.92, 1, 2)]
    assert (
        rows(recommendations.recommend_by_movie_neighbours(spark, data_dir)) == expected
    )


def test_ranking_metrics(spark, tmp_path):
    hit, missed, irrelevant = find_movie_ids(
        lambda n: is_in_test_split(1, n) and is_in_test_split(2, n), 3
    )
    rating_rows = [
        (1, hit, 4.0, 0),
        (1, hit, 5.0, 0),
        (1, missed, 5.0, 0),
        (1, irrelevant, 3.0, 0),
        (2, hit, 4.0, 0),
    ]
    data_dir = write_tables(
        tmp_path, ratings=rating_rows, stored_recs=[(1, irrelevant, 5.0), (1, hit, 4.0)]
    )
    rank_2_discount = 1 / math.log2(3)
    expected = (2, 0.05, 0.25, 0.5, rank_2_discount / (1 + rank_2_discount) / 2)
    assert rows(lists.ranking_quality(spark, data_dir)) == close(expected)


def test_cold_start_report(spark, tmp_path):
    (warm_id,) = find_movie_ids(
        lambda n: not is_in_test_split(1, n)
        and is_in_test_split(2, n)
        and is_in_test_split(3, n),
        1,
    )
    (other_id,) = find_movie_ids(lambda n: not is_in_test_split(2, n), 1)
    (cold_id,) = find_movie_ids(
        lambda n: is_in_test_split(1, n) and is_in_test_split(2, n), 1
    )
    pairs = [
        (1, warm_id),
        (2, other_id),
        (2, warm_id),
        (2, warm_id),
        (3, warm_id),
        (1, cold_id),
        (2, cold_id),
        (2, cold_id),
    ]
    data_dir = write_tables(tmp_path, ratings=[(*pair, 3.0, 0) for pair in pairs])
    assert rows(accuracy.cold_start_report(spark, data_dir)) == [
        ("cold_both", 0, 0, 0, 0),
        ("cold_movie", 3, 2, 1, 37.5),
        ("cold_user", 1, 1, 1, 12.5),
        ("scorable", 2, 1, 1, 25),
        ("train", 2, 2, 2, 25),
    ]
