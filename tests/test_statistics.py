"""Tests for exact descriptive statistics and the error bounds of approximate ones."""

from collections import Counter, defaultdict

import pytest

from marquee.inputs import InputTables
from marquee.operators import activity, demographics, rating_stats
from marquee.operators.histogram import equal_width_histogram
from marquee.queries import movies, pages, users
from tests import brute_force
from tests.comparing import rows
from tests.samples import read_rows


def test_mode_breaks_ties_by_lowest_rating(spark):
    distribution = spark.createDataFrame(
        [(4.0, 3), (2.0, 3), (5.0, 2), (None, 9)], "rating float, count bigint"
    )
    assert rows(rating_stats.rating_summary(distribution)) == [(8, 3.5, 2.0)]


def test_median_is_interpolated(spark):
    stats = spark.createDataFrame([(1,), (2,), (3,), (10,)], "num_ratings bigint")
    assert rows(activity.user_activity_summary(stats)) == [(4, 1, 10, 4.0, 2.5)]


@pytest.mark.parametrize(
    "values, bins, expected",
    [
        ([0, 5, 10, None], 2, [(1, 0, 5, 1), (2, 5, 10, 2)]),
        ([-3, 0], 3, [(1, -3, -2, 1), (2, -2, -1, 0), (3, -1, 0, 1)]),
        ([4, 4], 10, [(1, 4, 4, 2)]),
        ([-(2**31), 2**31 - 1], 1, [(1, -(2**31), 2**31 - 1, 2)]),
        ([None], 10, []),
    ],
)
def test_histogram_edges(spark, values, bins, expected):
    df = spark.createDataFrame([(value,) for value in values], "age int")
    assert rows(equal_width_histogram(df, "age", bins)) == expected


def test_identical_ratings_have_zero_stddev_across_partitions(spark):
    ratings = spark.range(1000, numPartitions=7).selectExpr(
        "1L AS movie_id", "float(3.3) AS rating"
    )
    assert rating_stats.movie_stats(ratings).first().std_rating == 0


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = {"user": Counter(), "movie": Counter()}
    for user_id, movie_id, rating, _ in read_rows(data_dir, "ratings"):
        counts["user"][user_id] += rating is not None
        counts["movie"][movie_id] += rating is not None
    estimates = rows(users.approx_activity_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (kind, p) for kind in sorted(counts) for p in (25, 50, 75, 90, 99)
    ]
    for kind, percentile, population, estimate in estimates:
        sorted_counts = sorted(
            count for key, count in counts[kind].items() if key is not None
        )
        ranks = [
            rank
            for rank, count in enumerate(sorted_counts, start=1)
            if count == estimate
        ]
        assert population == len(sorted_counts)
        assert (
            min(abs(rank - percentile * population / 100) for rank in ranks)
            <= 0.001 * population + 1
        )


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_approx_genre_audience_is_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    genre_by_movie = dict(
        rows(InputTables(spark, data_dir).catalog, "movie_id", "primary_genre")
    )
    raters = defaultdict(list)
    for user_id, movie_id, _ in brute_force.read_complete_ratings(data_dir):
        if movie_id in genre_by_movie:
            raters[genre_by_movie[movie_id]].append(user_id)
            raters["All"].append(user_id)
    expected = [
        (genre, len(ids), pytest.approx(len(set(ids)), rel=0.05))
        for genre, ids in sorted(raters.items())
    ]
    assert rows(movies.approx_genre_audience(spark, data_dir)) == expected


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_returns_one_user_profile_per_request(spark, request, either_size, folder):
    data_dir = request.getfixturevalue(folder)
    profiles = {
        user_id: (
            user_id,
            age,
            {"M": "Male", "F": "Female"}.get(gender, gender),
            occupation and occupation.title(),
        )
        for user_id, age, gender, occupation, _ in read_rows(data_dir, "users")
    }
    expected = {
        (request_id, *profiles[user_id])
        for request_id, _, page, user_id, *_ in read_rows(data_dir, "page_requests")
        if page == "recommend" and user_id in profiles
    }
    assert rows(pages.request_user_profiles(spark, data_dir)) == sorted(expected)
    assert rows(
        demographics.get_user_profiles(InputTables(spark, data_dir).users, [1, -99])
    ) == [profiles[1]]
