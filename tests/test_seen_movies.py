"""Tests that each user's seen movies are aggregated in tasks of bounded size."""

from marquee.model import recommend
from tests.test_plans import get_physical_plan


def test_ratings_are_repartitioned_by_row_count_before_aggregation(spark, monkeypatch):
    monkeypatch.setattr("marquee.plans.joins.SET_ROWS_PER_TASK", 100)
    monkeypatch.setattr("marquee.plans.joins.HOT_KEY_ROWS", 100)
    ratings = spark.range(6000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 7, id % 101) AS user_id", "id % 50 AS movie_id"
    )
    seen = recommend._collect_seen_movies(
        ratings, spark.range(40).selectExpr("id AS movie_id")
    )
    exchanges = [
        line
        for line in get_physical_plan(seen).rpartition("Aggregate")[2].splitlines()
        if "REPARTITION_BY_NUM" in line
    ]
    assert (
        len(exchanges) == 1
        and f", {max(48, spark.sparkContext.defaultParallelism)})" in exchanges[0]
    )
    pairs = [
        (user_id, movie_id)
        for user_id, movie_ids in seen.collect()
        for movie_id in movie_ids
    ]
    assert sorted(pairs) == sorted(
        {tuple(row) for row in ratings.collect() if row.movie_id < 40}
    )
