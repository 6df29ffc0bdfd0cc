"""Tests that item-based recommendations are aggregated within each user's partition."""

import pytest

from marquee.operators import cooccurrence
from marquee.plans.workspace import materialize
from tests.comparing import rows
from tests.test_plans import get_physical_plan


def test_neighbour_contributions_are_not_shuffled(spark, either_size, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(cooccurrence, "materialize", materialize_spy)
    ratings = spark.createDataFrame(
        [(1, 10, 3.0), (1, 20, 5.0), (2, 10, 4.0), (2, 30, 0.0), (3, 40, 1.0)],
        "user_id bigint, movie_id bigint, rating float",
    )
    assert rows(cooccurrence.recommend_by_neighbours(ratings)) == [
        (2, 1, 20, pytest.approx(2.4), 1, 10)
    ]
    downstream_plan, generate_node, _ = plans[-1].partition("Generate inline")
    assert generate_node and "Exchange" not in downstream_plan
