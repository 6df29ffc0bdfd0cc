"""Tests for physical plans: broadcasts, shuffles and skew handling."""

import re

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from marquee.inputs import InputTables
from marquee.model import recommend
from marquee.operators import lists, splits
from marquee.plans.joins import broadcast_if_small, join_dimensions
from marquee.plans.ranking import add_global_row_number
from marquee.plans.sizing import (
    measure_decoded_bytes,
    fits_broadcast,
    is_auto_broadcastable,
)
from marquee.plans.workspace import materialize
from marquee.queries import accuracy, movies
from tests.comparing import rows
from tests.limits import session_settings


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def max_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed_ratings(spark, as_if_huge):
    """Return ratings where a third of the rows are identical and about a tenth have a null user_id."""
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    return spark.range(6000, numPartitions=64).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 7 > 0 THEN id END AS user_id",
        "50L AS movie_id",
        "4F AS rating",
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_is_salted_when_dimension_cannot_be_broadcast(
    spark, skewed_ratings, how
):
    dim_df = spark.range(5000).selectExpr("id AS user_id", "id * 2 AS age")
    unsalted = skewed_ratings.join(dim_df, "user_id", how)
    salted = join_dimensions(skewed_ratings, {"user_id": dim_df}, how)
    assert rows(salted) == rows(unsalted)
    assert max_partition_share(unsalted.checkpoint()) > 0.33
    assert max_partition_share(salted.checkpoint()) < 0.15


@pytest.mark.parametrize(
    ("value", "size"),
    [
        ("1", 8),
        ("'héllo'", 14),
        ("string(NULL)", 8),
        ("array(1F, 2F, 3F)", 32),
        ("array('ab', NULL)", 34),
        ("named_struct('a.b', X'0102', 'c', 1)", 26),
        ("map('k', 1)", 41),
    ],
)
def test_measures_decoded_size_of_scalar_and_nested_types(spark, value, size):
    df = spark.range(10).selectExpr(f"{value} AS row")
    assert measure_decoded_bytes(df) == 10 * (8 + size)
    assert measure_decoded_bytes(df.limit(0)) == 0


def test_highly_compressed_large_table_is_not_broadcast(spark):
    dim_df = materialize(
        spark.range(0, 500, numPartitions=1).selectExpr(
            "id", "repeat('again ', 2000) || id AS text"
        )
    )
    fact_df = spark.range(50_000).selectExpr("id % 1000 AS id")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert (
            is_auto_broadcastable(dim_df)
            and not fits_broadcast(dim_df)
            and fits_broadcast(dim_df.select("id"))
        )
        for joined in join_dimensions(fact_df, {"id": dim_df}), fact_df.join(
            broadcast_if_small(dim_df), "id"
        ):
            matches = joined.selectExpr("count_if(endswith(text, ' ' || id))")
            assert matches.collect()[0][0] == 25_000
            assert (
                "BroadcastHashJoin"
                not in get_physical_plan(matches).partition("Initial Plan")[0]
            )


def test_stratified_split_distributes_hot_key_across_partitions(skewed_ratings):
    assert (
        max_partition_share(splits.stratified_split(skewed_ratings).checkpoint()) < 0.2
    )


def test_global_row_number_avoids_single_partition(spark, as_if_huge):
    numbered = add_global_row_number(
        spark.range(500).repartition(4), [desc("id")], "place"
    )
    assert rows(numbered) == [(n, 500 - n) for n in range(500)]
    assert max_partition_share(numbered) < 0.5


def test_small_table_joins_do_not_shuffle(spark, small_dir):
    assert count_shuffles(movies.ratings_with_movies(spark, small_dir)) == 0
    assert count_shuffles(accuracy.predict_ratings(spark, small_dir)) == 0
    assert (
        count_shuffles(
            recommend.recommend_for_users(InputTables(spark, small_dir).model)
        )
        == 0
    )


def test_top_movies_prunes_columns_and_avoids_global_sort(spark, small_dir):
    plan = get_physical_plan(movies.top_movies(spark, small_dir))
    assert "ReadSchema: struct<movie_id:bigint,rating:float>" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_user_filter_is_pushed_down_to_scan(spark, small_dir):
    inputs = InputTables(spark, small_dir)
    assert "In(user_id" in get_physical_plan(
        lists.format_spot_check_lists(inputs.stored_recs, inputs.catalog)
    )


def test_ranking_sorted_export_adds_no_shuffle(spark, small_dir):
    assert (
        count_shuffles(
            lists.rank_recs(
                lists.sort_for_export(InputTables(spark, small_dir).stored_recs)
            )
        )
        == 1
    )
