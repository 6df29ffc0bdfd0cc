"""User activity and genre audience statistics, computed exactly or approximated with sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from marquee.operators.catalog import join_movie_details
from marquee.operators.histogram import equal_width_histogram
from marquee.operators.splits import drop_incomplete_ratings
from marquee.schemas import ALL

# Bounds the rank error of approximate quantiles to 1/10,000 of the population.
QUANTILE_ACCURACY = 10_000
# 2^14 registers per HyperLogLog sketch give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14


def unpivot_user_and_movie_ids(df: DataFrame) -> DataFrame:
    """Unpivot user and movie ids into ``kind`` and ``id`` (two rows per input row) to aggregate both in one pass."""
    return df.selectExpr(
        "stack(2, 'user', user_id, 'movie', movie_id) AS (kind, id)", "*"
    )


def user_stats(ratings: DataFrame) -> DataFrame:
    """Compute the count and mean of each user's non-null ratings."""
    by_user = ratings.filter("user_id IS NOT NULL").groupBy("user_id")
    return by_user.agg(
        count("rating").alias("num_ratings"), avg("rating").alias("avg_rating")
    )


def user_activity_summary(stats: DataFrame) -> DataFrame:
    """Compute the min, max, mean and exact median rating count per user from the output of :func:`user_stats`.

    Spark's median keeps one counter per distinct value, and n ratings yield at most about sqrt(2n) distinct counts.
    """
    return stats.selectExpr(
        "count(*) AS num_users",
        "min(num_ratings) AS min_ratings",
        "max(num_ratings) AS max_ratings",
        "avg(num_ratings) AS mean_ratings",
        "median(num_ratings) AS median_ratings",
    )


def activity_histogram(stats: DataFrame, bins: int = 40) -> DataFrame:
    """Build an equal-width histogram of rating counts per user from the output of :func:`user_stats`."""
    return equal_width_histogram(stats, "num_ratings", bins).withColumnRenamed(
        "count", "num_users"
    )


def approx_activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate ``percentiles`` of the rating count per user and per movie."""
    unpivoted = unpivot_user_and_movie_ids(ratings).filter("id IS NOT NULL")
    activity = unpivoted.groupBy("kind", "id").agg(count("rating").alias("activity"))
    quantiles = percentile_approx(
        "activity", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    stats_by_kind = activity.groupBy("kind").agg(
        count("*").alias("population"), quantiles.alias("activity")
    )
    exploded = inline(
        arrays_zip(lit(list(percentiles)).alias("percentile"), "activity")
    )
    return stats_by_kind.select("kind", "population", exploded).select(
        "kind", "percentile", "population", "activity"
    )


def approx_genre_audience(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate the number of distinct users who rated each primary genre, with the overall count labelled ``All``."""
    genre_ratings = join_movie_details(
        drop_incomplete_ratings(ratings), catalog, "primary_genre"
    )
    sketches = genre_ratings.groupBy("primary_genre").agg(
        count("*").alias("num_ratings"),
        hll_sketch_agg("user_id", HLL_PRECISION).alias("users"),
    )
    totals = sketches.rollup("primary_genre").agg(
        F.sum("num_ratings").alias("num_ratings"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
    )
    return totals.fillna({"primary_genre": ALL})
