"""Streaming jobs that incrementally maintain rating statistics.

There are no watermarks: a late row updates the aggregate for its movie, user or day, however late it is. Spark's
state store holds only state bounded by the catalog size; everything else is stored in tables.
Each job returns its table when the stream ends, and resumes from ``output_dir`` on the next run.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from marquee.functions.aggregates import error_sums, rating_moments
from marquee.inputs import InputTables
from marquee.model.evaluation import with_errors
from marquee.operators.merging import latest_ratings, get_latest_rating_upserts
from marquee.plans.joins import filter_by_keys
from marquee.plans.totals import union_by_name
from marquee.plans.workspace import cached, resolve_output_folder
from marquee.schemas import USER_MOVIE_KEY, RATINGS_SCHEMA
from marquee.sources import storage
from marquee.sources.versioned import BUCKETS, KeyedTable
from marquee.sql_terms import CATALOG, PREDICTIONS
from marquee.streaming.runner import (
    Pace,
    run_stream,
    create_stateful_session,
    read_table_stream,
)

SECONDS_PER_DAY = 86_400
# Enough for one state row per movie. Ratings are partially aggregated before they reach the state store.
STATE_PARTITIONS = 8

# Schema and key columns of every table that these jobs maintain.
LIVE_TABLES = {
    "movie_stats": (
        "movie_id bigint, num_ratings bigint, avg_rating double, std_rating double, last_rated_at bigint",
        ["movie_id"],
    ),
    "daily_genre_ratings": (
        "rating_date date, primary_genre string, num_ratings bigint, avg_rating double, rating_sum double",
        ["rating_date", "primary_genre"],
    ),
    "daily_model_error": (
        "rating_date date, num_scored bigint, num_cold bigint, rmse double, mae double, "
        "squared_error_sum double, absolute_error_sum double",
        ["rating_date"],
    ),
    "latest_ratings": (RATINGS_SCHEMA, USER_MOVIE_KEY),
    "user_stats": (
        "user_id bigint, num_movies bigint, avg_rating double, last_rated_at bigint",
        ["user_id"],
    ),
}


def live_table(
    spark: SparkSession, output_dir: str, name: str, buckets: int = 1
) -> KeyedTable:
    """Open one of :data:`LIVE_TABLES`. The table can be read while its job is running."""
    return KeyedTable(
        spark, storage.join(output_dir, f"live_{name}"), *LIVE_TABLES[name], buckets
    )


def stream_movie_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Maintain the rating count, mean, standard deviation and latest timestamp for each movie."""
    table = live_table(
        spark, resolve_output_folder(spark, output_dir, "stream"), "movie_stats"
    )
    ratings_stream = read_table_stream(
        create_stateful_session(spark, state_partitions), data_dir, "ratings", pace
    )
    ratings_by_movie = ratings_stream.dropna(subset=["movie_id", "rating"]).groupBy(
        "movie_id"
    )
    stats = ratings_by_movie.agg(
        *rating_moments(), F.max("rated_at").alias("last_rated_at")
    )
    run_stream(stats, partial(_upsert_changed_groups, table), table.checkpoint, pace)
    return table.read()


def stream_daily_genre_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the rating count and mean per UTC day and primary genre.

    Each batch is pre-aggregated by day and movie before the catalog join, so popular movies do not become hot keys.
    """
    table = live_table(
        spark, resolve_output_folder(spark, output_dir, "stream"), "daily_genre_ratings"
    )
    genres = InputTables(spark, data_dir).catalog.select("movie_id", "primary_genre")

    def process_batch(ratings: DataFrame, version: int) -> None:
        if table.has_version(version):
            return
        agg_exprs = [
            count("*").alias("num_ratings"),
            F.sum("rating").alias("rating_sum"),
        ]
        batch_totals = (
            ratings.groupBy(_rating_date(), "movie_id")
            .agg(*agg_exprs)
            .join(genres, "movie_id")
        )
        daily_totals = _accumulate_totals(
            table, batch_totals, ["num_ratings", "rating_sum"]
        )
        table.replace(
            daily_totals.selectExpr("*", "rating_sum / num_ratings AS avg_rating"),
            version,
        )

    ratings_stream = read_table_stream(spark, data_dir, "ratings", pace).dropna(
        subset=["rating", "rated_at"]
    )
    run_stream(ratings_stream, process_batch, table.checkpoint, pace)
    return table.read().drop("rating_sum")


def stream_model_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the stored model's RMSE, MAE and count of unscored (cold-start) ratings per UTC day.

    The user factors may be too large to broadcast, so they are filtered to each batch's users at scan time and
    joined with the skew-safe batch join. The batch's sums are then added to the daily totals.
    """
    table = live_table(
        spark, resolve_output_folder(spark, output_dir, "stream"), "daily_model_error"
    )
    model = InputTables(spark, data_dir).model

    def process_batch(ratings: DataFrame, version: int) -> None:
        if table.has_version(version):
            return
        batch_model = replace(
            model, user_factors=filter_by_keys(model.user_factors, ratings, "user_id")
        )
        batch_totals = (
            with_errors(ratings, batch_model).groupBy(_rating_date()).agg(*error_sums())
        )
        batch_totals = batch_totals.withColumn(
            "num_cold", expr("num_rows - num_scored")
        )
        daily_totals = _accumulate_totals(
            table,
            batch_totals,
            ["num_scored", "num_cold", "squared_error_sum", "absolute_error_sum"],
        )
        rmse = "sqrt(try_divide(squared_error_sum, num_scored)) AS rmse"
        mae = "try_divide(absolute_error_sum, num_scored) AS mae"
        table.replace(daily_totals.selectExpr("*", rmse, mae), version)

    run_stream(
        read_table_stream(spark, data_dir, "ratings", pace).dropna(),
        process_batch,
        table.checkpoint,
        pace,
    )
    return table.read().drop("squared_error_sum", "absolute_error_sum")


def stream_current_user_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    buckets: int = BUCKETS,
) -> DataFrame:
    """Maintain per-user statistics, using only each user's latest rating of each movie.

    The latest ratings are hashed by user into ``buckets`` buckets. Each batch reads its users' stored ratings once
    and uses them to compute both the rating upserts and those users' updated statistics.
    """
    output_dir = resolve_output_folder(spark, output_dir, "stream")
    ratings_table, stats_table = (
        live_table(spark, output_dir, name, buckets)
        for name in ("latest_ratings", "user_stats")
    )
    agg_exprs = [
        "count(*) AS num_movies",
        "avg(rating) AS avg_rating",
        "max(rated_at) AS last_rated_at",
    ]

    def process_batch(ratings: DataFrame, version: int) -> None:
        if stats_table.has_version(version):
            return
        with cached(ratings_table.read_matching(ratings)) as existing_ratings:
            if not ratings_table.has_version(version):
                ratings_table.upsert(
                    get_latest_rating_upserts(existing_ratings, ratings), version
                )
            stats_table.upsert(
                latest_ratings(union_by_name(existing_ratings, ratings))
                .groupBy("user_id")
                .agg(*map(expr, agg_exprs)),
                version,
            )

    run_stream(
        read_table_stream(spark, data_dir, "ratings", pace).dropna(),
        process_batch,
        stats_table.checkpoint,
        pace,
    )
    return stats_table.read()


def _accumulate_totals(
    table: KeyedTable, batch_totals: DataFrame, sum_columns: list[str]
) -> DataFrame:
    """Sum ``sum_columns`` by key across a batch and ``table``, whose size is bounded by the number of days."""
    return (
        union_by_name(batch_totals, table.read())
        .groupBy(*table.key)
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
    )


def _rating_date() -> Column:
    """Return the UTC date of ``rated_at``, regardless of the session time zone."""
    return expr(
        f"date_from_unix_date(int(floor(rated_at / {SECONDS_PER_DAY}))) AS rating_date"
    )


def _upsert_changed_groups(table: KeyedTable, changed: DataFrame, version: int) -> None:
    if table.has_version(version):
        # The table is ahead of the checkpoint, but the replayed batch must still be computed to update the state store.
        changed.write.format("noop").mode("append").save()
    else:
        table.upsert(changed, version)


_RATING_DATE = "DATE '1970-01-01' + (rated_at // 86400)::INT AS rating_date"

STREAM_MOVIE_STATS_SQL = """
SELECT movie_id, count(*) AS num_ratings, avg(rating) AS avg_rating, stddev_samp(rating) AS std_rating,
       max(rated_at) AS last_rated_at
FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id"""

STREAM_DAILY_GENRE_RATINGS_SQL = f"""
SELECT {_RATING_DATE}, primary_genre, count(*) AS num_ratings, avg(rating) AS avg_rating
FROM ratings JOIN {CATALOG} USING (movie_id)
WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY ALL"""

STREAM_MODEL_ERROR_SQL = f"""
SELECT {_RATING_DATE}, count(prediction) AS num_scored, count(*) - count(prediction) AS num_cold,
       sqrt(avg((prediction - rating) ** 2)) AS rmse, avg(abs(prediction - rating)) AS mae
FROM {PREDICTIONS} WHERE COLUMNS(* EXCLUDE (prediction)) IS NOT NULL GROUP BY ALL"""

STREAM_CURRENT_USER_STATS_SQL = """
SELECT user_id, count(*) AS num_movies, avg(rating) AS avg_rating, max(rated_at) AS last_rated_at
FROM (SELECT * FROM ratings WHERE COLUMNS(*) IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1)
GROUP BY user_id"""
