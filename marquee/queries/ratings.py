"""Queries over the ratings dataset: size, distribution, data quality and train/test splits."""

from pyspark.sql import DataFrame, SparkSession

from marquee.inputs import InputTables
from marquee.model.factors import DEFAULT_RANK
from marquee.operators import quality, rating_stats, splits
from marquee.operators.splits import TRAIN_FRACTION
from marquee.sql_terms import SPLIT


def dataset_summary(
    spark: SparkSession, data_dir: str, rank: int = DEFAULT_RANK
) -> DataFrame:
    """Return the size and density of the rating matrix and the parameter count of a factor model for it.

    Density is relative to all user profiles times all catalog movies, including those without ratings.
    """
    inputs = InputTables(spark, data_dir)
    summary = rating_stats.dataset_summary(
        inputs.ratings, inputs.table("movies"), inputs.users
    )
    return rating_stats.add_model_size(summary, rank)


DATASET_SUMMARY_SQL = """
SELECT *, 100 * num_ratings / nullif(num_users * num_movies, 0) AS density_pct,
       20 * num_users AS user_parameters, 20 * num_movies AS movie_parameters,
       20 * (num_users + num_movies) AS latent_parameters
FROM (SELECT (SELECT count(*) FROM ratings) AS num_ratings, (SELECT count(*) FROM users) AS num_users,
             (SELECT count(*) FROM movies) AS num_movies)"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each rating value.

    Fractional, out-of-range and null ratings get their own rows to keep them visible.
    """
    distribution = rating_stats.rating_distribution(
        InputTables(spark, data_dir).ratings
    )
    return rating_stats.add_rating_share(distribution).orderBy("rating")


RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM ratings GROUP BY rating"""


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and mode of the ratings.

    Null ratings are ignored.
    """
    return rating_stats.rating_summary(
        rating_stats.rating_distribution(InputTables(spark, data_dir).ratings)
    )


RATING_SUMMARY_SQL = """
SELECT count(rating) AS total_ratings, avg(rating) AS avg_rating,
       (SELECT rating FROM ratings WHERE rating IS NOT NULL
        GROUP BY rating ORDER BY count(*) DESC, rating LIMIT 1) AS most_common_rating
FROM ratings"""


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, out-of-range or fractional ratings, duplicates and unmatched ids for review before training.

    The data quality checks overlap: one row can fail several of them.
    """
    inputs = InputTables(spark, data_dir)
    return quality.audit_ratings(inputs.ratings, inputs.table("movies"), inputs.users)


AUDIT_RATINGS_SQL = """
SELECT 'null_user' AS check_name, count(*) AS num_found FROM ratings WHERE user_id IS NULL
UNION ALL SELECT 'null_movie', count(*) FROM ratings WHERE movie_id IS NULL
UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'null_time', count(*) FROM ratings WHERE rated_at IS NULL
UNION ALL SELECT 'off_scale', count(*) FROM ratings WHERE rating < 1 OR rating > 5
UNION ALL SELECT 'fractional', count(*) FROM ratings WHERE rating != floor(rating)
UNION ALL SELECT 'unknown_user', count(user_id) FROM ratings ANTI JOIN users USING (user_id)
UNION ALL SELECT 'unknown_movie', count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))
          FROM ratings
UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, movie_id))
          FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
UNION ALL SELECT 'idle_user', count(*) FROM users ANTI JOIN ratings USING (user_id)
UNION ALL SELECT 'unrated_movie', count(*) FROM movies ANTI JOIN ratings USING (movie_id)"""


def train_test_split(
    spark: SparkSession, data_dir: str, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Assign each complete rating to the training or test set, deterministically across clusters.

    Use this to export the exact rows that the models are trained and tested on to other tools.
    """
    return splits.assign_hash_split(
        InputTables(spark, data_dir).ratings, train_fraction
    )


TRAIN_TEST_SPLIT_SQL = f"SELECT user_id, movie_id, rating, side FROM {SPLIT}"


def split_summary(
    spark: SparkSession, data_dir: str, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Return the row count and share of the training and test sets."""
    return splits.split_summary(train_test_split(spark, data_dir, train_fraction))


SPLIT_SUMMARY_SQL = f"""
SELECT side, count(rating) AS num_rows,
       100 * count(rating) / nullif(sum(count(rating)) OVER (), 0) AS share_pct
FROM (VALUES ('train'), ('test')) AS sides (side) LEFT JOIN {SPLIT} USING (side) GROUP BY side"""


def stratified_split(
    spark: SparkSession, data_dir: str, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Split the ratings, stratified by user, so that every user has training rows.

    This avoids cold-start users: the unstratified split can hold out all ratings of a low-activity user.
    """
    return splits.stratified_split(
        InputTables(spark, data_dir).ratings, train_fraction=train_fraction
    )


STRATIFIED_SPLIT_SQL = f"""
SELECT user_id, row_no, movie_id, rating, if(row_no <= (4 * n + 4) // 5, 'train', 'test') AS side
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY digest, movie_id, rating) AS row_no,
             count(*) OVER (PARTITION BY user_id) AS n
      FROM {SPLIT})"""
