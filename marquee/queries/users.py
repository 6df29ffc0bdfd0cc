"""Queries for user activity and demographics."""

from pyspark.sql import DataFrame, SparkSession

from marquee.inputs import InputTables
from marquee.operators import activity, demographics
from marquee.sql_terms import AGE_BANDS, CATALOG, build_histogram_sql


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per user.

    Includes users without a profile and excludes profiles with no rating rows.
    """
    return activity.user_stats(InputTables(spark, data_dir).ratings)


USER_STATS_SQL = """
SELECT user_id, count(rating) AS num_ratings, avg(rating) AS avg_rating
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id"""


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and exact median number of ratings per user.

    A mean far above the median suggests shared or automated accounts.
    """
    return activity.user_activity_summary(user_stats(spark, data_dir))


USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT count(*) AS num_users, min(num_ratings) AS min_ratings, max(num_ratings) AS max_ratings,
       avg(num_ratings) AS mean_ratings, median(num_ratings) AS median_ratings
FROM ({USER_STATS_SQL})"""


def activity_histogram(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Build an equal-width histogram of the number of ratings per user.

    Outliers are kept, so one shared account can push all other users into the first bin.
    """
    return activity.activity_histogram(user_stats(spark, data_dir), bins)


ACTIVITY_HISTOGRAM_SQL = "SELECT * FROM " + build_histogram_sql(
    f"SELECT num_ratings AS v FROM ({USER_STATS_SQL})", 40
)


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the rating counts per user and per movie to show the long tails.

    Each estimate is an observed count with a relative rank error of at most 0.0001.
    """
    return activity.approx_activity_quantiles(InputTables(spark, data_dir).ratings)


def age_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Build an equal-width histogram of user ages, with the mean age.

    Implausible ages are included and widen the range.
    """
    return demographics.age_histogram(InputTables(spark, data_dir).users, bins)


AGE_HISTOGRAM_SQL = f"""
SELECT *, (SELECT avg(age) FROM users) AS mean_age
FROM {build_histogram_sql("SELECT age AS v FROM users WHERE age IS NOT NULL", 20)}"""


def age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each of the dashboard's six age groups.

    ``num_users`` uses ``(low, high]`` intervals to match the dashboard. ``num_users_by_label`` uses ``[low, high)``
    to match the labels.
    """
    return demographics.count_users_by_age_group(InputTables(spark, data_dir).users)


AGE_GROUPS_SQL = f"""
SELECT band, age_group,
       (SELECT count(*) FROM users WHERE age > low AND age <= high) AS num_users,
       (SELECT count(*) FROM users WHERE age >= low AND age < high) AS num_users_by_label
FROM {AGE_BANDS}"""


def gender_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of users by gender code.

    ``label`` maps ``M`` and ``F`` to ``Male`` and ``Female``; other codes pass through unchanged.
    """
    return demographics.gender_split(InputTables(spark, data_dir).users)


GENDER_SPLIT_SQL = """
SELECT gender, CASE gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE gender END AS label,
       count(*) AS num_users, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM users WHERE gender IS NOT NULL GROUP BY gender"""


def top_occupations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most common user occupations.

    Values are not normalized: ``Clerk`` and ``clerk`` are counted separately.
    """
    return demographics.top_occupations(InputTables(spark, data_dir).users, k)


TOP_OCCUPATIONS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, occupation)::INT AS list_rank, occupation,
       count(*) AS num_users
FROM users WHERE occupation IS NOT NULL GROUP BY occupation
QUALIFY list_rank <= 10"""


def genre_taste_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by gender, age group and primary genre.

    An ``avg_rating`` above ``genre_avg_rating`` means the group rates the genre higher than users overall.
    """
    inputs = InputTables(spark, data_dir)
    return demographics.compute_genre_ratings_by_demographic(
        inputs.ratings, inputs.users, inputs.catalog
    )


GENRE_TASTE_BY_DEMOGRAPHIC_SQL = f"""
WITH rated AS (
    SELECT CASE users.gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Other' END AS gender,
           coalesce(age_group, 'Unknown') AS age_group, primary_genre, user_id, rating,
           avg(rating) OVER (PARTITION BY primary_genre) AS genre_mean
    FROM ratings JOIN users USING (user_id) JOIN {CATALOG} USING (movie_id)
    LEFT JOIN {AGE_BANDS} ON age > low AND age <= high
    WHERE rating IS NOT NULL)
SELECT gender, age_group, primary_genre, count(*) AS num_ratings, count(DISTINCT user_id) AS num_users,
       avg(rating) AS avg_rating, min(genre_mean) AS genre_avg_rating
FROM rated GROUP BY ALL"""
