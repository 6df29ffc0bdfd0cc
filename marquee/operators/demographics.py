"""User demographics and genre preferences by demographic group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, expr, inline, lit

from marquee.functions.demographics import AGE_LABELS, age_band, age_label, gender_label
from marquee.functions.display import title_case
from marquee.operators.catalog import join_movie_details
from marquee.operators.histogram import equal_width_histogram
from marquee.plans.ranking import top_k_rows
from marquee.plans.totals import share_pct
from marquee.schemas import UNKNOWN


def get_user_profiles(
    users: DataFrame, user_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the age, gender label and title-cased occupation of ``user_ids``, or of all users by default."""
    selected_users = (
        users if user_ids is None else users.filter(col("user_id").isin(list(user_ids)))
    )
    return selected_users.select(
        "user_id",
        "age",
        gender_label(col("gender")).alias("gender"),
        title_case(col("occupation")).alias("occupation"),
    )


def age_histogram(users: DataFrame, bins: int = 20) -> DataFrame:
    """Build an equal-width histogram of non-null ages, with the overall mean age on every row."""
    histogram = equal_width_histogram(users, "age", bins).withColumnRenamed(
        "count", "num_users"
    )
    return histogram.withColumn("mean_age", users.agg(avg("age")).scalar())


def count_users_by_age_group(users: DataFrame) -> DataFrame:
    """Count users in the six age bands, using both the dashboard's right-closed bins and the labelled ranges."""
    age_bands = users.select(
        age_band("age").alias("cut"),
        age_band("age", closed_right=False).alias("labelled"),
    )
    band_structs = ", ".join(
        f"struct({band} AS band, '{label}' AS age_group, count_if(cut = {band}) AS num_users, "
        f"count_if(labelled = {band}) AS num_users_by_label)"
        for band, label in enumerate(AGE_LABELS, start=1)
    )
    return age_bands.selectExpr(f"array({band_structs}) AS bands").select(
        inline("bands")
    )


def gender_split(users: DataFrame) -> DataFrame:
    """Return the count and percentage of users per gender code, excluding nulls."""
    counts = (
        users.filter("gender IS NOT NULL")
        .groupBy("gender")
        .agg(count("*").alias("num_users"))
    )
    label = gender_label(col("gender")).alias("label")
    return counts.select(
        "gender", label, "num_users", share_pct(counts, "num_users").alias("share_pct")
    )


def top_occupations(users: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most common occupations, grouped by exact string match."""
    with_occupation = users.filter("occupation IS NOT NULL")
    counts = with_occupation.groupBy("occupation").agg(count("*").alias("num_users"))
    return top_k_rows(counts, [desc("num_users"), "occupation"], k)


def compute_genre_ratings_by_demographic(
    ratings: DataFrame, users: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Aggregate ratings by gender, age group and primary genre, alongside each genre's overall mean.

    Ratings are pre-aggregated to one row per user and genre. This reduces skew in the join to the profiles
    and turns the distinct user count into a row count.
    """
    genre_ratings = join_movie_details(
        ratings.dropna(subset=["user_id", "rating"]), catalog, "primary_genre"
    )
    user_genre_totals = genre_ratings.groupBy("user_id", "primary_genre").agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )
    profiles = users.select(
        "user_id",
        gender_label(col("gender"), other="Other").alias("gender"),
        coalesce(age_label(age_band("age")), lit(UNKNOWN)).alias("age_group"),
    )
    group_totals = (
        user_genre_totals.join(profiles, "user_id")
        .groupBy("gender", "age_group", "primary_genre")
        .agg(
            F.sum("n").alias("num_ratings"),
            count("*").alias("num_users"),
            F.sum("total").alias("total"),
        )
    )
    genre_window = Window.partitionBy("primary_genre")
    avg_cols = {
        "avg_rating": expr("total / num_ratings"),
        "genre_avg_rating": F.sum("total").over(genre_window)
        / F.sum("num_ratings").over(genre_window),
    }
    return group_totals.withColumns(avg_cols).drop("total")
