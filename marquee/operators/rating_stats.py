"""Descriptive statistics of the ratings: overall, per movie and per genre.

Ratings are always aggregated before they are joined to the catalog. The movie and genre reports build on
:func:`compute_movie_totals`, so a job that needs several of them scans the ratings once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, expr

from marquee.functions.aggregates import rating_moments
from marquee.functions.catalog import genre_list
from marquee.plans.ranking import top_k_per_group, top_k_rows
from marquee.plans.totals import share_pct, merge_single_rows
from marquee.schemas import GENRES

NUM_PRIMARY_GENRES = len(GENRES) + 1


def dataset_summary(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the rating, user and movie row counts, and the user-by-movie matrix density they imply."""
    tables = {"num_ratings": ratings, "num_users": users, "num_movies": movies}
    counts = merge_single_rows(
        *(table.selectExpr(f"count(*) AS {name}") for name, table in tables.items())
    )
    density_expr = (
        "try_divide(100D * num_ratings, double(num_users) * num_movies) AS density_pct"
    )
    return counts.selectExpr("*", density_expr)


def add_model_size(summary: DataFrame, rank: int = 20) -> DataFrame:
    """Add the parameter counts for a factor model of the given ``rank`` to a :func:`dataset_summary`."""
    return summary.selectExpr(
        "*",
        f"num_users * {rank:d} AS user_parameters",
        f"num_movies * {rank:d} AS movie_parameters",
        f"(num_users + num_movies) * {rank:d} AS latent_parameters",
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Return the row ``count`` for each rating value, including null."""
    return ratings.groupBy("rating").count()


def add_rating_share(distribution: DataFrame) -> DataFrame:
    """Add each value's percentage of all rows to a :func:`rating_distribution`."""
    return distribution.withColumn("share_pct", share_pct(distribution, "count"))


def rating_summary(distribution: DataFrame) -> DataFrame:
    """Return the count, mean and mode of the non-null ratings. Ties for the mode are broken by the lowest value."""
    return distribution.filter("rating IS NOT NULL").selectExpr(
        "coalesce(sum(count), 0) AS total_ratings",
        "sum(double(rating) * count) / sum(count) AS avg_rating",
        "min_by(rating, struct(-count, rating)) AS most_common_rating",
    )


def compute_movie_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings per movie: the row count, and the count, sum, mean and standard deviation of non-null ratings."""
    by_movie = ratings.filter("movie_id IS NOT NULL").groupBy("movie_id")
    return by_movie.agg(
        *rating_moments(),
        expr("count(*) AS num_rows"),
        expr("sum(rating) AS rating_sum"),
    )


def movie_stats(ratings: DataFrame) -> DataFrame:
    """Return the rating count, mean and sample standard deviation per movie, including movies not in the catalog."""
    return compute_movie_totals(ratings).drop("num_rows", "rating_sum")


def top_movies(movie_totals: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most-rated catalog movies, breaking ties by the lower id."""
    movies = movie_totals.join(catalog, "movie_id")
    columns = [
        "movie_id",
        "title",
        "primary_genre",
        "num_ratings",
        "avg_rating",
        "std_rating",
    ]
    return top_k_rows(movies.select(*columns), [desc("num_ratings"), "movie_id"], k)


def get_top_movies_per_genre(
    movie_totals: DataFrame, catalog: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most-rated movies per genre. A movie counts under all its genres, not just the primary one."""
    movies = movie_totals.filter("num_ratings > 0").join(catalog, "movie_id")
    movie_genres = movies.withColumn("genre", explode(genre_list("genres")))
    ranked = top_k_per_group(
        movie_genres, ["genre"], [desc("num_ratings"), "movie_id"], k
    )
    return ranked.select(
        "genre", "list_rank", "movie_id", "title", "num_ratings", "avg_rating"
    )


def genre_stats(movie_totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rating count and mean for each primary genre that occurs in the ratings, ranked by count.

    The dashboard's ``num_movies`` column holds the number of rating rows; ``distinct_movies`` counts movies.
    """
    genre_totals = (
        movie_totals.join(catalog, "movie_id")
        .groupBy("primary_genre")
        .agg(
            expr("sum(num_ratings) AS total_ratings"),
            expr("try_divide(sum(rating_sum), sum(num_ratings)) AS avg_rating"),
            expr("sum(num_rows) AS num_movies"),
            expr("count(*) AS distinct_movies"),
        )
    )
    ranked = top_k_rows(
        genre_totals, [desc("total_ratings"), "primary_genre"], NUM_PRIMARY_GENRES
    )
    return ranked.select(*genre_totals.columns, "list_rank")


def get_top_genres(stats: DataFrame, k: int = 15) -> DataFrame:
    """Return the ``k`` most-rated genres of a :func:`genre_stats` table, which may have been read back from CSV."""
    genres = stats.select("primary_genre", "total_ratings", "avg_rating")
    return top_k_rows(genres, [desc("total_ratings"), "primary_genre"], k)


def get_genre_options(stats: DataFrame) -> DataFrame:
    """Return the genre filter's options from a :func:`genre_stats` table, in alphabetical order."""
    options = top_k_rows(
        stats.select("primary_genre"), ["primary_genre"], NUM_PRIMARY_GENRES
    )
    return options.select("primary_genre", "list_rank")
