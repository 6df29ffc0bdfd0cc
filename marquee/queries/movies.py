"""Queries for the movie catalog and rating statistics by movie and genre."""

from pyspark.sql import DataFrame, SparkSession

from marquee.inputs import InputTables
from marquee.operators import activity, catalog, rating_stats
from marquee.sql_terms import CATALOG


def movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every movie with its genres, primary genre and release year.

    The year is a string parsed from the release date, never from the title.
    """
    return InputTables(spark, data_dir).catalog


MOVIE_CATALOG_SQL = f"SELECT * FROM {CATALOG}"


def title_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted titles for the search box, each mapped to one movie.

    Duplicate titles (``num_movies`` > 1) resolve to the lowest movie id, so the others are not searchable.
    """
    return catalog.build_title_index(InputTables(spark, data_dir).catalog)


TITLE_INDEX_SQL = """
SELECT title, min(movie_id) AS movie_id, count(*) AS num_movies,
       row_number() OVER (ORDER BY title) AS list_rank
FROM movies WHERE title IS NOT NULL GROUP BY title"""


def catalog_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of catalog movies by primary genre.

    Each movie counts once, rated or not. Compare with ``genre_stats`` to see catalog share against rating volume.
    """
    return catalog.count_movies_by_genre(InputTables(spark, data_dir).catalog)


CATALOG_BY_GENRE_SQL = f"""
SELECT primary_genre, count(*) AS num_movies, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM {CATALOG} GROUP BY primary_genre"""


def ratings_with_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich ratings with the movie's title, genres and year.

    This is the wide table for ad-hoc analysis. Ratings of removed or unknown movies are dropped.
    """
    inputs = InputTables(spark, data_dir)
    return catalog.enrich_ratings(inputs.ratings, inputs.catalog)


RATINGS_WITH_MOVIES_SQL = f"""
SELECT user_id, movie_id, rating, title, genres, primary_genre, "year"
FROM ratings JOIN {CATALOG} USING (movie_id)"""


def movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and sample standard deviation of each movie's ratings.

    The standard deviation separates polarizing movies from average ones. It is null with fewer than two ratings.
    """
    return rating_stats.movie_stats(InputTables(spark, data_dir).ratings)


MOVIE_STATS_SQL = """
SELECT movie_id, count(rating) AS num_ratings, avg(rating) AS avg_rating, stddev_samp(rating) AS std_rating
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id"""


def top_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most-rated catalog movies with their rating statistics.

    Movies are ranked by rating count, not by mean rating.
    """
    inputs = InputTables(spark, data_dir)
    return rating_stats.top_movies(
        rating_stats.compute_movie_totals(inputs.ratings), inputs.catalog, k
    )


TOP_MOVIES_SQL = f"""
SELECT row_number() OVER (ORDER BY num_ratings DESC, movie_id)::INT AS list_rank,
       movie_id, title, primary_genre, num_ratings, avg_rating, std_rating
FROM ({MOVIE_STATS_SQL}) JOIN {CATALOG} USING (movie_id)
QUALIFY list_rank <= 10"""


def top_movies_per_genre(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most-rated movies per genre, counting each movie under all of its genres.

    This also covers genres that are rarely primary because they come late in the flag order.
    """
    inputs = InputTables(spark, data_dir)
    return rating_stats.get_top_movies_per_genre(
        rating_stats.compute_movie_totals(inputs.ratings), inputs.catalog, k
    )


TOP_MOVIES_PER_GENRE_SQL = f"""
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY num_ratings DESC, movie_id)::INT AS list_rank,
       movie_id, title, num_ratings, avg_rating
FROM ({MOVIE_STATS_SQL})
JOIN (SELECT *, unnest(string_split(genres, '|')) AS genre FROM {CATALOG}) USING (movie_id)
WHERE num_ratings > 0
QUALIFY list_rank <= 10"""


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per primary genre, ranked by count.

    ``num_movies`` is the dashboard's name for the number of rating rows; ``distinct_movies`` counts movies.
    """
    inputs = InputTables(spark, data_dir)
    return rating_stats.genre_stats(
        rating_stats.compute_movie_totals(inputs.ratings), inputs.catalog
    )


GENRE_STATS_SQL = f"""
SELECT primary_genre, count(rating) AS total_ratings, avg(rating) AS avg_rating, count(*) AS num_movies,
       count(DISTINCT movie_id) AS distinct_movies,
       row_number() OVER (ORDER BY count(rating) DESC, primary_genre)::INT AS list_rank
FROM ratings JOIN {CATALOG} USING (movie_id) GROUP BY primary_genre"""


def top_genres(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the ``k`` most-rated primary genres for the genre charts."""
    return rating_stats.get_top_genres(genre_stats(spark, data_dir), k)


TOP_GENRES_SQL = f"""
SELECT list_rank, primary_genre, total_ratings, avg_rating FROM ({GENRE_STATS_SQL}) WHERE list_rank <= 15"""


def genre_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary genres for the genre filter, sorted alphabetically.

    Genres that do not appear in the ratings are excluded.
    """
    return rating_stats.get_genre_options(genre_stats(spark, data_dir))


GENRE_OPTIONS_SQL = f"""
SELECT primary_genre, row_number() OVER (ORDER BY primary_genre)::INT AS list_rank FROM ({GENRE_STATS_SQL})"""


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters per primary genre and overall.

    Sketches avoid shuffling every user id, with a standard error below 1%. ``num_ratings`` is exact.
    """
    inputs = InputTables(spark, data_dir)
    return activity.approx_genre_audience(inputs.ratings, inputs.catalog)
