"""Build and query the movie dimension table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from marquee.functions.catalog import decode_genres, primary_genre, release_year
from marquee.plans.joins import join_dimensions
from marquee.plans.ranking import add_global_row_number
from marquee.plans.totals import share_pct

DETAIL_COLUMNS = ("title", "genres", "primary_genre", "year")


def build_movie_catalog(raw_movies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode genre flags and release dates, returning the ``keep`` columns, ``movie_id`` and the detail columns."""
    decoded = raw_movies.withColumns(
        {"genres": decode_genres(), "year": release_year("release_date")}
    )
    return decoded.withColumn("primary_genre", primary_genre("genres")).select(
        *keep, "movie_id", *DETAIL_COLUMNS
    )


def join_movie_details(
    df: DataFrame, catalog: DataFrame, *detail_cols: str, how: str = "inner"
) -> DataFrame:
    """Add or replace catalog columns by joining on ``movie_id``. By default, movies not in the catalog are dropped."""
    df = df.drop(*detail_cols)
    return join_dimensions(
        df, {"movie_id": catalog.select("movie_id", *detail_cols)}, how
    ).select(*df.columns, *detail_cols)


def enrich_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add movie details to each rating, dropping ratings of movies not in the catalog."""
    return join_movie_details(
        ratings.select("user_id", "movie_id", "rating"), catalog, *DETAIL_COLUMNS
    )


def count_movies_by_genre(catalog: DataFrame) -> DataFrame:
    """Return the count and percentage of movies in each primary genre."""
    counts = catalog.groupBy("primary_genre").agg(count("*").alias("num_movies"))
    return counts.withColumn("share_pct", share_pct(counts, "num_movies"))


def deduplicate_titles(catalog: DataFrame) -> DataFrame:
    """Return one row per non-null title, with its lowest movie id and the number of movies sharing it."""
    titled_movies = catalog.filter("title IS NOT NULL")
    return titled_movies.groupBy("title").agg(
        F.min("movie_id").alias("movie_id"), count("*").alias("num_movies")
    )


def build_title_index(catalog: DataFrame) -> DataFrame:
    """Number the output of :func:`deduplicate_titles` as ``list_rank``, sorting titles by code point."""
    return add_global_row_number(deduplicate_titles(catalog), ["title"], "list_rank")


def get_movie_id_by_title(catalog: DataFrame, title: str) -> DataFrame:
    """Look up the lowest movie id with exactly this title. The result is empty if there is no match."""
    return deduplicate_titles(catalog.filter(col("title") == title)).select(
        "title", "movie_id"
    )


def get_movie_title_by_id(catalog: DataFrame, movie_id: int) -> DataFrame:
    """Look up a movie's title. The result is empty if the movie is not in the catalog."""
    return catalog.filter(col("movie_id") == movie_id).select("movie_id", "title")
