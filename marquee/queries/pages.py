"""Queries that serve dashboard page requests."""

from pyspark.sql import DataFrame, SparkSession

from marquee.inputs import InputTables
from marquee.model import recommend
from marquee.operators import serving
from marquee.sql_terms import (
    CATALOG,
    CO_RECOMMENDED,
    DOT_PRODUCT,
    MATCHES_GENRE_FILTER,
    RECOMMEND_REQUESTS,
)

_REQUEST_RANK = "row_number() OVER (PARTITION BY request_id ORDER BY predicted_rating DESC, movie_id)::INT"


def serve_recommendation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each recommendation request from the stored recommendations.

    Retried requests are deduplicated. A restrictive genre filter can return fewer movies than requested.
    """
    inputs = InputTables(spark, data_dir)
    return serving.serve_stored_recs(
        inputs.page_requests, inputs.stored_recs, inputs.catalog
    )


SERVE_RECOMMENDATION_REQUESTS_SQL = f"""
SELECT request_id, {_REQUEST_RANK} AS list_rank, movie_id, title, primary_genre, genres,
       least(round_even(predicted_rating::DOUBLE * 100, 0) / 100, 5) AS display_score,
       rpad(repeat('★', round_even(greatest(display_score, 0), 0)::INT), 5, '☆') AS stars
FROM {RECOMMEND_REQUESTS} JOIN stored_recs USING (user_id) JOIN {CATALOG} USING (movie_id)
WHERE {MATCHES_GENRE_FILTER}
QUALIFY list_rank <= top_n"""


def recommend_unseen_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each recommendation request directly from the model, so filtered lists stay full length.

    Already-rated movies are excluded. Users without a factor vector get no rows.
    """
    inputs = InputTables(spark, data_dir)
    return recommend.answer_from_model(
        inputs.page_requests, inputs.model, inputs.ratings, inputs.catalog
    )


RECOMMEND_UNSEEN_BY_GENRE_SQL = f"""
SELECT request_id, {_REQUEST_RANK} AS list_rank, movie_id, primary_genre, predicted_rating
FROM (SELECT request_id, user_id, top_n, movie_id, primary_genre, {DOT_PRODUCT} AS predicted_rating
      FROM {RECOMMEND_REQUESTS} JOIN user_factors u USING (user_id),
           movie_factors m JOIN {CATALOG} USING (movie_id)
      WHERE {MATCHES_GENRE_FILTER})
ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY list_rank <= top_n"""


def request_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user profile card for each recommendation request.

    Requests from users without a profile get no card.
    """
    inputs = InputTables(spark, data_dir)
    return serving.get_request_profiles(inputs.page_requests, inputs.users)


def resolve_requested_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the title in each similar-movies request to a movie id.

    Titles must match exactly. Duplicate titles resolve to the lowest id.
    """
    inputs = InputTables(spark, data_dir)
    return serving.get_similar_movie_requests(inputs.page_requests, inputs.catalog)


RESOLVE_REQUESTED_TITLES_SQL = """
SELECT request_id, title, min(movie_id) AS seed_movie_id
FROM page_requests JOIN movies USING (title) WHERE page = 'similar' GROUP BY request_id, title"""


def serve_similar_movie_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each similar-movies request with the movies most often co-recommended with the requested title.

    ``similarity_pct`` is the percentage of lists containing the seed movie that also contain the other movie.
    """
    inputs = InputTables(spark, data_dir)
    return serving.serve_similar_movies(
        inputs.page_requests, inputs.stored_recs, inputs.catalog
    )


SERVE_SIMILAR_MOVIE_REQUESTS_SQL = f"""
SELECT request_id, list_rank, seed_movie_id, movie_id, partners.title, primary_genre, co_count, avg_pred,
       (100 * co_count // audience)::INT AS similarity_pct
FROM ({RESOLVE_REQUESTED_TITLES_SQL}) JOIN {CO_RECOMMENDED} AS partners USING (seed_movie_id)
WHERE list_rank <= 10"""
