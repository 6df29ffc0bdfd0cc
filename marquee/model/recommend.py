"""Top-N recommendations from a factor model. Scores are unclamped, and ties are broken by ascending id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, desc, expr

from marquee.functions.catalog import genre_code
from marquee.functions.vectors import is_nonzero_vector
from marquee.kernels.matching import COSINE, DOT, FLOAT_DOT, SearchSpec
from marquee.model.factors import FactorModel
from marquee.operators.catalog import join_movie_details
from marquee.operators.lists import LIST_LENGTH
from marquee.operators.matching import top_matches, top_matches_among_many
from marquee.operators.serving import MAX_TOP_N, get_recommendation_requests
from marquee.plans.joins import join_dimensions, prefilter_by_keys, collect_sets_by_key
from marquee.plans.ranking import add_global_row_number
from marquee.plans.workspace import materialize


def recommend_for_users(
    model: FactorModel,
    n: int = LIST_LENGTH,
    among: DataFrame | None = None,
    seen: DataFrame | None = None,
    score: str = DOT,
) -> DataFrame:
    """Return the top ``n`` movies per user as ``user_id, list_rank, movie_id, predicted_rating``.

    ``among`` restricts the candidate movies, and ``seen`` lists user-movie pairs to exclude. Both apply before
    the top-N limit, so even the most active user gets a full list. Scores are ranked and returned as floats
    if ``score`` is ``FLOAT_DOT``, or rounded to six decimals if it is ``ROUNDED_DOT``.
    """
    users = model.user_factors.selectExpr("user_id AS query_id", "features")
    movies = model.movie_factors
    if among is not None:
        movies = movies.join(among, "movie_id", "left_semi")
    if seen is not None:
        users = users.join(_collect_seen_movies(seen, movies), "query_id", "left")
    matches = top_matches(
        users,
        movies.selectExpr("movie_id AS match_id", "features"),
        SearchSpec(n, score),
    )
    score_expr = "float(score)" if score == FLOAT_DOT else "score"
    return matches.selectExpr(
        "query_id AS user_id",
        "list_rank",
        "match_id AS movie_id",
        f"{score_expr} AS predicted_rating",
    )


def recommend_unseen(
    model: FactorModel,
    ratings: DataFrame,
    catalog: DataFrame,
    n: int = LIST_LENGTH,
    genres: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` catalogue movies each user has not rated, optionally filtered by primary ``genres``."""
    candidates = (
        catalog.filter(col("primary_genre").isin(list(genres))) if genres else catalog
    )
    recs = join_movie_details(
        recommend_for_users(model, n, among=candidates, seen=ratings), catalog, "title"
    )
    return recs.select("user_id", "list_rank", "movie_id", "title", "predicted_rating")


def answer_from_model(
    page_requests: DataFrame, model: FactorModel, ratings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Serve recommendation requests with unseen movies, applying the genre filter before the top-N limit.

    Requests are deduplicated by user and genre filter, so each combination is scored once. If there are few
    requests, other users' ratings are filtered out at scan time.
    """
    ratings = prefilter_by_keys(
        ratings.select("user_id", "movie_id"), page_requests, "user_id"
    )
    requests = get_recommendation_requests(page_requests)
    distinct_queries = requests.select("user_id", "mask").distinct()
    movies = join_movie_details(model.movie_factors, catalog, "primary_genre")
    users = model.user_factors.selectExpr("user_id AS query_id", "features")
    users = users.join(_collect_seen_movies(ratings, catalog), "query_id", "left")
    matches = top_matches(
        distinct_queries.withColumnRenamed("user_id", "query_id").join(
            users, "query_id"
        ),
        movies.select(
            expr("movie_id AS match_id"),
            "features",
            genre_code("primary_genre").alias("tag"),
        ),
        SearchSpec(MAX_TOP_N),
    )
    recs = matches.selectExpr(
        "struct(query_id AS user_id, mask) AS ask",
        "list_rank",
        "match_id AS movie_id",
        "score AS predicted_rating",
    )
    keyed_requests = requests.selectExpr(
        "request_id", "top_n", "struct(user_id, mask) AS ask"
    )
    responses = join_dimensions(
        keyed_requests, {"ask": join_movie_details(recs, catalog, "primary_genre")}
    ).filter("list_rank <= top_n")
    return responses.select(
        "request_id", "list_rank", "movie_id", "primary_genre", "predicted_rating"
    )


def recommend_for_items(
    model: FactorModel, catalog: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``n`` users by predicted rating for each movie in the catalogue."""
    movies = model.movie_factors.join(catalog, "movie_id", "left_semi")
    matches = top_matches_among_many(
        movies.selectExpr("movie_id AS query_id", "features"),
        model.user_factors.selectExpr("user_id AS match_id", "features"),
        SearchSpec(n),
    )
    return matches.join(
        catalog.selectExpr("movie_id AS query_id", "title"), "query_id"
    ).selectExpr(
        "query_id AS source_movie_id",
        "title AS source_title",
        "list_rank",
        "match_id AS user_id",
        "score AS predicted_rating",
    )


def similar_items(
    movie_factors: DataFrame, k: int = 10, movie_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the ``k`` nearest neighbours by cosine similarity for each of ``movie_ids`` (default: all movies).

    Self-matches and zero vectors are excluded.
    """
    movies = movie_factors.filter(is_nonzero_vector("features"))
    query_movies = (
        movies
        if movie_ids is None
        else movies.filter(col("movie_id").isin(list(movie_ids)))
    )
    neighbours = top_matches(
        query_movies.selectExpr("movie_id AS query_id", "features"),
        movies.selectExpr("movie_id AS match_id", "features"),
        SearchSpec(k, COSINE, skip_self=True),
    )
    return neighbours.toDF(
        "source_movie_id", "list_rank", "similar_movie_id", "similarity_score"
    )


def recommend_popular(
    users: DataFrame,
    ratings: DataFrame,
    movie_totals: DataFrame,
    catalog: DataFrame,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """For each of ``users``, return the ``n`` most-rated catalogue movies they have not rated.

    The catalogue is ranked once. A user who has rated s movies needs only the top s + n ranks, so the cost
    per user scales with their rating count rather than the catalogue size.
    """
    counts = (
        catalog.join(movie_totals, "movie_id", "left")
        .select("movie_id", "title", "num_ratings")
        .fillna(0)
    )
    ranked_movies = materialize(
        add_global_row_number(counts, [desc("num_ratings"), "movie_id"], "place")
    )
    user_ids = users.select("user_id")
    dimensions = {
        "user_id": user_ids,
        "movie_id": ranked_movies.select("movie_id", "place"),
    }
    seen_ranks = (
        join_dimensions(ratings, dimensions)
        .groupBy("user_id")
        .agg(collect_set("place").alias("seen"))
    )
    unseen_expr = (
        f"slice(array_except(sequence(1L, size(seen) + {n:d}), seen), 1, {n:d})"
    )
    unseen_ranks = (
        user_ids.join(seen_ranks, "user_id", "left")
        .selectExpr("user_id", "coalesce(seen, array()) AS seen")
        .selectExpr("user_id", f"posexplode({unseen_expr}) AS (position, place)")
    )
    recs = join_dimensions(unseen_ranks, {"place": ranked_movies})
    return recs.selectExpr(
        "user_id", "position + 1 AS list_rank", "movie_id", "title", "num_ratings"
    )


def _collect_seen_movies(seen: DataFrame, movies: DataFrame) -> DataFrame:
    """Collect each user's set of seen ``movies``. Set size is bounded by the catalogue, regardless of rating count."""
    pairs = seen.filter("user_id IS NOT NULL").selectExpr(
        "user_id AS query_id", "movie_id"
    )
    matched_pairs = join_dimensions(pairs, {"movie_id": movies.select("movie_id")})
    return collect_sets_by_key(matched_pairs, "query_id", "movie_id").withColumnRenamed(
        "movie_id", "excluded"
    )
