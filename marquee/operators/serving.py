"""Batch responses to the dashboard's page requests.

Popular users and titles are requested repeatedly, so results are computed once per user or title and then
joined to the requests.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from marquee.functions.catalog import genre_code, genre_bitmask
from marquee.functions.display import display_score, similarity_pct, star_rating
from marquee.operators.catalog import deduplicate_titles, join_movie_details
from marquee.operators.cooccurrence import find_co_recommended
from marquee.operators.demographics import get_user_profiles
from marquee.operators.lists import LIST_LENGTH, best_first
from marquee.plans.joins import join_dimensions
from marquee.plans.ranking import top_k_per_group
from marquee.plans.workspace import materialize

# The range of the page's "number of recommendations" control.
MIN_TOP_N = 3
MAX_TOP_N = 15


def get_recommendation_requests(page_requests: DataFrame) -> DataFrame:
    """Return recommendation requests with retries deduplicated: ``request_id, user_id, top_n, mask``."""
    requests = page_requests.filter("page = 'recommend' AND user_id IS NOT NULL")
    top_n = expr(
        f"least(greatest(coalesce(top_n, {LIST_LENGTH}), {MIN_TOP_N}), {MAX_TOP_N}) AS top_n"
    )
    return requests.select(
        "request_id", "user_id", top_n, genre_bitmask("genre_filter").alias("mask")
    ).distinct()


def get_similar_movie_requests(
    page_requests: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return similar-movie requests whose title is in the catalog: ``request_id, title, seed_movie_id``."""
    requests = (
        page_requests.filter("page = 'similar'")
        .select("request_id", "title")
        .distinct()
    )
    seeds = deduplicate_titles(catalog).selectExpr("title", "movie_id AS seed_movie_id")
    return join_dimensions(requests, {"title": seeds}).select(
        "request_id", "title", "seed_movie_id"
    )


def get_request_profiles(page_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return the user profile for each recommendation request, dropping requests for unknown users."""
    requests = (
        page_requests.filter("page = 'recommend'")
        .select("request_id", "user_id")
        .distinct()
    )
    profiles = get_user_profiles(users)
    return join_dimensions(requests, {"user_id": profiles}).select(
        "request_id", *profiles.columns
    )


def serve_stored_recs(
    page_requests: DataFrame, recs: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Format the output of :func:`select_stored_recs` with a display score and star rating."""
    selected = select_stored_recs(page_requests, recs, catalog)
    formatted = selected.withColumn("display_score", display_score(col("score"))).drop(
        "score"
    )
    return formatted.withColumn("stars", star_rating(col("display_score")))


def select_stored_recs(
    page_requests: DataFrame, recs: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each request's ``top_n`` stored recs matching its genre filter, with ``score`` and movie details.

    A request needs at most a user's top 15 per genre, so only those are collected into a per-user array.
    Each request then filters and slices that array without another shuffle.
    """
    genre_recs = join_movie_details(
        recs, catalog.withColumn("code", genre_code("primary_genre")), "code"
    )
    candidates = top_k_per_group(
        genre_recs.repartition("user_id"), ["user_id", "code"], best_first(), MAX_TOP_N
    )
    sorted_entries_expr = (
        "sort_array(collect_list(struct(-predicted_rating AS cost, movie_id, code)))"
    )
    user_recs = candidates.groupBy("user_id").agg(
        expr(f"{sorted_entries_expr} AS entries")
    )
    top_entries_expr = (
        "slice(filter(entries, entry -> getbit(mask, entry.code) = 1), 1, top_n)"
    )
    responses = (
        join_dimensions(
            get_recommendation_requests(page_requests), {"user_id": user_recs}
        )
        .selectExpr("request_id", f"posexplode({top_entries_expr}) AS (place, entry)")
        .selectExpr(
            "request_id",
            "place + 1 AS list_rank",
            "entry.movie_id",
            "-entry.cost AS score",
        )
    )
    return join_movie_details(responses, catalog, "title", "primary_genre", "genres")


def serve_similar_movies(
    page_requests: DataFrame, recs: DataFrame, catalog: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` movies most often co-recommended with each request's title."""
    requests = materialize(
        get_similar_movie_requests(page_requests, catalog).drop("title")
    )
    similar = find_co_recommended(
        recs, catalog, k, seeds=requests.selectExpr("seed_movie_id AS movie_id")
    ).select(
        "list_rank",
        "seed_movie_id",
        "movie_id",
        "title",
        "primary_genre",
        "co_count",
        "avg_pred",
        similarity_pct(col("co_count"), col("audience")).alias("similarity_pct"),
    )
    return join_dimensions(requests, {"seed_movie_id": materialize(similar)}).select(
        "request_id", *similar.columns
    )
