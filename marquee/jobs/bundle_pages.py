"""Serve dashboard pages from a published result bundle, without retraining or rescoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marquee.functions.display import display_score, similarity_pct, star_rating
from marquee.inputs import InputTables
from marquee.jobs.served_lists import served_lists_table
from marquee.model.recommend import recommend_for_users
from marquee.operators import lists, serving
from marquee.operators.catalog import get_movie_id_by_title
from marquee.operators.cooccurrence import find_co_recommended_for_movie
from marquee.operators.demographics import get_user_profiles
from marquee.operators.list_quality import count_recs_by_genre
from marquee.operators.lists import LIST_LENGTH
from marquee.plans.totals import union_by_name
from marquee.plans.workspace import materialize, resolve_output_folder
from marquee.sources.results import read_results, write_results
from marquee.sql_terms import (
    CATALOG,
    LIST_RANK,
    MATCHES_GENRE_FILTER,
    RECOMMEND_REQUESTS,
    SCORES,
)


def serve_dashboard_from_bundle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the stored model's top-10 recommendations as a bundle and serve all page requests from it.

    Movies missing from the catalog are dropped after the top 10 are selected. On the recommendations page,
    ``score`` is the predicted rating. On the similar-movies page, it is the mean predicted rating across the
    ``co_count`` lists that also contain the requested title.
    """
    output_dir = resolve_output_folder(spark, output_dir, "bundle")
    inputs = InputTables(spark, data_dir)
    enriched_recs = lists.enrich_recs(recommend_for_users(inputs.model), inputs.catalog)
    write_results(
        {
            "all_recommendations": enriched_recs,
            "movies": inputs.catalog,
            "users": inputs.users,
        },
        output_dir,
    )
    return answer_requests(inputs.page_requests, output_dir)


SERVE_DASHBOARD_FROM_BUNDLE_SQL = f"""
WITH listed AS MATERIALIZED (
    SELECT user_id, movie_id, nullif(title, '') AS title, primary_genre, predicted_rating AS score
    FROM (SELECT * FROM {SCORES} QUALIFY {LIST_RANK} <= 10) JOIN {CATALOG} USING (movie_id)),
seeds AS (
    SELECT request_id, min(movie_id) AS seed FROM page_requests JOIN movies USING (title)
    WHERE page = 'similar' AND title != '' GROUP BY request_id),
partners AS (
    SELECT s.movie_id AS seed, o.movie_id, o.title, o.primary_genre, avg(o.score) AS score, count(*) AS co_count
    FROM listed s JOIN listed o ON s.user_id = o.user_id AND s.movie_id != o.movie_id GROUP BY ALL)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, movie_id)::INT AS list_rank,
       movie_id, title, primary_genre, score, NULL::BIGINT AS co_count
FROM {RECOMMEND_REQUESTS} JOIN listed USING (user_id) WHERE {MATCHES_GENRE_FILTER} QUALIFY list_rank <= top_n
UNION ALL
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY co_count DESC, movie_id)::INT AS list_rank,
       movie_id, title, primary_genre, score, co_count
FROM seeds JOIN partners USING (seed) QUALIFY list_rank <= 10"""


def answer_requests(
    page_requests: DataFrame, bundle_dir: str, lists_dir: str = ""
) -> DataFrame:
    """Serve recommendation and similar-movie requests from the bundle in ``bundle_dir``.

    If ``lists_dir`` is set, recommendations are read from the table that ``refresh_stored_lists`` maintains there.
    Raises ``FileNotFoundError`` with the table name if a table is missing.
    """
    recs, catalog = map(
        materialize,
        _read_published_tables(page_requests.sparkSession, bundle_dir, lists_dir),
    )
    recommended = serving.select_stored_recs(page_requests, recs, catalog)
    similar = serving.serve_similar_movies(
        page_requests, recs, catalog
    ).withColumnRenamed("avg_pred", "score")
    columns = [
        "request_id",
        "list_rank",
        "movie_id",
        "title",
        "primary_genre",
        "score",
        "co_count",
    ]
    return union_by_name(recommended, similar).select(*columns)


def user_page(
    spark: SparkSession,
    bundle_dir: str,
    user_id: int,
    n: int = LIST_LENGTH,
    genres: Sequence[str] = (),
    lists_dir: str = "",
) -> dict[str, DataFrame]:
    """Return a user's ``profile``, ``recommendations`` and recommended ``genre_mix`` from a bundle.

    Recommendations are the user's top ``n`` movies, restricted to the primary ``genres`` if given, with display
    scores and stars. If ``lists_dir`` is set, they are read from the table that ``refresh_stored_lists``
    maintains there.
    """
    recs, catalog = _read_published_tables(spark, bundle_dir, lists_dir)
    profile = get_user_profiles(
        read_results(spark, bundle_dir, ["users"])["users"], [user_id]
    )
    top_recs = lists.user_top_recs(
        lists.enrich_recs(lists.filter_recs_by_users(recs, [user_id]), catalog),
        genres=genres,
        n=n,
    )
    display_recs = top_recs.select(
        "list_rank",
        "movie_id",
        "title",
        "genres",
        display_score(col("predicted_rating")).alias("display_score"),
    )
    recs_with_stars = display_recs.withColumn(
        "stars", star_rating(col("display_score"))
    ).orderBy("list_rank")
    return {
        "profile": profile,
        "recommendations": recs_with_stars,
        "genre_mix": count_recs_by_genre(top_recs),
    }


def similar_movies_page(
    spark: SparkSession, bundle_dir: str, title: str, k: int = 10, lists_dir: str = ""
) -> DataFrame:
    """Return the movies most often co-recommended with ``title`` in a bundle.

    The title must match exactly; an unknown title returns no rows. ``similarity_pct`` is the percentage of lists
    containing the title that also contain the other movie. If ``lists_dir`` is set, recommendations are read from
    the table that ``refresh_stored_lists`` maintains there.
    """
    recs, catalog = _read_published_tables(spark, bundle_dir, lists_dir)
    _, seed_movie_id = get_movie_id_by_title(catalog, title).first() or (None, None)
    seed_rec_count = lit(recs.filter(col("movie_id") == seed_movie_id).count())
    similar_movies = find_co_recommended_for_movie(recs, catalog, seed_movie_id, k)
    return similar_movies.withColumn(
        "similarity_pct", similarity_pct(col("co_count"), seed_rec_count)
    )


def _read_published_tables(
    spark: SparkSession, bundle_dir: str, lists_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the published recommendations and movie catalog."""
    if not lists_dir:
        recs, catalog = read_results(
            spark, bundle_dir, ["all_recommendations", "movies"]
        ).values()
        return recs.select("user_id", "movie_id", "predicted_rating"), catalog
    table = served_lists_table(spark, lists_dir)
    if table.last_version() is None:
        raise FileNotFoundError(f"The table served_lists is missing from {lists_dir}")
    return table.read(), read_results(spark, bundle_dir, ["movies"])["movies"]
