"""Rank, filter and reshape recommendation lists stored as ``user_id, movie_id, predicted_rating`` rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, expr, row_number

from marquee.functions.display import display_score, short_title, star_rating
from marquee.operators.catalog import join_movie_details
from marquee.plans.ranking import top_k_per_group

LIST_LENGTH = 10
# Users whose recommendations are spot-checked after every run.
SAMPLE_USERS = (1, 42, 100, 250, 500)


def best_first() -> list[Column]:
    """Return the recommendation sort order: score descending, with ties broken by the lower movie id."""
    return [desc("predicted_rating"), asc("movie_id")]


def rank_recs(recs: DataFrame) -> DataFrame:
    """Add a 1-based ``list_rank`` to each user's recommendations."""
    return recs.withColumn(
        "list_rank",
        row_number().over(Window.partitionBy("user_id").orderBy(*best_first())),
    )


def enrich_recs(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the title and genres to each recommendation, dropping movies not in the catalog."""
    detail_cols = ["title", "primary_genre", "genres"]
    return join_movie_details(recs, catalog, *detail_cols).select(
        "user_id", "movie_id", *detail_cols, "predicted_rating"
    )


def sort_for_export(recs: DataFrame) -> DataFrame:
    """Sort globally by user and descending score, keeping each user's list in a single partition."""
    return recs.repartitionByRange("user_id").sortWithinPartitions(
        "user_id", *best_first()
    )


def filter_recs_by_users(
    recs: DataFrame, user_ids: Sequence[int] | DataFrame = SAMPLE_USERS
) -> DataFrame:
    """Filter recommendations to the given users, passed as ids or as a DataFrame with a ``user_id`` column."""
    if isinstance(user_ids, DataFrame):
        return recs.join(user_ids.select("user_id").distinct(), "user_id", "left_semi")
    return recs.filter(col("user_id").isin(list(user_ids)))


def user_top_recs(
    recs: DataFrame,
    user_ids: Sequence[int] | None = None,
    genres: Sequence[str] = (),
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Return each user's top ``n`` recommendations, after optionally filtering by ``user_ids`` and primary ``genres``."""
    if user_ids is not None:
        recs = filter_recs_by_users(recs, user_ids)
    if genres:
        recs = recs.filter(col("primary_genre").isin(list(genres)))
    return top_k_per_group(recs, ["user_id"], best_first(), n)


def nest_recs(recs: DataFrame) -> DataFrame:
    """Collect ranked recommendations into one row per user, with a ``recommendations`` array in rank order."""
    entries = expr(
        "sort_array(collect_list(struct(list_rank, struct(movie_id, predicted_rating) AS entry)))"
    )
    nested = recs.groupBy("user_id").agg(entries.alias("entries"))
    return nested.selectExpr("user_id", "entries.entry AS recommendations")


def flatten_recs(nested: DataFrame) -> DataFrame:
    """Explode the output of :func:`nest_recs` back into one row per recommendation."""
    entries = nested.selectExpr(
        "user_id", "posexplode(recommendations) AS (place, entry)"
    )
    return entries.selectExpr("user_id", "place + 1 AS list_rank", "entry.*")


def format_spot_check_lists(
    recs: DataFrame, catalog: DataFrame, user_ids: Sequence[int] = SAMPLE_USERS
) -> DataFrame:
    """Format the given users' lists for display, with truncated titles, scores to one decimal and star ratings."""
    ranked = rank_recs(enrich_recs(filter_recs_by_users(recs, user_ids), catalog))
    formatted = ranked.select(
        "user_id",
        "list_rank",
        "movie_id",
        short_title(col("title")).alias("short_title"),
        "primary_genre",
        display_score(col("predicted_rating"), digits=1).alias("display_score"),
    )
    return formatted.withColumn(
        "stars", star_rating(col("display_score"), padded=False)
    )


def replace_lists(
    current_recs: DataFrame, new_recs: DataFrame, refreshed_users: DataFrame
) -> DataFrame:
    """Replace the lists of ``refreshed_users`` with ``new_recs``, keeping ``current_recs`` for all other users."""
    unchanged_recs = current_recs.join(refreshed_users, "user_id", "left_anti")
    return new_recs.select(*unchanged_recs.columns).unionByName(unchanged_recs)


def diff_lists(
    old_recs: DataFrame, new_recs: DataFrame, refreshed_users: DataFrame
) -> DataFrame:
    """Label each entry after :func:`replace_lists` as added, removed, rescored, or kept (user not refreshed)."""
    before = old_recs.withColumnRenamed("predicted_rating", "old_score")
    after = new_recs.withColumnRenamed("predicted_rating", "new_score")
    after = after.join(
        refreshed_users.selectExpr("user_id", "true AS refreshed"), "user_id", "left"
    )
    outcome_expr = (
        "CASE WHEN old_score IS NULL THEN 'added' WHEN new_score IS NULL THEN 'removed' "
        "WHEN refreshed THEN 'rescored' ELSE 'kept' END AS outcome"
    )
    joined = before.join(after, ["user_id", "movie_id"], "full")
    return joined.selectExpr(
        "user_id", "movie_id", outcome_expr, "old_score", "new_score"
    )
