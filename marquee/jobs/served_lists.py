"""Jobs that compute, refresh and export the recommendation lists served to users."""

from pyspark.sql import DataFrame, SparkSession

from marquee.inputs import InputTables
from marquee.model import recommend
from marquee.operators import lists
from marquee.operators.lists import LIST_LENGTH
from marquee.plans.workspace import resolve_output_folder
from marquee.sources import storage
from marquee.sources.results import LIST_ENTRY_SCHEMA, read_csv, write_csv
from marquee.sources.tables import write_table
from marquee.sources.versioned import VersionedTable
from marquee.sql_terms import CATALOG, LIST_RANK, SCORES

EXPORT_SCHEMA = f"{LIST_ENTRY_SCHEMA}, predicted_rating float, list_rank int"


def served_lists_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the serving table maintained by :func:`refresh_stored_lists`."""
    schema = "user_id bigint, movie_id bigint, predicted_rating double"
    return VersionedTable(spark, storage.join(output_dir, "served_lists"), schema)


def recommend_for_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Compute each user's top ``n`` movies from the stored model, including movies they have already rated.

    The lists are written nested, one row per user, to ``nested_recommendations``, and returned flattened.
    """
    recs = recommend.recommend_for_users(InputTables(spark, data_dir).model, n)
    output_dir = resolve_output_folder(spark, output_dir, "recommendations")
    return lists.flatten_recs(
        write_table(lists.nest_recs(recs), output_dir, "nested_recommendations")
    )


def refresh_stored_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Publish new recommendations for users in the stored model and return a diff against the stored lists.

    Other users keep their existing lists. The table is replaced atomically, so no list is ever partially updated.
    """
    inputs = InputTables(spark, data_dir)
    known_users = inputs.model.user_factors.select("user_id")
    new_recs = recommend.recommend_for_users(inputs.model, n, among=inputs.catalog)
    table = served_lists_table(
        spark, resolve_output_folder(spark, output_dir, "served-lists")
    )
    table.replace(lists.replace_lists(inputs.stored_recs, new_recs, known_users))
    return lists.diff_lists(inputs.stored_recs, table.read(), known_users)


def export_recommendations_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored recommendations with titles, genres and ranks as sorted CSV, then read back the result."""
    output_dir = resolve_output_folder(spark, output_dir, "export")
    inputs = InputTables(spark, data_dir)
    # Ranking reuses the export's partitioning and sort order, so it adds no extra shuffle or sort.
    ranked_recs = lists.rank_recs(
        lists.sort_for_export(lists.enrich_recs(inputs.stored_recs, inputs.catalog))
    )
    write_csv(ranked_recs, output_dir, "recommendations")
    return read_csv(spark, output_dir, "recommendations", EXPORT_SCHEMA)


RECOMMEND_FOR_USERS_SQL = f"""
SELECT user_id, {LIST_RANK} AS list_rank, movie_id, predicted_rating FROM {SCORES} QUALIFY list_rank <= 10"""

REFRESH_STORED_LISTS_SQL = f"""
WITH served AS (
    SELECT user_id, movie_id, predicted_rating AS new_score, 'rescored' AS if_in_both
    FROM {SCORES} SEMI JOIN movies USING (movie_id) QUALIFY {LIST_RANK} <= 10
    UNION ALL
    SELECT *, 'kept' FROM stored_recs ANTI JOIN user_factors USING (user_id))
SELECT user_id, movie_id,
       CASE WHEN predicted_rating IS NULL THEN 'added' WHEN new_score IS NULL THEN 'removed'
            ELSE if_in_both END AS outcome,
       predicted_rating AS old_score, new_score
FROM stored_recs FULL JOIN served USING (user_id, movie_id)"""

EXPORT_RECOMMENDATIONS_CSV_SQL = f"""
SELECT user_id, movie_id, nullif(title, '') AS title, primary_genre, genres, predicted_rating,
       {LIST_RANK} AS list_rank
FROM stored_recs JOIN {CATALOG} USING (movie_id)"""
