"""Streaming jobs that incrementally maintain the ingested ratings and the unseen-movie recommendation lists.

Each job returns its table when the stream terminates, and resumes from the checkpoint in ``output_dir`` on rerun.
"""

from pyspark.sql import DataFrame, SparkSession

from marquee.inputs import InputTables
from marquee.jobs.ingest import quarantine_table
from marquee.operators import quality
from marquee.operators.lists import rank_recs
from marquee.plans.totals import union_by_name
from marquee.plans.workspace import cached, resolve_output_folder
from marquee.schemas import USER_MOVIE_KEY, RATINGS_SCHEMA, TABLE_SCHEMAS
from marquee.sources import storage
from marquee.sources.versioned import BUCKETS, KeyedTable, PartitionedTable
from marquee.sql_terms import LIST_RANK, RATING_LINES
from marquee.streaming.runner import (
    Pace,
    read_rating_line_stream,
    run_stream,
    read_table_stream,
)

# Partition key: weeks since the Unix epoch. Timestamps before 1970 or after 2160 are clamped to boundary partitions.
WEEK = "greatest(-1, least(floor(rated_at / (7 * 86400)), 9999))"


def ingested_ratings_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the table that :func:`stream_rating_ingest` appends to."""
    return PartitionedTable(
        spark, storage.join(output_dir, "ingested_ratings"), RATINGS_SCHEMA, WEEK
    )


def live_lists_table(
    spark: SparkSession, output_dir: str, buckets: int = BUCKETS
) -> KeyedTable:
    """Return the table that :func:`stream_unseen_lists` maintains. Soft-deleted rows have a null ``list_rank``."""
    schema = f"{TABLE_SCHEMAS['stored_recs']}, list_rank int"
    return KeyedTable(
        spark, storage.join(output_dir, "live_lists"), schema, USER_MOVIE_KEY, buckets
    )


def stream_rating_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Parse and deduplicate incoming rating lines, append them to a typed table, and quarantine invalid lines.

    Duplicates can arrive arbitrarily late, so the target table serves as the deduplication state. Duplicates
    share the same ``rated_at``, so the table is partitioned by week and each micro-batch reads only matching weeks.
    """
    output_dir = resolve_output_folder(spark, output_dir, "stream")
    table = ingested_ratings_table(spark, output_dir)
    quarantine = quarantine_table(spark, output_dir, "ingested_ratings")

    def ingest_batch(lines_df: DataFrame, version: int) -> None:
        if not quarantine.has_version(version):
            quarantine.append(quality.get_rejected_rating_lines(lines_df), version)
        if not table.has_version(version):
            with cached(quality.parse_valid_ratings(lines_df).distinct()) as valid_df:
                table.append(
                    valid_df.join(
                        table.read_around(valid_df), valid_df.columns, "left_anti"
                    ),
                    version,
                )

    run_stream(
        read_rating_line_stream(spark, data_dir, pace),
        ingest_batch,
        table.checkpoint,
        pace,
    )
    return table.read()


def stream_unseen_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    buckets: int = BUCKETS,
) -> DataFrame:
    """Remove movies from a copy of the stored recommendations as users rate them, and re-rank the remaining entries.

    The table is bucketed by user into ``buckets`` buckets. Each micro-batch reads its users' buckets once and
    upserts only the lists that had an entry removed.
    """
    table = live_lists_table(
        spark, resolve_output_folder(spark, output_dir, "stream"), buckets
    )
    if table.last_version() is None:
        table.replace(rank_recs(InputTables(spark, data_dir).stored_recs), version=0)

    def remove_rated_movies(ratings_df: DataFrame, version: int) -> None:
        if table.has_version(version):
            return
        active_df = (
            table.read_matching(ratings_df)
            .filter("list_rank IS NOT NULL")
            .drop("list_rank")
        )
        with cached(
            active_df.join(
                ratings_df.selectExpr(*USER_MOVIE_KEY, "true AS rated").distinct(),
                USER_MOVIE_KEY,
                "left",
            )
        ) as flagged_df:
            rated_df = flagged_df.filter("rated")
            remaining_df = flagged_df.filter("rated IS NULL").join(
                rated_df, "user_id", "left_semi"
            )
            table.upsert(union_by_name(rank_recs(remaining_df), rated_df), version)

    run_stream(
        read_table_stream(spark, data_dir, "ratings", pace),
        remove_rated_movies,
        table.checkpoint,
        pace,
    )
    return table.read().filter("list_rank IS NOT NULL")


STREAM_RATING_INGEST_SQL = f"""
SELECT DISTINCT user_id, movie_id, rating, rated_at FROM {RATING_LINES} WHERE line_class = 'good'"""

STREAM_UNSEEN_LISTS_SQL = f"""
SELECT user_id, movie_id, predicted_rating, {LIST_RANK} AS list_rank
FROM stored_recs ANTI JOIN ratings USING (user_id, movie_id)"""
