"""Jobs that ingest rating and profile files. ``data_dir`` contains the raw files or their landing tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas
from marquee.inputs import InputTables
from marquee.operators import merging, quality
from marquee.plans.parallel import run_concurrently
from marquee.plans.workspace import (
    Scratch,
    checkpoint,
    materialize,
    resolve_output_folder,
)
from marquee.sources import storage
from marquee.sources.delimited import RATING_FORMAT, USER_FORMAT, read_delivered_lines
from marquee.sources.tables import write_tables
from marquee.sources.versioned import BUCKETS, KeyedTable, PartitionedTable
from marquee.sql_terms import RATING_LINES, USER_LINES

QUARANTINE_SCHEMA = "file_name string, line_id bigint, line_text string, reason string"
QUARANTINE_PARTITIONS = 8


def current_ratings_table(
    spark: SparkSession, output_dir: str, buckets: int = BUCKETS
) -> KeyedTable:
    """Return the current ratings table maintained by :func:`merge_rating_deliveries`."""
    table_dir = storage.join(output_dir, "current_ratings")
    return KeyedTable(
        spark,
        table_dir,
        f"{schemas.RATINGS_SCHEMA}, outcome string",
        schemas.USER_MOVIE_KEY,
        buckets,
    )


def profiles_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the profiles table maintained by :func:`upsert_user_profiles`."""
    return KeyedTable(
        spark, storage.join(output_dir, "profiles"), schemas.USERS_SCHEMA, ["user_id"]
    )


def quarantine_table(
    spark: SparkSession, output_dir: str, name: str
) -> PartitionedTable:
    """Return the quarantine table for lines rejected during ingestion into table ``name``."""
    table_dir = storage.join(output_dir, f"{name}_quarantine")
    return PartitionedTable(
        spark,
        table_dir,
        QUARANTINE_SCHEMA,
        f"pmod(xxhash64(file_name), {QUARANTINE_PARTITIONS})",
    )


def validate_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming rating files and return a per-file report.

    Writes valid lines to the typed ``valid_ratings`` table, and invalid lines to ``quarantine`` with their
    file name, line id and rejection reason. Lines are read and validated only once.
    """
    output_dir = resolve_output_folder(spark, output_dir, "validation")
    validated_lines = materialize(
        quality.validate_rating_lines(
            read_delivered_lines(spark, data_dir, RATING_FORMAT)
        )
    )
    outputs = {
        "valid_ratings": validated_lines.filter("row IS NOT NULL").select("row.*"),
        "quarantine": validated_lines.filter("line_text IS NOT NULL")
        .drop("row")
        .withColumnRenamed("class", "reason"),
    }
    write_tables(outputs, output_dir)
    return quality.build_rating_file_report(validated_lines)


def merge_rating_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Merge incoming ratings into the current ratings table, which has one row per user and movie.

    The first run initializes the table from the rating history, split by user into ``buckets`` buckets. Later
    runs read only the buckets of the incoming users and write only changed rows, so the merge is idempotent.
    Invalid lines are quarantined.
    """
    output_dir = resolve_output_folder(spark, output_dir, "current-ratings")
    lines = read_delivered_lines(spark, data_dir, RATING_FORMAT, per_file=True)
    table = current_ratings_table(spark, output_dir, buckets)

    def initialize_table() -> None:
        if table.last_version() is None:
            table.replace(merging.current_ratings(InputTables(spark, data_dir).ratings))

    quarantine = quarantine_table(spark, output_dir, "current_ratings")
    with Scratch(spark) as scratch:
        parse_ratings = partial(scratch.store, quality.parse_valid_ratings(lines))
        quarantine_rejected = partial(
            _quarantine, quarantine, quality.get_rejected_rating_lines(lines)
        )
        incoming_ratings = run_concurrently(
            [parse_ratings, initialize_table, quarantine_rejected]
        )[0]
        table.upsert(
            merging.get_current_rating_upserts(
                table.read_matching(incoming_ratings), incoming_ratings
            )
        )
    return table.read()


def upsert_user_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming profiles into the profiles table and return each profile with its outcome for this run.

    The first run initializes the table from ``users``. Invalid lines are quarantined.
    """
    output_dir = resolve_output_folder(spark, output_dir, "profiles")
    lines = read_delivered_lines(spark, data_dir, USER_FORMAT)
    table = profiles_table(spark, output_dir)

    def upsert() -> DataFrame:
        if table.last_version() is None:
            table.replace(InputTables(spark, data_dir).users)
        profiles = checkpoint(
            merging.upsert_profiles(table.read(), merging.parse_latest_profiles(lines))
        )
        table.upsert(profiles.filter(f"outcome != '{merging.KEPT}'"))
        return profiles

    quarantine = quarantine_table(spark, output_dir, "profiles")
    rejected = merging.get_rejected_profile_lines(
        read_delivered_lines(spark, data_dir, USER_FORMAT, per_file=True)
    )
    return run_concurrently([upsert, partial(_quarantine, quarantine, rejected)])[0]


def _quarantine(table: PartitionedTable, rejected: DataFrame) -> None:
    """Append rejected lines that are not already quarantined. ``line_id`` distinguishes lines with identical text."""
    table.append(
        rejected.join(
            table.read_around(rejected),
            ["file_name", "line_id", "line_text"],
            "left_anti",
        )
    )


VALIDATE_RATING_FILES_SQL = f"""
SELECT file_name, count(*) AS num_lines,
       count(*) FILTER (line_class = 'blank') AS num_blank,
       count(*) FILTER (line_class = 'bad_shape') AS num_bad_shape,
       count(*) FILTER (line_class = 'bad_value') AS num_bad_value,
       count(*) FILTER (line_class = 'off_scale') AS num_off_scale,
       count(*) FILTER (line_class = 'good') AS num_good,
       min(line_id) FILTER (line_class NOT IN ('blank', 'good')) AS first_bad_line_id,
       num_bad_shape + num_bad_value = 0 AS fits_schema
FROM {RATING_LINES} GROUP BY file_name"""

MERGE_RATING_DELIVERIES_SQL = f"""
WITH candidates AS (
    SELECT *, false AS delivered FROM ratings WHERE COLUMNS(*) IS NOT NULL AND rating BETWEEN 1 AND 5
    UNION ALL
    SELECT user_id, movie_id, rating, rated_at, true FROM {RATING_LINES} WHERE line_class = 'good')
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN bool_and(delivered) OVER pair THEN 'inserted' WHEN delivered THEN 'updated'
            ELSE 'kept' END AS outcome
FROM candidates
WINDOW pair AS (PARTITION BY user_id, movie_id)
QUALIFY row_number() OVER (pair ORDER BY rated_at DESC, delivered DESC, rating DESC) = 1"""

UPSERT_USER_PROFILES_SQL = f"""
WITH delivered AS (
    SELECT user_id, age, gender, occupation, zip FROM {USER_LINES}
    WHERE num_fields = 5 AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_id DESC) = 1),
changed AS (SELECT * FROM delivered EXCEPT SELECT * FROM users)
SELECT *, if(user_id IN (SELECT user_id FROM users), 'updated', 'inserted') AS outcome FROM changed
UNION ALL
SELECT *, 'kept' FROM users ANTI JOIN changed USING (user_id)"""
