"""Deduplication and upsert rules for merging incoming batches into the current ratings and profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, lit, when

from marquee.operators.quality import BAD_SHAPE, BAD_VALUE
from marquee.plans.ranking import first_per_group
from marquee.schemas import USER_MOVIE_KEY
from marquee.sources.delimited import (
    BLANK_PATTERN,
    NUMBER_PATTERNS,
    USER_FORMAT,
    line_matches,
    parse_lines,
)

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

PROFILE_FIELDS = ("age", "gender", "occupation", "zip")


def get_latest_lines(df: DataFrame, key: str) -> DataFrame:
    """Return the row with the highest ``line_id`` for each non-null ``key``."""
    return first_per_group(df.filter(f"{key} IS NOT NULL"), [key], [desc("line_id")])


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Drop rows with nulls and return the latest rating per user and movie, breaking ties by the highest rating."""
    latest = (
        ratings.dropna()
        .groupBy(*USER_MOVIE_KEY)
        .agg(expr("max(struct(rated_at, rating)) AS latest"))
    )
    return latest.select(*USER_MOVIE_KEY, "latest.rating", "latest.rated_at")


def get_latest_rating_upserts(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows to upsert into a :func:`latest_ratings` table."""
    existing = current.selectExpr(
        *USER_MOVIE_KEY, "struct(rated_at, rating) AS standing"
    )
    joined = latest_ratings(incoming).join(existing, USER_MOVIE_KEY, "left")
    return joined.filter(
        "standing IS NULL OR struct(rated_at, rating) > standing"
    ).drop("standing")


def current_ratings(history: DataFrame) -> DataFrame:
    """Build the initial snapshot: the :func:`latest_ratings` among those from 1 to 5, with ``outcome`` set to kept."""
    return latest_ratings(history.filter("rating BETWEEN 1 AND 5")).withColumn(
        "outcome", lit(KEPT)
    )


def get_current_rating_upserts(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the rows to upsert into :func:`current_ratings` for an incoming batch.

    Conflicts are resolved by latest timestamp, then batch rows over historical rows, then highest rating.
    A row's outcome records its origin, so merging batches is idempotent and order-independent.
    """
    existing = current.selectExpr(
        *USER_MOVIE_KEY,
        "outcome",
        f"struct(rated_at, outcome != '{KEPT}' AS delivered, rating) AS standing",
    )
    joined = latest_ratings(incoming).join(existing, USER_MOVIE_KEY, "left")
    upserts = joined.filter(
        "standing IS NULL OR struct(rated_at, true AS delivered, rating) > standing"
    )
    outcome_expr = f"if(coalesce(outcome, '{INSERTED}') = '{INSERTED}', '{INSERTED}', '{UPDATED}') AS outcome"
    return upserts.selectExpr(*USER_MOVIE_KEY, "rating", "rated_at", outcome_expr)


def parse_latest_profiles(lines: DataFrame) -> DataFrame:
    """Parse each user's latest valid line into a profile. A valid line has five fields and a valid id."""
    profiles = parse_lines(
        lines.filter(_has_profile_fields(NUMBER_PATTERNS["bigint"])), USER_FORMAT
    )
    return get_latest_lines(profiles, "user_id").select(*USER_FORMAT.columns)


def get_rejected_profile_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid, non-blank profile lines with a rejection ``reason``."""
    rejected = lines.filter(
        ~_has_profile_fields(NUMBER_PATTERNS["bigint"]) & ~line_matches(BLANK_PATTERN)
    )
    return rejected.withColumn(
        "reason", when(_has_profile_fields("[^|]*"), BAD_VALUE).otherwise(BAD_SHAPE)
    )


def upsert_profiles(users: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming profiles, overwriting all fields, and return every profile with its ``outcome``."""
    struct_expr = f"struct({', '.join(PROFILE_FIELDS)})"
    old = users.selectExpr("user_id", f"{struct_expr} AS old")
    new = incoming.selectExpr("user_id", f"{struct_expr} AS new")
    outcome_expr = (
        f"CASE WHEN old IS NULL THEN '{INSERTED}' WHEN new IS NULL OR new <=> old THEN '{KEPT}' "
        f"ELSE '{UPDATED}' END AS outcome"
    )
    merged = old.join(new, "user_id", "full").selectExpr(
        "user_id", "coalesce(new, old) AS profile", outcome_expr
    )
    return merged.select("user_id", "profile.*", "outcome")


def _has_profile_fields(id_pattern: str) -> Column:
    return line_matches(id_pattern + r"\|[^|]*" * len(PROFILE_FIELDS))
