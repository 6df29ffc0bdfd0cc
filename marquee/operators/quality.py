"""Data quality checks for incoming rating lines and stored ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, split, struct, when

from marquee.plans.runs import count_runs
from marquee.plans.totals import union_by_name
from marquee.plans.workspace import materialize
from marquee.schemas import USER_MOVIE_KEY, RATINGS_SCHEMA, parse_column_types
from marquee.sources.delimited import (
    BLANK_PATTERN,
    NUMBER_PATTERNS,
    RATING_FORMAT,
    line_matches,
    parse_lines,
)

GOOD = "good"
BLANK = "blank"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
OFF_SCALE = "off_scale"

# A decimal from 1 to 5. It is validated as text because a float cast would round 5.00000001 to 5.
VALID_RATING_PATTERN = r"(?![0-9]{19})0*(?:[1-4](?:\.[0-9]+)?|5(?:\.0+)?)"


def is_valid_rating_line() -> Column:
    """Check that ``line_text`` contains exactly a user id, a movie id, a rating from 1 to 5 and a timestamp."""
    return _has_rating_fields(VALID_RATING_PATTERN)


def classify_rating_line() -> Column:
    """Classify ``line_text`` as good, or as the first that applies of blank, bad shape, bad value and off scale."""
    return (
        when(is_valid_rating_line(), GOOD)
        .when(line_matches(BLANK_PATTERN), BLANK)
        .when(
            ~line_matches(r"\t".join([r"[^\t]*"] * len(RATING_FORMAT.columns))),
            BAD_SHAPE,
        )
        .when(~_has_rating_fields(NUMBER_PATTERNS["float"]), BAD_VALUE)
        .otherwise(OFF_SCALE)
    )


def parse_valid_ratings(lines: DataFrame) -> DataFrame:
    """Parse the valid rating lines into typed rows, without revalidating their fields."""
    valid_lines = lines.filter(is_valid_rating_line())
    return parse_lines(valid_lines, RATING_FORMAT, validated=True).select(
        *RATING_FORMAT.columns
    )


def get_rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid, non-blank rating lines with their class as ``reason``."""
    rejected = lines.filter(~is_valid_rating_line() & ~line_matches(BLANK_PATTERN))
    return rejected.withColumn("reason", classify_rating_line())


def validate_rating_lines(lines: DataFrame) -> DataFrame:
    """Assign each line a ``class``. Valid lines get a typed ``row``; only rejected lines keep their ``line_text``."""
    fields = split("line_text", "\t")
    row = struct(
        *(
            fields[i].cast(dtype).alias(name)
            for i, (name, dtype) in enumerate(
                parse_column_types(RATINGS_SCHEMA).items()
            )
        )
    )
    return lines.withColumn("class", classify_rating_line()).select(
        "line_id",
        "file_name",
        when(~col("class").isin(GOOD, BLANK), col("line_text")).alias("line_text"),
        "class",
        when(col("class") == GOOD, row).alias("row"),
    )


def build_rating_file_report(classified_lines: DataFrame) -> DataFrame:
    """Report each file's line counts by class, its first rejected line, and whether a strict reader would accept it."""
    classes = (BLANK, BAD_SHAPE, BAD_VALUE, OFF_SCALE, GOOD)
    report = classified_lines.groupBy("file_name").agg(
        F.expr("count(*) AS num_lines"),
        *(F.expr(f"count_if(class = '{name}') AS num_{name}") for name in classes),
        F.expr(
            f"min(line_id) FILTER (WHERE class NOT IN ('{GOOD}', '{BLANK}')) AS first_bad_line_id"
        ),
    )
    return report.selectExpr("*", "num_bad_shape + num_bad_value = 0 AS fits_schema")


def audit_ratings(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Run twelve independent checks counting nulls, out-of-range or fractional ratings, duplicates and unmatched ids.

    A single scan aggregates the ratings to one row per user and movie, and all counts are derived from that.
    """
    row_checks = {
        "null_rating": "rating IS NULL",
        "null_time": "rated_at IS NULL",
        "off_scale": "rating NOT BETWEEN 1 AND 5",
        "fractional": "rating != rint(rating)",
    }
    row_check_sums = [
        f"sum(if({condition}, _copies, 0)) AS {name}"
        for name, condition in row_checks.items()
    ]
    pair_aggs = map(
        F.expr,
        ["sum(_copies) AS n", "sum(_copies - 1) AS repeated_row", *row_check_sums],
    )
    pair_counts = materialize(
        count_runs(ratings).groupBy(*USER_MOVIE_KEY).agg(*pair_aggs)
    )
    count_exprs = {
        "null_user": "if(user_id IS NULL, n, 0)",
        "null_movie": "if(movie_id IS NULL, n, 0)",
        **{name: name for name in (*row_checks, "repeated_row")},
        "repeated_pair": "if(user_id IS NULL OR movie_id IS NULL, 0, n - 1)",
    }
    results = (
        pair_counts.selectExpr(
            *(
                f"coalesce(sum({expr}), 0) AS {name}"
                for name, expr in count_exprs.items()
            )
        ),
        _count_unmatched_keys(
            pair_counts, users, "user_id", "unknown_user", "idle_user"
        ),
        _count_unmatched_keys(
            pair_counts, movies, "movie_id", "unknown_movie", "unrated_movie"
        ),
    )
    return union_by_name(
        *(
            counts.unpivot([], counts.columns, "check_name", "num_found")
            for counts in results
        )
    )


def _has_rating_fields(rating_pattern: str) -> Column:
    int_pattern = NUMBER_PATTERNS["bigint"]
    return line_matches(
        r"\t".join([int_pattern, int_pattern, rating_pattern, int_pattern])
    )


def _count_unmatched_keys(
    pair_counts: DataFrame,
    dimension: DataFrame,
    key: str,
    unknown_col: str,
    unused_col: str,
) -> DataFrame:
    """Count the ratings whose ``key`` is missing from ``dimension``, and the dimension rows with no ratings."""
    key_counts = (
        pair_counts.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(F.sum("n").alias("count"))
    )
    joined = key_counts.join(dimension.selectExpr(key, "true AS listed"), key, "full")
    return joined.selectExpr(
        f"coalesce(sum(count) FILTER (WHERE listed IS NULL), 0) AS {unknown_col}",
        f"count_if(count IS NULL) AS {unused_col}",
    )
