"""Train/test split strategies for ratings."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, substring, when, xxhash64

from marquee.functions.hashing import (
    DEFAULT_SEED,
    NUM_BUCKETS,
    pair_bucket,
    pair_digest,
)
from marquee.plans.joins import find_hot_keys
from marquee.plans.ranking import exact_quantile
from marquee.plans.runs import count_runs, expand_runs
from marquee.plans.totals import union_by_name
from marquee.plans.workspace import checkpoint, materialize

TRAIN = "train"
TEST = "test"
TRAIN_FRACTION = 0.8

RATING_COLUMNS = ("user_id", "movie_id", "rating")

# Skewed strata are sub-partitioned by this many leading hex digits of the digest, which preserves sort order.
SLICE_DIGITS = 3


def drop_incomplete_ratings(ratings: DataFrame) -> DataFrame:
    """Select the user, movie and rating columns and drop rows with nulls. Duplicates are kept."""
    return ratings.select(*RATING_COLUMNS).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in RATING_COLUMNS)
    )


def is_train_row(
    train_fraction: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Whether a row's pair of user and movie is for training. The fraction must be a whole percentage."""
    _check_fraction(train_fraction)
    train_buckets = round(train_fraction * NUM_BUCKETS)
    if not math.isclose(train_buckets, train_fraction * NUM_BUCKETS):
        raise ValueError(
            f"The training fraction must be a whole percentage, not {train_fraction}"
        )
    return pair_bucket(seed) < train_buckets


def assign_hash_split(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the complete ratings with their :func:`train_test_split` assignment in a ``side`` column."""
    split_label = when(is_train_row(train_fraction, seed), TRAIN).otherwise(TEST)
    return drop_incomplete_ratings(ratings).withColumn("side", split_label)


def train_test_split(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Split the complete ratings by a hash of user and movie, without a shuffle.

    The split is deterministic across clusters, and a re-rated pair cannot leak between train and test.
    """
    rows = drop_incomplete_ratings(ratings)
    is_train = is_train_row(train_fraction, seed)
    return rows.filter(is_train), rows.filter(~is_train)


def assign_random_split(
    rows: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each row independently to train or test in a ``side`` column.

    The assignment hashes the seed, the row's values and its index among duplicates. It does not depend on
    partitioning, so it is deterministic across clusters, even if the cluster changes between two reads.
    """
    _check_fraction(train_fraction)
    # The hash skips nulls, so include a null indicator for each column.
    hash_inputs = [
        expr for name in rows.columns for expr in (col(name), col(name).isNull())
    ]
    uniform = xxhash64(lit(seed), "_copy", *hash_inputs) / 2.0**64 + 0.5
    numbered = expand_runs(count_runs(rows), "_copy")
    return numbered.select(
        *rows.columns,
        when(uniform < train_fraction, TRAIN).otherwise(TEST).alias("side"),
    )


def random_split(
    rows: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Materialize :func:`assign_random_split` once and return its training and test sets."""
    assigned = materialize(assign_random_split(rows, train_fraction, seed))
    return assigned.filter(col("side") == TRAIN).drop("side"), assigned.filter(
        col("side") == TEST
    ).drop("side")


def temporal_split(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> tuple[DataFrame, DataFrame, int | None]:
    """Drop ratings with nulls, split the rest by time and return ``(train, test, cutoff)``.

    The cutoff is the ``train_fraction`` quantile of ``rated_at``, in seconds. All rows at the cutoff go to training.
    """
    _check_fraction(train_fraction)
    rows = ratings.dropna(subset=[*RATING_COLUMNS, "rated_at"])
    cutoff = exact_quantile(
        rows, "rated_at", Fraction(train_fraction).limit_denominator(10_000)
    )
    return (
        rows.filter(col("rated_at") <= cutoff),
        rows.filter(col("rated_at") > cutoff),
        cutoff,
    )


def split_summary(splits: DataFrame) -> DataFrame:
    """Return the row count and percentage for each ``side``. The result always has two rows."""
    counts = splits.selectExpr(
        f"count_if(side = '{TRAIN}') AS train", f"count_if(side = '{TEST}') AS test"
    )
    unpivoted = counts.selectExpr(
        f"stack(2, '{TRAIN}', train, '{TEST}', test) AS (side, num_rows)", "*"
    )
    return unpivoted.selectExpr(
        "side", "num_rows", "try_divide(100D * num_rows, train + test) AS share_pct"
    )


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the training and test sets, labeling each row with its ``side``."""
    return union_by_name(
        train.withColumn("side", lit(TRAIN)), test.withColumn("side", lit(TEST))
    )


def stratified_split(
    ratings: DataFrame,
    stratify_col: str = "user_id",
    train_fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split ratings stratified by user (or movie), so that every stratum has training rows.

    A stratum's n rows are numbered in hash order as ``row_no``, and the first ceil(fraction * n) go to
    training. Non-skewed strata use a single window; skewed strata are sub-partitioned across tasks.
    """
    _check_fraction(train_fraction)
    rows = drop_incomplete_ratings(ratings)
    hot_keys = find_hot_keys(rows, stratify_col)
    numbered = union_by_name(
        _number_rows_in_strata(
            rows.join(hot_keys, stratify_col, "left_anti"), stratify_col, seed
        ),
        _number_rows_in_skewed_strata(
            rows.join(hot_keys, stratify_col, "left_semi"), stratify_col, seed
        ),
    )
    ratio = Fraction(train_fraction).limit_denominator(10_000)
    split_expr = f"if((row_no - 1) * {ratio.denominator} < stratum_rows * {ratio.numerator}, '{TRAIN}', '{TEST}')"
    other_cols = [name for name in RATING_COLUMNS if name != stratify_col]
    return numbered.selectExpr(
        stratify_col, "row_no", *other_cols, f"{split_expr} AS side"
    )


def _number_rows_in_strata(rows: DataFrame, stratify_col: str, seed: int) -> DataFrame:
    window = Window.partitionBy(stratify_col).orderBy("digest", *RATING_COLUMNS)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "row_no": row_number().over(window).cast("bigint"),
        "stratum_rows": count("*").over(full_window),
    }
    # The digest is larger than the row itself, so add it after the shuffle.
    return (
        rows.repartition(stratify_col)
        .withColumn("digest", pair_digest(seed))
        .withColumns(window_cols)
    )


def _number_rows_in_skewed_strata(
    rows: DataFrame, stratify_col: str, seed: int
) -> DataFrame:
    """Collapse duplicates into runs, number them using per-digest-prefix offsets, then expand them in chunks."""
    runs = count_runs(rows).withColumn("digest", pair_digest(seed))
    runs = checkpoint(runs.withColumn("slice", substring("digest", 1, SLICE_DIGITS)))
    slice_counts = runs.groupBy(stratify_col, "slice").agg(F.sum("_copies").alias("n"))
    offsets = slice_counts.selectExpr(
        stratify_col,
        "slice",
        f"sum(n) OVER (PARTITION BY {stratify_col} ORDER BY slice) - n AS rows_before",
        f"sum(n) OVER (PARTITION BY {stratify_col}) AS stratum_rows",
    )
    running_count = F.sum("_copies").over(
        Window.partitionBy(stratify_col, "slice").orderBy("digest", *RATING_COLUMNS)
    )
    numbered = runs.join(offsets, [stratify_col, "slice"]).withColumn(
        "last", col("rows_before") + running_count
    )
    return expand_runs(numbered, "copy").selectExpr(
        *RATING_COLUMNS, "stratum_rows", "last - copy + 1 AS row_no"
    )


def _check_fraction(train_fraction: float) -> None:
    if not 0 < train_fraction < 1:
        raise ValueError(
            f"The training fraction must lie between 0 and 1, not {train_fraction}"
        )
