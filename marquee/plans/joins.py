"""Joins for fact tables with skewed keys."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    flatten,
    least,
    lit,
)

from marquee.plans.sizing import (
    fits_broadcast,
    is_auto_broadcastable,
    num_cores,
    shuffle_partitions,
)
from marquee.plans.workspace import checkpoint

# A key with more rows than this is split across multiple tasks.
HOT_KEY_ROWS = 50_000
SAMPLED_ROWS_PER_HOT_KEY = 100
# Caps the broadcast list of hot keys. A key beyond the cap has at most about 1/10,000 of the rows,
# and is processed unsplit like any other.
MAX_HOT_KEYS = 10_000
# Maximum number of keys to broadcast when filtering a table at scan time.
MAX_BROADCAST_KEYS = 500_000
# Target number of input rows per task for collect_set aggregations.
SET_ROWS_PER_TASK = 1_000_000


def find_hot_keys(facts: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` too frequent for one task, with the number of salt buckets for each in ``_ways``.

    Hot keys are detected by sampling, which affects only partitioning, never results. The output is
    checkpointed so that all consumers see the same keys.
    """
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
    key_counts = (
        facts.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(count("*").alias("_rows"))
    )
    hot_keys = (
        key_counts.filter(col("_rows") > fraction * HOT_KEY_ROWS)
        .orderBy(desc("_rows"))
        .limit(MAX_HOT_KEYS)
    )
    num_salts = least(
        ceil(col("_rows") / (fraction * HOT_KEY_ROWS)),
        lit(4 * shuffle_partitions(facts)),
    )
    return broadcast(
        checkpoint(hot_keys.select(key, num_salts.cast("int").alias("_ways")))
    )


def join_dimensions(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``dimensions``, a mapping of join key to table; ``how`` is inner or left.

    A dimension whose measured size fits the session's broadcast limit is broadcast, so the facts are not shuffled.
    Otherwise both sides are shuffled, with hot keys salted.
    """
    joined = facts
    for key, dimension in dimensions.items():
        if fits_broadcast(dimension):
            joined = joined.join(broadcast(dimension), key, how)
        else:
            joined = salted_join(joined, dimension, key, find_hot_keys(facts, key), how)
    return joined


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a non-skewed join: broadcast ``df`` if its measured size fits, else sort-merge with no broadcast."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` appears in ``keys_df``, using a left semi join.

    Counts the distinct keys and broadcasts them if there are few enough, so unmatched rows are never shuffled.
    """
    keys = keys_df.select(key).distinct()
    return df.join(
        broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys,
        key,
        "left_semi",
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter like :func:`filter_by_keys` before a join, or return ``df`` unchanged if that would need a shuffle."""
    keys = keys_df.select(key).distinct()
    return (
        df.join(broadcast(keys), key, "left_semi")
        if keys.count() <= MAX_BROADCAST_KEYS
        else df
    )


def collect_sets_by_key(facts: DataFrame, key: str, value_col: str) -> DataFrame:
    """Collect the distinct values of ``value_col`` into an array per ``key``.

    A plain aggregate would sort a whole file split in each task, which can be tens of millions of narrow rows.
    To avoid that, the rows are counted first and large inputs are repartitioned, with hot keys salted.
    """
    set_agg = collect_set(value_col).alias(value_col)
    num_tasks = math.ceil(facts.count() / SET_ROWS_PER_TASK)
    if num_tasks <= 1:
        return facts.groupBy(key).agg(set_agg)
    salted = _add_salt(facts, key, find_hot_keys(facts, key)).repartition(
        max(num_tasks, num_cores(facts)), key, "_salt"
    )
    partial_sets = salted.groupBy(key, "_salt").agg(set_agg)
    return partial_sets.groupBy(key).agg(
        array_distinct(flatten(collect_list(value_col))).alias(value_col)
    )


def salted_join(
    facts: DataFrame, dimension: DataFrame, key: str, hot_keys: DataFrame, how: str
) -> DataFrame:
    """Join with ``hot_keys`` salted in ``facts`` and their ``dimension`` rows replicated for every salt value.

    The salt is derived from the input partition ID. Unlike a row hash it also spreads duplicate rows,
    and unlike a random number it is stable across task retries. Null keys never match, so they are
    always salted.
    """
    salts_expr = "explode(sequence(0, coalesce(_ways, 1) - 1))"
    salted = _add_salt(facts, key, hot_keys)
    replicated = (
        dimension.join(hot_keys, key, "left")
        .withColumn("_salt", expr(salts_expr))
        .drop("_ways")
    )
    # Without the merge hint, Spark would broadcast a table that is small on disk but large in memory.
    return salted.join(
        replicated.hint("merge") if is_auto_broadcastable(dimension) else replicated,
        [key, "_salt"],
        how,
    ).drop("_salt")


def _add_salt(facts: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    salt_expr = f"if({key} IS NULL, spark_partition_id(), spark_partition_id() % coalesce(_ways, 1))"
    return (
        facts.join(hot_keys, key, "left")
        .withColumn("_salt", expr(salt_expr))
        .drop("_ways")
    )
