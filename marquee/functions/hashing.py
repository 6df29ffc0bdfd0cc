"""Seeded hash expressions that depend only on ``user_id`` and ``movie_id``, so they are reproducible on any cluster."""

from pyspark.sql import Column
from pyspark.sql.functions import conv, expr, substring

DEFAULT_SEED = 42
NUM_BUCKETS = 100


def pair_digest(seed: int = DEFAULT_SEED) -> Column:
    """Return the hex MD5 of ``<seed>:<user_id>:<movie_id>``. Other tools can reproduce it, unlike Spark's hashes."""
    return expr(f"md5(concat('{seed:d}:', user_id, ':', movie_id))")


def pair_bucket(seed: int = DEFAULT_SEED) -> Column:
    """Assign the user-movie pair to a bucket from 0 to 99 using the first eight hex digits of its digest."""
    return conv(substring(pair_digest(seed), 1, 8), 16, 10).cast("bigint") % NUM_BUCKETS


def pair_random_int(max_value: int, seed: int = DEFAULT_SEED) -> Column:
    """Hash the user-movie pair to a uniform integer from 1 to ``max_value``, independent of its bucket."""
    return expr(f"1 + pmod(xxhash64({seed:d}, user_id, movie_id), {max_value:d})")
