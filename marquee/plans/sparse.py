"""Sparse user-movie matrix, stored as one row per user."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from marquee.plans.sizing import estimate_num_partitions

ENTRY_BYTES_PER_TASK = 16 << 20


def repartition_by_user(entries: DataFrame) -> DataFrame:
    """Repartition ``entries`` by user so that, once cached, grouping and joining by user need no shuffle."""
    return entries.repartition(
        estimate_num_partitions(entries, ENTRY_BYTES_PER_TASK), "user_id"
    )


def collect_user_rows(entries: DataFrame) -> DataFrame:
    """Group ``entries`` by ``user_id`` and collect the remaining columns into index-aligned arrays.

    ``entries`` must already have one row per user and movie, without nulls, and should be partitioned by user.
    Array length is then bounded by the catalog size, however many ratings a user has. Arrays transfer
    to Python several times faster than the same values as individual rows.
    """
    arrays = (
        collect_list(name).alias(name) for name in entries.columns if name != "user_id"
    )
    return entries.groupBy("user_id").agg(*arrays)
