"""Top-k and row numbering without sorting a whole table in one task. Every sort order must end in a tiebreaker."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, shiftright

from marquee.plans.workspace import checkpoint

SortOrder = Sequence[Column | str]

SELECTION_BINS = 4096


def top_k_rows(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows, with a 1-based ``list_rank`` as the first column.

    Each task emits at most ``k`` rows. Spark warns about an unpartitioned window, but it runs after the limit.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias("list_rank"), "*")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``list_rank``.

    Spark also applies the limit before the shuffle, so a large group shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("list_rank", row_number).filter(f"list_rank <= {k:d}")


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group. As in :func:`top_k_per_group`, a task shuffles at most one per group."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def add_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers, using a range-partitioned sort and per-partition offsets.

    The sorted rows are checkpointed because range boundaries are sampled and must be identical in both passes.
    """
    indexed = df.orderBy(*order_by).selectExpr(
        "*", "spark_partition_id() AS _part", "monotonically_increasing_id() AS _serial"
    )
    return apply_partition_offsets(checkpoint(indexed), ["_part"], output_col).drop(
        "_part"
    )


def apply_partition_offsets(
    df: DataFrame,
    partition_cols: Sequence[str],
    output_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Convert ``_serial``, which is consecutive within each partition, to a global row number in partition order.

    ``partition_cols`` identify a Spark partition or file split, so the offsets table has at most one row for each.
    Numbering restarts for each value of ``group_cols``, which must be a subset of ``partition_cols``.
    """
    sizes = df.groupBy(*partition_cols).agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    rows_before = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy(*partition_cols)
    ) - col("_rows")
    offsets = sizes.select(
        *partition_cols, (rows_before + 1 - col("_first")).alias("_shift")
    )
    with_offsets = df.join(broadcast(offsets), list(partition_cols), "left")
    return with_offsets.withColumn(output_col, expr("_serial + _shift")).drop(
        "_serial", "_shift"
    )


def exact_quantile(df: DataFrame, col_name: str, quantile: Fraction) -> int | None:
    """Return the value at rank ceil(quantile * n) among an integer column's n non-null values, or None if n is 0.

    Each pass builds a histogram with a bounded number of bins and narrows to the bin containing the target rank.
    """
    count, low, high = df.agg(
        F.count(col_name), F.min(col_name), F.max(col_name)
    ).first()
    target_rank = math.ceil(quantile * count)
    while low != high:
        bins = df.filter(col(col_name).between(low, high)).groupBy(
            shiftright(col_name, ((high - low) // SELECTION_BINS).bit_length())
        )
        for _, count, low, high in sorted(
            bins.agg(F.count(col_name), F.min(col_name), F.max(col_name)).collect()
        ):
            if target_rank <= count:
                break
            target_rank -= count
    return low
