"""Combine grand totals with grouped rows, without a cross join or an unpartitioned window."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide


def share_pct(df: DataFrame, count: str) -> Column:
    """Return column ``count`` as a percentage of its sum over ``df``, or null if that sum is 0."""
    return try_divide(expr(f"100D * `{count}`"), df.agg(F.sum(count)).scalar())


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_single_rows(*dfs: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row."""
    unioned = union_by_name(*dfs)
    return unioned.selectExpr(
        *(f"max(`{name}`) AS `{name}`" for name in unioned.columns)
    )
