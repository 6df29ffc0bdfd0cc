"""Run-length encoding of duplicate rows: collapse them before a shuffle, then expand them in parallel."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

# Maximum number of copies of one row that a task generates at a time.
COPIES_PER_CHUNK = 100_000


def count_runs(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``_copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("_copies"))


def expand_runs(runs: DataFrame, index_col: str) -> DataFrame:
    """Invert :func:`count_runs`, numbering each row's duplicates from 1 in ``index_col``."""
    chunks = runs.withColumn(
        "_first", expr(f"explode(sequence(1L, _copies, {COPIES_PER_CHUNK}))")
    )
    copy_index = expr(
        f"explode(sequence(_first, least(_first + {COPIES_PER_CHUNK - 1}, _copies)))"
    )
    return (
        chunks.repartition(*chunks.columns)
        .withColumn(index_col, copy_index)
        .drop("_first", "_copies")
    )
