"""Equal-width histograms of integer columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from marquee.plans.totals import union_by_name


def equal_width_histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Return ``bin, lo, hi, count`` for ``bins`` bins from the minimum to the maximum non-null value of ``column``.

    Bins include their lower edge, and the last also includes its upper edge. Binning uses integer arithmetic
    to avoid rounding errors at the edges. Empty bins are kept, except that a constant column yields a single
    bin and a column with no non-null values yields none.
    """
    if bins < 1:
        raise ValueError("A histogram needs at least one bin")
    values = df.selectExpr(f"bigint({column}) AS value").dropna()
    extent = values.agg(
        expr("struct(min(value) AS low, max(value) - min(value) AS span)")
    ).scalar()
    binned = values.withColumn("extent", extent).selectExpr(
        f"int(least((value - extent.low) * {bins} DIV greatest(extent.span, 1) + 1, {bins})) AS bin",
        "value",
    )
    all_bins = df.sparkSession.range(1, bins + 1, numPartitions=1).selectExpr(
        "int(id) AS bin"
    )
    counts = (
        union_by_name(binned, all_bins)
        .groupBy("bin")
        .agg(count("value").alias("count"))
    )
    return (
        counts.withColumn("extent", extent)
        .filter("extent.span > 0 OR count > 0")
        .orderBy("bin")
        .selectExpr(
            "bin",
            f"extent.low + extent.span * (bin - 1) / {bins} AS lo",
            f"extent.low + extent.span * bin / {bins} AS hi",
            "count",
        )
    )
