"""DataFrame size estimation and partition sizing."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

# Above this many bytes per core, a scan already has enough input splits to keep every core busy.
BYTES_PER_SPLIT = 128 << 20
# Spark's broadcast threshold applies to compressed file sizes. Allow the decoded size to be this many times larger.
MAX_EXPANSION = 6
# Fixed-width size of each value in a row, excluding any variable-length data.
SLOT_BYTES = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measure_decoded_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of ``df`` by scanning its rows."""
    row_bytes = _value_bytes(col("row"), df.schema)
    return (
        df.select(struct("*").alias("row")).agg(F.sum(row_bytes)).collect()[0][0] or 0
    )


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Whether Spark would broadcast ``frame`` by itself, going by ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= _broadcast_threshold(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small both on disk and in memory. It is scanned only if it is small on disk.

    File size alone is unreliable: Parquet can compress a gigabyte of similar values to less than a megabyte.
    """
    return is_auto_broadcastable(df) and measure_decoded_bytes(
        df
    ) <= MAX_EXPANSION * _broadcast_threshold(df)


def num_cores(df: DataFrame) -> int:
    """Return the number of tasks the cluster runs concurrently (its default parallelism)."""
    return df.sparkSession.sparkContext.defaultParallelism


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for ``df``."""
    return df.sparkSession._jconf.numShufflePartitions()


def estimate_num_partitions(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate a fixed partition count for ``df``, for use where Spark cannot coalesce small partitions later."""
    num_partitions = estimate_size_bytes(df) // bytes_per_task + 1
    return max(num_cores(df), min(num_partitions, shuffle_partitions(df)))


def repartition_if_small(df: DataFrame, bytes_per_task: int) -> DataFrame:
    """Repartition a small input to increase parallelism before an expensive step. Large inputs are not shuffled."""
    size_bytes = estimate_size_bytes(df)
    cores = num_cores(df)
    if size_bytes <= bytes_per_task or size_bytes >= cores * BYTES_PER_SPLIT:
        return df
    return df.repartition(min(cores, math.ceil(size_bytes / bytes_per_task)))


def _broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = lit(SLOT_BYTES).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            content_bytes = octet_length(value)
        case ArrayType(elementType=NumericType()):
            content_bytes = array_size(value) * slot_bytes
        case ArrayType(elementType=element_type):
            content_bytes = aggregate(
                value, slot_bytes, lambda acc, x: acc + _value_bytes(x, element_type)
            )
        case MapType(keyType=key_type, valueType=value_type):
            return _value_bytes(map_keys(value), ArrayType(key_type)) + _value_bytes(
                map_values(value), ArrayType(value_type)
            )
        case StructType(fields=fields):
            return sum(
                (_value_bytes(value[field.name], field.dataType) for field in fields),
                slot_bytes,
            )
        case _:
            return slot_bytes
    return slot_bytes + zeroifnull(content_bytes)
