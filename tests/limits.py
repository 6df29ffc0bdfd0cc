"""Helpers for exercising large-input code paths with small test data."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

import pytest
from pyspark.sql import SparkSession

SMALL_LIMITS = {
    "marquee.plans.joins.HOT_KEY_ROWS": 10,
    "marquee.plans.joins.MAX_BROADCAST_KEYS": 3,
    "marquee.plans.joins.SET_ROWS_PER_TASK": 100,
    "marquee.plans.runs.COPIES_PER_CHUNK": 7,
    "marquee.operators.matching.MAX_BROADCAST_VECTORS": 5,
    "marquee.operators.matching.BLOCK_VECTORS": 12,
    "marquee.operators.cooccurrence.MAX_SHARD_ENTRIES": 100,
    "marquee.operators.cooccurrence.MIN_TASK_PRODUCTS": 100,
    "marquee.kernels.cooccurrence.CHUNK_ENTRIES": 20,
    "marquee.kernels.cooccurrence.MERGE_PARTS": 2,
    "marquee.kernels.archives.CHUNK_BYTES": 16,
    "marquee.kernels.archives.BATCH_BYTES": 64,
    "marquee.kernels.rating_blocks.CHUNK_ENTRIES": 8,
    "marquee.kernels.rating_blocks.PIECE_ENTRIES": 20,
    "marquee.kernels.least_squares.MERGE_NUMBERS": 1000,
    "marquee.model.matrix.MAX_BLOCK_ENTRIES": 60,
    "marquee.model.matrix.MAX_EQUATION_NUMBERS": 30 * 20 * 20,
    "marquee.model.matrix.MAX_VECTOR_NUMBERS": 10 * 20,
    "marquee.model.matrix.MAX_SLICES": 5,
}
SMALL_LIMITS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
    "spark.sql.shuffle.partitions": "3",
}


@contextmanager
def lowered_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the library's size limits, and disable automatic broadcast joins and partition coalescing."""
    with pytest.MonkeyPatch.context() as monkeypatch, session_settings(
        spark, SMALL_LIMITS_CONF
    ):
        for name, value in SMALL_LIMITS.items():
            monkeypatch.setattr(name, value)
        yield


def simulate_cluster(
    spark: SparkSession, num_cores: int
) -> AbstractContextManager[None]:
    """Set scan and shuffle parallelism to match a cluster with ``num_cores`` cores."""
    parallelism_conf = dict.fromkeys(
        ["spark.sql.leafNodeDefaultParallelism", "spark.sql.shuffle.partitions"],
        str(num_cores),
    )
    return session_settings(
        spark,
        {**parallelism_conf, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    )


@contextmanager
def session_settings(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Override the session configuration within a ``with`` block and restore it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
