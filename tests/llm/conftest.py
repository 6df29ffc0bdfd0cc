"""Shared data and configuration fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm import samples

SMALL_LIMITS = {
    "marquee.llm.blocks.BLOCK_BYTES": 4_000,
    "marquee.llm.blocks.SHARD_BYTES": 9_000,
    "marquee.llm.components.EDGES_PER_TASK": 50,
    "marquee.llm.exact_dedup.SALTS": 3,
    "marquee.llm.near_dedup.TILE_SHINGLES": 3_000,
    "marquee.llm.packing.DOCUMENTS_PER_SHARD": 5,
    "marquee.llm.neighbours.VALUES_PER_CELL": 24,
    "marquee.llm.neighbours.QUERIES_PER_TASK": 20,
    "marquee.llm.kernels.kmeans_tree.MATCHES_AT_ONCE": 100,
    "marquee.llm.kernels.members.CHUNK_BYTES": 64,
    "marquee.llm.kernels.members.FETCH_BYTES": 700,
}


@pytest.fixture
def odd_docs(spark: SparkSession) -> DataFrame:
    return samples.with_conflicting_columns(
        samples.documents(spark, samples.make_edge_case_rows())
    )


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    return samples.documents(spark, [])


@pytest.fixture
def as_if_huge_corpus(as_if_huge: None, monkeypatch: pytest.MonkeyPatch) -> None:
    """Simulate a large corpus with multiple blocks, shards and salts, and with broadcast joins disabled."""
    for name, value in SMALL_LIMITS.items():
        monkeypatch.setattr(name, value)
