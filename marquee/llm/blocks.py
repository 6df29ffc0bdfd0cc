"""Exact corpus-wide counts for every text, without exploding to one row per word or broadcasting a vocabulary.

Texts are stored in blocks. Each block counts its own keys (words, shingles), the partial counts are summed per shard
of the key space, and each block receives the totals for only the keys it contains. A hot key that appears in every
text therefore adds one entry per block to its shard, and task memory is bounded by one block or one shard.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count_distinct,
    octet_length,
    spark_partition_id,
    zeroifnull,
)

from marquee.llm.kernels.counting import BlockCounter, deal_counts, total_counts
from marquee.plans.sizing import shuffle_partitions

BLOCK_BYTES = 32 << 20
# Each shard aggregates roughly as many keys as this many bytes of text contain.
SHARD_BYTES = 12 << 20
# A prime larger than any partition count, so that a partition's blocks get distinct ids and go to different tasks.
BLOCK_STRIDE = 10_000_019


@dataclass(frozen=True)
class Blocks:
    """A materialized table of ``rows``, each with a ``text`` and its ``block`` id."""

    rows: DataFrame
    num_texts: int
    num_bytes: int
    num_blocks: int

    @classmethod
    def of(
        cls, texts_df: DataFrame, materialize: Callable[[DataFrame], DataFrame]
    ) -> "Blocks":
        """Split each partition of ``texts_df`` into blocks, materialized so that later passes see the same ones."""
        block_bytes = BLOCK_BYTES

        @arrow_udf("bigint")
        def assign_block_index(sizes: Iterator[pa.Array]) -> Iterator[pa.Array]:
            byte_offset = 0
            for batch in map(np.asarray, sizes):
                yield pa.array((byte_offset + np.cumsum(batch) - batch) // block_bytes)
                byte_offset += batch.sum()

        # Add a fixed per-row overhead, since empty texts also use memory.
        sized_df = texts_df.withColumn("size", octet_length("text").cast("bigint") + 64)
        block_id = (
            spark_partition_id()
            + assign_block_index.asNondeterministic()("size") * BLOCK_STRIDE
        )
        df = materialize(sized_df.withColumn("block", (block_id % 2**31).cast("int")))
        return cls(
            df,
            *df.agg(
                F.count("*"), zeroifnull(F.sum("size")), count_distinct("block")
            ).first(),
        )

    def totals(
        self, count: BlockCounter, columns: list[str], at_least: int
    ) -> DataFrame:
        """Return, for each block, the corpus-wide totals of the keys that ``count`` finds in its ``columns``.

        Totals below ``at_least`` are dropped. ``new_keys`` sums to the number of distinct keys that remain.
        """
        num_shards = self.num_bytes // SHARD_BYTES + 1
        count_by_shard = partial(deal_counts, count=count, shards=num_shards)
        counts_df = self.rows.select("block", *columns).mapInArrow(
            count_by_shard, "shard int, block int, keys binary, counts binary"
        )
        by_shard = repartition_evenly(counts_df, "shard", num_shards).groupBy("shard")
        return by_shard.applyInArrow(
            lambda shard: total_counts(shard, at_least),
            "block int, keys binary, values binary, new_keys bigint",
        )

    def meet(
        self,
        columns: list[str],
        lookup_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block's ``columns`` with its rows in ``lookup_df`` and apply ``func``."""
        inputs = (self.rows.select("block", *columns), lookup_df)
        text_groups, lookup_groups = (
            repartition_evenly(df, "block", self.num_blocks).groupBy("block")
            for df in inputs
        )
        return text_groups.cogroup(lookup_groups).applyInArrow(func, schema)


def repartition_evenly(df: DataFrame, id_col: str, count: int) -> DataFrame:
    """Repartition directly by ``id_col``, which has up to ``count`` values. Hashing so few keys would cause skew."""
    return df.repartitionById(max(1, min(count, shuffle_partitions(df))), id_col)
