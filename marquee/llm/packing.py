"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

Each piece goes into the open sequence where it fits most tightly. The number of open sequences is capped and the
fullest is closed first, so a task's state does not grow with its input.

Documents are assigned to shards, and sorted within them, by a hash of id and text. This interleaves long and short
documents, which an online packer needs, and avoids skew from a large source or a group of duplicates. It also makes
the result deterministic under task retries, and independent of input partitioning unless one id has more rows than
a shard.
"""

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from marquee.llm.blocks import repartition_evenly
from marquee.llm.corpus import sanitize_text
from marquee.llm.kernels.bins import TextEncoder, pack_shards
from marquee.plans.joins import join_dimensions
from marquee.plans.workspace import materialize

CAPACITY = 1024
END_ID = 2
OPEN_BINS = 512
DOCUMENTS_PER_SHARD = 8192
# Size limit for the tokenizer file, which is broadcast.
MAX_TOKENIZER_BYTES = 64 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    eos_id: int = END_ID,
    open_bins: int = OPEN_BINS,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Each document is encoded with the ``tokenizers`` file at ``tokenizer_path`` and terminated with ``eos_id``.
    Special token strings in the input are encoded as ordinary text. Only documents longer than ``capacity`` are
    split: the first piece may be shorter, and the rest are full length.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``sequence_id``, ``offset`` and ``ids``.
    ``start`` is the piece's token offset in its document, and ``offset`` is its token offset in its sequence.
    ``ids`` holds the token ids as little-endian 32-bit integers.

    Null or empty text is encoded as just ``eos_id``. Rows with null or duplicate ids are packed too. Empty input
    produces no rows.
    """
    if min(capacity, open_bins) < 1:
        raise ValueError("The capacity and the number of open bins must be positive")
    if Path(tokenizer_path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_path} is too large for a tokenizer")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start bigint, length bigint, "
        "sequence_id bigint, offset bigint, ids binary"
    )
    return _shard_documents(docs).mapInArrow(
        lambda batches: pack_shards(
            batches, TextEncoder(tokenizer_json.value), capacity, eos_id, open_bins
        ),
        schema,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per training sequence: ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _shard_documents(docs: DataFrame) -> DataFrame:
    """Hash-partition documents into shards and sort each partition by ``shard``.

    Identical rows have the same hash, so rows with a hot id are salted with their input partition id.
    """
    num_shards = docs.count() // DOCUMENTS_PER_SHARD + 1
    texts = docs.select(
        "doc_id", sanitize_text().alias("text"), xxhash64("doc_id").alias("key")
    )
    hot_keys = materialize(
        texts.groupBy("key").count().filter(col("count") > DOCUMENTS_PER_SHARD)
    )
    row_hash = xxhash64("doc_id", "text")
    if not hot_keys.isEmpty():
        texts = join_dimensions(
            texts.withColumn("origin", spark_partition_id()), {"key": hot_keys}, "left"
        )
        row_hash = when(col("count").isNull(), row_hash).otherwise(
            xxhash64(row_hash, "origin")
        )
    sharded = texts.select("doc_id", "text", row_hash.alias("draw")).withColumn(
        "shard", expr(f"int(pmod(draw, {num_shards}))")
    )
    return repartition_evenly(sharded, "shard", num_shards).sortWithinPartitions(
        "shard", "draw"
    )
