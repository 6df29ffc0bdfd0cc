"""Score texts by their likelihood under a context-tree weighting model and a unigram baseline.

Both models are fit on all training texts, with no cap on contexts or vocabulary. Neither is broadcast: each block
of texts receives only the code lengths and counts for the contexts and words it contains.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr, lit, struct

from marquee.llm import context_tree
from marquee.llm.blocks import Blocks
from marquee.llm.corpus import sanitize_text
from marquee.llm.kernels import contexts
from marquee.plans.totals import union_by_name
from marquee.plans.workspace import Scratch, freeing_shuffles, materialize

DEPTH = 4
# In random text nearly every n-gram is distinct, so a block's code lengths would not fit in a single row.
COST_ROWS_PER_BLOCK = 61


def score_documents(
    docs: DataFrame, is_training: Column, depth: int = DEPTH
) -> DataFrame:
    """Score every row of ``docs`` with models fit on the rows where ``is_training`` is true. A-Z are lowercased.

    ``score`` is the log10 probability of the text's bytes and end-of-text marker, mixed over contexts of up to
    ``depth`` bytes. ``bits_per_byte`` is the corresponding code length divided by ``n_bytes`` + 1. The model is not
    updated during scoring, so a score depends only on the training texts and the scored text.

    ``base_score`` is the log10 probability under a unigram model with add-one smoothing. Tokens are split on ASCII
    whitespace, identified by a 64-bit hash, and followed by one end-of-text token. A text has ``n_tokens`` tokens,
    of which ``n_known`` occur among the ``train_tokens`` training tokens. The result also includes ``doc_id`` and
    ``held_out``, which is true where ``is_training`` is false or null.

    A null or empty text consists of just the end-of-text marker. Duplicate rows are each used for training and
    each scored. Without training rows, every byte costs eight bits. Empty input returns no rows.
    """
    if not 0 <= depth <= context_tree.MAX_DEPTH:
        raise ValueError(
            f"The depth must lie from 0 to {context_tree.MAX_DEPTH}, not at {depth}"
        )
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        coalesce(is_training, lit(False)).alias("trains"),
    )
    schema = (
        "n_tokens bigint, n_known bigint, log_counts double, n_bytes bigint, code_bits double, "
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, trains boolean"
    )
    with freeing_shuffles(spark), Scratch(spark) as scratch:
        blocks = Blocks.of(texts, scratch.store)
        code_lengths = _gram_code_lengths(blocks, depth, scratch)
        token_counts = scratch.store(
            blocks.totals(contexts.count_tokens, ["text", "trains"], at_least=1)
        )
        vocabulary_size = token_counts.agg(F.sum("new_keys")).first()[0] or 0
        score_block = partial(contexts.score, depth=depth)
        doc_stats = materialize(
            blocks.meet(
                texts.columns,
                union_by_name(token_counts, code_lengths),
                score_block,
                schema,
            )
        )
    train_tokens = doc_stats.filter("trains").agg(F.sum("n_tokens")).first()[0] or 0
    return doc_stats.select(
        "doc_id",
        (~col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            col("log_counts")
            - col("n_tokens") * math.log10(train_tokens + vocabulary_size + 1)
        ).alias("base_score"),
        (col("code_bits") * -math.log10(2)).alias("score"),
        "n_bytes",
        expr("code_bits / (n_bytes + 1)").alias("bits_per_byte"),
    )


def _gram_code_lengths(
    blocks: Blocks, depth: int, output_scratch: Scratch
) -> DataFrame:
    """Return each ``block``'s distinct ``grams`` and their code lengths in ``bits``.

    Even the most frequent n-gram has only one row per block, which limits join skew.
    """
    count_grams = partial(contexts.count_grams, depth=depth)
    block_counts = blocks.rows.select("block", "text", "trains").mapInArrow(
        count_grams, "block int, gram bigint, n bigint"
    )
    with Scratch(block_counts.sparkSession) as scratch:
        stored_counts = scratch.store(block_counts)
        gram_totals = scratch.store(
            stored_counts.groupBy("gram").agg(F.sum("n").alias("n"))
        )
        with_bits = stored_counts.join(
            scratch.store(context_tree.code_lengths(gram_totals, depth, scratch)).hint(
                "merge"
            ),
            "gram",
        )
        shards = with_bits.groupBy("block", col("gram") % COST_ROWS_PER_BLOCK)
        code_length_lists = shards.agg(
            collect_list(struct("gram", "bits")).alias("prices")
        )
        return output_scratch.store(
            code_length_lists.selectExpr(
                "block", "prices.gram AS grams", "prices.bits AS bits"
            )
        )
