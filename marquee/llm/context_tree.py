"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), implemented with aggregations and joins.

A byte is predicted bit by bit. Each tree node represents a context of whole bytes plus a bit prefix of the current
byte, and counts the zeros and ones that followed. Its weighted probability is the mean of its own
Krichevsky-Trofimov (KT) estimate and the product of its children's weighted probabilities. Both depend only on counts,
not on the order of the texts, so the tree for a whole corpus is built level by level. A node has at most 256
children, so there are no hot keys, and no level is collected to the driver. Every join therefore has a sort-merge
hint: Spark estimates from file sizes, and would broadcast tables that grow a hundredfold once read and exploded.

A node is encoded as one integer. The low byte holds a sentinel 1 bit followed by the bit prefix, and the higher bytes
hold the context, with the oldest byte least significant.
"""

import math
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log, log2

from marquee.plans.workspace import Scratch

MAX_DEPTH = 6
PARENT = "shiftleft(shiftright(node, 16), 8) | (node & 255)"


def code_lengths(ngrams_df: DataFrame, depth: int, scratch: Scratch) -> DataFrame:
    """Compute the code length in ``bits`` of each ``gram``'s last byte given its context, after fitting on counts ``n``.

    An n-gram with ``n`` = 0 is scored without affecting the model.
    """
    bits_df = ngrams_df.selectExpr(
        "gram",
        "n",
        f"256 + shiftright(gram, {8 * depth}) AS marked",
        "explode(sequence(0, 7)) AS place",
    ).selectExpr(
        "gram",
        "n",
        f"shiftleft(gram & {256**depth - 1}L, 8) | shiftright(marked, place + 1) AS node",
        "getbit(marked, place) AS bit",
    )
    probability = expr("if(bit = 1, one, zero)")
    predictions_df = bits_df.join(
        _predict_leaf_probabilities(
            _compute_node_weights(bits_df, depth, scratch)
        ).hint("merge"),
        "node",
    )
    return predictions_df.groupBy("gram").agg(F.sum(-log2(probability)).alias("bits"))


def log_gamma(x: Column) -> Column:
    """Approximate ln Gamma(x) for positive ``x`` to about eleven decimals, using Stirling's series at ``x + 8``."""
    z = x + 8
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / (z * z)) / (z * z)) / (z * z)
    ) / z
    rising_factorial = reduce(mul, [x + i for i in range(8)])
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )


def _compute_node_weights(
    bits_df: DataFrame, depth: int, scratch: Scratch
) -> list[DataFrame]:
    """Return the tree levels from root to leaves. ``own`` is the mixture weight of a node's own KT estimate."""
    zeros, ones = col("zeros"), col("ones")
    log_estimate = (
        log_gamma(zeros + 0.5)
        + log_gamma(ones + 0.5)
        - log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )
    leaves_df = bits_df.groupBy("node").agg(
        expr("sum(n * (1 - bit)) AS zeros"), expr("sum(n * bit) AS ones")
    )
    levels = [
        scratch.store(
            leaves_df.withColumns({"log_weighted": log_estimate, "own": lit(1.0)})
        )
    ]
    for _ in range(depth):
        sums = [
            F.sum("zeros").alias("zeros"),
            F.sum("ones").alias("ones"),
            F.sum("log_weighted").alias("log_split"),
        ]
        nodes_df = levels[-1].groupBy(expr(PARENT).alias("node")).agg(*sums)
        weighted_df = nodes_df.withColumn(
            "lead", log_estimate - col("log_split")
        ).selectExpr(
            "node",
            "zeros",
            "ones",
            "log_split + greatest(lead, 0) + log1p(exp(-abs(lead))) - ln(2) AS log_weighted",
            "1 / (1 + exp(-lead)) AS own",
        )
        levels.append(scratch.store(weighted_df))
    return levels[::-1]


def _predict_leaf_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Compute each leaf's ``zero`` and ``one`` probabilities as a weighted mixture of the estimates along its path."""
    mixture_df = None
    for level_df in levels:
        if mixture_df is None:
            path_df = level_df.withColumns(
                {"zero": lit(0.0), "one": lit(0.0), "rest": lit(1.0)}
            )
        else:
            parents_df = mixture_df.withColumnRenamed("node", "parent").hint("merge")
            path_df = level_df.withColumn("parent", expr(PARENT)).join(
                parents_df, "parent"
            )
        mixture_df = path_df.selectExpr(
            "node",
            "zero + rest * own * (zeros + 0.5D) / (zeros + ones + 1) AS zero",
            "one + rest * own * (ones + 0.5D) / (zeros + ones + 1) AS one",
            "rest * (1 - own) AS rest",
        )
    return mixture_df
