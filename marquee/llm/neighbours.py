"""Approximate nearest neighbour search using a hierarchical k-means tree, calibrated to a target recall.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Queries probe leaves in
best-bin-first order. To calibrate the number of probes, a sample of queries is answered by brute force, and the
probe count is increased until that sample reaches the target recall. Queries are then routed to their leaves.
Leaves are split into cells of bounded size, so a large or frequently probed leaf is spread across tasks.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from marquee.kernels.arrays import matrix, column_to_numpy
from marquee.llm.kernels.kmeans_tree import Block, KMeansTree, route, search_cells
from marquee.plans.ranking import top_k_per_group
from marquee.plans.workspace import Scratch, materialize

log = logging.getLogger(__name__)

VALUES_PER_CELL = 1 << 17
QUERIES_PER_TASK = 2048
MIN_SAMPLE_PER_LEAF = 8
PROBE_GROWTH_FACTOR = 1.1

MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double, leaf int"


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the approximate nearest neighbour search.

    ``sample_values`` caps the training sample (rows times dimensions), and therefore the size of the tree.
    ``calibration_queries`` is the number of queries answered exactly to calibrate for the target mean ``recall``.
    """

    recall: float = 0.95
    branching: int = 8
    sample_values: int = 2_000_000
    calibration_queries: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            not 0 < self.recall <= 1
            or self.branching < 2
            or min(self.sample_values, self.calibration_queries) < 1
        ):
            raise ValueError(f"These search settings are out of range: {self}")


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and
    the Euclidean distance as ``score``. Distances are exact in double precision, ties are broken by lowest id, and
    self-matches are excluded. Each query gets ``k`` rows unless there are fewer candidates.

    A row is ignored if its id is null, or if its vector is null, empty, all zeros, contains a null or non-finite
    value, or does not have the most common dimension in ``embeddings``. Duplicate ids are deduplicated, keeping the
    vector that sorts first. The result is empty if there are no candidates or no queries.
    """
    if k < 1:
        raise ValueError(f"The number of neighbours must be positive, not {k}")
    spark = embeddings.sparkSession
    dim_counts = (
        _filter_valid_embeddings(embeddings)
        .groupBy(F.size("vector").alias("length"))
        .count()
    )
    dim, num_vectors = dim_counts.orderBy(desc("count"), "length").first() or (0, 0)
    with Scratch(spark) as scratch:
        valid_queries = scratch.store(_deduplicate_embeddings(queries, dim))
        if not (num_queries := valid_queries.count()):
            return spark.createDataFrame(
                [], "query_id bigint, rank int, vec_id bigint, score double"
            )
        # Ties are broken by lowest id, so only the first k + 1 copies of a vector can be in any query's top k.
        candidates = top_k_per_group(
            _deduplicate_embeddings(embeddings, dim), ["vector"], ["id"], k + 1
        )
        candidates = scratch.store(candidates.select("id", "vector"))
        tree = _fit_tree(candidates, num_vectors, dim, settings)
        cells = scratch.store(
            _partition_into_cells(
                candidates, tree, max(1, VALUES_PER_CELL // dim), scratch
            )
        )
        visits = _calibrate_num_probes(
            cells,
            tree,
            _sample(valid_queries, settings.calibration_queries, settings.seed),
            k,
            settings,
        )
        valid_queries = valid_queries.repartition(num_queries // QUERIES_PER_TASK + 1)
        return materialize(
            _rank_matches(_search(cells, tree, valid_queries, visits, k), k).drop(
                "leaf"
            )
        )


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    vectors = df.select(
        col("vec_id").cast("bigint").alias("id"), col("embedding").alias("vector")
    )
    # Spark sorts NaN above infinity, so this also rejects NaN.
    is_finite = (
        "array_max(vector) < double('inf') AND array_min(vector) > double('-inf')"
    )
    is_complete_and_nonzero = "size(array_compact(vector)) = size(vector) AND (array_max(vector) != 0 OR array_min(vector) != 0)"
    return vectors.filter(
        f"id IS NOT NULL AND {is_finite} AND {is_complete_and_nonzero}"
    )


def _deduplicate_embeddings(df: DataFrame, dim: int) -> DataFrame:
    return (
        _filter_valid_embeddings(df)
        .filter(F.size("vector") == dim)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _sample(df: DataFrame, size: int, seed: int) -> Block:
    """Collect the ``size`` rows with the lowest id hashes. Only the ids are sorted, and they must be unique."""
    sampled_ids = df.select("id").orderBy(xxhash64("id", lit(seed))).limit(size)
    sample = df.join(broadcast(sampled_ids), "id").toArrow().sort_by("id")
    return column_to_numpy(sample, "id"), matrix(sample, "vector")


def _fit_tree(
    candidates: DataFrame, num_vectors: int, dim: int, settings: SearchSettings
) -> KMeansTree:
    """Fit a k-means tree with about sqrt(``num_vectors``) leaves, or fewer if the sample is too small."""
    _, sample = _sample(
        candidates, max(1, settings.sample_values // dim), settings.seed
    )
    leaf_size = max(MIN_SAMPLE_PER_LEAF, len(sample) // math.isqrt(num_vectors))
    return KMeansTree(sample, settings.branching, leaf_size, settings.seed)


def _partition_into_cells(
    candidates: DataFrame, tree: KMeansTree, cell_size: int, scratch: Scratch
) -> DataFrame:
    """Return one row per ``leaf`` and ``part``, each with up to roughly ``cell_size`` ``ids`` and their ``vectors``."""

    @arrow_udf("int")
    def assign_leaf(vectors: pa.Array) -> pa.Array:
        return pa.array(
            tree.leaves_of(
                np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
            )
        )

    assigned = scratch.store(candidates.withColumn("leaf", assign_leaf("vector")))
    # Safe to broadcast: the sample size bounds the number of leaves.
    part_counts = broadcast(
        assigned.groupBy("leaf").agg(ceil(count("*") / cell_size).alias("parts"))
    )
    by_cell = assigned.join(part_counts, "leaf").groupBy(
        "leaf", pmod(xxhash64("id"), "parts").alias("part")
    )
    members = by_cell.agg(collect_list(struct("id", "vector")).alias("members"))
    return members.selectExpr(
        "leaf", "part", "members.id AS ids", "flatten(members.vector) AS vectors"
    )


def _calibrate_num_probes(
    cells: DataFrame,
    tree: KMeansTree,
    sample_queries: Block,
    k: int,
    settings: SearchSettings,
) -> int:
    """Return how many leaves to probe for the sample's mean recall, minus two standard errors, to reach the target.

    The search starts from a count that guarantees ``k`` candidates regardless of which leaves a query probes.
    """
    ground_truth = _rank_matches(
        cells.mapInArrow(
            partial(search_cells, k=k, queries=sample_queries), MATCH_SCHEMA
        ),
        k,
    ).toArrow()
    query_ids = column_to_numpy(ground_truth, "query_id")
    leaves = column_to_numpy(ground_truth, "leaf")
    required_depths = []
    for query_id, query in zip(*sample_queries):
        rank_by_leaf = {
            leaf: rank for rank, leaf in enumerate(tree.best_bin_first(query), 1)
        }
        required_depths.append(
            np.array(
                [rank_by_leaf[leaf] for leaf in leaves[query_ids == query_id]] or [1]
            )
        )
    leaf_sizes = dict(cells.groupBy("leaf").agg(F.sum(F.size("ids"))).collect())
    visits = 1 + int(
        np.searchsorted(
            np.cumsum(sorted(leaf_sizes.get(leaf, 0) for leaf in rank_by_leaf)), k + 1
        )
    )
    while True:
        recalls = np.array([(depths <= visits).mean() for depths in required_depths])
        if (
            recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls))
            >= settings.recall
        ):
            log.info(
                "Visiting %d of %d leaves, for a recall of %.3f",
                visits,
                len(rank_by_leaf),
                recalls.mean(),
            )
            return visits
        visits = math.ceil(visits * PROBE_GROWTH_FACTOR)


def _search(
    cells: DataFrame, tree: KMeansTree, queries: DataFrame, visits: int, k: int
) -> DataFrame:
    cell_key = expr("shiftleft(part, 32) + leaf").alias("cell")
    last_parts = broadcast(cells.groupBy("leaf").agg(F.max("part").alias("last_part")))
    routed = queries.mapInArrow(
        partial(route, tree=tree, visits=visits), "leaf int, queries binary"
    )
    routed = routed.join(last_parts, "leaf").withColumn(
        "part", expr("explode(sequence(0L, last_part))")
    )
    joined = routed.select(cell_key, "queries").join(
        cells.select(cell_key, "leaf", "ids", "vectors").hint("merge"), "cell"
    )
    return joined.mapInArrow(partial(search_cells, k=k), MATCH_SCHEMA)


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    top_k = top_k_per_group(matches, ["query_id"], ["score", "vec_id"], k)
    return top_k.select(
        "query_id", col("list_rank").alias("rank"), "vec_id", "score", "leaf"
    )
