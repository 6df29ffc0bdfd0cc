"""Segments of users with similar taste."""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64

from marquee.functions.hashing import DEFAULT_SEED
from marquee.functions.vectors import distance, mean_vector
from marquee.kernels import cells as kernel
from marquee.plans.workspace import cached

# The first clustering has this many clusters per segment.
FINE_CLUSTERS_PER_SEGMENT = 8
# K-means has converged when a step adds less than this share to the variance that its clusters explain.
TOLERANCE = 1e-3
# Vectors are summed as whole numbers of this many bits, so that no sum depends on the order of its terms.
FIXED_POINT_BITS = 24

SEGMENTS_SCHEMA = "user_id bigint, segment int, segment_size bigint, distance double"


def cluster_users(
    user_factors: DataFrame,
    k: int = 12,
    tolerance: float = TOLERANCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Divide the users into at most ``k`` segments: each one's segment, its size and the distance to its mean.

    A single run of k-means often puts two centres in one group and none in another. So the users are first
    clustered much more finely, those clusters are merged into ``k``, and k-means refines the result. It starts from
    the vectors of the users with the lowest hashes, so the segments are the same on any cluster.
    """
    users = user_factors.select("user_id", "features")
    draws = users.groupBy("features").agg(
        F.min(xxhash64(lit(seed), "user_id")).alias("draw")
    )
    starts = np.array(
        [
            row.features
            for row in draws.orderBy("draw").take(k * FINE_CLUSTERS_PER_SEGMENT)
        ]
    )
    if not len(starts):
        return users.sparkSession.createDataFrame([], SEGMENTS_SCHEMA)
    with cached(users.select("features")) as points:
        largest = points.selectExpr(
            "max(greatest(array_max(features), -array_min(features)))"
        ).first()[0]
        converge = partial(
            _run_k_means,
            points,
            math.ldexp(largest or 1.0, -FIXED_POINT_BITS),
            tolerance,
        )
        centres, _ = converge(_merge_clusters(*converge(starts), k))
    members = _assign_clusters(users, centres)
    rank = centres.shape[1]
    return members.join(broadcast(_compute_centroids(members, rank)), "segment").select(
        "user_id",
        "segment",
        "segment_size",
        distance("features", "mean", rank).alias("distance"),
    )


def _run_k_means(
    points: DataFrame, unit: float, tolerance: float, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Lloyd's iteration from ``centres`` until it has converged: the centres and the sizes of the occupied cells."""
    totals = [
        F.sum("size"),
        *(F.sum(col("sums")[place]) for place in range(centres.shape[1])),
    ]
    explained = -math.inf
    while True:
        add_up = partial(kernel.cell_sums, centres=centres, unit=unit)
        shares = points.mapInArrow(
            add_up, "cell bigint, size bigint, sums array<bigint>"
        ).filter("size > 0")
        cells = np.array(
            sorted(shares.groupBy("cell").agg(*totals).collect()), dtype=float
        )
        sizes, centres = cells[:, 1], cells[:, 2:] * unit / cells[:, [1]]
        earlier = explained
        explained = sizes @ np.square(centres - np.average(centres, 0, sizes)).sum(
            axis=1
        )
        if explained - earlier <= tolerance * explained:
            return centres, sizes


def _merge_clusters(centres: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Ward's method: join the two clusters that add least to the squared error, until ``k`` are left."""
    while len(centres) > k:
        cost = np.square(centres[:, None] - centres).sum(axis=2) / (
            1 / weights[:, None] + 1 / weights
        )
        np.fill_diagonal(cost, np.inf)
        pair = list(np.unravel_index(cost.argmin(), cost.shape))
        centres = np.vstack(
            [np.delete(centres, pair, 0), np.average(centres[pair], 0, weights[pair])]
        )
        weights = np.append(np.delete(weights, pair), weights[pair].sum())
    return centres


def _assign_clusters(users: DataFrame, centres: np.ndarray) -> DataFrame:
    return users.mapInArrow(
        partial(kernel.nearest_centre, centres=centres),
        f"{users.schema.toDDL()}, segment int",
    )


def _compute_centroids(members: DataFrame, rank: int) -> DataFrame:
    """One row per segment, and so at most ``k``."""
    return members.groupBy("segment").agg(
        count("*").alias("segment_size"), mean_vector("features", rank).alias("mean")
    )
