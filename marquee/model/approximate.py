"""Approximate searches that trade a little recall for scoring far fewer pairs.

Neither search assumes anything about the vector distribution. Each first computes exact results for a small pilot
sample of users to calibrate how many candidates it can prune. The returned scores are exact.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    inline,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from marquee.functions.hashing import DEFAULT_SEED
from marquee.functions.vectors import is_nonzero_vector
from marquee.kernels.matching import COSINE, SearchSpec
from marquee.model.factors import FactorModel
from marquee.model.recommend import recommend_for_users
from marquee.operators.lists import LIST_LENGTH
from marquee.operators.matching import (
    top_matches,
    top_matches_among_many,
    find_top_matches_by_cell,
)
from marquee.plans.ranking import top_k_per_group
from marquee.plans.totals import union_by_name
from marquee.plans.workspace import checkpoint, materialize

# The initial pilot sample for candidate selection has about PILOT_SCALE * sqrt(number of users) users.
PILOT_SCALE = 6
# Number of users whose exact neighbours are computed to estimate the recall of the approximate search.
NEIGHBOUR_PILOT_USERS = 256


def approx_recommendations(
    model: FactorModel,
    n: int = LIST_LENGTH,
    recall: float = 0.96,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each user's approximate top ``n`` movies, scoring only a set of candidate movies.

    Candidates come from the exact recommendations for a pilot sample of users. The sample grows, to all users if
    necessary, until the candidates are expected to reach the target ``recall``.
    """
    fraction = PILOT_SCALE / math.sqrt(model.user_factors.count() + 1)
    while True:
        pilot_recs = recommend_for_users(
            FactorModel(
                _sample_by_fraction(model.user_factors, fraction, seed),
                model.movie_factors,
            ),
            n,
        )
        movie_counts = checkpoint(
            pilot_recs.groupBy("movie_id").agg(count("*").alias("wins"))
        )
        candidates = _select_candidate_movies(movie_counts, n, recall)
        if candidates is not None or fraction >= 1:
            return recommend_for_users(
                model, n, among=movie_counts if candidates is None else candidates
            )
        fraction *= 4


def approx_similar_users(
    user_factors: DataFrame, k: int = 10, recall: float = 0.9, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each user's approximate ``k`` nearest other users by cosine similarity. Zero vectors are excluded.

    Of n distinct vectors, the sqrt(n) with the lowest hashes become pivots, one per cell. Each user queries only
    their nearest cell, but is indexed in as many cells as a pilot sample needs to reach the target ``recall``.
    Users are matched to pivots with the exact blocked search, so the number of cells needs no limit.
    """
    users = user_factors.select("user_id", "features").filter(
        is_nonzero_vector("features")
    )
    search = SearchSpec(k, COSINE, skip_self=True)
    # Only the first k + 1 users with the same vector can be in any user's top k.
    ranked = materialize(top_k_per_group(users, ["features"], ["user_id"], k + 1))
    eligible_users = ranked.drop("list_rank")
    distinct_vectors = ranked.filter("list_rank = 1").drop("list_rank")
    num_cells = max(1, math.isqrt(distinct_vectors.count()))
    pivots = _as_candidates(_sample_by_size(distinct_vectors, num_cells, seed))
    pilot = _sample_by_size(users, NEIGHBOUR_PILOT_USERS, seed + 1)
    depths = _required_probe_depths(pilot, eligible_users, pivots, num_cells, search)
    indexed_users = _assign_to_nearest_cells(
        eligible_users,
        pivots,
        depths.agg(percentile_approx("depth", recall)).first()[0] or 1,
    )
    # Add k + 1 fallback users to every cell so that queries in sparse cells still get k results.
    fallback_users = (
        eligible_users.orderBy("user_id")
        .limit(k + 1)
        .agg(collect_list(struct(*users.columns)))
    )
    cell_fallbacks = pivots.select(
        col("match_id").alias("cell"), fallback_users.scalar().alias("few")
    )
    candidates = union_by_name(
        indexed_users, cell_fallbacks.select("cell", inline("few"))
    )
    nearest = find_top_matches_by_cell(
        _as_queries(_assign_to_nearest_cells(users, pivots, 1)),
        _as_candidates(candidates),
        search,
    )
    return nearest.toDF("user_id", "list_rank", "similar_user_id", "similarity_score")


def _sample_by_fraction(users: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample about ``fraction`` of the users by hash, so the sample is the same on every evaluation."""
    return users.filter(f"abs(xxhash64({seed:d}, user_id) / {2**63}D) <= {fraction}D")


def _select_candidate_movies(
    movie_counts: DataFrame, n: int, recall: float
) -> DataFrame | None:
    """Return the smallest candidate set expected to reach ``recall``, or None if the pilot sample is too small.

    This is a leave-one-out estimate: if a movie needs t pilot recommendations to be a candidate, the share of
    recommendations that go to movies with t or fewer estimates the miss rate for users outside the pilot.
    """
    thresholds = (
        movie_counts.groupBy("wins")
        .count()
        .selectExpr(
            "wins",
            "sum(count) OVER (ORDER BY wins DESC) AS listed",
            "sum(wins * count) OVER (ORDER BY wins) / sum(wins * count) OVER () AS missed",
            "wins = min(wins) OVER () AS lists_all",
        )
    )
    valid_thresholds = thresholds.filter(
        f"listed >= {n:d} AND missed <= {1 - recall}D OR lists_all AND wins > 1"
    )
    min_count = valid_thresholds.agg(F.max("wins")).first()[0]
    return None if min_count is None else movie_counts.filter(f"wins >= {min_count}")


def _sample_by_size(users: DataFrame, size: int, seed: int) -> DataFrame:
    return materialize(users.orderBy(xxhash64(lit(seed), "user_id")).limit(size))


def _nearest_cells(users: DataFrame, pivots: DataFrame, depth: int) -> DataFrame:
    """Return the nearest cells for each ``user_id``, with their 1-based rank in the ``depth`` column."""
    nearest = top_matches(_as_queries(users), pivots, SearchSpec(depth, COSINE))
    return nearest.selectExpr(
        "query_id AS user_id", "list_rank AS depth", "match_id AS cell"
    )


def _assign_to_nearest_cells(
    users: DataFrame, pivots: DataFrame, depth: int
) -> DataFrame:
    """Assign each user to their ``depth`` nearest cells, returning one row per user and ``cell``."""
    cells = (
        _nearest_cells(users, pivots, depth)
        .groupBy("user_id")
        .agg(collect_list("cell").alias("cells"))
    )
    return materialize(users.join(cells, "user_id")).selectExpr(
        *users.columns, "explode(cells) AS cell"
    )


def _required_probe_depths(
    pilot: DataFrame,
    users: DataFrame,
    pivots: DataFrame,
    num_cells: int,
    search: SearchSpec,
) -> DataFrame:
    """Return the ``depth`` at which each exact neighbour of a ``pilot`` user is indexed in that user's nearest cell."""
    ground_truth = top_matches_among_many(
        _as_queries(pilot), _as_candidates(users), search
    )
    query_cells = _as_queries(_nearest_cells(pilot, pivots, 1))
    required_cells = broadcast(
        materialize(
            ground_truth.join(query_cells, "query_id").selectExpr(
                "match_id AS user_id", "cell"
            )
        )
    )
    neighbours = users.join(required_cells, "user_id", "left_semi")
    return _nearest_cells(neighbours, pivots, num_cells).join(
        required_cells, ["user_id", "cell"]
    )


def _as_queries(users: DataFrame) -> DataFrame:
    return users.withColumnRenamed("user_id", "query_id")


def _as_candidates(users: DataFrame) -> DataFrame:
    return users.withColumnRenamed("user_id", "match_id")
