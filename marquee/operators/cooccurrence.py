"""Item-item co-occurrence in recommendation lists and cosine similarity of ratings.

Both are a sparse product of the user-by-movie matrix with itself. A self-join would emit every pair of a
user's movies, so users are hashed into shards of bounded size instead. Each task sums its shard's products
and shuffles one packed row per movie, regardless of that movie's popularity. No user or movie is capped.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    expr,
    min_by,
    struct,
)

from marquee.functions.vectors import round_to_six_decimals
from marquee.kernels import cooccurrence as kernel
from marquee.kernels.arrays import Batches
from marquee.operators.catalog import join_movie_details
from marquee.operators.splits import drop_incomplete_ratings
from marquee.plans.joins import join_dimensions
from marquee.plans.ranking import top_k_per_group, top_k_rows
from marquee.plans.sizing import fits_broadcast, num_cores
from marquee.plans.sparse import repartition_by_user, collect_user_rows
from marquee.plans.workspace import cached, checkpoint, materialize
from marquee.schemas import USER_MOVIE_KEY

# The maximum matrix entries per task, and the minimum number of products that justifies a separate task.
MAX_SHARD_ENTRIES = 4_000_000
MIN_TASK_PRODUCTS = 250_000
# The number of candidate score contributions one task can sort and aggregate without spilling.
OFFERS_PER_TASK = 2_000_000


def find_co_recommended(
    recs: DataFrame, catalog: DataFrame, k: int = 15, seeds: DataFrame | None = None
) -> DataFrame:
    """Return the ``k`` movies most often co-recommended with each catalog movie, or only with those in ``seeds``.

    ``audience`` counts the lists containing the seed, ``co_count`` those that also contain the other movie, and
    ``avg_pred`` is the other movie's mean score in those shared lists.
    """
    movies = catalog.select("movie_id")
    if seeds is not None:
        seed_flags = seeds.selectExpr("movie_id", "true AS is_source").distinct()
        movies = materialize(movies.join(seed_flags, "movie_id", "left").fillna(False))
    entries = join_dimensions(
        recs.selectExpr("user_id", "movie_id", "double(predicted_rating) AS value"),
        {"movie_id": movies},
    )
    neighbours = find_top_neighbours(entries.repartition("user_id"), k, cosine=False)
    dimensions = {
        "seed_movie_id": catalog.selectExpr(
            "movie_id AS seed_movie_id", "title AS seed_title"
        ),
        "movie_id": catalog.select("movie_id", "title", "primary_genre"),
    }
    return join_dimensions(
        neighbours.withColumnRenamed("source_id", "seed_movie_id"), dimensions
    ).selectExpr(
        "seed_movie_id",
        "seed_title",
        "audience",
        "list_rank",
        "movie_id",
        "title",
        "primary_genre",
        "shared_users AS co_count",
        "total / shared_users AS avg_pred",
    )


def find_co_recommended_for_movie(
    recs: DataFrame, catalog: DataFrame, movie_id: int, k: int = 15
) -> DataFrame:
    """Compute :func:`find_co_recommended` for a single seed, using only the lists that contain it."""
    is_seed = col("movie_id") == movie_id
    seed_users = join_movie_details(recs.filter(is_seed), catalog).select("user_id")
    by_movie = (
        recs.filter(~is_seed)
        .join(seed_users, "user_id", "left_semi")
        .groupBy("movie_id")
    )
    counts = by_movie.agg(
        count("*").alias("co_count"), avg("predicted_rating").alias("avg_pred")
    )
    neighbours = catalog.select("movie_id", "title", "primary_genre").join(
        counts, "movie_id"
    )
    return top_k_rows(neighbours, [desc("co_count"), "movie_id"], k)


def find_similar_by_ratings(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours by cosine similarity, among movies with a rater in common.

    A movie's vector contains each user's mean rating of it. Zero vectors are excluded.
    """
    with cached(repartition_by_user(_mean_ratings(ratings))) as mean_ratings:
        neighbours = _find_cosine_neighbours(mean_ratings, k)
    columns = [
        "source_id AS source_movie_id",
        "list_rank",
        "movie_id AS similar_movie_id",
        "shared_users AS co_raters",
    ]
    return neighbours.select(
        *map(expr, columns), round_to_six_decimals("total").alias("similarity_score")
    )


def recommend_by_neighbours(ratings: DataFrame, n: int = 10, k: int = 10) -> DataFrame:
    """Recommend each user's top ``n`` unrated movies using item-based collaborative filtering.

    Candidates are the ``k`` nearest neighbours of each rated movie, restricted to positive cosine similarity.
    A rated movie contributes the user's mean rating of it times the similarity. ``score`` sums the ``num_sources``
    contributions, and ``because_movie_id`` is the largest contributor. Ratings are first aggregated to one row per
    user and movie, so the catalog size bounds the work per user.

    There are ``k`` times as many contributions as ratings, so they are generated, summed and reduced to the top
    ``n`` within the user's partition, without a shuffle. To allow this, each rated movie also emits a marker row
    for itself, which excludes it from the candidates without an anti-join.
    """
    num_partitions = max(
        num_cores(ratings), math.ceil(ratings.count() * (k + 1) / OFFERS_PER_TASK)
    )
    with cached(
        _mean_ratings(ratings).repartition(num_partitions, "user_id")
    ) as mean_ratings:
        rated_marker = "array(struct(source_id AS movie_id, double(NULL) AS total))"
        contributions = _join_nearest_neighbours(
            mean_ratings, k, num_partitions
        ).selectExpr(
            "user_id",
            "source_id",
            "mean",
            f"inline(concat({rated_marker}, coalesce(nearest, array())))",
        )
        scores = contributions.groupBy(*USER_MOVIE_KEY).agg(
            round_to_six_decimals("sum(mean * total)").alias("score"),
            count("*").alias("num_sources"),
            min_by(
                "source_id", struct(-round_to_six_decimals("mean * total"), "source_id")
            ).alias("because_movie_id"),
            expr("bool_or(movie_id = source_id) AS rated"),
        )
        candidates = scores.filter("NOT rated").drop("rated")
        top_recs = top_k_per_group(
            candidates, ["user_id"], [desc("score"), "movie_id"], n
        )
        return materialize(
            top_recs.select("user_id", "list_rank", *candidates.columns[1:])
        )


def _mean_ratings(ratings: DataFrame) -> DataFrame:
    return (
        drop_incomplete_ratings(ratings)
        .groupBy(*USER_MOVIE_KEY)
        .agg(avg("rating").alias("mean"))
    )


def _join_nearest_neighbours(
    mean_ratings: DataFrame, k: int, num_partitions: int
) -> DataFrame:
    """Join each rated movie, as ``source_id``, to its ``nearest`` neighbours, keeping the partitioning by user."""
    neighbours = _find_cosine_neighbours(mean_ratings, k).filter(
        round_to_six_decimals("total") > 0
    )
    nearest_agg = collect_list(struct("movie_id", "total")).alias("nearest")
    neighbour_lists = materialize(neighbours.groupBy("source_id").agg(nearest_agg))
    sources = mean_ratings.withColumnRenamed("movie_id", "source_id")
    if fits_broadcast(neighbour_lists):
        return sources.join(broadcast(neighbour_lists), "source_id", "left")
    return join_dimensions(sources, {"source_id": neighbour_lists}, "left").repartition(
        num_partitions, "user_id"
    )


def _find_cosine_neighbours(mean_ratings: DataFrame, k: int) -> DataFrame:
    norms = (
        mean_ratings.groupBy("movie_id")
        .agg(expr("sqrt(sum(mean * mean)) AS norm"))
        .filter("norm > 0")
    )
    with_norms = join_dimensions(mean_ratings, {"movie_id": materialize(norms)})
    return find_top_neighbours(
        with_norms.selectExpr(*USER_MOVIE_KEY, "mean / norm AS value"), k, cosine=True
    )


def find_top_neighbours(entries: DataFrame, k: int, cosine: bool) -> DataFrame:
    """Return each movie's top ``k`` neighbours in ``entries``, which has one ``value`` per user and movie.

    With ``cosine``, neighbours are ranked by ``total``, the dot product of both movies' values over shared users.
    Otherwise they are ranked by ``shared_users``, and ``total`` is the sum of the neighbour's values.

    If ``entries`` has an ``is_source`` column, neighbours are computed only for the flagged movies.
    When there are fewer shards than cores, each shard is also split into stripes of source movies.
    """
    user_rows = checkpoint(collect_user_rows(entries))
    num_entries, num_products = user_rows.selectExpr(
        "sum(size(value))", "sum(pow(size(value), 2))"
    ).first()
    num_tasks = min(
        num_cores(user_rows), math.ceil((num_products or 1) / MIN_TASK_PRODUCTS)
    )
    num_shards = math.ceil((num_entries or 1) / MAX_SHARD_ENTRIES)
    num_stripes = max(1, num_tasks // num_shards)
    num_shards = max(num_shards, num_tasks // num_stripes)
    replicated = user_rows.selectExpr(
        "*", f"explode(sequence(0, {num_stripes - 1})) AS stripe"
    )
    partitioned = replicated.repartitionById(
        num_shards * num_stripes,
        expr(f"pmod(hash(user_id), {num_shards}) * {num_stripes} + stripe"),
    )
    schema = "source_id bigint, audience bigint, list_rank int, movie_id bigint, shared_users bigint, total double"
    if num_shards == 1:
        return partitioned.mapInArrow(
            partial(kernel.rank_shard, stripes=num_stripes, k=k, cosine=cosine), schema
        )
    compute_partial_sums = partial(
        kernel.partial_sums, stripes=num_stripes, cosine=cosine
    )
    partial_sums = partitioned.mapInArrow(
        compute_partial_sums, "source_id bigint, payload binary"
    )
    rank_neighbours = partial(kernel.rank_partial_sums, k=k, cosine=cosine)

    # A row can span the whole catalog, so pass Python one source's rows at a time instead of full batches.
    def rank_source_neighbours(batches: Batches) -> Batches:
        return rank_neighbours(batches)

    return partial_sums.groupBy("source_id").applyInArrow(
        rank_source_neighbours, schema
    )
