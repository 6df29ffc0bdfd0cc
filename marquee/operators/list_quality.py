"""Quality metrics for recommendation lists, including comparisons with actual ratings."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit

from marquee.functions.vectors import is_nonzero_vector, norm, round_to_six_decimals
from marquee.model.factors import vector_length
from marquee.operators.lists import LIST_LENGTH, user_top_recs
from marquee.plans.joins import join_dimensions
from marquee.plans.ranking import top_k_rows
from marquee.plans.totals import share_pct
from marquee.schemas import USER_MOVIE_KEY

LIKED_RATING = 4


def count_recs_by_genre(top_recs: DataFrame) -> DataFrame:
    """Count recommendations per user and primary genre."""
    return top_recs.groupBy("user_id", "primary_genre").agg(
        count("*").alias("num_movies")
    )


def genre_coverage(
    recs: DataFrame, catalog: DataFrame, genre_stats: DataFrame, k: int = 12
) -> DataFrame:
    """Return recommendation and rating counts for the ``k`` most recommended genres that occur in the ratings."""
    by_genre = (
        _count_recs_per_movie(recs).join(catalog, "movie_id").groupBy("primary_genre")
    )
    rec_counts = by_genre.agg(F.sum("rec_count").alias("rec_count"))
    rating_counts = genre_stats.selectExpr(
        "primary_genre", "total_ratings AS act_count"
    )
    return top_k_rows(
        rec_counts.join(rating_counts, "primary_genre"),
        [desc("rec_count"), "primary_genre"],
        k,
    )


def compute_movie_exposure(
    recs: DataFrame, catalog: DataFrame, movie_totals: DataFrame
) -> DataFrame:
    """Compute each catalog movie's share of recommendations, its share of ratings, and their ratio."""
    counts = (
        catalog.select("movie_id", "title")
        .join(_count_recs_per_movie(recs), "movie_id", "left")
        .join(movie_totals.select("movie_id", "num_ratings"), "movie_id", "left")
        .fillna(0, ["rec_count", "num_ratings"])
    )
    share_cols = {
        "rec_pct": share_pct(counts, "rec_count"),
        "rating_pct": share_pct(counts, "num_ratings"),
    }
    return counts.withColumns(share_cols).selectExpr(
        "*", "try_divide(rec_pct, rating_pct) AS exposure_ratio"
    )


def summarize_already_rated(recs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count each user's already-rated recommendations and find their highest-scoring unrated one."""
    rated_pairs = (
        ratings.select(*USER_MOVIE_KEY).distinct().withColumn("seen", lit(True))
    )
    best_unseen_expr = "min_by(movie_id, struct(-predicted_rating, movie_id)) FILTER (WHERE seen IS NULL)"
    return (
        recs.join(rated_pairs, USER_MOVIE_KEY, "left")
        .groupBy("user_id")
        .agg(
            expr("count(*) AS num_listed"),
            expr("count(seen) AS num_rated"),
            expr(f"{best_unseen_expr} AS best_unseen_movie_id"),
        )
    )


def compute_ranking_metrics(
    recs: DataFrame, held_out: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute mean precision, recall, hit rate and NDCG at ``k`` over users who liked a held-out movie."""
    relevant = (
        held_out.filter(f"rating >= {LIKED_RATING}").select(*USER_MOVIE_KEY).distinct()
    )
    ranked_recs = user_top_recs(recs, n=k).select(*USER_MOVIE_KEY, "list_rank")
    user_metrics = (
        relevant.join(ranked_recs, USER_MOVIE_KEY, "left")
        .groupBy("user_id")
        .agg(
            expr("count(*) AS liked"),
            expr("count(list_rank) AS hits"),
            expr("coalesce(sum(1 / log2(list_rank + 1)), 0) AS gain"),
        )
    )
    ideal_dcgs = ", ".join(
        f"{dcg}D" for dcg in accumulate(1 / math.log2(i + 2) for i in range(k))
    )
    return user_metrics.selectExpr(
        "count(*) AS num_users",
        f"avg(hits / {k}) AS precision_at_{k}",
        f"avg(hits / liked) AS recall_at_{k}",
        "avg(sign(hits)) AS hit_rate",
        f"avg(gain / element_at(array({ideal_dcgs}), int(least(liked, {k})))) AS ndcg_at_{k}",
    )


def _count_recs_per_movie(recs: DataFrame) -> DataFrame:
    return recs.groupBy("movie_id").agg(count("*").alias("rec_count"))


def compute_intra_list_diversity(
    recs: DataFrame, movie_factors: DataFrame
) -> DataFrame:
    """Compute each list's mean pairwise cosine similarity and its diversity (1 minus that mean).

    Only movies with a non-zero vector are compared. Pairs are never generated, because the squared norm of a
    sum of n unit vectors is n plus twice the sum of their pairwise cosines.
    """
    rank = vector_length(movie_factors) or 1
    vectors = movie_factors.filter(is_nonzero_vector("features")).withColumn(
        "length", norm("features", rank)
    )
    squared_norm = " + ".join(
        f"pow(sum(features[{i}] / length), 2)" for i in range(rank)
    )
    agg_exprs = [
        "count(*) AS num_listed",
        "count(length) AS num_compared",
        f"{squared_norm} AS squared",
    ]
    list_stats = (
        join_dimensions(recs, {"movie_id": vectors}, "left")
        .groupBy("user_id")
        .agg(*map(expr, agg_exprs))
    )
    mean_expr = "try_divide(squared - num_compared, num_compared * (num_compared - 1))"
    metrics = {
        "avg_similarity": round_to_six_decimals(mean_expr),
        "diversity": round_to_six_decimals(f"1 - {mean_expr}"),
    }
    return list_stats.withColumns(metrics).drop("squared")
