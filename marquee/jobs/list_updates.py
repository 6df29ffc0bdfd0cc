"""Incrementally update user factors and recommendations between training runs, only for users with new ratings."""

from pyspark.sql import DataFrame, SparkSession

from marquee.inputs import InputTables
from marquee.jobs import ingest
from marquee.kernels.matching import ROUNDED_DOT
from marquee.model import recommend, training
from marquee.model.factors import FactorModel
from marquee.model.matrix import AlsSettings
from marquee.operators import lists, quality
from marquee.operators.lists import LIST_LENGTH
from marquee.plans.parallel import run_concurrently
from marquee.plans.workspace import Scratch, materialize, resolve_output_folder
from marquee.sources import storage
from marquee.sources.delimited import RATING_FORMAT, read_delivered_lines
from marquee.sources.versioned import BUCKETS, KeyedTable


def user_vectors_table(
    spark: SparkSession, output_dir: str, buckets: int = BUCKETS
) -> KeyedTable:
    """Return the table of current user factors maintained by :func:`update_lists_from_deliveries`."""
    schema = "user_id bigint, features array<float>"
    return KeyedTable(
        spark, storage.join(output_dir, "user_vectors"), schema, ["user_id"], buckets
    )


def updated_lists(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current recommendations for all users as ``user_id, movie_id, predicted_rating``."""
    explode_expr = "inline(arrays_zip(movie_id, predicted_rating))"
    return (
        _lists_table(spark, output_dir, BUCKETS)
        .read()
        .selectExpr("user_id", explode_expr)
    )


def update_lists_from_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n: int = LIST_LENGTH,
    reg_param: float = AlsSettings.reg_param,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Update factors and recommendations for users in the delivered ratings; return the new recommendations.

    The delivery is merged into the current ratings. Each affected user's factors are then solved from all their
    current ratings with the stored movie factors held fixed, and used to recommend unseen movies. Other users are
    unchanged. The result does not depend on how deliveries are batched, and an interrupted run is safe to rerun.
    """
    output_dir = resolve_output_folder(spark, output_dir, "list-updates")
    inputs = InputTables(spark, data_dir)
    ingest.merge_rating_deliveries(spark, data_dir, output_dir, buckets)
    delivered_ratings = quality.parse_valid_ratings(
        read_delivered_lines(spark, data_dir, RATING_FORMAT)
    )
    with Scratch(spark) as scratch:
        affected_users = scratch.store(delivered_ratings.select("user_id").distinct())
        ratings = scratch.store(
            ingest.current_ratings_table(spark, output_dir).read_matching(
                affected_users
            )
        )
        factors = scratch.store(
            training.solve_user_factors(ratings, inputs.model, reg_param)
        )
        model = FactorModel(factors, inputs.model.movie_factors)
        recs = recommend.recommend_for_users(
            model, n, among=inputs.catalog, seen=ratings, score=ROUNDED_DOT
        )
        new_recs = materialize(
            recs.join(factors.select("user_id", "num_ratings"), "user_id")
        )
        # Left join so that a user who has rated every movie gets an empty list.
        new_lists = factors.select("user_id").join(
            _collect_user_lists(new_recs), "user_id", "left"
        )
        stored_lists = _collect_user_lists(lists.rank_recs(inputs.stored_recs))
        run_concurrently(
            [
                lambda: _upsert_table(
                    user_vectors_table(spark, output_dir, buckets),
                    inputs.model.user_factors,
                    factors,
                ),
                lambda: _upsert_table(
                    _lists_table(spark, output_dir, buckets), stored_lists, new_lists
                ),
            ]
        )
    return new_recs


def _lists_table(spark: SparkSession, output_dir: str, buckets: int) -> KeyedTable:
    """Return the recommendations table, which has one row per user so that an upsert replaces the entire list."""
    schema = "user_id bigint, movie_id array<bigint>, predicted_rating array<double>"
    return KeyedTable(
        spark, storage.join(output_dir, "updated_lists"), schema, ["user_id"], buckets
    )


def _collect_user_lists(ranked_recs: DataFrame) -> DataFrame:
    return lists.nest_recs(ranked_recs).select(
        "user_id", "recommendations.movie_id", "recommendations.predicted_rating"
    )


def _upsert_table(table: KeyedTable, initial: DataFrame, updates: DataFrame) -> None:
    if table.last_version() is None:
        table.replace(initial)
    table.upsert(updates)
