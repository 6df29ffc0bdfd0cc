"""Factor model training with alternating least squares (Zhou et al., 2008).

The objective is the same as MLlib's ``ALS``, and the tests check that both reach the same accuracy.
MLlib is not used because it supports only 32-bit ids, keeps all ratings of a user or movie in one task,
and offers neither warm starts nor access to intermediate iterations.
"""

import logging
from collections.abc import Container, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from marquee.model.factors import FactorModel
from marquee.model.matrix import AlsSettings, RatingMatrix
from marquee.operators.splits import drop_incomplete_ratings
from marquee.plans.joins import join_dimensions
from marquee.plans.totals import union_by_name
from marquee.plans.workspace import checkpoint, make_unique_path

log = logging.getLogger(__name__)

# At most this many iterations are recomputed after an executor failure.
CHECKPOINT_EVERY = 5


def train_als(
    train: DataFrame, settings: AlsSettings = AlsSettings(), folder: str | None = None
) -> FactorModel:
    """Fit a model to the complete rows of ``train`` and save it to ``folder`` (default: the shared workspace).

    Random initialisation depends only on the seed and the ids, not on partitioning.
    """
    with RatingMatrix(drop_incomplete_ratings(train), settings) as matrix:
        block_factors = fit_final_state(matrix, settings)
        model = FactorModel(
            matrix.user_factors(block_factors, settings),
            matrix.movie_factors(block_factors),
        )
        return model.in_single_precision().save(
            folder or make_unique_path(train.sparkSession, "model")
        )


def iter_checkpoints(
    matrix: RatingMatrix,
    settings: AlsSettings,
    also_at: Container[int] = (),
    start: DataFrame | None = None,
    completed_iters: int = 0,
) -> Iterator[tuple[int, DataFrame]]:
    """Run ALS, yielding the iteration number and block factors at each checkpoint.

    Checkpoints are taken every ``CHECKPOINT_EVERY`` iterations, at the last one, and at those in ``also_at``.
    Training is initialised randomly, or resumes from the block factors ``start`` after ``completed_iters`` iterations.
    """
    block_factors = start
    for iteration in range(completed_iters + 1, settings.max_iter + 1):
        block_factors = matrix.iterate(block_factors, settings)
        if (
            iteration % CHECKPOINT_EVERY == 0
            or iteration == settings.max_iter
            or iteration in also_at
        ):
            block_factors = checkpoint(block_factors)
            log.info(
                "Finished iteration %d of %d at rank %d",
                iteration,
                settings.max_iter,
                settings.rank,
            )
            yield iteration, block_factors


def fit_final_state(matrix: RatingMatrix, settings: AlsSettings) -> DataFrame:
    """Run ALS from a random initialisation and return the final block factors."""
    return dict(iter_checkpoints(matrix, settings))[settings.max_iter]


def compute_learning_curve(
    ratings: DataFrame, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Compute the training and test RMSE after each iteration of a single training run.

    ``ratings`` must be complete and have a boolean ``held_out`` column. Test rows are scored only if their user
    and movie both appear in the training set.
    """
    with RatingMatrix(ratings, settings) as matrix:
        checkpoints = iter_checkpoints(
            matrix, settings, also_at=range(settings.max_iter)
        )
        history = union_by_name(
            *(
                state.withColumn("iteration", lit(iteration))
                for iteration, state in checkpoints
            )
        )
        return checkpoint(
            compute_rmse_by_iteration(matrix, history, settings).orderBy("iteration")
        )


def compute_rmse_by_iteration(
    matrix: RatingMatrix, history: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Compute training and held-out row counts and RMSE for each ``iteration`` of block factors in ``history``."""
    splits = {"train": "NOT held_out", "test": "held_out"}
    agg_exprs = [
        f"sum(num_rows) FILTER (WHERE {cond}) AS {split}_rows"
        for split, cond in splits.items()
    ]
    agg_exprs += [
        f"sum(squared_error) FILTER (WHERE {cond}) AS {split}_error"
        for split, cond in splits.items()
    ]
    totals = (
        matrix.errors(history, settings).groupBy("iteration").agg(*map(expr, agg_exprs))
    )
    rmse_exprs = [
        f"sqrt(try_divide({split}_error, {split}_rows)) AS {split}_rmse"
        for split in splits
    ]
    return totals.selectExpr("iteration", "train_rows", "test_rows", *rmse_exprs)


def fold_in_users(
    ratings: DataFrame, model: FactorModel, reg_param: float = 0.1
) -> DataFrame:
    """Compute factors for users missing from ``model``, using :func:`solve_user_factors`."""
    known_users = {
        "user_id": model.user_factors.selectExpr("user_id", "true AS known_user")
    }
    return solve_user_factors(
        join_dimensions(drop_incomplete_ratings(ratings), known_users, "left").filter(
            "known_user IS NULL"
        ),
        model,
        reg_param,
    )


def solve_user_factors(
    ratings: DataFrame, model: FactorModel, reg_param: float = 0.1
) -> DataFrame:
    """Compute factors for the users in ``ratings`` from their ratings of movies in ``model``.

    Runs half an ALS iteration with the movie factors held fixed and returns ``user_id, num_ratings, features``.
    """
    matched_ratings = join_dimensions(
        drop_incomplete_ratings(ratings),
        {"movie_id": model.movie_factors.select("movie_id")},
    )
    settings = AlsSettings(rank=model.rank, reg_param=reg_param)
    matrix = RatingMatrix(matched_ratings, settings)
    return matrix.user_factors(matrix.inboxes_from(model.movie_factors), settings)
