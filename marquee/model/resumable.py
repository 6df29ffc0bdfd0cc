"""Checkpointed training that can resume after an interruption.

Checkpoints are stored in a directory named after a fingerprint of the input and settings. A rerun with the
same input and settings resumes from it, and no other run can reuse it by mistake.
"""

import hashlib
import logging
from dataclasses import replace

from pyspark.sql import DataFrame

from marquee.model.factors import FactorModel, vector_length
from marquee.model.matrix import AlsSettings, RatingMatrix
from marquee.model.training import iter_checkpoints, train_als
from marquee.operators.splits import drop_incomplete_ratings
from marquee.plans.joins import join_dimensions
from marquee.sources import storage

log = logging.getLogger(__name__)


def get_checkpoint_dir(base_dir: str, settings: AlsSettings, *tables: DataFrame) -> str:
    """Return the checkpoint directory under ``base_dir`` for these settings and tables, independent of row order."""
    checksum_exprs = ["count(*)", "sum(CAST(xxhash64(*) AS decimal(20)))"]
    checksums = [tuple(table.selectExpr(*checksum_exprs).first()) for table in tables]
    return storage.join(
        base_dir, hashlib.sha256(repr((settings, checksums)).encode()).hexdigest()[:16]
    )


def load_or_train(
    ratings: DataFrame, settings: AlsSettings, model_dir: str
) -> FactorModel:
    """Load the committed model from ``model_dir``, or train and commit one if none exists."""
    spark = ratings.sparkSession
    if storage.is_committed(spark, model_dir):
        log.info("Going on from the finished fit in %s", model_dir)
        return FactorModel.load(spark, model_dir)
    model = train_als(ratings, settings, model_dir)
    storage.commit(spark, model_dir)
    return model


def refit_als(
    ratings: DataFrame,
    initial_factors: DataFrame,
    settings: AlsSettings,
    model_dir: str,
) -> FactorModel:
    """Warm-start ALS from ``initial_factors`` on the ratings of those movies, and save the model to ``model_dir``.

    Each iteration solves for user factors and then movie factors, so the result is deterministic.
    The rank is inferred from ``initial_factors``. The movie factors are the entire training state and are
    checkpointed at full precision every few iterations.
    """
    spark = ratings.sparkSession
    if storage.is_committed(spark, model_dir):
        return FactorModel.load(spark, model_dir)
    settings = replace(settings, rank=vector_length(initial_factors) or settings.rank)
    train = join_dimensions(
        drop_incomplete_ratings(ratings),
        {"movie_id": initial_factors.select("movie_id")},
    )
    iterations_dir = storage.join(model_dir, "iterations")
    completed_iters = max(
        map(int, storage.iter_committed_subfolders(spark, iterations_dir)), default=0
    )
    if completed_iters:
        log.info(
            "Going on after iteration %d of the fit in %s", completed_iters, model_dir
        )
        initial_factors = spark.read.parquet(
            storage.join(iterations_dir, str(completed_iters))
        )
    with RatingMatrix(train, settings, dtype="float64") as matrix:
        states = {completed_iters: matrix.inboxes_from(initial_factors)}
        max_iter = settings.max_iter
        for iteration, state in iter_checkpoints(
            matrix, settings, [max_iter - 1], states[completed_iters], completed_iters
        ):
            states[iteration] = state
            if iteration < max_iter:
                checkpoint_path = storage.join(iterations_dir, str(iteration))
                matrix.movie_factors(state).write.mode("overwrite").parquet(
                    checkpoint_path
                )
                storage.commit(spark, checkpoint_path)
        users = matrix.user_factors(states[max_iter - 1], settings)
        movies = matrix.movie_factors(states[max_iter])
        model = FactorModel(users, movies).save(model_dir)
    storage.commit(spark, model_dir)
    return model
