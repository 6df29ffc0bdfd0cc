"""Jobs that split the ratings, fit a model and save it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marquee.functions.vectors import norm
from marquee.inputs import InputTables
from marquee.kernels.matching import FLOAT_DOT
from marquee.model import baselines, evaluation, recommend, resumable, training
from marquee.model.matrix import AlsSettings
from marquee.operators import splits
from marquee.operators.lists import LIST_LENGTH
from marquee.operators.splits import TRAIN_FRACTION
from marquee.plans.parallel import run_concurrently
from marquee.plans.workspace import resolve_output_folder
from marquee.sources import storage
from marquee.sources.results import write_csv
from marquee.sources.tables import write_tables
from marquee.sources.versioned import VersionedTable


def unseen_lists_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the recommendations table maintained by :func:`retrain_and_recommend_unseen`."""
    schema = "user_id bigint, list_rank int, movie_id bigint, predicted_rating float"
    return VersionedTable(spark, storage.join(output_dir, "unseen_lists"), schema)


def random_split_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Randomly split all ratings, write the ``train`` and ``test`` tables, and report their sizes."""
    train, test = splits.random_split(
        InputTables(spark, data_dir).ratings, train_fraction
    )
    split_tables = write_tables(
        {"train": train, "test": test},
        resolve_output_folder(spark, output_dir, "split"),
    )
    return splits.split_summary(splits.union_splits(**split_tables))


def train_factor_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Fit an ALS model on the training split and return its factor vectors.

    The factors are saved as ``user_factors`` and ``movie_factors``, the format other jobs load a model from.
    """
    train, _ = splits.train_test_split(InputTables(spark, data_dir).ratings)
    return training.train_als(
        train, settings, resolve_output_folder(spark, output_dir, "model")
    ).vectors()


def bias_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    iterations: int = 10,
    damping: float = 10.0,
) -> DataFrame:
    """Fit user and movie biases relative to the global mean rating and write test metrics to ``bias_metrics``."""
    train, test = splits.train_test_split(InputTables(spark, data_dir).ratings)
    model = baselines.fit_biases(train, iterations, damping)
    metrics = evaluation.regression_metrics(model.predict(test))
    write_csv(
        metrics, resolve_output_folder(spark, output_dir, "biases"), "bias_metrics"
    )
    return model.offsets()


def retrain_and_recommend_unseen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AlsSettings = AlsSettings(),
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Retrain on all ratings and publish each user's top ``n`` catalogued movies that they have not rated.

    The factors are saved under ``fits``; ``training_metrics`` records their path and training error. If a run
    is interrupted after training, a rerun on the same ratings reuses the saved model.
    """
    output_dir = resolve_output_folder(spark, output_dir, "retraining")
    inputs = InputTables(spark, data_dir)
    ratings = splits.drop_incomplete_ratings(inputs.ratings)
    checkpoint_dir = resumable.get_checkpoint_dir(
        storage.join(output_dir, "fits"), settings, ratings
    )
    model = resumable.load_or_train(ratings, settings, checkpoint_dir)
    metrics = evaluation.regression_metrics(model.predict(ratings)).withColumn(
        "model_folder", lit(checkpoint_dir)
    )
    recs = recommend.recommend_for_users(
        model, n, among=inputs.catalog, seen=ratings, score=FLOAT_DOT
    )
    table = unseen_lists_table(spark, output_dir)
    run_concurrently(
        [
            lambda: table.replace(recs),
            lambda: write_csv(metrics, output_dir, "training_metrics"),
        ]
    )
    return table.read()


def warm_start_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Warm-start ALS from the stored movie factors and return the norm and RMSE of each new factor vector.

    The factors are saved under ``fits``. An interrupted run resumes from the last checkpointed iteration.
    """
    output_dir = resolve_output_folder(spark, output_dir, "refit")
    inputs = InputTables(spark, data_dir)
    ratings = splits.drop_incomplete_ratings(inputs.ratings)
    initial_factors = inputs.table("movie_factors")
    checkpoint_dir = resumable.get_checkpoint_dir(
        storage.join(output_dir, "fits"), settings, ratings, initial_factors
    )
    model = resumable.refit_als(ratings, initial_factors, settings, checkpoint_dir)
    norms = model.vectors().select(
        "kind", "id", "num_ratings", norm("features", model.rank).alias("vector_norm")
    )
    return norms.join(evaluation.error_by_id(ratings, model), ["kind", "id"])
