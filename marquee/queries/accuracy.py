"""Queries that predict ratings and evaluate prediction accuracy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marquee.inputs import InputTables
from marquee.model import baselines, evaluation, training, tuning
from marquee.model.matrix import AlsSettings
from marquee.operators.splits import (
    RATING_COLUMNS,
    TRAIN_FRACTION,
    drop_incomplete_ratings,
    is_train_row,
    temporal_split,
    train_test_split,
)
from marquee.sql_terms import CATALOG, PREDICTIONS, SPLIT

_COMPLETE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"
_TRAIN_MEAN = f"(SELECT avg(rating) FROM {SPLIT} WHERE side = 'train')"


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every rating whose user and movie are known to the stored model.

    The actual rating is returned alongside the prediction for row-level error analysis.
    """
    inputs = InputTables(spark, data_dir)
    return inputs.model.predict(inputs.ratings.select(*RATING_COLUMNS))


PREDICT_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, prediction FROM {PREDICTIONS} WHERE prediction IS NOT NULL"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's RMSE, MAE and R2 over all ratings it can score.

    ``num_dropped`` counts the ratings it cannot score. A negative R2 means it is worse than predicting the mean.
    """
    inputs = InputTables(spark, data_dir)
    predictions = inputs.model.predict(
        drop_incomplete_ratings(inputs.ratings), keep_cold=True
    )
    return evaluation.regression_metrics(predictions)


REGRESSION_METRICS_SQL = f"""
SELECT count(prediction) AS num_scored, count(*) - count(prediction) AS num_dropped,
       sqrt(avg((prediction - rating) ** 2)) AS rmse, avg(abs(prediction - rating)) AS mae,
       1 - avg((prediction - rating) ** 2) / nullif(var_pop(rating) FILTER (prediction IS NOT NULL), 0) AS r2
FROM {PREDICTIONS} WHERE {_COMPLETE}"""


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's error by primary genre and user activity level.

    A positive ``mean_error`` means the model overpredicts for that segment.
    """
    inputs = InputTables(spark, data_dir)
    return evaluation.error_by_segment(inputs.ratings, inputs.model, inputs.catalog)


ERROR_BY_SEGMENT_SQL = f"""
WITH errors AS (
    SELECT primary_genre AS genre, prediction - rating AS miss,
           CASE WHEN n < 20 THEN 'light' WHEN n < 100 THEN 'medium' ELSE 'heavy' END AS band
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM {PREDICTIONS} WHERE {_COMPLETE})
    JOIN {CATALOG} USING (movie_id)
    WHERE prediction IS NOT NULL)
SELECT coalesce(genre, 'All') AS primary_genre, coalesce(band, 'All') AS activity, count(*) AS num_scored,
       avg(miss) AS mean_error, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM errors GROUP BY CUBE (genre, band) HAVING count(*) > 0"""


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the split's ratings by status: training, scorable or cold-start.

    Test metrics exclude cold-start users and movies. This report shows how much of the test set is affected.
    """
    return evaluation.cold_start_report(
        *train_test_split(InputTables(spark, data_dir).ratings)
    )


COLD_START_REPORT_SQL = f"""
WITH marked AS (
    SELECT *, bool_or(side = 'train') OVER (PARTITION BY user_id) AS warm_user,
           bool_or(side = 'train') OVER (PARTITION BY movie_id) AS warm_movie
    FROM {SPLIT}),
classed AS (
    SELECT *, CASE WHEN side = 'train' THEN 'train' WHEN warm_user AND warm_movie THEN 'scorable'
                   WHEN warm_movie THEN 'cold_user' WHEN warm_user THEN 'cold_movie'
                   ELSE 'cold_both' END AS status
    FROM marked)
SELECT status, count(rating) AS num_rows, count(DISTINCT user_id) AS num_users,
       count(DISTINCT movie_id) AS num_movies,
       100 * count(rating) / nullif(sum(count(rating)) OVER (), 0) AS share_pct
FROM (VALUES ('train'), ('scorable'), ('cold_user'), ('cold_movie'), ('cold_both')) AS statuses (status)
LEFT JOIN classed USING (status) GROUP BY status"""


def baseline_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings with seeded uniform random values, as the weakest baseline.

    Predictions are whole-star ratings and are deterministic across runs.
    """
    _, test = train_test_split(InputTables(spark, data_dir).ratings)
    return baselines.baseline_random(test)


def baseline_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings with the global mean training rating.

    The mean is the constant that minimizes squared error on the training set, so a model must beat this baseline.
    """
    return baselines.baseline_global_mean(
        *train_test_split(InputTables(spark, data_dir).ratings)
    )


BASELINE_GLOBAL_MEAN_SQL = f"""
SELECT user_id, movie_id, rating, {_TRAIN_MEAN} AS prediction FROM {SPLIT} WHERE side = 'test'"""


def baseline_user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings with each user's mean training rating.

    This captures per-user rating bias but not movie preferences.
    """
    return baselines.baseline_user_mean(
        *train_test_split(InputTables(spark, data_dir).ratings)
    )


BASELINE_USER_MEAN_SQL = f"""
SELECT user_id, movie_id, rating, coalesce(own, {_TRAIN_MEAN}) AS prediction, own IS NULL AS used_fallback
FROM {SPLIT}
LEFT JOIN (SELECT user_id, avg(rating) AS own FROM {SPLIT} WHERE side = 'train' GROUP BY 1) USING (user_id)
WHERE side = 'test'"""


def holdout_predictions(
    spark: SparkSession, data_dir: str, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Train a new model and predict the held-out ratings, dropping cold-start users and movies.

    The model is fit on the training set only and is not saved.
    """
    train, test = train_test_split(InputTables(spark, data_dir).ratings)
    predictions = training.train_als(train, settings).predict(test)
    return predictions.selectExpr(*RATING_COLUMNS, "float(prediction) AS prediction")


def temporal_holdout_metrics(
    spark: SparkSession,
    data_dir: str,
    train_fraction: float = TRAIN_FRACTION,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train a model on ratings up to a ``cutoff`` time and evaluate it on later ratings.

    This mirrors production use, so it gives a more realistic error estimate than a random split.
    """
    train, test, cutoff = temporal_split(
        InputTables(spark, data_dir).ratings, train_fraction
    )
    metrics = evaluation.holdout_metrics(
        training.train_als(train, settings), train, test
    )
    return metrics.select(lit(cutoff).cast("bigint").alias("cutoff"), "*")


def model_comparison(
    spark: SparkSession, data_dir: str, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Compare a newly trained model with the three baselines on the same held-out rows.

    Deltas are relative to the global mean baseline, so a negative delta is an improvement.
    """
    train, test = train_test_split(InputTables(spark, data_dir).ratings)
    return evaluation.model_comparison(training.train_als(train, settings), train, test)


def learning_curve(
    spark: SparkSession, data_dir: str, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Compute the training and test error after each training iteration.

    Once the test error plateaus, further iterations only add runtime.
    """
    ratings = drop_incomplete_ratings(InputTables(spark, data_dir).ratings).withColumn(
        "held_out", ~is_train_row()
    )
    return training.compute_learning_curve(ratings, settings)


def tune_factor_model(
    spark: SparkSession,
    data_dir: str,
    ranks: Sequence[int] = (10, 20),
    reg_params: Sequence[float] = (0.1, 0.2),
) -> DataFrame:
    """Grid search over rank and regularization, validating on 20% of the training set. The test set is not used.

    Returns one row per combination, with ``is_best`` marking the one to train with.
    """
    train, _ = train_test_split(InputTables(spark, data_dir).ratings)
    return tuning.tune_als(
        train.withColumn("held_out", ~is_train_row(TRAIN_FRACTION**2)),
        ranks,
        reg_params,
    )
