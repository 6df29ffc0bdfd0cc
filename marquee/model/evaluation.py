"""Metrics and reports for evaluating rating predictions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, explode, expr, get, lit, when

from marquee.functions.aggregates import error_metrics, error_sums
from marquee.model.baselines import (
    baseline_global_mean,
    baseline_random,
    baseline_user_mean,
)
from marquee.model.factors import FactorModel
from marquee.model.matrix import AlsSettings
from marquee.operators.activity import unpivot_user_and_movie_ids
from marquee.operators.catalog import join_movie_details
from marquee.operators.splits import TRAIN, drop_incomplete_ratings
from marquee.plans.joins import join_dimensions
from marquee.plans.totals import merge_single_rows, union_by_name
from marquee.plans.workspace import materialize
from marquee.schemas import ALL

# Minimum rating counts for the medium and heavy user activity levels.
MEDIUM_ACTIVITY = 20
HEAVY_ACTIVITY = 100

TEST_STATUSES = ("scorable", "cold_user", "cold_movie", "cold_both")


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """Compute RMSE, MAE and R2 in one pass. Null predictions are excluded and counted in ``num_dropped``."""
    counts = [
        expr("count(prediction) AS num_scored"),
        expr("count(*) - count(prediction) AS num_dropped"),
    ]
    return predictions.agg(*counts, *error_metrics())


def with_errors(rows: DataFrame, model: FactorModel) -> DataFrame:
    """Add an ``error`` column (prediction minus rating), which is null for rows the model cannot score."""
    return model.predict(rows, keep_cold=True).selectExpr(
        *rows.columns, "prediction - rating AS error"
    )


def error_by_segment(
    ratings: DataFrame, model: FactorModel, catalog: DataFrame
) -> DataFrame:
    """Compute error metrics by primary genre and user activity level, with totals labelled ``All``.

    Errors are pre-aggregated by user and genre. Activity is computed in the same pass and counts all of a
    user's complete ratings, including those that cannot be scored.
    """
    genre_ratings = join_movie_details(
        drop_incomplete_ratings(ratings), catalog, "primary_genre", how="left"
    )
    error_totals = (
        with_errors(genre_ratings, model)
        .groupBy("user_id", "primary_genre")
        .agg(*error_sums())
    )
    count = F.sum("num_rows").over(Window.partitionBy("user_id"))
    activity = (
        when(count < MEDIUM_ACTIVITY, "light")
        .when(count < HEAVY_ACTIVITY, "medium")
        .otherwise("heavy")
    )
    segments = (
        error_totals.withColumn("activity", activity)
        .filter("primary_genre IS NOT NULL AND num_scored > 0")
        .cube("primary_genre", "activity")
        .agg(
            expr("sum(num_scored) AS num_scored"),
            expr("sum(error_sum) / sum(num_scored) AS mean_error"),
            expr("sqrt(sum(squared_error_sum) / sum(num_scored)) AS rmse"),
            expr("sum(absolute_error_sum) / sum(num_scored) AS mae"),
        )
    )
    return segments.fillna(ALL, ["primary_genre", "activity"])


def error_by_id(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Compute the RMSE of the scored rows for each user and movie, keyed by ``kind`` and ``id``."""
    errors = model.predict(drop_incomplete_ratings(ratings)).selectExpr(
        "*", "pow(prediction - rating, 2) AS squared"
    )
    return (
        unpivot_user_and_movie_ids(errors)
        .groupBy("kind", "id")
        .agg(expr("sqrt(avg(squared)) AS rmse"))
    )


def cold_start_report(train: DataFrame, test: DataFrame) -> DataFrame:
    """Summarise a train/test split by row status: training, scorable, or cold-start user, movie or both."""
    train_ids = materialize(
        unpivot_user_and_movie_ids(train).groupBy("kind", "id").count()
    )
    known_ids = {
        f"{kind}_id": train_ids.filter(f"kind = '{kind}'").selectExpr(
            f"id AS {kind}_id", f"true AS warm_{kind}"
        )
        for kind in ("user", "movie")
    }
    status_index = expr("int(warm_user IS NULL) + 2 * int(warm_movie IS NULL)")
    labelled_test = join_dimensions(test, known_ids, "left").withColumn(
        "status", get(lit(list(TEST_STATUSES)), status_index)
    )
    id_counts = union_by_name(
        train_ids.withColumn("status", lit(TRAIN)),
        unpivot_user_and_movie_ids(labelled_test)
        .groupBy("status", "kind", "id")
        .count(),
        train.sparkSession.range(1).select(
            explode(lit([TRAIN, *TEST_STATUSES])).alias("status")
        ),
    )
    report = id_counts.groupBy("status").agg(
        expr("sum(if(kind = 'user', count, 0)) AS num_rows"),
        expr("count_if(kind = 'user') AS num_users"),
        expr("count_if(kind = 'movie') AS num_movies"),
    )
    return report.selectExpr(
        "*", "try_divide(100D * num_rows, sum(num_rows) OVER ()) AS share_pct"
    )


def compare_methods(predictions: Mapping[str, DataFrame], baseline: str) -> DataFrame:
    """Compute each method's RMSE and MAE, and their deltas relative to the ``baseline`` method."""
    metrics = union_by_name(
        *(
            regression_metrics(df).withColumn("method", lit(method))
            for method, df in predictions.items()
        )
    )
    deltas = (
        (
            col(metric)
            - F.max(when(col("method") == baseline, col(metric))).over(
                Window.partitionBy()
            )
        ).alias(f"{metric}_delta")
        for metric in ("rmse", "mae")
    )
    return metrics.select(
        "method", col("num_scored").alias("num_rows"), "rmse", "mae", *deltas
    )


def model_comparison(
    model: FactorModel, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Compare a model with the random, global-mean and user-mean baselines on the test rows it can score."""
    als_predictions = materialize(model.predict(test))
    scorable_rows = als_predictions.drop("prediction")
    predictions = {
        "random": baseline_random(scorable_rows),
        "global_mean": baseline_global_mean(train, scorable_rows),
        "user_mean": baseline_user_mean(train, scorable_rows),
        "als": als_predictions,
    }
    return compare_methods(predictions, baseline="global_mean")


def holdout_metrics(model: FactorModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the split sizes, plus model error metrics and global-mean baseline RMSE on the scorable test rows."""
    test_with_mean = baseline_global_mean(train, test).withColumnRenamed(
        "prediction", "mean"
    )
    agg_exprs = [
        expr("count(*) AS test_rows"),
        expr("count(prediction) AS num_scored"),
        *error_metrics(),
    ]
    baseline_rmse = expr(
        "sqrt(avg(if(prediction IS NULL, NULL, pow(mean - rating, 2)))) AS baseline_rmse"
    )
    metrics = model.predict(test_with_mean, keep_cold=True).agg(
        *agg_exprs, baseline_rmse
    )
    return merge_single_rows(train.selectExpr("count(*) AS train_rows"), metrics)


def model_report(
    model: FactorModel,
    train: DataFrame,
    test: DataFrame,
    summary: DataFrame,
    settings: AlsSettings,
    training_seconds: float | None = None,
) -> DataFrame:
    """Build a single-row run report: test metrics, ``summary`` counts, split sizes, settings and training time."""
    metrics = regression_metrics(model.predict(test, keep_cold=True))
    return merge_single_rows(
        metrics, summary, train.selectExpr("count(*) AS train_ratings")
    ).select(
        *(bround(metric, 4).alias(metric) for metric in ("rmse", "mae", "r2")),
        *("num_users", "num_movies", "num_ratings", "train_ratings"),
        expr("num_scored + num_dropped AS test_ratings"),
        lit(settings.rank).alias("rank"),
        lit(settings.max_iter).alias("max_iter"),
        lit(float(settings.reg_param)).alias("reg_param"),
        bround(lit(training_seconds).cast("double"), 1).alias("training_time_sec"),
    )
