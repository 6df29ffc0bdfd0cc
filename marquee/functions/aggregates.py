"""Aggregate expressions over ``rating`` and ``prediction``, shared by batch and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def rating_moments() -> list[Column]:
    """Return ``num_ratings``, ``avg_rating`` and ``std_rating`` (sample standard deviation) over non-null ratings.

    Merging partial aggregates can introduce floating-point error, so ``std_rating`` is set to exactly 0 for
    identical ratings.
    """
    return [
        expr("count(rating) AS num_ratings"),
        expr("avg(rating) AS avg_rating"),
        expr(
            "if(count(rating) > 1 AND min(rating) = max(rating), 0D, stddev_samp(rating)) AS std_rating"
        ),
    ]


def error_metrics() -> list[Column]:
    """Return ``rmse``, ``mae`` and ``r2`` over rows with a prediction; ``r2`` is null if their ratings are equal."""
    scored_rating = "if(prediction IS NULL, NULL, rating)"
    mse = "avg(pow(prediction - rating, 2))"
    return [
        expr(f"sqrt({mse}) AS rmse"),
        expr("avg(abs(prediction - rating)) AS mae"),
        expr(
            f"if(min({scored_rating}) < max({scored_rating}), 1 - try_divide({mse}, var_pop({scored_rating})), NULL) AS r2"
        ),
    ]


def error_sums() -> list[Column]:
    """Return counts and sums of ``error`` that are additive across groups and batches."""
    return [
        expr("count(*) AS num_rows"),
        expr("count(error) AS num_scored"),
        expr("sum(error) AS error_sum"),
        expr("sum(error * error) AS squared_error_sum"),
        expr("sum(abs(error)) AS absolute_error_sum"),
    ]
