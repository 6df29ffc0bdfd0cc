"""Baseline predictors for benchmarking the factor model. Each adds a ``prediction`` column to the test set."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, count, expr, lit

from marquee.functions.hashing import DEFAULT_SEED, pair_random_int
from marquee.plans.joins import join_dimensions
from marquee.plans.sizing import fits_broadcast
from marquee.plans.sparse import repartition_by_user
from marquee.plans.totals import union_by_name
from marquee.plans.workspace import cached, checkpoint, materialize
from marquee.schemas import MAX_STARS


def baseline_random(test: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Predict a uniformly random whole-star rating, deterministic for each user-movie pair."""
    return test.withColumn(
        "prediction", pair_random_int(MAX_STARS, seed).cast("double")
    )


def baseline_global_mean(train: DataFrame, test: DataFrame) -> DataFrame:
    """Predict the mean training rating."""
    return test.withColumn("prediction", train.agg(avg("rating")).scalar())


def baseline_user_mean(train: DataFrame, test: DataFrame) -> DataFrame:
    """Predict each user's mean training rating. New users get the global mean, flagged by ``used_fallback``."""
    user_totals = materialize(
        train.groupBy("user_id").agg(
            F.sum("rating").alias("_sum"), count("*").alias("_rows")
        )
    )
    global_mean = user_totals.selectExpr("sum(_sum) / sum(_rows)").scalar()
    return join_dimensions(test, {"user_id": user_totals}, "left").select(
        *test.columns,
        coalesce(expr("_sum / _rows"), global_mean).alias("prediction"),
        expr("_rows IS NULL AS used_fallback"),
    )


@dataclass(frozen=True)
class BiasModel:
    """The global mean rating, with user and movie tables of ``num_ratings, bias``. Biases are relative to the mean."""

    global_mean: float | None
    user_biases: DataFrame
    movie_biases: DataFrame

    def offsets(self) -> DataFrame:
        """Union the user and movie biases, keyed by ``kind`` and ``id``, and add a ``global_mean`` column."""
        return union_by_name(
            self.user_biases.selectExpr(
                "'user' AS kind", "user_id AS id", "num_ratings", "bias"
            ),
            self.movie_biases.selectExpr(
                "'movie' AS kind", "movie_id AS id", "num_ratings", "bias"
            ),
        ).withColumn("global_mean", lit(self.global_mean).cast("double"))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Predict the global mean plus the user and movie biases. Unknown users and movies have a bias of 0."""
        biases = {
            "user_id": self.user_biases.selectExpr("user_id", "bias AS _user"),
            "movie_id": self.movie_biases.selectExpr("movie_id", "bias AS _movie"),
        }
        prediction = lit(self.global_mean) + expr(
            "coalesce(_user, 0) + coalesce(_movie, 0)"
        )
        return join_dimensions(pairs, biases, "left").select(
            *pairs.columns, prediction.alias("prediction")
        )


def fit_biases(
    train: DataFrame, iterations: int = 10, damping: float = 10.0
) -> BiasModel:
    """Fit movie and user biases by alternating updates. ``damping`` shrinks those with few ratings towards 0.

    Ratings are aggregated per user-movie pair and partitioned by user once. After that, user bias updates
    need no shuffle, and movie bias updates shuffle only partial sums.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed")
    totals = train.groupBy("user_id", "movie_id").agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )
    with cached(repartition_by_user(totals)) as pairs:
        global_mean = pairs.selectExpr("sum(total) / sum(n)").first()[0]

        def compute_biases(pairs_with_bias: DataFrame, key: str) -> DataFrame:
            bias = expr(
                f"sum(total - n * ({global_mean or 0.0}D + bias)) / (sum(n) + {damping}D) AS bias"
            )
            return pairs_with_bias.groupBy(key).agg(expr("sum(n) AS num_ratings"), bias)

        movie_biases = materialize(
            compute_biases(pairs.withColumn("bias", lit(0.0)), "movie_id")
        )
        # The movie bias table is the same size in every iteration, so check its size only once.
        can_broadcast = fits_broadcast(movie_biases)

        def compute_user_biases(fixed_movie_biases: DataFrame) -> DataFrame:
            biases = fixed_movie_biases.drop("num_ratings")
            if can_broadcast:
                return compute_biases(
                    pairs.join(broadcast(biases), "movie_id"), "user_id"
                )
            return compute_biases(
                join_dimensions(pairs, {"movie_id": biases}), "user_id"
            )

        for _ in range(iterations - 1):
            user_biases = (
                compute_user_biases(movie_biases)
                .drop("num_ratings")
                .hint("shuffle_hash")
            )
            movie_biases = checkpoint(
                compute_biases(pairs.join(user_biases, "user_id"), "movie_id")
            )
        return BiasModel(
            global_mean,
            materialize(compute_user_biases(movie_biases)),
            materialize(movie_biases),
        )
