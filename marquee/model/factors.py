"""A matrix factorisation model that predicts ratings as dot products of user and movie factors."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession

from marquee.functions.vectors import dot
from marquee.plans.joins import join_dimensions
from marquee.plans.totals import union_by_name
from marquee.sources.tables import table_path, write_tables

DEFAULT_RANK = 20
FACTOR_TABLES = ("user_factors", "movie_factors")


@dataclass(frozen=True)
class FactorModel:
    """Factor tables ``user_id, features`` and ``movie_id, features``, with one vector of length ``rank`` per id.

    Models trained by this package also have a ``num_ratings`` column in both tables.
    """

    user_factors: DataFrame
    movie_factors: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "FactorModel":
        """Load a model from the factor tables in ``model_dir``."""
        user_factors, movie_factors = (
            spark.read.parquet(table_path(model_dir, name)) for name in FACTOR_TABLES
        )
        return cls(user_factors, movie_factors)

    @classmethod
    def from_mllib(cls, model: ALSModel) -> "FactorModel":
        """Create a model from the factors of a fitted MLlib ``ALSModel``."""
        return cls(
            model.userFactors.selectExpr("bigint(id) AS user_id", "features"),
            model.itemFactors.selectExpr("bigint(id) AS movie_id", "features"),
        )

    @cached_property
    def rank(self) -> int:
        """The number of latent factors, inferred from one movie vector."""
        return vector_length(self.movie_factors) or DEFAULT_RANK

    def save(self, model_dir: str) -> "FactorModel":
        """Write both factor tables to ``model_dir`` and return a model backed by the saved files."""
        tables = dict(zip(FACTOR_TABLES, (self.user_factors, self.movie_factors)))
        return FactorModel(**write_tables(tables, model_dir))

    def in_single_precision(self) -> "FactorModel":
        """Return the model with its factors cast to float, the storage type used for serving."""
        tables = (self.user_factors, self.movie_factors)
        float_tables = (
            table.withColumn("features", table.features.cast("array<float>"))
            for table in tables
        )
        return FactorModel(*float_tables)

    def vectors(self) -> DataFrame:
        """Union the user and movie factors, keyed by ``kind`` and ``id``."""
        return union_by_name(
            self.user_factors.selectExpr("'user' AS kind", "*").withColumnRenamed(
                "user_id", "id"
            ),
            self.movie_factors.selectExpr("'movie' AS kind", "*").withColumnRenamed(
                "movie_id", "id"
            ),
        )

    def predict(self, pairs: DataFrame, keep_cold: bool = False) -> DataFrame:
        """Add an unclamped ``prediction`` column to rows with a ``user_id`` and a ``movie_id``.

        Cold-start rows (no user or movie factors) are dropped, or get a null prediction if ``keep_cold`` is set.
        """
        factor_tables = {
            "user_id": self.user_factors.selectExpr("user_id", "features AS _user"),
            "movie_id": self.movie_factors.selectExpr("movie_id", "features AS _movie"),
        }
        joined = join_dimensions(pairs, factor_tables, "left" if keep_cold else "inner")
        return joined.select(
            *pairs.columns, dot("_user", "_movie", self.rank).alias("prediction")
        )


def vector_length(factors: DataFrame) -> int:
    """Return the length of a factor table's ``features`` vectors, or 0 if the table is empty."""
    first_row = factors.selectExpr("size(features)").first()
    return first_row[0] if first_row else 0
