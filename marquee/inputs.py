"""Access to the tables in an input folder for queries and jobs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marquee.model.factors import FactorModel
from marquee.operators.catalog import build_movie_catalog
from marquee.sources.tables import read_table


@dataclass(frozen=True)
class InputTables:
    """Lazy scans of the tables in ``folder``. Only tables that are accessed need to exist."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table defined in :data:`marquee.schemas.TABLE_SCHEMAS`."""
        return read_table(self.spark, self.folder, name)

    @cached_property
    def ratings(self) -> DataFrame:
        """The rating history, including nulls and duplicates."""
        return self.table("ratings")

    @cached_property
    def users(self) -> DataFrame:
        """The user profiles."""
        return self.table("users")

    @cached_property
    def catalog(self) -> DataFrame:
        """The movie catalog, with genres and release year decoded."""
        return build_movie_catalog(self.table("movies"))

    @cached_property
    def stored_recs(self) -> DataFrame:
        """The recommendation lists that the dashboard reads."""
        return self.table("stored_recs")

    @cached_property
    def page_requests(self) -> DataFrame:
        """The dashboard page requests."""
        return self.table("page_requests")

    @cached_property
    def model(self) -> FactorModel:
        """The stored factor model."""
        return FactorModel(self.table("user_factors"), self.table("movie_factors"))
