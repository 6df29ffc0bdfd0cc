"""Queries that parse raw input files into typed rows.

``data_dir`` may contain the raw files or their landing tables. ``files`` is a filename pattern for files that do
not use the default name.
"""

from pyspark.sql import DataFrame, SparkSession

from marquee.sources import delimited
from marquee.sql_terms import RATING_LINES, USER_LINES


def load_rating_files(
    spark: SparkSession, data_dir: str, strict: bool = False, files: str = ""
) -> DataFrame:
    """Parse tab-separated ratings into typed rows. Malformed values become null, or raise an error if ``strict``.

    By default a malformed field does not discard its row, so the data can be inspected before validation.
    """
    return delimited.read_ratings(spark, data_dir, strict, files)


LOAD_RATING_FILES_SQL = (
    f"SELECT user_id, movie_id, rating FROM {RATING_LINES} WHERE line_class != 'blank'"
)


def load_movie_files(
    spark: SparkSession, data_dir: str, strict: bool = False, files: str = ""
) -> DataFrame:
    """Parse pipe-separated Latin-1 catalog files into their 24 raw columns.

    The result has the schema of the ``movies`` table, but IDs may be null or duplicated.
    """
    return delimited.read_movies(spark, data_dir, strict, files)


def load_user_files(
    spark: SparkSession, data_dir: str, strict: bool = False, files: str = ""
) -> DataFrame:
    """Parse pipe-separated user profiles into typed rows, keeping postal codes as strings.

    No cleaning is applied: an unexpected header becomes a row with a null ID, and implausible ages are kept.
    """
    return delimited.read_users(spark, data_dir, strict, files)


LOAD_USER_FILES_SQL = f"SELECT user_id, age, gender, occupation, zip FROM {USER_LINES}"
