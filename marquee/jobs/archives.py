"""Jobs that process downloaded dataset archives. ``data_dir`` contains the ``archives`` table or raw zip files."""

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.catalog import build_movie_catalog
from marquee.plans.workspace import checkpoint, resolve_output_folder
from marquee.sources import archives, storage
from marquee.sources.delimited import (
    MOVIE_FORMAT,
    RATING_FORMAT,
    USER_FORMAT,
    LineFormat,
    parse_lines,
)
from marquee.sources.results import write_csv
from marquee.sources.tables import read_table, table_path


def unpack_dataset_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each archive into its own folder and verify that it contains the five required files.

    A rerun skips anything already extracted and processes the rest.
    """
    output_dir = resolve_output_folder(spark, output_dir, "unpacked")
    return checkpoint(
        archives.unpack_archives(_read_archives(spark, data_dir), output_dir)
    )


def load_archived_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ratings from each archive as typed rows. Archives without any are listed in a CSV report."""
    return _load_member(
        spark, data_dir, output_dir, RATING_FORMAT, "archives_without_ratings"
    )


def load_archived_catalogs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and decode the movie catalog from each archive. Archives without one are listed in a CSV report."""
    raw_movies = _load_member(
        spark, data_dir, output_dir, MOVIE_FORMAT, "archives_without_movies"
    )
    return build_movie_catalog(raw_movies, keep=("archive_id", "line_no"))


def load_archived_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load user profiles from each archive as typed rows. Archives without any are listed in a CSV report."""
    return _load_member(
        spark, data_dir, output_dir, USER_FORMAT, "archives_without_users"
    )


def _read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    if storage.exists(spark, table_path(data_dir, "archives")):
        return read_table(spark, data_dir, "archives")
    return archives.read_zip_files(spark, data_dir)


def _load_member(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    line_format: LineFormat,
    report: str,
) -> DataFrame:
    chunks = checkpoint(
        archives.read_archive(_read_archives(spark, data_dir), line_format.file_name)
    )
    write_csv(
        archives.get_skipped_archives(chunks),
        resolve_output_folder(spark, output_dir, "archives"),
        report,
    )
    return parse_lines(archives.extract_archive_lines(chunks), line_format).drop(
        "line_text"
    )
