"""Read and write the CSV result tables used by the dashboard, one folder per table."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas
from marquee.plans.parallel import run_concurrently
from marquee.sources import storage
from marquee.sources.attempts import iter_committed_attempts, new_attempt
from marquee.sources.tables import conform_to_schema

LIST_ENTRY_SCHEMA = (
    "user_id bigint, movie_id bigint, title string, primary_genre string, genres string"
)
_RECOMMENDATIONS_SCHEMA = f"{LIST_ENTRY_SCHEMA}, predicted_rating double"

# The result bundle: the name and schema of every table that the dashboard may read.
RESULT_SCHEMAS = {
    "all_recommendations": _RECOMMENDATIONS_SCHEMA,
    "sample_recommendations": _RECOMMENDATIONS_SCHEMA,
    "top_movies": "title string, primary_genre string, num_ratings bigint, avg_rating double, std_rating double",
    "genre_stats": "primary_genre string, total_ratings bigint, avg_rating double, num_movies bigint",
    "rating_distribution": "rating float, count bigint",
    "user_stats": "user_id bigint, num_ratings bigint, avg_rating double",
    "movies": "movie_id bigint, title string, genres string, primary_genre string, year string",
    "users": schemas.USERS_SCHEMA,
    "model_metrics": (
        "rmse double, mae double, r2 double, num_users bigint, num_movies bigint, num_ratings bigint, "
        "train_ratings bigint, test_ratings bigint, rank int, max_iter int, reg_param double, "
        "training_time_sec double"
    ),
}

# Standard CSV, compatible with spreadsheets and pandas: quotes are doubled and strings are never trimmed.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(table: DataFrame, folder: str, name: str) -> None:
    """Write ``table`` as CSV to ``folder/name``, overwriting any existing table.

    Empty strings and nulls are both written as empty fields.
    """
    table.write.options(**_CSV_OPTIONS, emptyValue="").mode("overwrite").csv(
        storage.join(folder, name)
    )


def read_csv(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Read the CSV table ``name``. The job fails if the header does not match ``schema``."""
    path = storage.join(folder, name)
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False
    )
    table = reader.csv(path) if storage.exists(spark, path) else None
    # Even an empty table has a header-only file, so a folder with no files indicates an interrupted write.
    if table is None or not table.inputFiles():
        raise FileNotFoundError(f"The result table {name} is missing from {folder}")
    return table


def write_results(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Publish several CSV tables atomically, conforming result bundle tables to their declared schemas.

    The tables are written to a new ``run-<number>`` inside ``folder``, which readers ignore until it is committed.
    An interrupted write therefore leaves the previous bundle intact.
    """
    conformed_tables = {
        name: conform_to_schema(tables[name], schema)
        for name, schema in RESULT_SCHEMAS.items()
        if name in tables
    }
    with new_attempt(next(iter(tables.values())).sparkSession, folder) as run_dir:
        run_concurrently(
            [
                partial(write_csv, table, run_dir, name)
                for name, table in {**tables, **conformed_tables}.items()
            ]
        )


def read_results(
    spark: SparkSession, folder: str, required: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Load the ``required`` tables of a result bundle, or all available tables by default.

    Each table is read from the latest committed run that contains it, falling back to ``folder`` itself, so
    ``folder`` may be a single run or a copy of one. Raises ``FileNotFoundError`` naming a missing required table.
    """
    search_dirs = [*iter_committed_attempts(spark, folder), folder]
    source_dirs = {
        name: next(
            (
                search_dir
                for search_dir in search_dirs
                if storage.exists(spark, storage.join(search_dir, name))
            ),
            None,
        )
        for name in (RESULT_SCHEMAS if required is None else required)
    }
    table_names = (
        name
        for name, source_dir in source_dirs.items()
        if source_dir or required is not None
    )
    return {
        name: read_csv(spark, source_dirs[name] or folder, name, RESULT_SCHEMAS[name])
        for name in table_names
    }
