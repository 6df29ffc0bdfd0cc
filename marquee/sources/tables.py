"""Read and write the service's Parquet tables. Each is a file or folder named ``<name>.parquet``."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.parallel import run_concurrently
from marquee.schemas import TABLE_SCHEMAS, parse_column_types
from marquee.sources import storage


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``."""
    return storage.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select only the columns of ``schema``, in schema order, and cast them to their declared types."""
    return rows.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in parse_column_types(schema).items()
        )
    )


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite table ``name`` with ``rows`` and return a DataFrame that reads the written data."""
    path = table_path(folder, name)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write several tables concurrently with :func:`write_table`."""
    write_tasks = [
        partial(write_table, rows, folder, name) for name, rows in tables.items()
    ]
    return dict(zip(tables, run_concurrently(write_tasks)))
