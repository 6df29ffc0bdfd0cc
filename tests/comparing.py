"""Helpers for comparing Spark results with DuckDB results or expected rows."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and with a 1e-9 tolerance for floats."""
    actual_table = actual.toArrow()
    assert actual_table.schema.names == expected.schema.names
    assert actual_table.schema.types == expected.schema.types
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual_table),
        _to_sorted_pandas(expected),
        rtol=1e-9,
        atol=1e-9,
    )


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``frame``, or only the given ``columns``, as sorted tuples with nulls first."""
    collected = (frame.select(*columns) if columns else frame).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_float64(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return sorted_table.to_pandas(integer_object_nulls=True)
