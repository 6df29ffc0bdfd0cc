"""Builders for small test corpora. All texts, names and numbers in these tests are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = "row rank digest content salt host lines kept block size text_no score draw ids spans toxic _copies a.b"


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random words. Texts with different seeds share no word 5-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrstéñ", k=rng.randint(2, 11)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, source)`` rows with nulls, blanks, duplicates, ties, unusual characters and very long texts."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "a"),
        (None, generate_text(1, 30), "a"),
        (4, generate_text(1, 30), "a"),
        (None, generate_text(2, 30), None),
        (None, None, None),
        (5, generate_text(3, 40), "b"),
        (5, generate_text(3, 40), "b"),
        (5, generate_text(4, 40), "b"),
        (
            -(2**63),
            "Ünï 世界 😀\xa0x\u2003 y\x00z \x85 \x1c <|endoftext|> it's  \n\n two",
            "b",
        ),
        (2**63 - 1, "one", ""),
        (6, generate_text(5, 30_000), "a"),
        (7, "a" * 100_001, "a"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": rest[0] if rest else "site",
            "n_chars": len(text or ""),
        }
        for doc_id, text, *rest in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` to ``df``, using the column's name as its literal value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS.split())
    )


def run_sql(sql: str, docs: DataFrame) -> pa.Table:
    """Run ``sql`` in DuckDB with ``docs`` registered as the ``documents`` table."""
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
