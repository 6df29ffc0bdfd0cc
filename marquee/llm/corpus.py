"""Corpus tables and the conventions shared by all operators.

``documents`` has ``doc_id`` and ``text`` columns, and usually ``lang``, ``source`` and ``n_chars``. No operator assumes
that ids are non-null or unique. Operators that return a report read only the columns they need; those that return
documents pass all other columns through, regardless of their names.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    make_valid_utf8,
    struct,
)

from marquee.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of vocabulary file ``name`` in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return os.path.join(directory, name)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def nulls_last_sort_key(id_col: str) -> list[Column]:
    """Return struct fields that sort by ``id_col`` with nulls last."""
    return [col(id_col).isNull().alias("unnamed"), col(id_col)]


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("row")


def with_text(docs_df: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    updated_df = docs_df.withColumn("text", text)
    if "n_chars" not in docs_df.columns:
        return updated_df
    return updated_df.withColumn(
        "n_chars",
        length(coalesce("text", lit(""))).cast(docs_df.schema["n_chars"].dataType),
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        lit(False),
    )
