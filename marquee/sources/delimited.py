"""Readers for the three headerless input formats: ratings, the movie catalog and user profiles.

Input arrives as files, landing tables, archives or a stream. Every source is first loaded into a
``line_text`` column and then passed to :func:`parse_lines`, so the same parsing rules apply to all of them.
Spark's CSV reader is not used, because it trims numbers, accepts forms such as ``1e3`` and ``NaN``, and
misreads quotes in the middle of a field.
"""

import logging
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat,
    decode,
    explode,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from marquee import schemas
from marquee.plans.ranking import apply_partition_offsets
from marquee.sources import storage
from marquee.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

# Accepted format for each numeric type. The digit limits prevent overflow.
NUMBER_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}",
    "int": r"-?[0-9]{1,9}",
    "float": r"-?[0-9]{1,18}(?:\.[0-9]+)?",
}
BLANK_PATTERN = r"[ \t]*"
QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
LATIN_1 = "ISO-8859-1"


@dataclass(frozen=True)
class LineFormat:
    """File name, schema and parsing options for one delimited input format."""

    file_name: str
    landing_table: str
    schema: str
    separator: str
    required: tuple[str, ...]
    encoding: str = "UTF-8"
    quoted: bool = False

    @property
    def columns(self) -> dict[str, str]:
        """Mapping of column name to data type, in schema order."""
        return schemas.parse_column_types(self.schema)


RATING_FORMAT = LineFormat(
    "u.data",
    "rating_lines",
    schemas.RATINGS_SCHEMA,
    "\t",
    required=("user_id", "movie_id", "rating", "rated_at"),
)
MOVIE_FORMAT = LineFormat(
    "u.item",
    "movie_lines",
    schemas.MOVIES_SCHEMA,
    "|",
    required=("movie_id",),
    encoding=LATIN_1,
    quoted=True,
)
USER_FORMAT = LineFormat(
    "u.user", "user_lines", schemas.USERS_SCHEMA, "|", required=("user_id",)
)


def read_ratings(
    spark: SparkSession, path: str, strict: bool = False, files: str | None = None
) -> DataFrame:
    """Read the ratings at ``path`` as ``user_id, movie_id, rating``, dropping the timestamp."""
    return _read_delimited(spark, path, RATING_FORMAT, strict, files).drop("rated_at")


def read_movies(
    spark: SparkSession, path: str, strict: bool = False, files: str | None = None
) -> DataFrame:
    """Read the movie catalog at ``path`` with its 24 raw columns."""
    return _read_delimited(spark, path, MOVIE_FORMAT, strict, files)


def read_users(
    spark: SparkSession, path: str, strict: bool = False, files: str | None = None
) -> DataFrame:
    """Read the user profiles at ``path``, keeping postal codes as strings."""
    return _read_delimited(spark, path, USER_FORMAT, strict, files)


def _read_delimited(
    spark: SparkSession,
    path: str,
    line_format: LineFormat,
    strict: bool,
    files: str | None,
) -> DataFrame:
    lines = read_delivered_lines(spark, path, line_format, files)
    return parse_lines(lines, line_format, strict).select(*line_format.columns)


def read_delivered_lines(
    spark: SparkSession,
    path: str,
    line_format: LineFormat,
    files: str | None = None,
    per_file: bool = False,
) -> DataFrame:
    """Read the raw lines of one format at ``path`` as ``line_id, file_name, line_text``.

    Uses the format's landing table if ``path`` contains one, and otherwise searches recursively for files with
    the format's file name. Pass a glob such as ``*.tsv`` as ``files`` to read differently named files.
    With ``per_file``, line numbers restart at 1 in each file, so ids stay stable as other files arrive.
    Raises ``FileNotFoundError`` if there is nothing to read.
    """
    if not files and storage.exists(spark, table_path(path, line_format.landing_table)):
        log.info(
            "Reading %s in %s, and no file named %s",
            line_format.landing_table,
            path,
            line_format.file_name,
        )
        lines = read_table(spark, path, line_format.landing_table)
        if "line_bytes" in lines.columns:
            lines = lines.withColumn(
                "line_text", decode("line_bytes", line_format.encoding)
            )
        return lines.select("line_id", "file_name", "line_text")
    return read_lines(
        spark, path, files or line_format.file_name, line_format.encoding, per_file
    )


def read_lines(
    spark: SparkSession,
    path: str,
    file_pattern: str = "*",
    encoding: str = "UTF-8",
    per_file: bool = False,
) -> DataFrame:
    """Read the text files under ``path``, assigning a sequential ``line_id`` in file name order.

    Large files are split across tasks. Spark prunes the line numbering pass if ``line_id`` is unused.
    """
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=file_pattern)
    files = reader.text(path) if storage.exists(spark, path) else None
    if files is None or not files.inputFiles():
        raise FileNotFoundError(f"No file named {file_pattern} under {path}")
    if num_skipped := len(
        reader.option("pathGlobFilter", "*").text(path).inputFiles()
    ) - len(files.inputFiles()):
        log.info(
            "Skipping %d files under %s that are not named %s",
            num_skipped,
            path,
            file_pattern,
        )
    # The text reader does not validate the bytes, so they can still be decoded with another encoding.
    text_sql = (
        "value" if encoding == "UTF-8" else f"decode(binary(value), '{encoding}')"
    )
    lines_with_offsets = files.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS _offset",
        "monotonically_increasing_id() AS _serial",
        f"{text_sql} AS line_text",
    )
    numbered_lines = apply_partition_offsets(
        lines_with_offsets,
        ["file_name", "_offset"],
        "line_id",
        ["file_name"] if per_file else [],
    )
    return numbered_lines.select("line_id", "file_name", "line_text")


def line_matches(pattern: str) -> Column:
    """Return a predicate that is true when ``line_text`` fully matches ``pattern``."""
    return F.expr(_full_match_sql("line_text", pattern))


def parse_lines(
    lines: DataFrame,
    line_format: LineFormat,
    strict: bool = False,
    validated: bool = False,
) -> DataFrame:
    """Drop blank lines and add the typed columns parsed from ``line_text``.

    Nothing is trimmed. A field that is missing, empty or malformed becomes null and leaves the others
    intact; extra fields are ignored. With ``strict``, the job fails on the first line that has the wrong
    number of fields, a malformed number or an empty required field. With ``validated``, the caller guarantees
    that the numbers are well formed, so the per-field format checks are skipped.
    """
    # The single-element explode blocks predicate pushdown past the split, so each line is split only once.
    fields = explode(array(_split_fields(line_format))).alias("_fields")
    split_lines = lines.filter(~line_matches(BLANK_PATTERN)).select("*", fields)
    if strict:
        error_message = concat(
            lit(f"Malformed line in {line_format.file_name}: "), "line_text"
        )
        split_lines = split_lines.filter(
            assert_true(_is_well_formed(line_format), error_message).isNull()
        )
    cast_exprs = [
        f"{_cast_field_sql(f'get(_fields, {index})', data_type, validated)} AS {name}"
        for index, (name, data_type) in enumerate(line_format.columns.items())
    ]
    return split_lines.selectExpr(*lines.columns, *cast_exprs)


def _full_match_sql(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A(?:{pattern})\z'"


def _split_fields(line_format: LineFormat) -> Column:
    separator = re.escape(line_format.separator)
    plain_fields = split("line_text", separator)
    if not line_format.quoted:
        return plain_fields
    terminated_line = concat("line_text", lit(line_format.separator))
    fields = regexp_extract_all(
        terminated_line, lit(f"({QUOTED_PATTERN}|[^{separator}]*){separator}"), 1
    )
    return when(col("line_text").contains('"'), transform(fields, _unquote)).otherwise(
        plain_fields
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"\A{QUOTED_PATTERN}\z"), unquoted).otherwise(field)


def _cast_field_sql(field: str, data_type: str, validated: bool) -> str:
    if data_type == "string":
        return f"nullif({field}, '')"
    cast_sql = f"try_cast({field} AS {data_type})"
    return (
        cast_sql
        if validated
        else f"if({_full_match_sql(field, NUMBER_PATTERNS[data_type])}, {cast_sql}, NULL)"
    )


def _is_well_formed(line_format: LineFormat) -> Column:
    checks = [f"size(_fields) = {len(line_format.columns)}"]
    for index, (name, data_type) in enumerate(line_format.columns.items()):
        if data_type in NUMBER_PATTERNS:
            optional_suffix = "" if name in line_format.required else "|"
            checks.append(
                _full_match_sql(
                    f"get(_fields, {index})",
                    NUMBER_PATTERNS[data_type] + optional_suffix,
                )
            )
    return F.expr(" AND ".join(checks))
