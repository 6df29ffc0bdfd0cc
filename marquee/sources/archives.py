"""Read zipped datasets. Zip files are not splittable, so each is read by a single task, in parallel with others."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marquee.kernels import archives as kernel
from marquee.plans.sizing import repartition_if_small
from marquee.sources import storage
from marquee.sources.delimited import LATIN_1

# The files that make up a complete dataset.
REQUIRED_MEMBERS = ("u.data", "u.item", "u.user", "u.genre", "u.occupation")

ZIP_BYTES_PER_TASK = 256 << 10


def read_zip_files(spark: SparkSession, path: str) -> DataFrame:
    """Load the zip files under ``path`` as an archives table. ``archive_id`` is a hash of the file path."""
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.zip")
        .load(path)
    )
    return files.selectExpr(
        "xxhash64(path) AS archive_id", "path AS file_name", "content AS zip_bytes"
    )


def read_archive(archives: DataFrame, member: str) -> DataFrame:
    """Read the first file named ``member`` from each archive as ``archive_id, status, first_line, content``.

    Files are returned in line-aligned chunks with status ``ok``. An archive without the member yields one
    ``missing`` row; an invalid or truncated zip, or one that fails any checksum, yields one ``unreadable`` row.
    The chunks are repartitioned so that a single large archive can be parsed in parallel.
    """
    schema = "archive_id bigint, status string, first_line bigint, content binary"
    chunks = _repartition_archives(archives).mapInArrow(
        partial(kernel.read_member, member=member), schema
    )
    return chunks.repartition("archive_id", "first_line")


def extract_archive_lines(chunks: DataFrame) -> DataFrame:
    """Decode the Latin-1 chunks from :func:`read_archive` into ``archive_id, line_no, line_text`` rows."""
    text_expr = f"replace(decode(content, '{LATIN_1}'), '\\r\\n', '\\n')"
    lines = chunks.selectExpr(
        "*", f"posexplode(split({text_expr}, '\\n')) AS (place, line_text)"
    )
    return lines.selectExpr("archive_id", "first_line + place AS line_no", "line_text")


def get_skipped_archives(chunks: DataFrame) -> DataFrame:
    """Return the archives that :func:`read_archive` skipped, with the reason in ``status``."""
    return chunks.filter(col("status") != kernel.OK).select("archive_id", "status")


def unpack_archives(archives: DataFrame, output_dir: str) -> DataFrame:
    """Extract each readable archive into ``<output_dir>/<archive_id>`` and check it for the required files.

    Files are written lazily, when an action runs on the result. Extraction is idempotent: fully extracted
    archives are skipped and partial ones are extracted again. Path traversal outside an archive's directory
    is blocked. Returns one row per archive and required file, with its size and MD5.
    Tasks write through PyArrow, so ``output_dir`` must be on a file system that it supports.
    """
    file_system, path = storage.resolve_hadoop_path(archives.sparkSession, output_dir)
    uri = file_system.makeQualified(path).toUri().toASCIIString()
    schema = "archive_id bigint, member_name string, status string, size_bytes bigint, content_md5 string"
    return _repartition_archives(archives).mapInArrow(
        partial(kernel.unpack_all, uri=uri, members=REQUIRED_MEMBERS), schema
    )


def _repartition_archives(archives: DataFrame) -> DataFrame:
    return repartition_if_small(
        archives.select("archive_id", "zip_bytes"), ZIP_BYTES_PER_TASK
    )
