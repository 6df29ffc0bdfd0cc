"""Web archives: make whole-file gzip streams seekable, write pages as WARC records, and read records by offset.

A WARC file compressed as a single gzip stream is not splittable, so one task must read it from the start.
:func:`normalise_archives` decompresses it once and rewrites each record as a separate gzip member, with a sidecar
index. Any subset of its records can then be read in parallel.

Tasks access the archives through PyArrow, so they must be on a file system that it supports.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
    when,
)

from marquee.llm.corpus import nulls_last_sort_key, sanitize_text
from marquee.llm.kernels import members
from marquee.plans.joins import join_dimensions
from marquee.plans.workspace import materialize
from marquee.sources import storage

COMPRESSION_LEVEL = 6
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets of Spark's ``conv`` and RFC 4648, respectively.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = COMPRESSION_LEVEL
) -> DataFrame:
    """Rewrite every ``*.gz`` file under ``source`` into the new directory ``target``, one gzip member per record.

    Each archive gets an ``<archive>.idx`` sidecar with one JSON line per record. Returns one row per file:
    ``source``, ``archive``, ``records`` and ``error``. Each file is streamed by a single task, which buffers one
    compressed record at a time. Input gzip members need not align with record boundaries. For a corrupt file, the
    records before the corruption are kept and ``error`` describes the problem. An empty file gives an empty archive.
    """
    file_system, target_path = storage.resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(f"{target} exists already")
    files = spark.read.load(
        storage.escape_glob(source),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.gz",
    )
    file_system.mkdirs(target_path)
    rewrite = partial(
        members.normalise_files, target=_qualify_path(spark, target), level=level
    )
    schema = "source string, archive string, records bigint, error string"
    return materialize(files.select("path").mapInArrow(rewrite, schema))


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the sidecar indexes as ``archive``, ``offset``, ``length``, ``record_type``, ``record_id`` and ``url``."""
    schema = "file string, offset bigint, length bigint, type string, `record-id` string, `target-uri` string"
    index_glob = f"*{members.INDEX_SUFFIX}"
    entries = spark.read.json(
        storage.escape_glob(archive_dir),
        schema,
        mode="FAILFAST",
        pathGlobFilter=index_glob,
    )
    qualified = entries.withColumn(
        "file", concat(lit(f"{_qualify_path(spark, archive_dir)}/"), "file")
    )
    return qualified.toDF(
        "archive", "offset", "length", "record_type", "record_id", "url"
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records for the given :func:`read_index` rows, reading only their byte ranges.

    Returns ``archive``, ``offset``, the WARC ``headers`` keyed by lowercase name, ``http_head`` and ``payload``.
    For a record without an HTTP message, the payload is the entire content block.
    """
    schema = "archive string, offset bigint, headers map<string, string>, http_head string, payload binary"
    return index.select("archive", "offset", "length").mapInArrow(
        members.fetch_records, schema
    )


def write_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: str = UNKNOWN_DATE,
) -> None:
    """Write one WARC record per row of ``pages`` to the new directory ``output_dir``, using whole-file gzip.

    The payload is the UTF-8 encoded ``html``, or empty if it is null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the lowest ``page_id`` (nulls last) becomes a response record, and the rest become
    revisit records without a payload. Rows that tie on that id are all responses. Whitespace and control characters
    in a ``url`` become ``%20``, and a missing URL becomes ``about:blank``. Empty input produces an empty file.
    """
    url = regexp_replace(
        coalesce(nullif("url", lit("")), lit("about:blank")), r"[\x00-\x20\x7F]", "%20"
    )
    page = struct(*nulls_last_sort_key("page_id"), url.alias("url"))
    payloads = pages.select(page.alias("page"), sanitize_text("html").alias("html"))
    # The WARC digests use SHA-1, which has known collisions, so deduplicate on SHA-256.
    payloads = payloads.withColumn("content", sha2("html", 256))
    by_content = payloads.filter(octet_length("html") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = (
        by_content.agg(F.min("page").alias("original"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    records = join_dimensions(
        payloads, {"content": materialize(originals)}, "left"
    ).select(_format_record(date))
    records.write.text(output_dir, compression="gzip", lineSep="\r\n\r\n")


def describe_pages(records: DataFrame) -> DataFrame:
    """Extract page metadata from records written by :func:`write_pages`.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``. Size and
    digest are computed from the payload for responses, and read from the headers for revisits.
    """
    headers = col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    declared_bytes = regexp_extract("http_head", r"Content-Length: (\d+)", 1).cast(
        "bigint"
    )
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return records.withColumn("sha1", sha1("payload")).select(
        headers["page-id"].cast("bigint").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(octet_length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(_hex_to_base32(col("sha1")))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("bigint").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
    )


def _format_record(date: str) -> Column:
    """Format a WARC record without its trailing blank line. Header fields with null values are omitted."""
    page, original = col("page"), col("original")
    is_revisit = original.isNotNull() & ~original["page_id"].eqNullSafe(page["page_id"])
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    payload = when(is_revisit, "").otherwise(col("html"))
    block = concat(lit(http_head), octet_length("html"), lit("\r\n\r\n"), payload)
    revisit_fields = {
        "WARC-Profile": lit(REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(original),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": lit(date),
        "Refers-To-Page-ID": original["page_id"],
    }
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": lit(date),
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(sha1("html"))),
        "Page-ID": page["page_id"],
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": lit("application/http;msgtype=response"),
        "Content-Length": octet_length(block),
    }
    header_lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    return concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit(""), block)


def _record_id(page: Column) -> Column:
    """Build a name-based UUID from the page and its content, so a revisit can reference its response without a join."""
    digest = md5(concat(to_json(page), "content"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a 40-character hex digest to 32 base32 characters, 40 bits at a time."""
    groups = [
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return translate(concat(*groups), CONV_DIGITS, BASE32_DIGITS)


def _qualify_path(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = storage.resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()
