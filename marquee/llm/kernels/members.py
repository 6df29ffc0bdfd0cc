"""Recompress a gzipped WARC stream into one gzip member per record, and read those members back."""

import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

from marquee.kernels.arrays import Batches

INDEX_SUFFIX = ".idx"
GZIP_FORMAT = zlib.MAX_WBITS | 16
CHUNK_BYTES = 1 << 20
# Reads of adjacent members are coalesced up to this size.
FETCH_BYTES = 2 << 20
MAX_HEADER_BYTES = 16 << 20
BLANK_LINE = b"\r\n\r\n"
LINE_ENDS = (b"\r\n", b"\n")

REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


class MalformedRecord(ValueError):
    """Raised when the decompressed bytes are not a complete WARC record."""


def normalise_files(batches: Batches, target: str, level: int) -> Batches:
    """Recompress the file at each ``path`` into the ``target`` directory, yielding one report row per file."""
    for batch in batches:
        reports = [
            _normalise_archive(path, target, level)
            for path in batch["path"].to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(reports, REPORT_SCHEMA)


def fetch_records(batches: Batches) -> Batches:
    """Read the record at each ``offset`` and ``length`` of an ``archive``, decompressing each independently."""
    for batch in batches:
        for archive, entries in groupby(batch.to_pylist(), itemgetter("archive")):
            filesystem, path = _resolve_path(archive)
            with filesystem.open_input_file(path) as file:
                for group in _group_adjacent_entries(entries):
                    file.seek(group[0]["offset"])
                    buffer = io.BytesIO(
                        file.read(sum(entry["length"] for entry in group))
                    )
                    records = [
                        entry | _parse_member(buffer.read(entry["length"]))
                        for entry in group
                    ]
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _normalise_archive(source: str, target: str, level: int) -> dict:
    """Write the archive and its index to hidden temporary files, then rename them, index last, so readers never see
    a failed task's partial output. Retries are idempotent: they write the same bytes to the same paths.
    """
    stem = re.sub(r"[^A-Za-z0-9-]+", "-", source.rpartition("/")[2].partition(".")[0])[
        :100
    ]
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    (source_fs, source_path), (target_fs, target_dir) = _resolve_path(
        source
    ), _resolve_path(target)
    temp_path = f"{target_dir}/_{uuid.uuid4().hex}"
    report = {"source": source, "archive": f"{target}/{name}", "records": 0}
    with (
        source_fs.open_input_stream(
            source_path, compression=None, buffer_size=CHUNK_BYTES
        ) as compressed,
        target_fs.open_output_stream(temp_path, buffer_size=CHUNK_BYTES) as archive,
        target_fs.open_output_stream(
            temp_path + INDEX_SUFFIX, buffer_size=CHUNK_BYTES
        ) as index,
    ):
        try:
            for fields, member in _iter_gzip_members(
                gzip.GzipFile(fileobj=compressed), level
            ):
                entry = {
                    "file": name,
                    "offset": archive.tell(),
                    "length": archive.write(member),
                }
                metadata = {
                    key: fields.get(f"warc-{key}")
                    for key in ("type", "record-id", "target-uri")
                }
                index.write(json.dumps(entry | metadata).encode() + b"\n")
                report["records"] += 1
        except (MalformedRecord, EOFError, gzip.BadGzipFile, zlib.error) as error:
            report["error"] = str(error)
    for suffix in ("", INDEX_SUFFIX):
        target_fs.move(temp_path + suffix, f"{target_dir}/{name}{suffix}")
    return report


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and gzip member. Records are framed by Content-Length, never by content."""
    while header := _read_header(stream):
        fields = _fields(header)
        compressor = zlib.compressobj(level, wbits=GZIP_FORMAT)
        parts = [compressor.compress(header)]
        remaining = int(fields["content-length"])
        while remaining:
            if not (chunk := stream.read(min(remaining, CHUNK_BYTES))):
                raise MalformedRecord("The file ends inside a record")
            parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        if stream.readline(2) not in (*LINE_ENDS, b""):
            raise MalformedRecord("A record is longer than its Content-Length")
        yield fields, b"".join(
            [*parts, compressor.compress(BLANK_LINE), compressor.flush()]
        )


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including the terminating blank line. Return empty bytes at EOF."""
    while (line := stream.readline(MAX_HEADER_BYTES)) in LINE_ENDS:
        pass
    if line and not line.startswith(b"WARC/"):
        raise MalformedRecord("A record does not begin with a WARC version")
    header = bytearray(line)
    while header and line not in LINE_ENDS:
        if not (line := stream.readline(MAX_HEADER_BYTES - len(header))):
            raise MalformedRecord("A header does not end")
        header += line
    return bytes(header)


def _fields(header: bytes) -> dict[str, str]:
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")
    pairs = (line.split(":", 1) for line in lines if ":" in line)
    fields = {name.lower(): value.strip(" \t\r") for name, value in pairs}
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        raise MalformedRecord("A record has no valid Content-Length")
    return fields


def _parse_member(member: bytes) -> dict:
    stream = io.BytesIO(zlib.decompress(member, GZIP_FORMAT))
    fields = _fields(_read_header(stream))
    block = stream.read(int(fields["content-length"]))
    if not fields.get("content-type", "").startswith("application/http"):
        return {"headers": fields, "payload": block}
    http_head, _, payload = block.partition(BLANK_LINE)
    return {
        "headers": fields,
        "http_head": http_head.decode("latin-1"),
        "payload": payload,
    }


def _group_adjacent_entries(entries: Iterable[dict]) -> Iterator[list[dict]]:
    group, end = [], 0
    for entry in entries:
        if group and (
            entry["offset"] != end or end - group[0]["offset"] >= FETCH_BYTES
        ):
            yield group
            group = []
        group.append(entry)
        end = entry["offset"] + entry["length"]
    yield group


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path, which is not percent-encoded, to a filesystem and a path within it."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))
