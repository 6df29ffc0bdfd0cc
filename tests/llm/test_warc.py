"""Tests for WARC archives: page round trips and normalisation of third-party files."""

import base64
import gzip
import hashlib
import json
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from marquee.llm import queries, warc
from marquee.llm.corpus import read_corpus_table
from marquee.llm.kernels import members
from tests.comparing import rows
from tests.llm import samples

PAGES_SCHEMA = "page_id bigint, url string, html string"
# A payload that mimics a WARC record boundary.
FAKE_RECORD_PAYLOAD = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00é"


def expected_report(pages):
    payloads = [
        (page_id, (html or "").encode())
        for page_id, html in rows(pages, "page_id", "html")
    ]
    expected = Counter()
    for page_id, payload in payloads:
        canonical_id = min(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected[(page_id, len(payload), digest, *type_and_reference)] += 1
    return expected


def record(record_id, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n  urn:n:{record_id}\r\nCONTENT-LENGTH: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_sample_pages_match_expected_report(spark, medium_dir):
    report = queries.archive_pages(spark, medium_dir).drop("url")
    assert Counter(rows(report)) == expected_report(
        read_corpus_table(spark, medium_dir, "pages")
    )


def test_handles_edge_case_pages_and_payload_skew(spark, tmp_path, as_if_huge_corpus):
    edge_cases = [
        (3, None, None),
        (2, "", ""),
        (None, "u", FAKE_RECORD_PAYLOAD),
        (4, "x\r\nPage-ID: 9 é", FAKE_RECORD_PAYLOAD),
        (None, "u", "alone"),
    ]
    repeated = [(5, "u", "twice"), (5, "u", "twice"), (6, "u", "x" * 300_000)]
    pages = spark.createDataFrame(
        [*edge_cases, *repeated, *((n, f"u{n}", "hot") for n in range(10, 50))],
        PAGES_SCHEMA,
    )
    samples.with_conflicting_columns(pages).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    report = queries.archive_pages(
        spark, str(tmp_path), str(tmp_path / "kept 100% [a]")
    )
    assert Counter(rows(report.drop("url"))) == expected_report(pages)
    records = warc.read_records(
        warc.read_index(spark, str(tmp_path / "kept 100% [a]"))
    ).collect()
    response_ids = {
        row.headers["warc-record-id"]
        for row in records
        if row.headers["warc-type"] == "response"
    }
    revisits = [row for row in records if row.headers["warc-type"] == "revisit"]
    assert all(
        row.headers["warc-refers-to"] in response_ids and not row.payload
        for row in revisits
    )


def test_empty_table_returns_empty_report(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.archive_pages(spark, str(tmp_path)).isEmpty()


def test_pages_are_written_as_one_gzip_stream(spark, tmp_path):
    pages = spark.createDataFrame(
        [(n, "u", "ab" * (n // 2)) for n in range(6)], PAGES_SCHEMA
    ).coalesce(1)
    warc.write_pages(pages, str(tmp_path / "out"), min_revisit_bytes=3)
    (part_file,) = (tmp_path / "out").glob("part-*")
    decompressed = zlib.decompressobj(members.GZIP_FORMAT).decompress(
        part_file.read_bytes()
    )
    assert (
        decompressed.count(b"WARC-Type: response"),
        decompressed.count(b"WARC-Type: revisit"),
    ) == (5, 1)


def test_each_record_is_written_as_gzip_member_at_indexed_offset(spark, tmp_path):
    blocks = [
        b"",
        FAKE_RECORD_PAYLOAD.encode(),
        random.Random(1).randbytes(3_000_000),
        gzip.compress(b"inner"),
    ]
    records = [record(record_id, block) for record_id, block in enumerate(blocks)]
    stream = b"".join(records)
    for name, parts in {"whole": [stream], "cut": [stream[:150], stream[150:]]}.items():
        (tmp_path / "in" / name).mkdir(parents=True)
        (tmp_path / "in" / name / "crawl.warc.gz").write_bytes(
            b"".join(gzip.compress(part, 1) for part in parts)
        )
    report = warc.normalise_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert rows(report, "records", "error") == [(4, None)] * 2
    sidecars = list((tmp_path / "out").glob("*.idx"))
    assert len(sidecars) == 2
    for sidecar in sidecars:
        archive, entries = sidecar.with_suffix("").read_bytes(), map(
            json.loads, sidecar.read_text().splitlines()
        )
        assert [
            gzip.decompress(archive[entry["offset"] :][: entry["length"]])
            for entry in entries
        ] == records
        assert gzip.decompress(archive) == stream
    filtered_index = warc.read_index(spark, str(tmp_path / "out")).filter(
        "url IN ('urn:n:1', 'urn:n:3')"
    )
    assert Counter(
        bytes(row.payload) for row in warc.read_records(filtered_index).collect()
    ) == {blocks[1]: 2, blocks[3]: 2}
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))


# These files are intentionally corrupt.
@pytest.mark.parametrize(
    "content, kept, damaged",
    [
        (b"", 0, False),
        (b"not gzip", 0, True),
        (
            gzip.compress(
                record(0, b"a") + record(1, random.Random(2).randbytes(5000))
            )[:-100],
            1,
            True,
        ),
        (gzip.compress(record(0, b"a") + record(1, b"abcdef")[:-7]), 1, True),
        (gzip.compress(record(0, b"a") + b"junk"), 1, True),
        (
            gzip.compress(record(0, b"abcdef").replace(b"LENGTH: 6", b"LENGTH: 2")),
            0,
            True,
        ),
        (gzip.compress(b"WARC/1.1\r\nContent-Length: -1\r\n\r\n"), 0, True),
        (gzip.compress(b"WARC/1.1\r\nContent-Length: 1\r\n"), 0, True),
    ],
    ids=[
        "empty",
        "plain",
        "cut gzip",
        "cut record",
        "junk",
        "wrong length",
        "bad length",
        "cut header",
    ],
)
def test_corruption_is_reported_and_retry_is_idempotent(
    tmp_path, content, kept, damaged
):
    (tmp_path / "a.gz").write_bytes(content)
    (tmp_path / "out").mkdir()
    path_batches = [pa.record_batch({"path": [f"file:{tmp_path}/a.gz"]})]
    outputs = []
    for _ in range(2):
        (report,) = next(
            members.normalise_files(iter(path_batches), f"file:{tmp_path}/out", 6)
        ).to_pylist()
        outputs.append(
            {path.name: path.read_bytes() for path in (tmp_path / "out").iterdir()}
        )
        assert (report["records"], report["error"] is not None) == (kept, damaged)
    assert outputs[0] == outputs[1] and len(outputs[0]) == 2
