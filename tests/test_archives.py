"""Tests for reading and unpacking zipped datasets. The corrupt and malicious archives are synthetic."""

import hashlib
import io
import re
import zipfile
from collections import Counter

import pytest

from marquee.jobs import archives
from marquee.sources.archives import REQUIRED_MEMBERS
from marquee.sources.results import read_csv
from tests import brute_force
from tests.comparing import rows
from tests.samples import read_rows, write_tables, make_zip


def members(content: bytes | None) -> dict[str, bytes] | None:
    """Map each base name to the content of its first entry, or return None if the archive is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        return {
            entry.filename.split("/")[-1]: archive.read(entry)
            for entry in reversed(archive.infolist())
        }
    except zipfile.BadZipFile:
        return None


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
@pytest.mark.parametrize(
    "job, member, parse, report",
    [
        (
            archives.load_archived_ratings,
            "u.data",
            brute_force.rating_fields,
            "archives_without_ratings",
        ),
        (
            archives.load_archived_catalogs,
            "u.item",
            brute_force.catalog_fields,
            "archives_without_movies",
        ),
        (
            archives.load_archived_users,
            "u.user",
            brute_force.user_fields,
            "archives_without_users",
        ),
    ],
)
def test_loaders_match_zipfile_reference(
    spark, request, tmp_path, either_size, folder, job, member, parse, report
):
    data_dir = request.getfixturevalue(folder)
    expected, skipped = [], []
    for archive_id, _, content in read_rows(data_dir, "archives"):
        files = members(content)
        if files is None or member not in files:
            skipped.append((archive_id, "unreadable" if files is None else "missing"))
            continue
        lines = enumerate(re.split("\r?\n", files[member].decode("latin-1")), start=1)
        expected += [
            (archive_id, line_number, *parse(line))
            for line_number, line in lines
            if line.strip(" \t")
        ]
    assert Counter(rows(job(spark, data_dir, str(tmp_path)))) == Counter(expected)
    assert rows(
        read_csv(spark, str(tmp_path), report, "archive_id bigint, status string")
    ) == sorted(skipped)


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_unpacking_verifies_required_files(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for archive_id, _, content in read_rows(data_dir, "archives"):
        files = members(content)
        for name in REQUIRED_MEMBERS:
            if files and name in files:
                expected.append(
                    (
                        archive_id,
                        name,
                        "ok",
                        len(files[name]),
                        hashlib.md5(files[name]).hexdigest(),
                    )
                )
            else:
                expected.append(
                    (
                        archive_id,
                        name,
                        "unreadable" if files is None else "missing",
                        None,
                        None,
                    )
                )
    for _ in range(2):
        assert rows(
            archives.unpack_dataset_archives(spark, data_dir, str(tmp_path / "a b%20"))
        ) == sorted(expected)
    assert [path.name for path in tmp_path.iterdir()] == ["a b%20"]


def test_corrupt_archives_never_fail_job_or_yield_corrupt_files(spark, tmp_path):
    ratings = b"1\t2\t3\t4\n" * 9
    valid_zip = make_zip([("set/u.data", ratings), ("u.user", b"1||||")])
    bit_flipped = [
        valid_zip[:n] + bytes([byte ^ mask]) + valid_zip[n + 1 :]
        for n, byte in enumerate(valid_zip)
        for mask in (1, 255)
    ]
    truncated = [valid_zip[:length] for length in range(len(valid_zip))]
    data_dir = write_tables(
        tmp_path,
        archives=[
            (n, "set.zip", content) for n, content in enumerate(truncated + bit_flipped)
        ],
    )
    report = archives.unpack_dataset_archives(spark, data_dir).filter(
        "member_name = 'u.data'"
    )
    assert set(rows(report.filter(f"archive_id < {len(truncated)}"), "status")) == {
        ("unreadable",)
    }
    assert set(rows(report, "status", "content_md5")) <= {
        ("ok", hashlib.md5(ratings).hexdigest()),
        ("missing", None),
        ("unreadable", None),
    }


def test_unpacking_keeps_all_entries_and_prevents_path_traversal(spark, tmp_path):
    names = [
        "../../escape",
        f"{tmp_path}/absolute",
        "..\\up",
        "a",
        "a",
        "a/b",
        "c/d",
        "c",
        "x" * 300,
        ".",
        "z.gz",
    ]
    names += ["manifest.json"]
    content = make_zip([(name, str(i).encode()) for i, name in enumerate(names)])
    data_dir = write_tables(tmp_path / "in", archives=[(1, "hostile.zip", content)])
    archives.unpack_dataset_archives(spark, data_dir, str(tmp_path / "out"))

    archive_dir = tmp_path / "out" / "1"
    output_files = [
        path
        for path in tmp_path.rglob("*")
        if path.is_file() and path.parent.name != "in"
    ]
    assert all(archive_dir in path.parents for path in output_files)
    entries = [
        int(path.read_bytes())
        for path in output_files
        if path != archive_dir / "manifest.json"
    ]
    assert sorted(entries) == list(range(len(names)))


def test_rerun_unpacks_only_incomplete_or_changed_archives(spark, tmp_path):
    def run_unpack(last_content: bytes) -> None:
        contents = [b"ratings"] * 3 + [last_content]
        archive_rows = [
            (i, "set.zip", make_zip([("u.data", content)]))
            for i, content in enumerate(contents)
        ]
        archives.unpack_dataset_archives(
            spark, write_tables(tmp_path / "in", archives=archive_rows), str(tmp_path)
        )

    run_unpack(b"earlier")
    completed, interrupted, truncated, replaced = (
        tmp_path / str(i) / "files" / "u.data" for i in range(4)
    )
    original_mtime = completed.stat().st_mtime_ns
    interrupted.write_bytes(b"RATINGS")
    (tmp_path / "1" / "manifest.json").write_text('{"archive_sha')
    truncated.write_bytes(b"rat")
    run_unpack(b"changed")
    assert completed.stat().st_mtime_ns == original_mtime
    assert [path.read_bytes() for path in (interrupted, truncated, replaced)] == [
        b"ratings",
        b"ratings",
        b"changed",
    ]


def test_reads_zip_files_directly_from_directory(spark, tmp_path):
    (tmp_path / "club.zip").write_bytes(make_zip([("club/u.data", b"1\t2\t3\t4\n")]))
    loaded = archives.load_archived_ratings(spark, str(tmp_path))
    assert rows(loaded.drop("archive_id")) == [(1, 1, 2, 3.0, 4)]
