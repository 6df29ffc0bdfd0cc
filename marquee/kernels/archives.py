"""ZIP extraction on executors. Entries are streamed, so memory use does not depend on their uncompressed size."""

import hashlib
import io
import json
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow import fs

from marquee.kernels.arrays import Batches

OK = "ok"
MISSING = "missing"
UNREADABLE = "unreadable"

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 16 << 20
MAX_PATH_BYTES = 255
MANIFEST = "manifest.json"

TEXT_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "status": pa.string(),
        "first_line": pa.int64(),
        "content": pa.binary(),
    }
)
MEMBER_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "member_name": pa.string(),
        "status": pa.string(),
        "size_bytes": pa.int64(),
        "content_md5": pa.string(),
    }
)


def read_member(batches: Batches, *, member: str) -> Batches:
    """Read ``member`` from each archive in line-aligned chunks, or emit one status row if missing or unreadable."""
    rows, buffered_bytes = [], 0
    for archive_id, zip_bytes in _iter_archives(batches):
        for status, first_line, chunk in _read_member_chunks(
            _open_verified(zip_bytes), member
        ):
            rows.append((archive_id, status, first_line, chunk))
            buffered_bytes += len(chunk or status)
            if buffered_bytes >= BATCH_BYTES:
                yield _to_record_batch(rows, TEXT_SCHEMA)
                rows, buffered_bytes = [], 0
    yield _to_record_batch(rows, TEXT_SCHEMA)


def unpack_all(batches: Batches, *, uri: str, members: Sequence[str]) -> Batches:
    """Extract every archive to ``<uri>/<archive_id>`` and report the status, size and MD5 of each of ``members``."""
    filesystem, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        rows = []
        for archive_id, zip_bytes in _iter_archives([batch]):
            files = _unpack_if_needed(filesystem, f"{root}/{archive_id}", zip_bytes)
            for member in members:
                member_info = next(
                    (
                        file
                        for file in files or []
                        if _base_name(file["entry"]) == member
                    ),
                    {},
                )
                status = UNREADABLE if files is None else OK if member_info else MISSING
                rows.append(
                    (
                        archive_id,
                        member,
                        status,
                        member_info.get("size_bytes"),
                        member_info.get("md5"),
                    )
                )
        yield _to_record_batch(rows, MEMBER_SCHEMA)


def _iter_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    for batch in batches:
        for archive_id, zip_bytes in zip(batch["archive_id"], batch["zip_bytes"]):
            yield archive_id.as_py(), zip_bytes.as_py() or b""


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _base_name(entry_name: str) -> str:
    return entry_name.rpartition("/")[2]


def _open_verified(zip_bytes: bytes) -> zipfile.ZipFile | None:
    """Open the archive, or return None if it is not a valid ZIP or any entry fails its checksum."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        for entry in archive.infolist():
            with archive.open(entry) as stream:
                while stream.read(CHUNK_BYTES):
                    pass
    except MemoryError:
        raise
    except Exception:
        # Corrupt archives raise many exception types, depending on which header or decompressor is affected.
        return None
    return archive


def _read_member_chunks(
    archive: zipfile.ZipFile | None, member: str
) -> Iterator[tuple[str, int | None, bytes | None]]:
    entries = (
        [entry for entry in archive.infolist() if _base_name(entry.filename) == member]
        if archive
        else []
    )
    if not entries:
        yield MISSING if archive else UNREADABLE, None, None
        return
    line_no = 1
    with archive.open(entries[0]) as stream:
        while chunk := stream.read(CHUNK_BYTES) + stream.readline():
            yield OK, line_no, chunk
            line_no += chunk.count(b"\n")


def _unpack_if_needed(
    filesystem: fs.FileSystem, folder: str, zip_bytes: bytes
) -> list[dict] | None:
    """Extract an archive unless a matching manifest exists; return its file metadata, or None if unreadable.

    The manifest is written last, so an interrupted extraction is retried on the next run.
    """
    digest = hashlib.sha256(zip_bytes).hexdigest()
    try:
        with filesystem.open_input_stream(f"{folder}/{MANIFEST}") as stream:
            manifest = json.load(stream)
        if manifest["archive_sha256"] == digest and _all_files_present(
            filesystem, folder, manifest["files"]
        ):
            return manifest["files"]
    except (FileNotFoundError, json.JSONDecodeError):
        pass
    archive = _open_verified(zip_bytes)
    if archive is None:
        return None
    filesystem.create_dir(folder)
    files = [
        _extract_entry(filesystem, folder, archive, entry, path)
        for entry, path in _safe_paths(archive)
    ]
    with filesystem.open_output_stream(f"{folder}/{MANIFEST}") as stream:
        stream.write(json.dumps({"archive_sha256": digest, "files": files}).encode())
    return files


def _all_files_present(
    filesystem: fs.FileSystem, folder: str, files: list[dict]
) -> bool:
    file_infos = filesystem.get_file_info(
        [f"{folder}/{file['path']}" for file in files]
    )
    return all(info.size == file["size_bytes"] for info, file in zip(file_infos, files))


def _safe_paths(archive: zipfile.ZipFile) -> Iterator[tuple[zipfile.ZipInfo, str]]:
    """Yield each file entry with its extraction path, either ``files/<name>`` or ``renamed/<index>``.

    An entry is renamed if its name risks path traversal, is too long, or collides with an earlier entry.
    """
    files, folders = set(), {PurePosixPath()}
    for index, entry in enumerate(archive.infolist()):
        if entry.filename.endswith("/"):
            continue
        name = entry.filename
        path = PurePosixPath(entry.filename)
        is_unsafe = (
            path.is_absolute() or ".." in path.parts or "\\" in name or ":" in name
        )
        has_collision = (
            path in files or path in folders or not files.isdisjoint(path.parents)
        )
        if is_unsafe or has_collision or len(name.encode()) > MAX_PATH_BYTES:
            yield entry, f"renamed/{index}"
        else:
            files.add(path)
            folders.update(path.parents)
            yield entry, f"files/{path}"


def _extract_entry(
    filesystem: fs.FileSystem,
    folder: str,
    archive: zipfile.ZipFile,
    entry: zipfile.ZipInfo,
    path: str,
) -> dict:
    target = f"{folder}/{path}"
    filesystem.create_dir(target.rpartition("/")[0])
    digest = hashlib.md5(usedforsecurity=False)
    size_bytes = 0
    with archive.open(entry) as source, filesystem.open_output_stream(
        target, compression=None
    ) as sink:
        while chunk := source.read(CHUNK_BYTES):
            digest.update(chunk)
            size_bytes += sink.write(chunk)
    return {
        "entry": entry.filename,
        "path": path,
        "size_bytes": size_bytes,
        "md5": digest.hexdigest(),
    }
