"""Executor-side functions that list, inspect or move a single file or directory.

All paths must be fully qualified. This module is pickled by value and shipped to the executors, so its only
package imports are ``clients`` and ``record_tasks``, which are shipped the same way.
"""

from __future__ import annotations

import errno
import hashlib
import io
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import datetime, timedelta
from itertools import chain, count, islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

from lakedock.sources.clients import FileClient, get_file_system_id
from lakedock.sources.record_tasks import inspect_content

ARCHIVE_CONFLICT_ERROR = "the archive already holds a file of this name"
FILE_CHANGED_ERROR = "the file changed during the run"
_FILE_MISSING_ERROR = "the file disappeared during the run"

_READ_BUFFER_BYTES = 2**16
_COPY_BUFFER_BYTES = 2**20


def _get_file_version(info: fs.FileInfo) -> dict:
    """Return a file's size and UTC modification time, truncated to milliseconds, which all file systems support."""
    modified_at = datetime(1970, 1, 1) + timedelta(
        milliseconds=info.mtime_ns // 1_000_000
    )
    return {"n_bytes": info.size, "modified_at": modified_at}


def list_folder(files: FileClient, row: dict) -> Iterator[dict]:
    """Yield each file and subdirectory of ``path``, including a file's version if the listing provides it."""
    for name, is_file, info in files.entries(row["path"]):
        entry = {
            **row,
            "file_name": name,
            "path": f"{row['path'].rstrip('/')}/{name}",
            "is_file": is_file,
        }
        yield entry | _get_file_version(info) if is_file and info else entry


def describe(files: FileClient, row: dict) -> Iterator[dict]:
    """Fetch a listed file's size and modification time if missing, dropping the row if the file no longer exists."""
    if row["n_bytes"] is not None:
        yield row
    elif (info := files.info(row["path"])).is_file:
        yield row | _get_file_version(info)


def _has_changed(info: fs.FileInfo, row: dict) -> bool:
    return not info.is_file or not _get_file_version(info).items() <= row.items()


def keep_changed(files: FileClient, row: dict) -> Iterator[dict]:
    if _has_changed(files.info(row["path"]), row):
        yield row


def look_in_archive(files: FileClient, row: dict) -> Iterator[dict]:
    yield {
        **row,
        "archived": row["archive_path"] is not None
        and files.info(row["archive_path"]).is_file,
    }


def inspect(files: FileClient, listed: dict) -> Iterator[dict]:
    """Check whether a file is already archived and, if not, inspect its content."""
    for versioned_row in describe(files, listed):
        (row,) = look_in_archive(files, versioned_row)
        yield (
            row
            if row["archived"]
            else row
            | inspect_content(files, row["path"], row["n_bytes"] <= row["block_bytes"])
        )


def _open_binary(files: FileClient, path: str) -> io.BufferedReader:
    client, fs_path = files.locate(path)
    return io.BufferedReader(client.open_input_file(fs_path), _READ_BUFFER_BYTES)


def read_first_line(files: FileClient, row: dict) -> Iterator[dict]:
    with _open_binary(files, row["path"]) as stream:
        first_line = stream.readline()
    yield {
        **row,
        "header": (
            first_line.removesuffix(b"\n").decode(errors="replace")
            if first_line
            else None
        ),
    }


def read_block(files: FileClient, row: dict) -> Iterator[dict]:
    """Read the lines that begin in the byte range [``start``, ``end``)."""
    with _open_binary(files, row["path"]) as stream:
        if row["start"]:
            stream.seek(row["start"] - 1)
            stream.readline(row["end"] - row["start"] + 1)
        block = (
            stream.read(row["end"] - stream.tell())
            if stream.tell() < row["end"]
            else b""
        )
        if block and not block.endswith(b"\n"):
            block += stream.readline()
    lines = (
        block.removesuffix(b"\n").decode(errors="replace").split("\n") if block else []
    )
    yield {**row, "n_lines": len(lines), "lines": lines}


def _sha256(files: FileClient, path: str) -> str:
    with _open_binary(files, path) as stream:
        return hashlib.file_digest(stream, "sha256").hexdigest()


def digest(files: FileClient, row: dict) -> Iterator[dict]:
    yield {**row, "sha256": _sha256(files, row["path"])}


def _copy_and_verify(files: FileClient, row: dict) -> str | None:
    """Copy a file to the ``partial`` staging path, verify its checksum, then rename it to ``target``."""
    source_hash = hashlib.sha256()
    with _open_binary(files, row["path"]) as reader, files.create(
        row["partial"]
    ) as writer:
        while chunk := reader.read(_COPY_BUFFER_BYTES):
            source_hash.update(chunk)
            writer.write(chunk)
    if _has_changed(files.info(row["path"]), row):
        return FILE_CHANGED_ERROR
    if _sha256(files, row["partial"]) != source_hash.hexdigest():
        return "the copy differs from the original"
    if files.info(row["target"]).is_file:
        return ARCHIVE_CONFLICT_ERROR
    files.rename(row["partial"], row["target"])
    return None


def _transfer_file(files: FileClient, row: dict, taken: bool) -> str | None:
    """Copy a file to ``target`` unless an interrupted run already did, and only then move the original to ``aside``."""
    if taken and _sha256(files, row["target"]) != _sha256(files, row["path"]):
        return ARCHIVE_CONFLICT_ERROR
    if not taken and (error_message := _copy_and_verify(files, row)):
        return error_message
    backup_paths = chain(
        [row["aside"]], (f"{row['aside']}.{suffix}" for suffix in count(1))
    )
    files.rename(
        row["path"], next(path for path in backup_paths if not files.info(path).is_file)
    )
    return None


def _move(files: FileClient, row: dict) -> str | None:
    source_info = files.info(row["path"])
    target_exists = files.info(row["target"]).is_file
    if not source_info.is_file:
        return None if target_exists else _FILE_MISSING_ERROR
    if _has_changed(source_info, row):
        return FILE_CHANGED_ERROR
    if row["by_copy"] or get_file_system_id(row["path"]) != get_file_system_id(
        row["target"]
    ):
        return _transfer_file(files, row, target_exists)
    if target_exists:
        return ARCHIVE_CONFLICT_ERROR
    try:
        files.rename(row["path"], row["target"])
    except OSError as error:
        # Separate mounts on one machine look like a single file system until a rename fails with EXDEV.
        if error.errno != errno.EXDEV:
            raise
        return _transfer_file(files, row, target_exists)
    return None


def move(files: FileClient, row: dict) -> Iterator[dict]:
    """Move a file unless it changed since listing or conflicts with its target. ``problem`` holds any failure reason.

    If the source is missing and the target exists, an earlier attempt of the same task already moved the file.
    """
    try:
        error_message = _move(files, row)
    except OSError as error:
        moved_by_other_attempt = (
            not files.info(row["path"]).is_file and files.info(row["target"]).is_file
        )
        error_message = None if moved_by_other_attempt else str(error)
    yield {**row, "problem": error_message}


def for_each_row(
    row_func: Callable[[FileClient, dict], Iterable[dict]],
    schema: pa.Schema,
    hadoop_conf: Mapping[str, str],
    rows_per_batch: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Wrap a per-row function as a ``mapInArrow`` function that yields record batches with the given ``schema``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = FileClient(hadoop_conf)
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in row_func(files, row)
        )
        while batch_rows := list(islice(results, rows_per_batch)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    return process_batches


cloudpickle.register_pickle_by_value(sys.modules[__name__])
