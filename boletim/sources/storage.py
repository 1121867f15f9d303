"""URI-based file access that works the same on the driver and on executors.

A location is a Hadoop-style URI (`s3a://`, `hdfs://`, `gs://`, `abfss://`, `file:`) or a plain
path on a mounted file system. Names are treated literally, with no percent-decoding or globbing.
"""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs

CHUNK_BYTES = 1 << 20

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9]+):(?://(?P<host>[^/]*))?(?P<path>/.*)?", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_connections: dict[str, tuple[fs.FileSystem, str]] = {}


def to_uri(location: str | os.PathLike) -> str:
    """Normalize a location to a URI, so Spark and Arrow resolve it to the same file system."""
    path = os.fspath(location)
    return path.rstrip("/") if _URI.fullmatch(path) else f"file:{os.path.abspath(path)}"


def join(root: str, *parts: str) -> str:
    """Join `parts` onto `root`, rejecting `..` segments to prevent path traversal."""
    if any(".." in part.split("/") for part in parts):
        raise ValueError(f"{'/'.join(parts)!r} leads out of {root}")
    return "/".join([root.rstrip("/"), *filter(None, parts)])


def exists(location: str) -> bool:
    filesystem, path = _resolve_filesystem(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def entries(directory: str, recursive: bool = False) -> dict[str, fs.FileInfo]:
    """List a directory's entries, keyed by relative path; empty if the directory does not exist."""
    filesystem, path = _resolve_filesystem(directory)
    infos = filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    )
    return {info.path[len(path) + 1 :]: info for info in infos}


def make_folder(location: str) -> None:
    filesystem, path = _resolve_filesystem(location)
    filesystem.create_dir(path)


def remove_folder(location: str) -> None:
    """Recursively delete a directory. Use only on directories created by the current run."""
    if exists(location):
        filesystem, path = _resolve_filesystem(location)
        filesystem.delete_dir(path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def read_bytes(location: str) -> bytes:
    with open_file(location) as source:
        return source.read()


def read_range(location: str, start: int, end: int) -> bytes:
    with open_file(location) as source:
        return source.read_at(end - start, start)


def iter_chunks(source: BinaryIO) -> Iterator[bytes]:
    """Iterate over the rest of an open file in 1 MiB chunks."""
    return iter(lambda: source.read(CHUNK_BYTES), b"")


def write_if_absent(location: str, chunks: Iterable[bytes]) -> bool:
    """Write a file unless it exists, and return whether it was written.

    Data is written to a temporary file and renamed on completion, so readers and retried tasks
    never see a partial file.
    """
    if exists(location):
        return False
    filesystem, path = _resolve_filesystem(location)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.partial"
    filesystem.create_dir(parent_dir)
    sink = filesystem.open_output_stream(temp_path)
    try:
        with sink:
            for chunk in chunks:
                sink.write(chunk)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)
    return True


def move_if_absent(source: str, location: str) -> bool:
    """Move a file written by the current run to `location`, unless the destination exists."""
    if exists(location):
        return False
    filesystem, path = _resolve_filesystem(location)
    filesystem.create_dir(posixpath.dirname(path))
    filesystem.move(_resolve_filesystem(source)[1], path)
    return True


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    scheme, host, path = _URI.fullmatch(to_uri(location)).groups(default="")
    if scheme == "file":
        return fs.LocalFileSystem(), posixpath.normpath(path)
    base_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}"
    if base_uri not in _connections:
        _connections[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, bucket = _connections[base_uri]
    return filesystem, bucket.rstrip("/") + path
