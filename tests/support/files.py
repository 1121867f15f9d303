"""Helpers for building synthetic CSV files, ZIP archives and directory trees."""

from __future__ import annotations

import io
import warnings
import zipfile
from pathlib import Path


def csv_bytes(*lines):
    return "".join(f"{line}\n" for line in lines).encode("latin-1")


def zip_bytes(members, compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP archive from (name, content) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def write_files(root, files):
    for name, content in files.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(root)


def read_files(root):
    paths = (path for path in Path(root).rglob("*") if path.is_file())
    return {path.relative_to(root).as_posix(): path.read_bytes() for path in paths}
