"""Binary files that tasks read and write themselves, on any shared file system that PyArrow knows."""

from __future__ import annotations

from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random access. ``location`` is an unescaped path with its scheme."""
    files, path = _resolve_filesystem(location)
    return files.open_input_file(path)


def create_file(location: str) -> pa.NativeFile:
    files, path = _resolve_filesystem(location)
    files.create_dir(path.rpartition("/")[0])
    return files.open_output_stream(path, compression=None)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    scheme, _, rest = location.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
