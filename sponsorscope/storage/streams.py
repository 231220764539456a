"""Stream-based file I/O for use inside tasks, where the JVM's file systems are unavailable.

Paths use the format that Spark reports. Local and mounted folders, HDFS, S3, GCS and Azure are
accessed through Arrow, with credentials from the executor's environment.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

_URI_PATTERN = re.compile(
    r"(?P<scheme>[A-Za-z][A-Za-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)",
    re.DOTALL,
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    uri_match = _URI_PATTERN.fullmatch(path)
    if not uri_match or uri_match["scheme"] == "file":
        return fs.LocalFileSystem(), uri_match["path"] if uri_match else path
    scheme = _ARROW_SCHEMES.get(uri_match["scheme"], uri_match["scheme"])
    file_system, root = fs.FileSystem.from_uri(
        f"{scheme}://{uri_match['authority'] or ''}/"
    )
    return file_system, root.rstrip("/") + uri_match["path"]


def list_visible_entries(folder: str) -> list[fs.FileInfo]:
    """List a folder's files and subfolders, excluding those that Spark's readers treat as hidden."""
    file_system, arrow_path = _resolve_arrow_path(folder)
    entries = file_system.get_file_info(fs.FileSelector(arrow_path))
    allowed_types = (fs.FileType.File, fs.FileType.Directory)
    return [
        entry
        for entry in entries
        if entry.type in allowed_types and not entry.base_name.startswith(("_", "."))
    ]


def open_file(path: str) -> pa.NativeFile:
    """Open a file of any size for random-access reading."""
    file_system, arrow_path = _resolve_arrow_path(path)
    return file_system.open_input_file(arrow_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that task retries do not create duplicates.

    Data is written to a hidden temporary file, which Spark's readers skip, and moved into place on success.
    """
    file_system, arrow_path = _resolve_arrow_path(path)
    folder = arrow_path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, arrow_path)
