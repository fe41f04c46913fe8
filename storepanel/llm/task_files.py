"""Write and range-read binary files on shared storage from inside Spark tasks."""

import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


def open_file(path: str) -> pa.NativeFile:
    """Open a file for range reads. ``path`` must include a scheme, as in Spark's file listings."""
    filesystem, file_path = _resolve_filesystem(path)
    return filesystem.open_input_file(file_path)


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory if needed."""
    filesystem, file_path = _resolve_filesystem(path)
    filesystem.create_dir(file_path.rpartition("/")[0])
    return filesystem.open_output_stream(file_path, compression=None)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, authority, file_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", path, re.DOTALL
    ).groups()
    scheme = "s3" if scheme == "s3a" else scheme
    return FileSystem.from_uri(f"{scheme}://{authority or ''}{quote(file_path)}")
