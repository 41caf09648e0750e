"""Executor-side file listing and I/O for cases that Spark's readers and writers do not support."""

import posixpath
import sys
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 1024**2


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically.

    Each task attempt writes to its own hidden temporary file and then renames it, so executor loss
    leaves no partial output and task retries create no duplicates.
    """
    fs, target = _resolve_filesystem(path)
    temp_path = posixpath.join(
        posixpath.dirname(target), f".attempt-{uuid.uuid4().hex}"
    )
    try:
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as out:
            yield out
        fs.move(temp_path, target)
    except BaseException:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def walk(path: str, enters: Callable[[str], bool]) -> Iterator[tuple[str, FileInfo]]:
    """Yield the files at or under a path, recursing into folders where ``enters(name)`` is true."""
    fs, fs_path = _resolve_filesystem(path)
    stack = [(path, fs.get_file_info(fs_path))]
    while stack:
        path, entry = stack.pop()
        if entry.type == FileType.File:
            yield path, entry
        elif entry.type == FileType.Directory:
            for child in fs.get_file_info(FileSelector(entry.path)):
                if child.is_file or enters(child.base_name):
                    stack.append((f"{path}/{child.base_name}", child))


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path (not URI-encoded) to an Arrow file system and path."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
