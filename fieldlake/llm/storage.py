"""Direct file I/O from Spark tasks, on any file system that pyarrow supports (file, s3, gs, hdfs).

Each task attempt writes to a unique file name and records it in a table that Spark commits. Readers only open
files listed in that table, so orphaned files from failed or speculative attempts are never read.

Pass a custom `FileSystemResolver` for storage that needs its own credentials or file system implementation.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

# Resolves a Spark-style location to a file system and path. Called inside tasks.
FileSystemResolver = Callable[[str], tuple[FileSystem, str]]


def by_uri(location: str) -> tuple[FileSystem, str]:
    """Resolve the file system from the URI scheme, using credentials from the task's environment."""
    # Spark treats locations literally, whereas pyarrow percent-decodes them. They also use different S3 schemes.
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", quote(location, safe=":/@")))


def unique_file_name(index: int) -> str:
    """Return a file name that is prefixed with `index` and unique across task attempts."""
    return f"{index:06d}-{uuid.uuid4().hex}"


def create_file(location: str, locate: FileSystemResolver = by_uri) -> pa.NativeFile:
    """Open a new file for writing. `location` must be in the format returned by `fieldlake.folders.qualified`."""
    fs, path = locate(location)
    fs.create_dir(posixpath.dirname(path))
    return fs.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(location: str, locate: FileSystemResolver = by_uri) -> pa.NativeFile:
    """Open a file for random-access reading."""
    fs, path = locate(location)
    return fs.open_input_file(path)
