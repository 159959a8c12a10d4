"""File and table I/O on storage shared by all executors.

Workers access files through Arrow, which treats a path without a scheme as local. Any path that
Spark also uses must therefore be fully qualified with ``Folder.full_path`` first.
"""

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from rosterworks.session import preferring
from rosterworks.sources.scratch import materialize

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which each action deletes its shuffle files on completion."""
    return preferring(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage and clean up its upstream shuffle files."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so tasks can safely fail or be retried."""
    filesystem, path = _resolve_filesystem(location)
    parent_dir, name = path.rsplit("/", 1)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def memory_map(location: str) -> pa.Buffer:
    """Memory-map an immutable file. All workers on a host share its pages.

    A local or mounted file is mapped in place. A remote file is first downloaded to the executor's
    SparkFiles directory; if the executor is lost, its replacement downloads the file again.
    """
    filesystem, path = _resolve_filesystem(location)
    if not isinstance(filesystem, fs.LocalFileSystem):
        cache_key = hashlib.sha256(location.encode()).hexdigest()
        path = os.path.abspath(SparkFiles.get(cache_key))
        if not os.path.exists(path):
            with open_file(location) as remote_file, new_file(path) as local_file:
                local_file.upload(remote_file)
    with pa.memory_map(path) as mapped_file:
        return mapped_file.read_buffer()


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    scheme, path = re.fullmatch(r"(?:([a-z][a-z0-9+]*):)?(.*)", location).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{path}")
