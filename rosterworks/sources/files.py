"""Directory operations on any file system accessible to the Spark session."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# Sibling directory that archives previous versions of replaced directories. It is never read.
SUPERSEDED = "_superseded"


class Folder:
    """A Hadoop path wrapper for file operations that DataFrame readers and writers don't offer."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths of any entries that match a glob."""
        paths = (status.getPath().toString() for status in self._matches(pattern))
        return sorted(
            "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths
        )

    def has(self, pattern: str) -> bool:
        """Return whether any entry matches a glob."""
        return len(self._matches(pattern)) > 0

    def full_path(self) -> str:
        """Return the fully qualified path, including scheme and host, for non-Spark readers."""
        return self._system.makeQualified(self._path).toString()

    def parts(self) -> list[str]:
        """Return the segments of the absolute path, without scheme and host."""
        path = self._system.makeQualified(self._path).toUri().getPath()
        return [segment for segment in path.split("/") if segment]

    def mark(self, name: str) -> None:
        """Create an empty marker file. This is atomic, even on object stores."""
        self._system.create(self._path_class(self._path, name), False).close()

    def create_for_this_run(self) -> None:
        """Create the directory, which must not exist, and delete it when the application exits."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory recursively. Use only if this run created all of its files."""
        self._system.delete(self._path, True)

    def move_to(self, target: "Folder") -> None:
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(
                f"{self._path.toString()} can't be moved to {target._path.toString()}"
            )

    def _matches(self, pattern: str):
        return self._system.globStatus(self._path_class(self._path, pattern)) or []


def replace_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Replace a directory by calling ``write_fn`` on a staging path and swapping in the result.

    A failed write leaves the existing directory unchanged. Nothing is deleted: the previous version
    is archived under ``SUPERSEDED`` for rollback or later cleanup.
    """
    commit_pending_replacement(spark, path)
    if not Folder(spark, path).exists():
        write_fn(path)
        return
    staging_path = _superseded_path(path)
    write_fn(staging_path)
    Folder(spark, staging_path).move_to(Folder(spark, _ready_path(path)))
    commit_pending_replacement(spark, path)


def commit_pending_replacement(spark: SparkSession, path: str) -> None:
    """Move a fully written replacement into place, if one is pending."""
    pending = Folder(spark, _ready_path(path))
    current = Folder(spark, path)
    if pending.exists():
        if current.exists():
            current.move_to(Folder(spark, _superseded_path(path)))
        pending.move_to(current)


def resolve_read_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the path to read as a list, even after an interrupted replace; empty if missing."""
    return [
        candidate
        for candidate in (path, _ready_path(path))
        if Folder(spark, candidate).exists()
    ][:1]


def _ready_path(path: str) -> str:
    parent, sep, name = path.rstrip("/").rpartition("/")
    return f"{parent}{sep}_ready-{name}"


def _superseded_path(path: str) -> str:
    parent, sep, name = path.rstrip("/").rpartition("/")
    return f"{parent}{sep}{SUPERSEDED}/{name}-{uuid.uuid4().hex}"
