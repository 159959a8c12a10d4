"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rosterworks.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[Folder]] = ContextVar("scratch folders")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory that all executors can access, deleted on application exit."""
    path = f"{_shared_folder(spark)}/rosterworks-{purpose}-{uuid.uuid4().hex}"
    folder = Folder(spark, path)
    folder.create_for_this_run()
    _scoped_folders.get([]).append(folder)
    return path


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created within the block."""
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet and reading it back.

    Like ``checkpoint``, this truncates the lineage. It also allows downstream column pruning and
    gives the planner accurate size statistics for broadcast decisions.
    """
    return _write_and_read(rows, scratch_folder(rows.sparkSession, "step"))


class IterationCheckpointer:
    """Checkpoint the state of an iterative computation, keeping only the latest on disk."""

    def __init__(self):
        self._latest: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state and delete the previous one, which becomes unreadable."""
        previous_path, self._latest = self._latest, scratch_folder(
            rows.sparkSession, "pass"
        )
        checkpoint_df = _write_and_read(rows, self._latest)
        if previous_path:
            Folder(rows.sparkSession, previous_path).remove()
        return checkpoint_df


def materialize_partitions(
    rows: DataFrame, column: str, values: Iterable[str]
) -> dict[str, DataFrame]:
    """Materialize one DataFrame per value of ``column``, each with its own size statistics."""
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, 'step')}/rows"
    rows.write.partitionBy(column).parquet(path)
    schema = rows.drop(column).schema

    def read_partition(partition_path: str) -> DataFrame:
        paths = [partition_path] if Folder(spark, partition_path).exists() else []
        return spark.read.schema(schema).parquet(*paths)

    return {value: read_partition(f"{path}/{column}={value}") for value in values}


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for the duration of a block, so the planner knows its size.

    Intended for micro-batches, which must not leave files behind. Lost partitions are recomputed.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def _write_and_read(rows: DataFrame, scratch_dir: str) -> DataFrame:
    rows.write.parquet(f"{scratch_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")


def _shared_folder(spark: SparkSession) -> str:
    path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()
