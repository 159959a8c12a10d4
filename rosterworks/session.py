"""SparkSession setup and shared session-level helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MIN_ROWS_PER_TASK = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("rosterworks")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, without overriding config keys that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(
    spark: SparkSession, num_rows: int, rows_per_task: int = MIN_ROWS_PER_TASK
) -> int:
    """Choose a partition count for a shuffle that adaptive execution can't coalesce.

    Uses all cores but otherwise avoids tiny tasks, up to the session's shuffle partition count.
    """
    target_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // rows_per_task
    )
    return min(shuffle_partitions(spark), target_partitions)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> list:
    """Run independent Spark actions concurrently, so small ones don't leave the cluster idle.

    Returns results in submission order. Any exception is raised only after all jobs have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
