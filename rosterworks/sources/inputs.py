"""Readers for the tables in a data directory: HR system extracts or the output of a refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rosterworks.schema import (
    CODED_EXIT_NOTES_SCHEMA,
    EMPLOYEE_FACT_SCHEMA,
    FACT_TABLE,
    LANDING_LAYER,
    RAW_ROSTER_SCHEMA,
    RAW_TABLE,
    ROSTER_LINES_SCHEMA,
    ROSTER_UPDATES_SCHEMA,
    WAREHOUSE_LAYER,
)
from rosterworks.sources.warehouse import Warehouse

# Approximate size limit for each micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 16 * 1024**3


def read_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw roster: one row per employment record, keyed by ``empid``."""
    landing = Warehouse(spark, f"{data_dir}/{LANDING_LAYER}")
    if landing.has(RAW_TABLE):
        return landing.read(RAW_TABLE, RAW_ROSTER_SCHEMA)
    return spark.read.schema(RAW_ROSTER_SCHEMA).parquet(
        f"{data_dir}/{RAW_TABLE}.parquet"
    )


def read_built_fact(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the fact table with ``empid``, or return None if no refresh has built it."""
    warehouse = Warehouse(spark, f"{data_dir}/{WAREHOUSE_LAYER}")
    schema = StructType([RAW_ROSTER_SCHEMA["empid"], *EMPLOYEE_FACT_SCHEMA])
    return warehouse.read(FACT_TABLE, schema) if warehouse.has(FACT_TABLE) else None


def read_coded_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read exit interview notes with their HR-assigned themes; empty if the table is missing."""
    return Warehouse(spark, data_dir).read(
        "coded_exit_notes.parquet", CODED_EXIT_NOTES_SCHEMA
    )


def read_roster_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read a trusted roster CSV extract by column position. A malformed record fails the job.

    An empty field is null and ``""`` is an empty string. ``multi_line`` allows quoted line breaks,
    but makes files non-splittable. Files from other sites go through ``deliveries`` instead,
    which reports every invalid record.
    """
    return spark.read.csv(
        path,
        schema=RAW_ROSTER_SCHEMA,
        header=True,
        escape='"',
        multiLine=multi_line,
        mode="FAILFAST",
        # Spark reads `""` as null unless nullValue is set to another string.
        nullValue="\0",
    )


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the roster change feed: one row per delivery, so updates may be duplicated."""
    return spark.read.schema(ROSTER_UPDATES_SCHEMA).parquet(
        f"{data_dir}/roster_updates.parquet"
    )


def read_roster_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered CSV files, with one row per line."""
    return spark.read.schema(ROSTER_LINES_SCHEMA).parquet(
        f"{data_dir}/roster_lines.parquet"
    )


def file_stream(spark: SparkSession, max_bytes_per_batch: int) -> DataStreamReader:
    """Return a stream reader for newly added files, including those with old modification times."""
    return spark.readStream.options(
        maxBytesPerTrigger=max_bytes_per_batch, maxFileAge="36500d"
    )


def stream_updates(
    spark: SparkSession, data_dir: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream the roster change feed, picking up Parquet files as they are added."""
    # Streaming sources reject a plain path to a single file; a glob matches a file or a directory.
    path = f"{data_dir}/{{roster_updates.parquet}}"
    return (
        file_stream(spark, max_bytes_per_batch)
        .schema(ROSTER_UPDATES_SCHEMA)
        .parquet(path)
    )
