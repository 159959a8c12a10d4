"""Streaming ingestion and cleaning of roster CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterworks.operators.cleaning import clean_records
from rosterworks.plans.landing import SKIPPED_FILES_TABLE
from rosterworks.schema import DATE, FLAG, NUMBER, QUARANTINE_SCHEMA, TEXT, make_schema
from rosterworks.sources.deliveries import (
    CSV_SCAN_SETTINGS,
    parse_records,
    read_lines,
    skipped_files,
)
from rosterworks.sources.inputs import MAX_BYTES_PER_BATCH, file_stream
from rosterworks.sources.scratch import cached
from rosterworks.sources.versioned import VersionedTable
from rosterworks.sources.warehouse import Warehouse
from rosterworks.streaming.job import StreamJob

INGESTED_SCHEMA = make_schema(
    file_name=TEXT,
    empid=TEXT,
    department=TEXT,
    manager_name=TEXT,
    salary=NUMBER,
    date_of_hire=DATE,
    attrition_flag=FLAG,
)


def stream_deliveries(
    spark: SparkSession,
    landing_dir: str,
    line_ending: str | None = None,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the lines of CSV files as they arrive in a landing directory."""
    return read_lines(file_stream(spark, max_bytes_per_batch), landing_dir, line_ending)


class CsvIngest(StreamJob):
    """Clean and append valid records to a table, and quarantine invalid ones.

    Each file is processed exactly once. Duplicate keys are not checked. ``file_name`` is the base
    name for valid records, and the path relative to the landing directory for quarantined lines.
    """

    preferred_settings = CSV_SCAN_SETTINGS

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._records = VersionedTable(spark, f"{location}/records", INGESTED_SCHEMA)
        self._quarantine = VersionedTable(
            spark, f"{location}/quarantine", QUARANTINE_SCHEMA
        )

    def read(self) -> DataFrame:
        return self._records.read()

    def read_quarantine(self) -> DataFrame:
        return self._quarantine.read()

    def report_skipped(self, landing_dir: str) -> DataFrame:
        """Save and return the paths in the landing directory that the stream currently skips."""
        skipped_df = skipped_files(self.spark, landing_dir)
        return Warehouse(self.spark, self.location).replace(
            SKIPPED_FILES_TABLE, skipped_df
        )

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        invalid_line = F.when(F.isnotnull("fault"), F.col("line_text")).alias(
            "line_text"
        )
        cleaned_df = clean_records(parse_records(batch_df))
        with cached(
            cleaned_df.select(
                *INGESTED_SCHEMA.names, "fault", invalid_line, "is_header"
            )
        ) as lines_df:
            records_df = lines_df.filter("NOT is_header")
            valid_df, invalid_df = records_df.filter(
                "fault IS NULL"
            ), records_df.filter("fault IS NOT NULL")
            valid_df = valid_df.withColumn(
                "file_name", F.substring_index("file_name", "/", -1)
            )
            self._records.append(valid_df.select(*INGESTED_SCHEMA.names), label)
            self._quarantine.append(invalid_df.select(*QUARANTINE_SCHEMA.names), label)
