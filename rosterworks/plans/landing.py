"""Landing stage: load validated CSV deliveries into the raw roster table."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterworks.operators.constraints import union_all
from rosterworks.scaling.joins import lookup_join
from rosterworks.schema import QUARANTINE_SCHEMA, RAW_ROSTER_SCHEMA, RAW_TABLE
from rosterworks.session import run_concurrently
from rosterworks.sources.deliveries import FAULTS, Deliveries
from rosterworks.sources.warehouse import Warehouse

QUARANTINE_TABLE = "quarantine"
REJECTED_FILES_TABLE = "refused_files"
SKIPPED_FILES_TABLE = "skipped_files"
RECONCILIATION_TABLE = "file_account"

log = logging.getLogger(__name__)


def load_valid_files(deliveries: Deliveries, landing: Warehouse) -> DataFrame:
    """Overwrite the raw table with the files that contain no invalid records.

    Writes and returns a report of the rejected files, with error counts by type. Skipped files
    are listed in a separate table.
    """
    invalid_df = deliveries.records.filter("fault IS NOT NULL")
    rejected_df = landing.replace(
        REJECTED_FILES_TABLE,
        invalid_df.groupBy("file_name").agg(*_count_by_value("fault", FAULTS)),
    )
    if count := rejected_df.count():
        log.warning(
            "refused %d files, listed in %s", count, landing.path(REJECTED_FILES_TABLE)
        )
    valid_df = lookup_join(
        deliveries.records, rejected_df.select("file_name"), ["file_name"], "anti"
    )
    _replace_tables(deliveries, landing, {RAW_TABLE: _select_raw_columns(valid_df)})
    return rejected_df


def load_valid_records(
    deliveries: Deliveries, landing: Warehouse
) -> dict[str, DataFrame]:
    """Overwrite the raw table with valid records and the quarantine table with invalid ones.

    Returns both stored tables, keyed by name. Skipped files are listed in a separate table.
    """
    records_df = deliveries.records
    tables = {
        RAW_TABLE: _select_raw_columns(records_df.filter("fault IS NULL")),
        QUARANTINE_TABLE: records_df.filter("fault IS NOT NULL").select(
            *QUARANTINE_SCHEMA.names
        ),
    }
    return _replace_tables(deliveries, landing, tables)


def reconcile_file_counts(
    deliveries: Deliveries, landed_tables: dict[str, DataFrame], landing: Warehouse
) -> DataFrame:
    """Write and return per-file record counts, reconciled against ``load_valid_records`` output."""
    outcomes_df = union_all(
        df.select("file_name", outcome.alias("outcome"))
        for df, outcome in (
            (deliveries.files, F.lit("delivered")),
            (deliveries.records, F.lit("records")),
            (landed_tables[RAW_TABLE], F.lit("loaded")),
            (landed_tables[QUARANTINE_TABLE], F.col("fault")),
        )
    )
    reconciliation_df = outcomes_df.groupBy("file_name").agg(
        *_count_by_value("outcome", ("records", "loaded")),
        F.count_if(F.col("outcome").isin(*FAULTS)).alias("quarantined"),
        *_count_by_value("outcome", FAULTS),
    )
    return landing.replace(RECONCILIATION_TABLE, reconciliation_df)


def read_raw_table(landing: Warehouse) -> DataFrame:
    """Read the raw roster table with its declared 36-column schema."""
    return landing.read(RAW_TABLE, RAW_ROSTER_SCHEMA)


def _replace_tables(
    deliveries: Deliveries, landing: Warehouse, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite ``tables`` and the skipped-files table, and return ``tables`` as stored."""
    outputs = {**tables, SKIPPED_FILES_TABLE: deliveries.skipped}
    writes = [partial(landing.replace, name, df) for name, df in outputs.items()]
    return dict(zip(tables, run_concurrently(landing.spark, writes)))


def _select_raw_columns(df: DataFrame) -> DataFrame:
    """Select the raw roster columns, plus the source file name for lineage."""
    return df.select(*RAW_ROSTER_SCHEMA.names, "file_name")


def _count_by_value(column: str, values: tuple[str, ...]) -> list[Column]:
    return [F.count_if(F.col(column) == value).alias(value) for value in values]
