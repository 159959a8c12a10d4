"""Named queries over deliveries and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from rosterworks.schema import RAW_ROSTER_SCHEMA
from rosterworks.sources.deliveries import find_invalid_lines
from rosterworks.sources.inputs import read_roster, read_roster_lines
from rosterworks.sources.warehouse import Warehouse


def roster_csv_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every delivered CSV record that fails validation, with the reason."""
    return find_invalid_lines(read_roster_lines(spark, data_dir))


def table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the roster table by name, or an empty DataFrame with its schema if it is missing."""
    return Warehouse(spark, data_dir).read("raw_employees.parquet", RAW_ROSTER_SCHEMA)


def table_replace(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Create or replace the roster table and return its contents."""
    return Warehouse.at(spark, location).replace(
        "raw_employees", read_roster(spark, data_dir)
    )
