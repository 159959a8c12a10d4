"""Named jobs over the roster and its change feed.

Jobs that persist a table accept a ``location`` and resume from the data stored there. If it is
omitted, they start from an empty scratch folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterworks.changes import differences, history
from rosterworks.schema import FEED_END_DATE, RAW_ROSTER_SCHEMA
from rosterworks.sources.inputs import read_roster, read_updates
from rosterworks.sources.scratch import scratch_folder
from rosterworks.sources.warehouse import Warehouse


def employee_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of employee department, position, manager, salary and status."""
    history_df = history.employee_history(
        read_roster(spark, data_dir), read_updates(spark, data_dir)
    )
    return Warehouse.at(spark, location).replace("employee_history", history_df)


def department_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers between departments and compute their average salary change."""
    return history.department_transfers(employee_history(spark, data_dir))


def headcount_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare month-end headcount as known at the time and as restated by late-arriving updates."""
    return history.headcount_as_of(
        read_roster(spark, data_dir), read_updates(spark, data_dir)
    )


def roster_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field-level differences between the original and updated rosters."""
    raw_df = read_roster(spark, data_dir)
    updates_df = read_updates(spark, data_dir)
    return differences.roster_change_audit(raw_df, updates_df)
