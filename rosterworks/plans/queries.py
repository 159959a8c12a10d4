"""Named queries that build, store or publish the star schema.

Queries that write data take a ``location``, which defaults to a scratch folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterworks.operators.constraints import require_key
from rosterworks.plans import views
from rosterworks.plans.refresh import Refresh
from rosterworks.plans.star import Star
from rosterworks.schema import DIMENSIONS, ROSTER_DATE
from rosterworks.sources.inputs import read_roster
from rosterworks.sources.scratch import scratch_folder
from rosterworks.sources.warehouse import Warehouse


def wide_table(
    spark: SparkSession,
    data_dir: str,
    as_of: date = ROSTER_DATE,
    location: str | None = None,
) -> DataFrame:
    """Join the stored fact table to its dimensions, adding surrogate ids and event features."""
    return Star.from_warehouse(
        _build_refresh(spark, data_dir, as_of, location).warehouse
    ).wide_table


def reporting_fact(
    spark: SparkSession, data_dir: str, as_of: date = ROSTER_DATE
) -> DataFrame:
    """Return the dashboard fact table: complete rows only, with dimension ids instead of labels."""
    return Star.from_roster(read_roster(spark, data_dir), as_of).reporting_fact


def star_navigate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the reporting fact's labels in the published dimensions, as a dashboard would."""
    labelled_df = Star.from_roster(
        read_roster(spark, data_dir), ROSTER_DATE
    ).labelled_fact
    label_columns = [dim.published_label for dim in DIMENSIONS]
    return labelled_df.select(
        "id", "employee_id", *label_columns, "salary", "is_terminated"
    )


def reporting_views(
    spark: SparkSession,
    data_dir: str,
    as_of: date = ROSTER_DATE,
    location: str | None = None,
) -> DataFrame:
    """Write the star schema, create its SQL views and return the department summary view."""
    mart = Warehouse.at(spark, location)
    views.store_star(Star.from_roster(read_roster(spark, data_dir), as_of), mart)
    views.create_views(mart)
    return views.read_view(mart, "department_summary")


def _create_refresh(spark: SparkSession, location: str | None) -> Refresh:
    return Refresh(spark, location or scratch_folder(spark, "refresh"))


def _build_refresh(
    spark: SparkSession, data_dir: str, as_of: date, location: str | None
) -> Refresh:
    refresh = _create_refresh(spark, location)
    refresh.build(read_roster(spark, data_dir), as_of)
    return refresh
