"""Read the three base populations for reports and models from a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterworks.operators.cleaning import add_tenure
from rosterworks.operators.features import (
    employees_from_fact,
    employment_spells,
    prepare_employees,
)
from rosterworks.operators.publishing import keep_complete_rows
from rosterworks.schema import ROSTER_DATE
from rosterworks.sources.inputs import read_built_fact, read_roster


def read_employees(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Read all roster records, cleaned and enriched with event features.

    If ``data_dir`` holds refresh output, its fact table is reused to avoid reparsing. Without
    ``as_of``, tenure is computed as of the refresh date, or the snapshot date for a raw extract.
    """
    fact = read_built_fact(spark, data_dir)
    if fact is None:
        return prepare_employees(read_roster(spark, data_dir), as_of or ROSTER_DATE)
    return employees_from_fact(add_tenure(fact, as_of) if as_of else fact)


def read_reported(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Read only the complete records, as shown on dashboards."""
    return keep_complete_rows(read_employees(spark, data_dir, as_of))


def read_spells(
    spark: SparkSession, data_dir: str, as_of: date = ROSTER_DATE
) -> DataFrame:
    """Read the records with a valid employment spell before the as-of date."""
    return employment_spells(read_employees(spark, data_dir, as_of), as_of)
