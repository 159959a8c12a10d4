"""Named privacy jobs. Output is written under ``location``, which defaults to a scratch folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterworks.populations import read_employees
from rosterworks.privacy.anonymity import anonymize, publish_anonymized
from rosterworks.privacy.erasure import PersonnelRecords
from rosterworks.schema import ROSTER_DATE
from rosterworks.sources.inputs import read_roster, read_updates
from rosterworks.sources.scratch import materialize, scratch_folder


def anonymized_export(
    spark: SparkSession, data_dir: str, k: int = 5, location: str | None = None
) -> DataFrame:
    """Publish a k-anonymous CSV dataset without names or ids.

    Returns the published rows along with ``empid``, which is omitted from the files.
    """
    anonymized_df = materialize(anonymize(read_employees(spark, data_dir), k))
    publish_anonymized(
        anonymized_df, f"{location or scratch_folder(spark, 'export')}/anonymized", k
    )
    return anonymized_df.drop("employee_id")


def deleted_record_purge(
    spark: SparkSession,
    data_dir: str,
    as_of: date = ROSTER_DATE,
    location: str | None = None,
) -> DataFrame:
    """Erase deleted records from the stored roster, fact table, export, edit log and history.

    Returns the remaining row count per dataset and employee id.
    """
    records = PersonnelRecords(spark, location or scratch_folder(spark, "records"))
    records.store(read_roster(spark, data_dir), read_updates(spark, data_dir), as_of)
    records.purge()
    return records.rows_per_employee()
