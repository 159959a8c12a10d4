"""Named streaming jobs. Each processes all available updates and returns its output table.

When rerun with the same ``location``, a job reads only new files. Without a location, it starts
from the beginning in a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from rosterworks.sources.inputs import read_roster, stream_updates
from rosterworks.sources.scratch import scratch_folder
from rosterworks.streaming import feed


def stream_clean_updates(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Clean and deduplicate the change feed into a typed log with one row per update."""
    job = feed.EditLog(spark, _folder(spark, location))
    return job.catch_up(stream_updates(spark, data_dir))


def stream_roster_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the change feed into a table of each employee's current cleaned state."""
    job = feed.CurrentRoster(
        spark, _folder(spark, location), read_roster(spark, data_dir)
    )
    return job.catch_up(stream_updates(spark, data_dir))


def stream_monthly_attrition(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally update the monthly attrition series from the change feed."""
    job = feed.LiveMonthlyAttrition(
        spark, _folder(spark, location), read_roster(spark, data_dir)
    )
    return job.catch_up(stream_updates(spark, data_dir))


def stream_update_activity(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Track daily feed health metrics: volume, duplicate deliveries, deletes and delay."""
    job = feed.FeedActivity(spark, _folder(spark, location))
    return job.catch_up(stream_updates(spark, data_dir))


def stream_team_exit_alerts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Raise an alert when three or more new exits are reported for one team within four weeks."""
    job = feed.TeamExitAlerts(
        spark, _folder(spark, location), read_roster(spark, data_dir)
    )
    return job.catch_up(stream_updates(spark, data_dir))


def _folder(spark: SparkSession, location: str | None) -> str:
    return location or scratch_folder(spark, "stream")
