"""Streaming jobs over the roster change feed.

No job sets a watermark, because HR updates can arrive weeks late and must still be processed. Each
job keeps its state in tables, so executor state doesn't grow with the feed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterworks.changes.edits import EmployeeTable, is_delete, is_late
from rosterworks.changes.stores import MonthlyAttritionStore
from rosterworks.functions.labels import has_manager
from rosterworks.functions.ratios import sum_or_zero
from rosterworks.operators.cleaning import clean_records
from rosterworks.operators.features import coerce_dates
from rosterworks.scaling.joins import lookup_join
from rosterworks.schema import (
    DATE,
    FLAG,
    TIMESTAMP_NTZ,
    LONG,
    NUMBER,
    TEXT,
    make_schema,
)
from rosterworks.session import shuffle_partitions
from rosterworks.sources.scratch import cached
from rosterworks.sources.versioned import KeyedTable, VersionedTable, hash_bucket
from rosterworks.streaming.job import StreamJob
from rosterworks.streaming.ledger import EditLedger, sent_on

LOGGED_EDIT_SCHEMA = make_schema(
    update_id=LONG, empid=TEXT, change_type=TEXT, changed_at=TIMESTAMP_NTZ, is_late=FLAG
)
LOGGED_VALUES_SCHEMA = make_schema(
    department=TEXT,
    manager_name=TEXT,
    salary=NUMBER,
    date_of_termination=DATE,
    performance_category=TEXT,
    attrition_flag=FLAG,
)
COUNTED_EDIT_SCHEMA = make_schema(
    update_id=LONG, change_date=DATE, is_delete=FLAG, is_late=FLAG
)
DAILY_ACTIVITY_SCHEMA = make_schema(
    change_date=DATE,
    deliveries=LONG,
    updates=LONG,
    deletes=LONG,
    late_updates=LONG,
    max_delay_seconds=LONG,
)
REPORTED_EXIT_SCHEMA = make_schema(manager_name=TEXT, week=DATE, empid=TEXT)
ALERTS_SCHEMA = make_schema(manager_name=TEXT, window_start=DATE, exits=LONG)
CURRENT_COLUMNS = (
    "department",
    "position",
    "manager_name",
    "salary",
    "date_of_termination",
    "attrition_flag",
)


class EditLog(StreamJob):
    """Maintain a cleaned, deduplicated log of updates. Value columns are null for deletes."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = StructType([*LOGGED_EDIT_SCHEMA, *LOGGED_VALUES_SCHEMA])
        self._log = EditLedger(spark, f"{location}/log", schema)

    def read(self) -> DataFrame:
        return self._log.read()

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        value_cols = [
            F.when(~is_delete(), F.col(name)).alias(name)
            for name in LOGGED_VALUES_SCHEMA.names
        ]
        cleaned_df = clean_records(stream_df).withColumn("is_late", is_late())
        return cleaned_df.select(*LOGGED_EDIT_SCHEMA.names, *value_cols, sent_on())

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            self._log.add(batch_df, label)


class CurrentRoster(StreamJob):
    """Merge cleaned updates into a current-state employee table, seeded from the raw roster."""

    def __init__(self, spark: SparkSession, location: str, raw: DataFrame):
        super().__init__(spark, location)
        self._table = EmployeeTable(spark, f"{location}/roster", CURRENT_COLUMNS)
        self._table.create(clean_records(raw))

    def read(self) -> DataFrame:
        return self._table.read().select("empid", "last_update_id", *CURRENT_COLUMNS)

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return self._table.edit_columns(clean_records(stream_df))

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        self._table.merge(batch_df, label)


class LiveMonthlyAttrition(StreamJob):
    """Maintain the monthly attrition series, updating it with each micro-batch."""

    def __init__(self, spark: SparkSession, location: str, raw: DataFrame):
        super().__init__(spark, location)
        self._store = MonthlyAttritionStore(spark, location)
        self._store.create(raw)

    def read(self) -> DataFrame:
        return self._store.read()

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return self._store.events_of(stream_df)

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        self._store.apply_events(batch_df, label)


class FeedActivity(StreamJob):
    """Track feed health metrics by effective date: volume, duplicates, deletes and delay."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._edits = EditLedger(spark, f"{location}/edits", COUNTED_EDIT_SCHEMA)
        self._days = VersionedTable(spark, f"{location}/days", DAILY_ACTIVITY_SCHEMA)

    def read(self) -> DataFrame:
        return self._days.read()

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "update_id",
            F.col("changed_at").cast("date").alias("change_date"),
            is_delete().alias("is_delete"),
            is_late().alias("is_late"),
            F.expr(
                "bigint(floor(CAST(sent_at - changed_at AS DECIMAL(18, 6)))) AS delay"
            ),
            sent_on(),
        )

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            new_updates_df = self._edits.add(batch_df, label)
            delivery_stats_df = batch_df.groupBy("change_date").agg(
                F.count("*").alias("deliveries"),
                F.max("delay").alias("max_delay_seconds"),
            )
            update_stats_df = new_updates_df.groupBy("change_date").agg(
                F.count("*").alias("updates"),
                F.count_if("is_delete").alias("deletes"),
                F.count_if("is_late").alias("late_updates"),
            )
            batch_stats_df = delivery_stats_df.unionByName(
                update_stats_df, allowMissingColumns=True
            )
            self._days.replace(
                self._totals(self._days.read().unionByName(batch_stats_df)), label
            )

    @staticmethod
    def _totals(partial_stats_df: DataFrame) -> DataFrame:
        count_cols = ("deliveries", "updates", "deletes", "late_updates")
        return partial_stats_df.groupBy("change_date").agg(
            *[sum_or_zero(name).alias(name) for name in count_cols],
            F.max("max_delay_seconds").alias("max_delay_seconds"),
        )


class TeamExitAlerts(StreamJob):
    """Alert when a team has at least ``min_exits`` new exits in a sliding window of ``weeks``.

    Windows start every Monday. Employees already terminated in the initial roster are excluded.
    Each batch appends its exits and recounts only the affected windows. Exits are partitioned into
    window-length periods and known leavers into hash buckets, so a batch reads only the relevant
    partitions.
    """

    _WINDOW = ("manager_name", "window_start")

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        raw: DataFrame,
        weeks: int = 4,
        min_exits: int = 3,
    ):
        super().__init__(spark, location)
        self._weeks = weeks
        self._min_exits = min_exits
        period = F.floor(F.unix_date("week") / (7 * weeks))
        self._reports = VersionedTable(
            spark, f"{location}/reports", REPORTED_EXIT_SCHEMA, period
        )
        # The exit count never decreases, so it can serve as the version column.
        alerts_table = VersionedTable(spark, f"{location}/alerts", ALERTS_SCHEMA)
        self._alerts = KeyedTable(alerts_table, self._WINDOW, version=["exits"])
        leavers_path = f"{location}/known_leavers"
        bucket = hash_bucket(spark, leavers_path, "empid", shuffle_partitions(spark))
        self._leavers = VersionedTable(
            spark, leavers_path, make_schema(empid=TEXT), bucket
        )
        self._leavers.replace(
            clean_records(raw).filter("attrition_flag").select("empid"), "initial"
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            coerce_dates(clean_records(stream_df.filter(~is_delete())))
            .filter(F.isnotnull("date_of_termination") & has_manager())
            .select(
                "manager_name",
                F.trunc("date_of_termination", "week").alias("week"),
                "empid",
            )
        )

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            leavers_df = self._leavers.read(parts=self._leavers.parts_of(batch_df))
            self._reports.append(
                lookup_join(batch_df, leavers_df, ["empid"], "anti").distinct(), label
            )
        new_exits_df = self._reports.last_written()
        affected_windows_df = (
            self._by_window(new_exits_df).select(*self._WINDOW).distinct()
        )
        partitions = {
            period + offset
            for period in self._reports.parts_of(new_exits_df)
            for offset in (-1, 0, 1)
        }
        exit_counts_df = (
            lookup_join(
                self._by_window(self._reports.read(parts=partitions)),
                affected_windows_df,
                self._WINDOW,
                "semi",
            )
            .groupBy(*self._WINDOW)
            .agg(F.count_distinct("empid").alias("exits"))
        )
        self._alerts.merge(
            exit_counts_df.filter(F.col("exits") >= self._min_exits), label
        )

    def _by_window(self, exits_df: DataFrame) -> DataFrame:
        window_starts = F.array(
            *[F.date_sub("week", 7 * offset) for offset in range(self._weeks)]
        )
        return exits_df.select(
            "empid", "manager_name", F.explode(window_starts).alias("window_start")
        )
