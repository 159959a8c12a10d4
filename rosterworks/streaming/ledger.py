"""Deduplicate updates across micro-batches, however late the duplicates arrive.

``dropDuplicates`` could only do this without a watermark. Its state would then be unbounded, and
all copies of an update would be shuffled to a single task.
"""

from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterworks.sources.versioned import VersionedTable


def sent_on() -> Column:
    """Return the send date column that the ledger uses to prune its duplicate lookup."""
    return F.col("sent_at").cast("date").alias("sent_on")


class EditLedger:
    """An append-only table with one row per ``update_id``.

    A duplicate has the same ``sent_at`` as the original. Each append is labelled with its maximum
    send date, so deduplication can skip the oldest appends that predate the whole batch.
    """

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self._table = VersionedTable(spark, location, schema)
        self._columns = schema.names

    def add(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Append and return unseen updates. Replaying the last batch returns the same rows.

        ``batch_df`` must have the ledger's columns and ``sent_on``, and is read twice.
        """
        date_range = batch_df.selectExpr(
            "string(min(sent_on))", "string(max(sent_on))"
        ).first()
        min_date, max_date = (day or "" for day in date_range)
        commit_max_dates = (
            commit_label.rpartition(" ")[2] for commit_label in self._table.labels()
        )
        skipped_dates = list(takewhile(lambda day: day < min_date, commit_max_dates))
        existing_df = self._table.appended_after(len(skipped_dates))
        new_df = (
            batch_df.select(*self._columns)
            .distinct()
            .join(existing_df, "update_id", "anti")
        )
        self._table.append(new_df, f"{label} {max_date}")
        return self._table.last_written()

    def read(self) -> DataFrame:
        return self._table.read()
