"""Erase records deleted in the HR system from every dataset that contains them.

Each dataset is rewritten without the erased rows and swapped in once complete, so an interrupted
purge loses no data and is safe to rerun. Because a purge can rewrite all of them, the datasets
are heavily compressed: Zstandard for the tables and gzip for the CSV export.
"""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterworks.changes.edits import EDIT_VERSION, is_delete, winning_edits
from rosterworks.changes.history import employee_history
from rosterworks.operators.cleaning import employee_fact
from rosterworks.operators.constraints import ConstraintError, union_all
from rosterworks.operators.dimensions import label_counts, assign_member_ids
from rosterworks.plans.star import Star
from rosterworks.scaling.joins import lookup_join
from rosterworks.schema import LONG, TEXT, WIDE_COLUMNS, make_schema
from rosterworks.session import run_concurrently
from rosterworks.sources.exports import read_csv, write_csv
from rosterworks.sources.files import SUPERSEDED, Folder, commit_pending_replacement
from rosterworks.sources.scratch import materialize, temporary_steps
from rosterworks.sources.warehouse import Warehouse

# Listed in purge order. Export rows are identified through the fact table, and the log determines
# which records to erase, so each must be purged after the datasets that depend on it.
DATASETS = WIDE, FACT, RAW, HISTORY, LOG = ("wide", "fact", "raw", "history", "log")

# Read every export column except id as a string, so values round-trip unchanged.
_WIDE_AS_TEXT = make_schema(**dict.fromkeys(WIDE_COLUMNS, TEXT) | {"id": LONG})
_COMPLETION_MARKER = "_STORED"

log = logging.getLogger(__name__)


class PersonnelRecords:
    """Manages the raw roster, fact table, wide export, edit log and history in one folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._tables = Warehouse(spark, location)
        self._folder = Folder(spark, location)
        self._begun_in_this_run = f"_BEGUN-{spark.sparkContext.applicationId}"

    def store(self, raw_df: DataFrame, updates_df: DataFrame, as_of: date) -> None:
        """Write the five datasets unless already stored, and clean up intermediate copies."""
        if self._folder.has(_COMPLETION_MARKER):
            return
        if not self._folder.has("*"):
            self._folder.mark(self._begun_in_this_run)
        with temporary_steps():
            self._replace(FACT, employee_fact(raw_df, as_of, keep=["empid"]))
            fact = self.read(FACT)
            tables = {
                WIDE: Star(
                    fact, assign_member_ids(materialize(label_counts(fact)))
                ).wide_table,
                RAW: raw_df,
                HISTORY: employee_history(raw_df, updates_df),
                LOG: _deduplicate_updates(updates_df),
            }
            run_concurrently(
                self._spark,
                [partial(self._replace, *table) for table in tables.items()],
            )
        self._folder.mark(_COMPLETION_MARKER)

    def read(self, dataset: str) -> DataFrame:
        path = self._tables.path(dataset)
        commit_pending_replacement(self._spark, path)
        if dataset == WIDE:
            return read_csv(self._spark, path, _WIDE_AS_TEXT)
        return self._spark.read.parquet(path)

    def purge(self) -> dict[str, int]:
        """Erase records whose latest edit is a delete. Returns the erased row count per dataset.

        The library only deletes files that it wrote in the current Spark application. If superseded
        versions may predate it, the purge raises an error naming their folder until that folder is
        removed manually.
        """
        with temporary_steps():
            edits_df = self.read(LOG).select("empid", "change_type", *EDIT_VERSION)
            deleted_df = materialize(
                winning_edits(edits_df).filter(is_delete()).select("empid")
            )
            fact_ids_df = materialize(
                self.read(FACT).join(deleted_df, "empid", "semi").select("id")
            )
            counts = {
                name: self._erase(name, fact_ids_df if name == WIDE else deleted_df)
                for name in DATASETS
            }
        superseded_path = self._tables.path(SUPERSEDED)
        if self._folder.has(self._begun_in_this_run):
            Folder(self._spark, superseded_path).remove()
        elif self._folder.has(f"{SUPERSEDED}/*"):
            raise ConstraintError(
                f"erased rows remain until {superseded_path} has been removed"
            )
        return counts

    def rows_per_employee(self) -> DataFrame:
        """Return the stored row count (``n_rows``) per ``dataset`` and ``employee_id``."""

        def read_employee_ids(dataset: str) -> DataFrame:
            employee_id = (
                F.coalesce("employee_id", F.lit(""))
                if dataset == WIDE
                else F.trim("empid")
            )
            return self.read(dataset).select(
                F.lit(dataset).alias("dataset"), employee_id.alias("employee_id")
            )

        employee_ids_df = union_all(map(read_employee_ids, DATASETS))
        return employee_ids_df.groupBy("dataset", "employee_id").agg(
            F.count("*").alias("n_rows")
        )

    def _erase(self, dataset: str, keys_df: DataFrame) -> int:
        df, (join_key,) = self.read(dataset), keys_df.columns
        affected_df = df.groupBy(join_key).count().join(keys_df, join_key, "semi")
        if count := affected_df.select(F.zeroifnull(F.sum("count"))).first()[0]:
            self._replace(dataset, lookup_join(df, keys_df, [join_key], "anti"))
        log.info("erased %d rows of %s", count, dataset)
        return count

    def _replace(self, dataset: str, df: DataFrame) -> None:
        if dataset == WIDE:
            write_csv(df, self._tables.path(dataset), replace=True, compression="gzip")
        else:
            self._tables.replace(dataset, df, compression="zstd")


def _deduplicate_updates(updates_df: DataFrame) -> DataFrame:
    """Return one row per ``update_id``. Only redelivered edits go through ``dropDuplicates``."""
    key = ["update_id"]
    duplicate_ids_df = materialize(
        updates_df.groupBy(*key).count().filter("count > 1").select(*key)
    )
    duplicates_df = lookup_join(updates_df, duplicate_ids_df, key, "semi")
    return lookup_join(updates_df, duplicate_ids_df, key, "anti").unionByName(
        duplicates_df.dropDuplicates(key)
    )
