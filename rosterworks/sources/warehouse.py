"""Named tables that are fully overwritten on each run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rosterworks.session import preferring
from rosterworks.sources.files import resolve_read_paths, replace_folder
from rosterworks.sources.scratch import scratch_folder

# Every table partition has the overhead of a directory, regardless of size. Write small partitions
# in parallel too, and cap partition discovery so that it doesn't launch one task per directory.
_PARTITIONED_TABLE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


class Warehouse:
    """Parquet tables under one location, each in a directory named after the table.

    If ``database`` is set, tables are also registered in the Spark catalog for other sessions.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database

    @classmethod
    def at(cls, spark: SparkSession, location: str | None) -> "Warehouse":
        """Return the warehouse at ``location``, defaulting to a new scratch directory."""
        return cls(spark, location or scratch_folder(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def sql_name(self, name: str) -> str:
        """Return the table's SQL identifier."""
        return (
            f"`{self.database}`.`{name}`"
            if self.database
            else f"parquet.`{self.path(name)}`"
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        *,
        clustered: bool = False,
        compression: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return its new contents.

        Existing data stays readable until the write completes, so ``df`` may be derived from it.
        Set ``clustered`` to skip the shuffle when each task has only a few ``partition_by`` values.
        ``compression`` overrides the session's Parquet codec.
        """
        output_df = (
            df.hint("rebalance", partition_by) if partition_by and not clustered else df
        )
        write_fn = partial(
            output_df.write.parquet, partitionBy=partition_by, compression=compression
        )
        with preferring(
            self.spark, _PARTITIONED_TABLE_SETTINGS if partition_by else {}
        ):
            replace_folder(self.spark, self.path(name), write_fn)
            if self.database:
                self._register(name, is_partitioned=bool(partition_by))
            return self.read(name, df.schema)

    def has(self, name: str) -> bool:
        return bool(resolve_read_paths(self.spark, self.path(name)))

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, returning an empty DataFrame if it is missing. Other errors propagate."""
        df = self.spark.read.schema(schema).parquet(
            *resolve_read_paths(self.spark, self.path(name))
        )
        # Restore the column order, since Spark moves the partition column to the end.
        return df if df.columns == schema.names else df.select(*schema.names)

    def _register(self, name: str, is_partitioned: bool) -> None:
        catalog = self.spark.catalog
        table = self.sql_name(name)
        if (
            catalog.tableExists(table)
            and catalog.getTable(table).tableType != "EXTERNAL"
        ):
            raise FileExistsError(
                f"{table} is a table of the catalog's own, with its own files"
            )
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        catalog.createTable(table, self.path(name), "parquet")
        if is_partitioned:
            catalog.recoverPartitions(table)
