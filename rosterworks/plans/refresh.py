"""End-to-end refresh pipeline. Each stage can also be run independently."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterworks.operators.constraints import require_non_empty, union_all
from rosterworks.plans.build import build_warehouse, stored_fact
from rosterworks.plans.landing import (
    reconcile_file_counts,
    load_valid_records,
    read_raw_table,
)
from rosterworks.plans.publish import ALL_EXPORTS, Export, publish
from rosterworks.schema import (
    DIMENSIONS,
    FACT_TABLE,
    LANDING_LAYER,
    RAW_TABLE,
    WAREHOUSE_LAYER,
)
from rosterworks.session import run_concurrently
from rosterworks.sources.deliveries import Deliveries
from rosterworks.sources.warehouse import Warehouse


class Refresh:
    """Manages the ``landing``, ``warehouse``, ``wide`` and ``star`` layers under one location."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.location = location.rstrip("/")
        self.landing = Warehouse(spark, f"{self.location}/{LANDING_LAYER}", database)
        self.warehouse = Warehouse(
            spark, f"{self.location}/{WAREHOUSE_LAYER}", database
        )

    def loaded_roster(self) -> DataFrame:
        """Read the landed raw table. Raises if it is empty, to avoid wiping a valid warehouse."""
        return require_non_empty(read_raw_table(self.landing), RAW_TABLE)

    def build(self, raw_df: DataFrame, as_of: date) -> DataFrame:
        """Run the warehouse stage and return any key violations."""
        return build_warehouse(raw_df, self.warehouse, as_of)

    def publish(
        self, exports: Iterable[Export] = ALL_EXPORTS
    ) -> dict[Export, DataFrame]:
        """Run the reporting stage, which reads only the stored warehouse tables."""
        return publish(self.warehouse, self.location, exports)

    def resume(self) -> dict[Export, DataFrame]:
        """Resume an interrupted reporting stage, writing only the incomplete exports."""
        return publish(self.warehouse, self.location, resume=True)


def run_refresh(
    spark: SparkSession,
    input_folder: str,
    location: str,
    as_of: date,
    *,
    line_ending: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run a full refresh: load the CSV deliveries, rebuild the warehouse and republish both layers.

    Invalid records are quarantined. If no records remain for the fact table, the run fails and
    leaves the warehouse and exports unchanged. Returns a manifest with the ``layer``,
    ``dataset`` and ``row_count`` of each output as written.
    """
    refresh = Refresh(spark, location, database)
    deliveries = Deliveries(spark, input_folder, line_ending)
    landed_tables = load_valid_records(deliveries, refresh.landing)
    next_steps = [
        lambda: reconcile_file_counts(deliveries, landed_tables, refresh.landing),
        lambda: refresh.build(refresh.loaded_roster(), as_of),
    ]
    run_concurrently(spark, next_steps)
    exported_tables = refresh.publish()

    outputs = {("landing", name): df for name, df in landed_tables.items()}
    outputs["warehouse", FACT_TABLE] = stored_fact(refresh.warehouse)
    for dim in DIMENSIONS:
        outputs["warehouse", dim.table] = refresh.warehouse.read(
            dim.table, dim.table_schema
        )
    outputs |= {
        (export.layer, export.name): df for export, df in exported_tables.items()
    }
    return union_all(
        df.select(
            F.lit(layer).alias("layer"),
            F.lit(dataset).alias("dataset"),
            F.count("*").alias("row_count"),
        )
        for (layer, dataset), df in outputs.items()
    )
