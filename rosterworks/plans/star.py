"""Star schema with integer surrogate ids, and the tables derived from it."""

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterworks.operators import publishing
from rosterworks.operators.cleaning import clean_labels, employee_fact
from rosterworks.operators.constraints import require_non_empty
from rosterworks.operators.dimensions import (
    as_id_table,
    attach_ids,
    attach_labels,
    label_counts,
    assign_member_ids,
)
from rosterworks.operators.features import add_event_features, employees_from_fact
from rosterworks.operators.monthly import monthly_attrition
from rosterworks.plans.build import stored_fact, stored_members
from rosterworks.scaling.joins import (
    MAX_HOT_KEYS,
    join_null_safe,
    within_broadcast_limit,
)
from rosterworks.schema import DIMENSIONS, FACT_TABLE, MANAGER, WIDE_COLUMNS, Dimension
from rosterworks.sources.scratch import materialize, materialize_partitions
from rosterworks.sources.warehouse import Warehouse


class Star:
    """An employee fact table and its dimensions, keyed by surrogate id.

    Ids are assigned once, so they are consistent across all tables derived from one ``Star``. Each
    dimension is materialized separately, so small ones are still broadcast when the manager
    dimension is too large. Members carry their fact row counts, so joins can detect hot keys
    without evaluating the fact table.
    """

    def __init__(self, fact: DataFrame, members_df: DataFrame):
        """``members_df`` must have ``dimension``, ``label``, ``member_id`` and ``n_rows``."""
        partitions = materialize_partitions(
            members_df, "dimension", [dim.name for dim in DIMENSIONS]
        )
        self.fact = fact
        self._counted = {
            dim: as_id_table(partitions[dim.name], dim, "n_rows") for dim in DIMENSIONS
        }
        self.id_tables = {dim: df.drop("n_rows") for dim, df in self._counted.items()}

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> "Star":
        """Read the five stored tables, treating missing ones as empty. Raises on an empty fact."""
        fact = require_non_empty(stored_fact(warehouse), FACT_TABLE)
        members_df = _with_row_counts(
            stored_members(warehouse).drop("member_key"), fact
        )
        return cls(fact, assign_member_ids(materialize(members_df)))

    @classmethod
    def from_numbered(cls, fact: DataFrame, members_df: DataFrame) -> "Star":
        """Build a star schema that keeps the existing member ids. Raises on an empty fact."""
        member_ids_df = members_df.select("dimension", "label", "member_id")
        return cls(
            require_non_empty(fact, FACT_TABLE), _with_row_counts(member_ids_df, fact)
        )

    @classmethod
    def from_roster(cls, raw_df: DataFrame, as_of: date) -> "Star":
        """Build a star schema from the raw roster, for ad hoc analysis without a warehouse."""
        members_df = assign_member_ids(materialize(label_counts(clean_labels(raw_df))))
        return cls(employee_fact(raw_df, as_of), members_df)

    @cached_property
    def fact_with_ids(self) -> DataFrame:
        """All fact rows with their dimension labels and ids."""
        return attach_ids(self.fact, self._counted)

    def share_ids(self) -> None:
        """Materialize ``fact_with_ids`` for reuse across subsets if its joins need a shuffle."""
        if not all(map(within_broadcast_limit, self.id_tables.values())):
            self.fact_with_ids = materialize(self.fact_with_ids)

    def part(self, condition: Column, members_df: DataFrame) -> "Star":
        """Return a subset for export, with the matching fact rows and the given members and ids.

        Raises if no fact rows match.
        """
        fact = require_non_empty(self.fact.filter(condition), FACT_TABLE)
        subset = Star(
            fact,
            members_df.selectExpr("dimension", "label", "member_id", "0 AS n_rows"),
        )
        subset.fact_with_ids = self.fact_with_ids.filter(condition)
        return subset

    @cached_property
    def wide_table(self) -> DataFrame:
        """All fact rows with their dimension labels, ids and event features."""
        return add_event_features(self.fact_with_ids).select(*WIDE_COLUMNS)

    def share_wide_table(self) -> None:
        """Materialize the wide table for reuse across outputs if its joins need a shuffle."""
        if not all(map(within_broadcast_limit, self.id_tables.values())):
            self.wide_table = materialize(self.wide_table)

    @cached_property
    def reporting_fact(self) -> DataFrame:
        """The complete rows of the wide table, with ids in place of labels."""
        return publishing.reporting_fact(self.wide_table)

    @cached_property
    def published_dimensions(self) -> dict[Dimension, DataFrame]:
        """The dimension id tables, excluding null and 'Unknown' members."""
        return {
            dim: publishing.clean_dimension(df) for dim, df in self.id_tables.items()
        }

    @cached_property
    def labelled_fact(self) -> DataFrame:
        """The reporting fact joined to its published dimension labels, as a dashboard shows it."""
        tables = {
            dim: publishing.clean_dimension(df) for dim, df in self._counted.items()
        }
        return attach_labels(self.reporting_fact, tables)

    @cached_property
    def busiest_managers(self) -> DataFrame:
        """The top ``MAX_HOT_KEYS`` manager ids by row count, with their published labels, if any."""
        sorted_df = self._counted[MANAGER].orderBy(F.desc("n_rows"), MANAGER.id_column)
        return publishing.sentinel_to_null(sorted_df.limit(MAX_HOT_KEYS).drop("n_rows"))

    @cached_property
    def monthly_summary(self) -> DataFrame:
        """Monthly attrition over all fact rows, including incomplete ones, ordered by month."""
        return monthly_attrition(employees_from_fact(self.fact)).orderBy("event_month")

    def share_monthly_summary(self) -> None:
        """Materialize the monthly summary for reuse across outputs."""
        self.monthly_summary = materialize(self.monthly_summary).orderBy("event_month")


def _with_row_counts(members_df: DataFrame, fact: DataFrame) -> DataFrame:
    counts_df = join_null_safe(members_df, label_counts(fact), ["dimension", "label"])
    return counts_df.fillna(0, "n_rows")
