"""Diffs showing how updates affect roster fields and previously published metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterworks.changes.edits import is_delete, winning_edits
from rosterworks.schema import RAW_ROSTER_SCHEMA


def roster_change_audit(raw_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return one row per added or removed record, and one per changed field of updated records.

    Only records in the change feed can differ, so the full updated roster is never built.
    """
    value_cols = [name for name in RAW_ROSTER_SCHEMA.names if name != "empid"]
    str_values = F.expr(
        f"array({', '.join(f'string(`{name}`)' for name in value_cols)})"
    )
    new_df = winning_edits(updates_df).select(
        "empid", F.when(~is_delete(), str_values).alias("new")
    )
    old_df = raw_df.select("empid", str_values.alias("old"))
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    is_changed = F.col("change") == "changed"
    column_names = F.when(is_changed, F.lit(value_cols)).otherwise(F.lit(["*"]))
    # Force a sort-merge join: Spark sizes an array as one element and would broadcast a huge roster.
    return (
        new_df.join(old_df.hint("merge"), "empid", "left")
        .filter("old IS DISTINCT FROM new")
        .withColumn("change", change_type)
        .select("*", F.posexplode(column_names).alias("place", "column_name"))
        .select(
            "empid",
            "column_name",
            "change",
            F.when(is_changed, F.get("old", "place")).alias("old_value"),
            F.when(is_changed, F.get("new", "place")).alias("new_value"),
        )
        .filter("change <> 'changed' OR old_value IS DISTINCT FROM new_value")
    )


def restated_months(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the months whose counts differ between two monthly attrition tables."""

    def prefix_metrics(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr(
            "event_month",
            f"employees_start AS {prefix}_start",
            f"employees_left AS {prefix}_left",
            f"attrition_rolling3m_pct AS {prefix}_rolling_pct",
        )

    count_cols = ["old_start", "old_left", "new_start", "new_left"]
    return (
        prefix_metrics(old_df, "old")
        .join(prefix_metrics(new_df, "new"), "event_month", "full")
        .fillna(0, count_cols)
        .filter("old_start <> new_start OR old_left <> new_left")
        .select("event_month", *count_cols, "old_rolling_pct", "new_rolling_pct")
    )
