"""Roster history: SCD Type 2 record versions, transfers and point-in-time headcount."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterworks.changes.edits import EDIT_VERSION, is_delete
from rosterworks.functions.periods import month_label, month_number, month_start
from rosterworks.functions.ratios import decimal_mean, sum_or_zero
from rosterworks.operators.cleaning import clean_records
from rosterworks.scaling.groups import latest_per_key, stack
from rosterworks.scaling.ordering import SlicedWindow, lead, lag, sum_preceding
from rosterworks.sources.scratch import materialize

TRACKED_COLUMNS = ("department", "position", "manager_name", "salary", "attrition_flag")

_BEFORE_ANY_MONTH = -1


def employee_history(
    raw_df: DataFrame, updates_df: DataFrame, tracked: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 table with one row per version of each record's tracked columns.

    ``valid_from`` is null for the initial roster state. ``valid_to`` is exclusive, and null for the
    current version. To handle skew, a record with many updates is split across tasks by time.
    """
    state = F.struct(*tracked)
    edits_df = clean_records(updates_df).select(
        "empid", *EDIT_VERSION, F.when(~is_delete(), state).alias("state")
    )
    initial_df = clean_records(raw_df).select("empid", state.alias("state"))
    events_df = materialize(
        latest_per_key(edits_df, ["empid", "changed_at"], ["update_id"])
        .drop("update_id")
        .unionByName(initial_df, allowMissingColumns=True)
    )
    employee_window = SlicedWindow(events_df, ["empid"], ["changed_at"])
    # A null state means the record doesn't exist, so deleting a missing record is also a no-op.
    changes_df = employee_window.add(events_df, before=lag(F.struct("state"))).filter(
        "state IS DISTINCT FROM before.state"
    )
    versions_df = employee_window.add(
        changes_df.drop("before"),
        valid_to=lead(F.col("changed_at")),
        earlier_versions=sum_preceding(F.isnotnull("state").cast("int")),
    )
    return versions_df.filter("state IS NOT NULL").selectExpr(
        "empid",
        "int(earlier_versions + 1) AS version_no",
        "changed_at AS valid_from",
        "valid_to",
        "state.*",
    )


def department_transfers(history_df: DataFrame) -> DataFrame:
    """Count transfers between departments and compute their average salary change."""
    from_df = history_df.selectExpr(
        "empid",
        "valid_to AS moment",
        "department AS from_department",
        "salary AS old_salary",
    )
    to_df = history_df.selectExpr(
        "empid", "valid_from AS moment", "department AS to_department", "salary"
    )
    return (
        from_df.join(to_df, ["empid", "moment"])
        .filter("from_department <> to_department")
        .groupBy("from_department", "to_department")
        .agg(
            F.count("*").alias("transfers"),
            F.count_distinct("empid").alias("employees"),
            decimal_mean(F.col("salary") - F.col("old_salary")).alias(
                "avg_salary_change"
            ),
        )
    )


def headcount_as_of(raw_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return actual and as-known month-end headcount per department for each month with updates.

    An update applies to the actual view from its effective month, and to the known view once it has
    also been sent. Headcount is a running sum of +1/-1 deltas, so no monthly snapshots are built.
    """
    deltas_df = (
        _headcount_deltas(raw_df, updates_df)
        .groupBy("department", "month_no")
        .agg(
            *[
                sum_or_zero(F.when(F.col("view") == view, F.col("step"))).alias(view)
                for view in ("actual", "known")
            ]
        )
    )
    department_window = Window.partitionBy("department").orderBy("month_no")
    headcount_df = deltas_df.select(
        "department",
        F.col("month_no").alias("since"),
        F.lead("month_no").over(department_window).alias("until"),
        F.sum("actual").over(department_window).alias("actual_headcount"),
        F.sum("known").over(department_window).alias("known_headcount"),
    )
    update_months = updates_df.agg(
        F.collect_set(month_number(F.col("changed_at")))
    ).scalar()
    months_in_range = (
        "filter(months, month -> month >= since AND (until IS NULL OR month < until))"
    )
    return (
        headcount_df.filter("actual_headcount > 0 OR known_headcount > 0")
        .withColumn("months", update_months)
        .withColumn("month_no", F.explode(F.expr(months_in_range)))
        .withColumn("month", month_label(month_start(F.col("month_no"))))
        .select("month", "department", "actual_headcount", "known_headcount")
    )


def _headcount_deltas(raw_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return +1/-1 headcount deltas (``step``) with ``view``, ``month_no`` and ``department``."""
    active_dept = F.when(~F.col("attrition_flag"), F.col("department"))
    roster_df = clean_records(raw_df).select(
        "empid", active_dept.alias("first_department")
    )

    changed_month = month_number(F.col("changed_at"))
    sent_month = month_number(F.col("sent_at"))
    views = {
        "actual": {"month_no": changed_month},
        "known": {"month_no": F.greatest(changed_month, sent_month)},
    }
    edit = F.struct(
        *EDIT_VERSION, F.when(~is_delete(), active_dept).alias("department")
    )
    # Pre-aggregate to the latest update per month to keep window partitions small for hot keys.
    monthly_df = (
        clean_records(updates_df)
        .select("empid", stack("view", views), edit.alias("edit"))
        .groupBy("empid", "view", "month_no")
        .agg(F.max("edit").alias("edit"))
    )
    employee_window = Window.partitionBy("empid", "view").orderBy("month_no")
    prior_edit = F.max("edit").over(
        employee_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    transitions_df = (
        monthly_df.join(roster_df, "empid", "left")
        .withColumn("earlier", prior_edit)
        .filter("earlier IS NULL OR edit > earlier")
        .selectExpr(
            "view",
            "month_no",
            "if(earlier IS NULL, first_department, earlier.department) AS origin",
            "edit.department AS destination",
        )
    )
    unpivot_expr = "stack(2, origin, -1, destination, 1) AS (department, step)"
    deltas_df = transitions_df.selectExpr("view", "month_no", unpivot_expr)
    initial_df = roster_df.selectExpr(
        "explode(array('actual', 'known')) AS view",
        f"{_BEFORE_ANY_MONTH} AS month_no",
        "first_department AS department",
        "1 AS step",
    )
    return initial_df.unionByName(deltas_df).filter("department IS NOT NULL")
