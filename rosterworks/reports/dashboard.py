"""Measures for the overview dashboard and the manager drill-through page."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType

from rosterworks.functions.ratios import (
    decimal_mean,
    percent,
    percent_or_zero,
    score_mean,
    sum_or_zero,
)
from rosterworks.operators.features import tenure_bucket
from rosterworks.scaling.groups import count_with_share, stack
from rosterworks.schema import NO_MANAGER, TEXT, UNKNOWN, make_schema

MIX_ATTRIBUTES = {
    "race": "racedesc",
    "performance": "performance_category",
    "tenure": "tenure_bucket",
}
CUBE_DIMENSIONS = ("department", "racedesc", "gender", "performance_category")
NO_BUCKET = "none"
METRICS_SCHEMA = make_schema(
    report=TEXT, attribute=TEXT, label=TEXT, measure=TEXT, value=DoubleType()
)


def overall_attrition(monthly: DataFrame) -> DataFrame:
    """Compute ``attrition_percent`` as total leavers over total employees across all months."""
    attrition_pct = percent_or_zero(F.sum("employees_left"), F.sum("employees_start"))
    return monthly.agg(attrition_pct.alias("attrition_percent"))


def kpi_overview(reported: DataFrame, monthly: DataFrame) -> DataFrame:
    """Compute the five headline KPIs. Attrition comes from the unfiltered monthly series."""
    return reported.agg(
        F.count_distinct("employee_id").alias("total_employees"),
        decimal_mean("salary").alias("avg_salary"),
        F.avg("tenure_years").alias("avg_tenure_years"),
        score_mean("emp_satisfaction").alias("avg_satisfaction"),
    ).select(
        "total_employees",
        overall_attrition(monthly).scalar().alias("attrition_percent"),
        "avg_salary",
        "avg_tenure_years",
        "avg_satisfaction",
    )


def attrition_trend(monthly: DataFrame) -> DataFrame:
    """Return the trend chart's data points, numbered and ordered by month."""
    return monthly.select(
        F.row_number().over(Window.orderBy("event_month")).alias("point_no"),
        "event_month",
        "attrition_percent",
        "attrition_rolling3m_pct",
    ).orderBy("event_month")


def workforce_mix(
    reported: DataFrame, attributes: Sequence[str] = tuple(MIX_ATTRIBUTES)
) -> DataFrame:
    """Compute the count and share of employees per label of each attribute."""
    cases = {name: {"label": F.col(MIX_ATTRIBUTES[name])} for name in attributes}
    stacked = reported.select(stack("attribute", cases))
    return count_with_share(stacked, ["attribute"], ["label"], "employees")


def manager_scorecard(reported: DataFrame) -> DataFrame:
    """Compute size, attrition, pay and satisfaction per team. Manager 'Unknown' becomes null."""
    return reported.groupBy(_published_manager().alias("manager_name")).agg(
        *_team_measures()
    )


def manager_drill_through(reported: DataFrame, manager: str) -> DataFrame:
    """Return a single scorecard row for a manager, with zero counts if no team matches."""
    team = reported.filter(
        (F.col("manager_name") == manager) & F.lit(manager != UNKNOWN)
    )
    return team.agg(F.lit(manager).alias("manager_name"), *_team_measures())


def prefilter_team_records(raw: DataFrame, manager: str) -> DataFrame:
    """Filter raw records to a manager's candidate team members using predicate pushdown."""
    return (
        raw
        if manager == NO_MANAGER
        else raw.filter(F.col("managername").contains(manager))
    )


def unpivot_metrics(
    report_name: str, report: DataFrame, attribute: Column | str, label: Column | str
) -> DataFrame:
    """Unpivot numeric columns into ``(report, attribute, label, measure, value)`` rows."""
    numeric_cols = [
        field.name for field in report.schema if isinstance(field.dataType, NumericType)
    ]
    cases = {name: {"value": F.col(name).cast("double")} for name in numeric_cols}
    metrics = report.select(
        F.lit(report_name), attribute, label, stack("measure", cases)
    )
    return metrics.toDF(*METRICS_SCHEMA.names).to(METRICS_SCHEMA)


def dashboard_cube(
    reported: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute team measures for every combination of dimensions, with exact distinct counts.

    A plain cube would shuffle each employee id once per grouping set. Counts of ids that occur in
    only one cell are additive, so only the few ids spanning several cells need a distinct count.
    """
    additive_cols = ["leavers", "records", "payroll", "satisfaction"]
    employee_totals = reported.groupBy("employee_id", *dimensions).agg(
        F.sum("is_terminated").alias("leavers"),
        F.count("*").alias("records"),
        F.sum("salary").alias("payroll"),
        F.sum(F.col("emp_satisfaction").cast("double")).alias("satisfaction"),
    )
    in_multiple_cells = F.count("*").over(Window.partitionBy("employee_id")) > 1
    cells = (
        employee_totals.withColumn(
            "shared_id", F.when(in_multiple_cells, F.col("employee_id"))
        )
        .groupBy(*dimensions, "shared_id")
        .agg(
            F.count_if(F.isnull("shared_id")).alias("own_ids"),
            *[F.sum(name).alias(name) for name in additive_cols],
        )
    )
    employee_count = F.sum("own_ids") + F.count_distinct("shared_id")
    return cells.cube(*dimensions).agg(
        employee_count.alias("employees"),
        F.sum("leavers").alias("leavers"),
        percent(F.sum("leavers"), employee_count).alias("attrition_percent"),
        (F.sum("payroll").cast("double") / F.sum("records")).alias("avg_salary"),
        (F.sum("satisfaction") / F.sum("records")).alias("avg_satisfaction"),
    )


def performance_summary(reported: DataFrame) -> DataFrame:
    """Summarize ratings and high- and low-performer attrition by department and position."""
    rating_filters = {
        name: F.col("performance_category") == name
        for name in ("High", "Medium", "Low")
    }

    def compute_attrition_pct(category: str) -> Column:
        return F.avg(F.when(rating_filters[category], F.col("is_terminated"))) * 100

    return reported.groupBy("department", "position").agg(
        *[
            F.count_if(condition).alias(name.lower())
            for name, condition in rating_filters.items()
        ],
        compute_attrition_pct("High").alias("high_attrition_pct"),
        compute_attrition_pct("Low").alias("low_attrition_pct"),
        score_mean("engagement_survey").alias("avg_engagement"),
        F.avg("absences").alias("avg_absences"),
        F.avg("special_projects_count").alias("avg_special_projects"),
    )


def tenure_bucket_shift(reported: DataFrame) -> DataFrame:
    """Cross-tabulate actual service with published tenure, which shows all active staff as new."""
    counts = reported.groupBy(
        F.coalesce("tenure_bucket", F.lit(NO_BUCKET)).alias("published_bucket"),
        F.coalesce(tenure_bucket("service_days"), F.lit(NO_BUCKET)).alias(
            "service_bucket"
        ),
        "attrition_flag",
    ).agg(F.count("*").alias("employees"))
    # An unpartitioned window is safe here: at most 50 rows (5 buckets x 5 buckets x 2 flags).
    total_employees = F.sum("employees").over(Window.partitionBy())
    return counts.withColumn("share_pct", percent("employees", total_employees))


def _published_manager() -> Column:
    return F.nullif("manager_name", F.lit(UNKNOWN))


def _team_measures() -> list[Column]:
    # The distinct count makes Spark shuffle by team and id first, avoiding skew from large teams.
    employee_count = F.count_distinct("employee_id")
    leaver_count = sum_or_zero("is_terminated")
    return [
        employee_count.alias("employees"),
        leaver_count.alias("leavers"),
        percent_or_zero(leaver_count, employee_count).alias("attrition_percent"),
        decimal_mean("salary").alias("avg_salary"),
        score_mean("emp_satisfaction").alias("avg_satisfaction"),
    ]
