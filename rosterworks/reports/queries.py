"""Named reports over the roster in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterworks.operators.constraints import union_all
from rosterworks.operators.features import prepare_employees
from rosterworks.operators.monthly import monthly_attrition, monthly_counts
from rosterworks.operators.publishing import keep_complete_rows
from rosterworks.populations import read_employees, read_reported, read_spells
from rosterworks.quality.identity import cluster_person_records
from rosterworks.reports import (
    dashboard,
    estimates,
    exits,
    headcount,
    organisation,
    pay,
    retention,
)
from rosterworks.schema import ROSTER_DATE
from rosterworks.sources.inputs import read_built_fact, read_roster
from rosterworks.sources.warehouse import Warehouse

# The drill-through page defaults to the manager of the staffing pool.
DEFAULT_MANAGER = "Ysmerel Quorvandt"


def kpi_overview(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute the overview KPIs: employee count, attrition, pay, tenure and satisfaction."""
    employees = read_employees(spark, data_dir, as_of)
    return dashboard.kpi_overview(
        keep_complete_rows(employees), monthly_counts(employees)
    )


def overall_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leavers as a percentage of all employees in the monthly series."""
    return dashboard.overall_attrition(monthly_counts(read_employees(spark, data_dir)))


def attrition_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attrition trend chart's data points, numbered in month order."""
    return dashboard.attrition_trend(monthly_attrition(read_employees(spark, data_dir)))


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both trend series in month order, for tools that number the points themselves."""
    return attrition_trend(spark, data_dir).drop("point_no")


def workforce_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the workforce by race, performance category and tenure bucket."""
    return dashboard.workforce_mix(read_reported(spark, data_dir))


def race_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of employees per race."""
    return _workforce_mix(spark, data_dir, "race")


def performance_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of employees per performance category."""
    return _workforce_mix(spark, data_dir, "performance")


def tenure_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of employees per published tenure bucket."""
    return _workforce_mix(spark, data_dir, "tenure")


def manager_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team size, attrition, mean salary and mean satisfaction per manager."""
    return dashboard.manager_scorecard(read_reported(spark, data_dir))


def manager_drill_through(
    spark: SparkSession, data_dir: str, manager: str = DEFAULT_MANAGER
) -> DataFrame:
    """Return the scorecard for the given manager's team."""
    if read_built_fact(spark, data_dir) is not None:
        return dashboard.manager_drill_through(read_reported(spark, data_dir), manager)
    raw = dashboard.prefilter_team_records(read_roster(spark, data_dir), manager)
    reported = keep_complete_rows(prepare_employees(raw, ROSTER_DATE))
    return dashboard.manager_drill_through(reported, manager)


def dashboard_figures(
    spark: SparkSession, data_dir: str, manager: str = DEFAULT_MANAGER
) -> DataFrame:
    """Return all overview metrics and one manager's drill-through metrics in long format."""
    months = (F.lit("month"), "event_month")
    managers = (F.lit("manager"), "manager_name")
    reports = {
        "kpi_overview": (kpi_overview(spark, data_dir), F.lit(None), F.lit(None)),
        "attrition_trend": (attrition_trend(spark, data_dir), *months),
        "workforce_mix": (workforce_mix(spark, data_dir), "attribute", "label"),
        "manager_scorecard": (manager_scorecard(spark, data_dir), *managers),
        "manager_drill_through": (
            manager_drill_through(spark, data_dir, manager),
            *managers,
        ),
    }
    return union_all(
        dashboard.unpivot_metrics(name, *report) for name, report in reports.items()
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team metrics for every combination of department, race, gender and performance."""
    return dashboard.dashboard_cube(read_reported(spark, data_dir))


def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ratings and high- and low-performer attrition per department and position."""
    return dashboard.performance_summary(read_reported(spark, data_dir))


def tenure_bucket_shift(
    spark: SparkSession, data_dir: str, as_of: date = ROSTER_DATE
) -> DataFrame:
    """Show how the tenure mix changes when active employees' tenure runs to the as-of date."""
    return dashboard.tenure_bucket_shift(read_reported(spark, data_dir, as_of))


def date_dimension(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the date dimension for the years spanned by the roster's hires and exits."""
    dim_date = headcount.build_date_dimension(read_employees(spark, data_dir))
    return Warehouse.at(spark, location).replace("dim_date", dim_date)


def monthly_employee_snapshots(
    spark: SparkSession,
    data_dir: str,
    as_of: date = ROSTER_DATE,
    location: str | None = None,
) -> DataFrame:
    """Write month-end snapshots of active employees and their tenure."""
    snapshots = headcount.build_month_end_snapshots(
        read_spells(spark, data_dir, as_of), as_of
    )
    return Warehouse.at(spark, location).replace(
        "fact_employee_month",
        snapshots,
        partition_by="month",
        clustered=True,
        compression="zstd",
    )


def headcount_rollforward(
    spark: SparkSession, data_dir: str, as_of: date = ROSTER_DATE
) -> DataFrame:
    """Compute actual opening headcount, hires, exits, closing headcount and turnover per month."""
    return headcount.headcount_rollforward(read_spells(spark, data_dir, as_of), as_of)


def department_monthly_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly attrition per department, with a rolling three-calendar-month rate."""
    return headcount.department_monthly_attrition(read_employees(spark, data_dir))


def attrition_spikes(
    spark: SparkSession, data_dir: str, as_of: date = ROSTER_DATE
) -> DataFrame:
    """Find months in which a department's exits far exceed its trailing-year baseline."""
    return headcount.attrition_spikes(read_spells(spark, data_dir, as_of))


def new_hire_retention(
    spark: SparkSession, data_dir: str, as_of: date = ROSTER_DATE
) -> DataFrame:
    """Compute 30-, 90-, 180- and 365-day retention for each monthly hiring cohort."""
    return retention.new_hire_retention(read_spells(spark, data_dir, as_of), as_of)


def early_exits_by_source(
    spark: SparkSession, data_dir: str, as_of: date = ROSTER_DATE
) -> DataFrame:
    """Compare six-month exit rates across recruitment sources for each hire year."""
    return retention.early_exits_by_source(read_spells(spark, data_dir, as_of), as_of)


def tenure_survival(
    spark: SparkSession, data_dir: str, as_of: date = ROSTER_DATE
) -> DataFrame:
    """Estimate the probability of remaining employed by tenure, per department."""
    return retention.tenure_survival(read_spells(spark, data_dir, as_of))


def rehire_summary(
    spark: SparkSession, data_dir: str, as_of: date = ROSTER_DATE
) -> DataFrame:
    """Summarize rehires and their average employment gap per hire year."""
    person_mapping = cluster_person_records(read_roster(spark, data_dir))
    return retention.rehire_summary(read_spells(spark, data_dir, as_of), person_mapping)


def termination_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down termination reasons overall and by department, manager and tenure."""
    return exits.termination_reason_breakdown(read_employees(spark, data_dir))


def top_exit_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three termination reasons per department and year."""
    return exits.top_exit_reasons(read_employees(spark, data_dir))


def team_exit_waves(
    spark: SparkSession, data_dir: str, as_of: date = ROSTER_DATE
) -> DataFrame:
    """For each exit, count the exits from the same team in the preceding 90 days."""
    return exits.team_exit_waves(read_spells(spark, data_dir, as_of))


def manager_attrition_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag managers whose team attrition is higher than expected from department rates."""
    return exits.manager_attrition_outliers(read_reported(spark, data_dir))


def attrition_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between each employee attribute and attrition."""
    return exits.attrition_drivers(read_employees(spark, data_dir))


def pay_attrition_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between pay and attrition, overall and per position."""
    return pay.pay_attrition_correlation(read_reported(spark, data_dir))


def pay_decile_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attrition per workforce-wide salary decile."""
    return pay.pay_decile_attrition(read_reported(spark, data_dir))


def pay_equity_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median pay for each gender and race with the position's overall median."""
    return pay.pay_equity_by_position(read_reported(spark, data_dir))


def pay_rank_in_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank active employees by pay within each position."""
    return pay.pay_rank_in_position(read_reported(spark, data_dir))


def reporting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each employee's reporting chain to its root, flagging broken chains and cycles."""
    return organisation.resolve_reporting_chains(read_roster(spark, data_dir))


def org_rollup_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and attrition over each manager's direct and indirect reports."""
    return organisation.org_rollup_attrition(read_employees(spark, data_dir))


def approx_employee_counts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write one sketch per department and year, and estimate distinct employees from them."""
    sketches = estimates.employee_sketches(read_employees(spark, data_dir))
    stored_sketches = Warehouse.at(spark, location).replace(
        "employee_sketches", sketches
    )
    return estimates.roll_up_sketches(stored_sketches)


def approx_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary percentiles per position in a single scan."""
    return estimates.salary_percentiles(read_employees(spark, data_dir))


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 5% sample, stratified by department and attrition status."""
    return estimates.stratified_sample(read_employees(spark, data_dir))


def _workforce_mix(spark: SparkSession, data_dir: str, attribute: str) -> DataFrame:
    return dashboard.workforce_mix(read_reported(spark, data_dir), [attribute]).drop(
        "attribute"
    )
