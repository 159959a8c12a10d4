"""SQL views over the stored star schema, for dashboards that query Spark directly."""

from functools import partial

from pyspark.sql import DataFrame

from rosterworks.plans.publish import DIMENSION_EXPORTS, REPORTING_FACT, Export
from rosterworks.plans.star import Star
from rosterworks.session import run_concurrently
from rosterworks.sources.warehouse import Warehouse

_BUSIEST_MANAGERS = Export(
    "star", "busiest_managers", lambda star: star.busiest_managers
)
_TABLES = (REPORTING_FACT, *DIMENSION_EXPORTS, _BUSIEST_MANAGERS)

# The summary views aggregate by id before joining, so each label is looked up once per group. To
# avoid skew, the employee view resolves hot manager ids through a fixed-size broadcast table and
# salts those rows with a unique, non-matching key for the join to the full manager dimension.
VIEWS = {
    "labelled_employees": """
        SELECT /*+ BROADCAST(busy) */ fact.*, department_name, position_title,
               coalesce(busy.manager_name, other.manager_name) AS manager_name, race_name
        FROM {fact_hr_clean} AS fact
        LEFT JOIN {dim_departments} USING (department_id)
        LEFT JOIN {dim_positions} USING (position_id)
        LEFT JOIN {dim_race} USING (race_id)
        LEFT JOIN {busiest_managers} AS busy ON busy.manager_id = fact.manager_id
        LEFT JOIN {dim_managers} AS other
            ON other.manager_id = if(busy.manager_id IS NULL, fact.manager_id, -fact.id)
    """,
    "manager_scorecard": """
        SELECT manager_name, employees, leavers, leavers / employees * 100 AS attrition_percent,
               avg_salary, avg_satisfaction
        FROM (
            SELECT manager_id,
                   count(DISTINCT employee_id) AS employees,
                   sum(is_terminated) AS leavers,
                   double(sum(salary)) / count(*) AS avg_salary,
                   double(sum(emp_satisfaction)) / count(*) AS avg_satisfaction
            FROM {fact_hr_clean}
            GROUP BY manager_id
        ) LEFT JOIN {dim_managers} USING (manager_id)
    """,
    "department_summary": """
        SELECT department_name, records, active_records, active_payroll, managers, avg_engagement
        FROM (
            SELECT department_id,
                   count(*) AS records,
                   count_if(is_terminated = 0) AS active_records,
                   sum(CAST(if(is_terminated = 0, salary, 0) AS DECIMAL(28, 6))) AS active_payroll,
                   count(DISTINCT manager_id) AS managers,
                   double(sum(engagement_survey)) / count(*) AS avg_engagement
            FROM {fact_hr_clean}
            GROUP BY department_id
        ) LEFT JOIN {dim_departments} USING (department_id)
    """,
}


def store_star(star: Star, mart: Warehouse) -> None:
    """Overwrite the reporting fact and published dimension tables that back the views."""
    writes = [
        partial(mart.replace, export.name, export.rows(star)) for export in _TABLES
    ]
    run_concurrently(mart.spark, writes)


def create_views(mart: Warehouse) -> None:
    """Create the views in the mart's database, or as temporary views if it has none.

    Views store SQL text rather than a file listing, so they reflect new rows after ``store_star``.
    """
    table_names = {export.name: mart.sql_name(export.name) for export in _TABLES}
    view_type = "VIEW" if mart.database else "TEMPORARY VIEW"
    for name, query in VIEWS.items():
        mart.spark.sql(
            f"CREATE OR REPLACE {view_type} {_view_name(mart, name)} AS {query.format(**table_names)}"
        )


def read_view(mart: Warehouse, name: str) -> DataFrame:
    """Read one of the ``VIEWS`` against the current table contents."""
    return mart.spark.table(_view_name(mart, name))


def _view_name(mart: Warehouse, name: str) -> str:
    return mart.sql_name(name) if mart.database else name
