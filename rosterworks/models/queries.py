"""Named queries that run the models on the roster in a data directory.

Model results and quality reports are saved as tables under ``location``, which defaults to a
scratch folder. Quality reports are also logged.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterworks.models import forecast, hazard, pay, risk, segments, themes
from rosterworks.models.common import log_report
from rosterworks.populations import read_employees, read_reported, read_spells
from rosterworks.schema import ROSTER_DATE
from rosterworks.sources.inputs import read_coded_notes
from rosterworks.sources.scratch import materialize
from rosterworks.sources.warehouse import Warehouse

# Start of the last full calendar year before the roster snapshot date.
BACK_TEST_ORIGIN = date(ROSTER_DATE.year - 1, 1, 1)


def attrition_risk_model(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    max_projects: int = risk.COUNT_LIMITS["special_projects_count"],
    max_days_late: int = risk.COUNT_LIMITS["days_late_last_30"],
    max_absences: int = risk.COUNT_LIMITS["absences"],
) -> DataFrame:
    """Train and save the attrition risk model, then score every record."""
    warehouse = Warehouse.at(spark, location)
    limits = dict(zip(risk.COUNT_LIMITS, (max_projects, max_days_late, max_absences)))
    inputs = materialize(
        risk.prepare_risk_inputs(read_employees(spark, data_dir), limits)
    )
    risk.RiskModel.train(inputs.filter("NOT held_out")).save(warehouse)
    scores = warehouse.replace(
        "attrition_risk", risk.RiskModel.load(warehouse).score(inputs)
    )
    _save_and_log_report(
        warehouse, "attrition_risk_quality", risk.evaluate_risk_model(scores)
    )
    return scores


def adjusted_pay_gap(
    spark: SparkSession, data_dir: str, as_of: date = ROSTER_DATE
) -> DataFrame:
    """Estimate the gender pay gap, controlling for position, tenure and performance."""
    return pay.adjusted_pay_gap(read_reported(spark, data_dir, as_of))


def salary_imputation(
    spark: SparkSession,
    data_dir: str,
    as_of: date = ROSTER_DATE,
    location: str | None = None,
) -> DataFrame:
    """Impute missing or implausible salaries from job, tenure and performance rating."""
    warehouse = Warehouse.at(spark, location)
    estimates = pay.impute_salaries(read_employees(spark, data_dir, as_of))
    saved = warehouse.replace("salary_estimates", estimates)
    _save_and_log_report(
        warehouse, "salary_estimate_error", pay.imputation_error(saved)
    )
    return saved


def employee_segments(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Cluster active employees into five segments by engagement, satisfaction and attendance."""
    warehouse = Warehouse.at(spark, location)
    segmented = segments.segment_employees(read_employees(spark, data_dir))
    saved = warehouse.replace("employee_segments", segmented)
    _save_and_log_report(
        warehouse, "segment_profiles", segments.describe_segments(saved)
    )
    return saved.select("empid", "segment")


def exit_hazard_model(
    spark: SparkSession, data_dir: str, as_of: date = ROSTER_DATE
) -> DataFrame:
    """Estimate the effects of scores, projects, lateness and absences on the exit hazard."""
    return hazard.fit_exit_hazard(read_spells(spark, data_dir, as_of))


def exit_forecast(
    spark: SparkSession,
    data_dir: str,
    origin: date = BACK_TEST_ORIGIN,
    as_of: date = ROSTER_DATE,
    location: str | None = None,
    history_months: int = forecast.HISTORY_MONTHS,
) -> DataFrame:
    """Return forecast and actual exits per department for the 12 months from the origin."""
    if origin > as_of:
        raise ValueError(f"a roster as of {as_of} can't start a forecast at {origin}")
    warehouse = Warehouse.at(spark, location)
    history = forecast.department_months(read_spells(spark, data_dir, as_of), as_of)
    results = forecast.back_test(history, origin, history_months=history_months)
    saved = warehouse.replace("exit_forecast", results)
    _save_and_log_report(
        warehouse, "exit_forecast_error", forecast.summarize_back_test_error(saved)
    )
    return saved


def exit_reason_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group predefined and free-text exit reasons into themes, by department and manager."""
    notes = read_coded_notes(spark, data_dir)
    return themes.exit_reason_themes(read_employees(spark, data_dir), notes)


def exit_theme_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of predicted themes against HR's labels on holdout notes."""
    return themes.theme_accuracy(read_coded_notes(spark, data_dir))


def _save_and_log_report(
    warehouse: Warehouse, table_name: str, report: DataFrame
) -> None:
    log_report(table_name, warehouse.replace(table_name, report))
