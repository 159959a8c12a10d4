"""Shared model utilities: the holdout split, salary validation and quality report logging."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterworks.quality.audits import PLAUSIBLE_SALARY
from rosterworks.scaling.groups import stack

log = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 20


def is_held_out() -> Column:
    """Flag a deterministic 25% of employee IDs as holdout. Duplicates land in the same split."""
    return F.md5("employee_id") < "4"


def plausible_salary() -> Column:
    """Return the salary if it is within the plausible annual range, otherwise null."""
    return F.when(F.col("salary").between(*PLAUSIBLE_SALARY), F.col("salary"))


def coefficient_table(
    spark: SparkSession, coefficients: Mapping[str, float]
) -> DataFrame:
    """Convert a small coefficient mapping to a DataFrame of ``term`` and ``coefficient``."""
    columns_by_term = {
        term: {"coefficient": F.lit(value)} for term, value in coefficients.items()
    }
    return spark.range(1, numPartitions=1).select(stack("term", columns_by_term))


def log_report(title: str, report: DataFrame) -> None:
    """Log up to ``_MAX_LOGGED_ROWS`` rows of a model quality report."""
    for row in report.take(_MAX_LOGGED_ROWS):
        log.info("%s: %s", title, row.asDict())
