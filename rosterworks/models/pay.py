"""Log-salary regression models for the adjusted pay gap and salary imputation."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterworks.functions.labels import normalize_text, is_known_label
from rosterworks.functions.ratios import clamp
from rosterworks.models.common import coefficient_table, is_held_out, plausible_salary
from rosterworks.models.regression import fit_within_groups
from rosterworks.quality.audits import PLAUSIBLE_SALARY
from rosterworks.scaling.joins import lookup_join
from rosterworks.sources.scratch import materialize

PLAUSIBLE_TENURE_YEARS = (0, 60)

# Prior weight, in rows, for shrinking a group's pay level towards that of its parent group.
PRIOR_ROWS = 0.25

_JOB_COLUMNS = ("department", "position")


def adjusted_pay_gap(employees: DataFrame) -> DataFrame:
    """Estimate the effects of gender, tenure and performance on pay, controlling for position.

    The effects are null if the terms are collinear.
    """
    terms = {
        "female": (F.col("gender") == "Female").cast("double"),
        "tenure_years": F.col("tenure_years"),
        **_rating_terms(),
    }
    valid_df = employees.filter(
        plausible_salary().isNotNull()
        & F.col("tenure_years").between(*PLAUSIBLE_TENURE_YEARS)
    ).withColumns({**terms, "log_pay": F.log("salary")})
    fit = fit_within_groups(valid_df, "position", list(terms), "log_pay")
    return coefficient_table(employees.sparkSession, fit.coefficients).select(
        "term",
        F.when(F.lit(fit.is_unique), F.col("coefficient")).alias("coefficient"),
        F.when(F.lit(fit.is_unique), F.expm1("coefficient") * 100).alias(
            "pay_effect_pct"
        ),
        F.lit(fit.rows).cast("long").alias("employees"),
    )


def impute_salaries(employees: DataFrame) -> DataFrame:
    """Estimate every record's salary from its job, tenure and performance rating.

    The model is trained on plausible salaries outside the holdout set. Pay levels for rare or
    unknown positions shrink towards the department level, which shrinks towards the company level.
    """
    has_tenure = F.col("tenure_years").between(*PLAUSIBLE_TENURE_YEARS)
    terms = {
        "tenure": F.when(has_tenure, F.col("tenure_years")).otherwise(0.0),
        "no_tenure": F.when(has_tenure, 0.0).otherwise(1.0),
        **_rating_terms(),
    }
    inputs = materialize(
        employees.select(
            "empid",
            is_held_out().alias("held_out"),
            plausible_salary().alias("salary"),
            *_JOB_COLUMNS,
            *[value.alias(name) for name, value in terms.items()],
        )
    ).withColumn("pay", F.when(~F.col("held_out"), F.log("salary")))
    fit = fit_within_groups(
        inputs.filter("pay IS NOT NULL"), "position", list(terms), "pay"
    )
    covariate_effect = sum(
        F.col(term) * slope for term, slope in fit.coefficients.items()
    )
    job_stats = inputs.groupBy(*_JOB_COLUMNS).agg(
        F.count("pay").alias("n"), F.sum(F.col("pay") - covariate_effect).alias("total")
    )
    levels = materialize(_estimate_pay_levels(materialize(job_stats)))
    estimate = clamp(F.exp(F.col("level") + covariate_effect), *PLAUSIBLE_SALARY)
    return lookup_join(inputs, levels, _JOB_COLUMNS).select(
        "empid", "held_out", "salary", estimate.alias("estimated_salary")
    )


def imputation_error(estimates: DataFrame) -> DataFrame:
    """Return the median and mean relative error for holdout records with a known salary."""
    relative_error = F.abs(F.col("estimated_salary") - F.col("salary")) / F.col(
        "salary"
    )
    return estimates.filter("held_out AND salary IS NOT NULL").agg(
        F.count("*").alias("held_out_rows"),
        F.percentile_approx(relative_error, 0.5).alias("median_relative_error"),
        F.avg(relative_error).alias("mean_relative_error"),
    )


def _estimate_pay_levels(job_stats: DataFrame) -> DataFrame:
    """Estimate each job's ``level`` by hierarchical shrinkage: company, department, position."""
    default_level = F.lit(math.log(math.prod(PLAUSIBLE_SALARY)) / 2)
    company_level = job_stats.agg(
        F.coalesce(F.try_divide(F.sum("total"), F.sum("n")), default_level)
    )
    levels = job_stats.select(*_JOB_COLUMNS, company_level.scalar().alias("level"))
    for column in _JOB_COLUMNS:
        key = F.when(is_known_label(column), normalize_text(column)).alias("group")
        totals = job_stats.groupBy(key).agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )
        smoothed_level = (F.col("total") + F.col("level") * PRIOR_ROWS) / (
            F.col("n") + PRIOR_ROWS
        )
        levels = lookup_join(
            levels.select("*", key), totals.dropna(), ["group"]
        ).select(*_JOB_COLUMNS, F.coalesce(smoothed_level, "level").alias("level"))
    return levels


def _rating_terms() -> dict[str, Column]:
    rating = F.col("performance_category")
    return {
        "high": (rating == "High").cast("double"),
        "low": (rating == "Low").cast("double"),
    }
