"""Cox proportional hazards model of attrition, with Breslow tie handling and a ridge penalty.

Each Newton step aggregates the spells by duration once, then computes risk set totals as cumulative
sums over the durations. The number of distinct durations is bounded by the date range.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterworks.models.common import coefficient_table
from rosterworks.operators.cleaning import COUNT_COLUMNS, SCORE_COLUMNS
from rosterworks.sources.scratch import materialize

COVARIATES = (*SCORE_COLUMNS, *COUNT_COLUMNS)

_MAX_ITERATIONS = 200
# Convergence threshold on a Newton step's predicted log-likelihood improvement.
_TOLERANCE = 1e-9


class _Objective(NamedTuple):
    """The penalised log partial likelihood at a point, with its gradient and information matrix."""

    value: float
    gradient: np.ndarray
    information: np.ndarray

    def is_as_good_as(self, other: "_Objective") -> bool:
        is_finite = np.isfinite(self.value) and np.isfinite(self.information).all()
        return bool(is_finite and self.value >= other.value - 1e-12 * abs(other.value))


def fit_exit_hazard(
    spells: DataFrame, covariates: Sequence[str] = COVARIATES, ridge: float = 1.0
) -> DataFrame:
    """Fit the model and return each covariate's ``coefficient`` and per-unit ``hazard_ratio``."""
    df = materialize(
        spells.selectExpr(
            "duration_days",
            "int(exit_date IS NOT NULL) AS exited",
            *[f"double(`{name}`) AS x{i}" for i, name in enumerate(covariates)],
        )
    )
    x_cols = df.columns[2:]
    spell_count, exits, *medians = df.selectExpr(
        "count(*)",
        "count_if(exited = 1)",
        *[f"approx_percentile({x}, 0.5, 100)" for x in x_cols],
    ).first()
    # Centring keeps the exponentials numerically stable without changing the coefficients.
    centred = df.withColumns(
        {x: F.col(x) - median for x, median in zip(x_cols, medians)}
    )
    beta = (
        _maximize_likelihood(centred, len(x_cols), ridge)
        if exits
        else np.zeros(len(x_cols))
    )
    return coefficient_table(
        spells.sparkSession, dict(zip(covariates, beta.tolist()))
    ).select(
        "term",
        "coefficient",
        F.exp("coefficient").alias("hazard_ratio"),
        F.lit(spell_count).cast("long").alias("spells"),
        F.lit(exits).cast("long").alias("exits"),
    )


def _maximize_likelihood(
    df: DataFrame, num_covariates: int, ridge: float
) -> np.ndarray:
    """Maximize the strictly concave objective using Newton's method with step halving."""
    beta, damping = np.zeros(num_covariates), 1.0
    best = _evaluate_objective(df, beta, ridge)
    for _ in range(_MAX_ITERATIONS):
        step = np.linalg.solve(best.information, best.gradient)
        if abs(best.gradient @ step) < _TOLERANCE:
            return beta + step
        candidate = _evaluate_objective(df, beta + damping * step, ridge)
        if candidate.is_as_good_as(best):
            beta = beta + damping * step
            best = candidate
            damping = 1.0
        else:
            damping /= 2
    raise RuntimeError(f"the hazard model did not converge in {_MAX_ITERATIONS} passes")


def _evaluate_objective(df: DataFrame, beta: np.ndarray, ridge: float) -> _Objective:
    indices = range(len(beta))
    pairs = list(combinations_with_replacement(indices, 2))
    risk_terms = {
        "size": "1",
        "s": "weight",
        **{f"s{i}": f"weight * x{i}" for i in indices},
        **{f"s{i}_{j}": f"weight * x{i} * x{j}" for i, j in pairs},
    }
    exit_terms = {"exits": "exited", **{f"e{i}": f"exited * x{i}" for i in indices}}

    def build_predictor_sql(prefix: str) -> str:
        return " + ".join(
            f"{prefix}{i} * {coef!r}D" for i, coef in enumerate(beta.tolist())
        )

    duration_totals = (
        df.withColumn("weight", F.expr(f"exp({build_predictor_sql('x')})"))
        .groupBy("duration_days")
        .agg(
            *[
                F.expr(f"sum({term}) AS {name}")
                for name, term in {**risk_terms, **exit_terms}.items()
            ]
        )
    )
    risk_sets = duration_totals.selectExpr(
        *exit_terms,
        *[
            f"sum({name}) OVER (ORDER BY duration_days DESC) AS {name}"
            for name in risk_terms
        ],
    )
    # Risk sets of size one contribute nothing. If all weights in a risk set underflow, the step
    # is too large, so use NaN to have it rejected.
    totals = (
        risk_sets.filter("exits > 0 AND size > 1")
        .withColumn("s", F.expr("if(s > 0, s, double('NaN'))"))
        .selectExpr(
            f"sum({build_predictor_sql('e')} - exits * ln(s))",
            *[f"sum(e{i} - exits * s{i} / s)" for i in indices],
            *[f"sum(exits * (s{i}_{j} / s - s{i} / s * s{j} / s))" for i, j in pairs],
        )
    )
    log_likelihood, *derivatives = totals.first()
    information = np.zeros((len(beta), len(beta)))
    for (i, j), total in zip(pairs, derivatives[len(beta) :]):
        information[i, j] = information[j, i] = total
    return _Objective(
        log_likelihood - ridge * beta @ beta / 2,
        np.array(derivatives[: len(beta)]) - ridge * beta,
        information + ridge * np.eye(len(beta)),
    )
