"""Fixed-effects least squares regression that scales to any number of groups.

Demeaning within each group reduces the problem to one equation per term (Frisch-Waugh-Lovell
theorem). The required sums are computed in a single pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Terms are considered collinear if their correlation matrix has an eigenvalue below this threshold.
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class WithinFit:
    """Fitted slopes. If ``is_unique`` is false, they are one of many least squares solutions."""

    coefficients: dict[str, float]
    is_unique: bool
    rows: int


def fit_within_groups(
    df: DataFrame, group_col: str, terms: Sequence[str], target: str
) -> WithinFit:
    """Regress ``target`` on ``terms`` with one intercept per group. Inputs must be non-null."""
    columns = [*terms, target]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    group_stats = df.groupBy(group_col).agg(
        F.count("*").alias("n"),
        *[F.covar_pop(columns[i], columns[j]).alias(f"c_{i}_{j}") for i, j in pairs],
    )
    pooled = group_stats.selectExpr(
        "sum(n)", *[f"sum(n * c_{i}_{j})" for i, j in pairs]
    )
    row_count, *sums = pooled.first()
    scatter = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(pairs, sums):
        scatter[i, j] = scatter[j, i] = total or 0.0

    scale = np.sqrt(np.diag(scatter)[:-1])
    scale[scale == 0] = 1.0
    correlation = scatter[:-1, :-1] / np.outer(scale, scale)
    solution, _, rank, _ = np.linalg.lstsq(
        correlation, scatter[:-1, -1] / scale, rcond=_COLLINEARITY_TOLERANCE
    )
    coefficients = dict(zip(terms, (solution / scale).tolist()))
    return WithinFit(coefficients, bool(rank == len(terms)), row_count or 0)
