"""Predict the probability of attrition for each employee record.

A logistic regression uses pay, job, score and attendance features. There are too many teams to use
as features, so team effects are estimated from the residuals, stored in a separate table and joined
on manager name.
"""

import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from rosterworks.functions.ratios import clamp
from rosterworks.models.common import is_held_out, plausible_salary
from rosterworks.scaling.joins import lookup_join
from rosterworks.sources.files import replace_folder
from rosterworks.sources.warehouse import Warehouse

CATEGORICAL_COLUMNS = (
    "position",
    "department",
    "recruitment_source",
    "performance_category",
)
HASHED_FEATURES = 4096
# Convergence threshold on relative improvement per iteration. Reaching MAX_PASSES raises an error.
TOLERANCE = 1e-6
MAX_PASSES = 2_000

# Counts above these limits are treated as bad data and capped.
COUNT_LIMITS = {"special_projects_count": 15, "days_late_last_30": 10, "absences": 50}

# Prior standard deviations, in log odds, for regression weights and team effects.
WEIGHT_PRIOR_SD = 0.25
TEAM_PRIOR_SD = 0.45

_AUC_BINS = 10_000

_REGRESSION = "regression"
_TEAM_EFFECTS = "team_effects"
_TEAM_SCHEMA = (
    StructType().add("manager_name", StringType()).add("effect", DoubleType())
)


def prepare_risk_inputs(
    employees: DataFrame, limits: Mapping[str, int] = COUNT_LIMITS
) -> DataFrame:
    """Select the model features, ``empid``, ``held_out`` and the ``attrition_flag`` label.

    Dates, tenure, status and exit reason are excluded to prevent target leakage.
    """
    return employees.select(
        "empid",
        is_held_out().alias("held_out"),
        "attrition_flag",
        "manager_name",
        *CATEGORICAL_COLUMNS,
        *[
            value.cast("double").alias(name)
            for name, value in _numeric_features(limits).items()
        ],
    )


class RiskModel:
    """A fitted attrition model. ``train`` and ``score`` take rows from ``prepare_risk_inputs``."""

    def __init__(self, regression: LogisticRegressionModel, team_effects: DataFrame):
        self._regression = regression
        self._team_effects = team_effects

    @classmethod
    def train(cls, inputs: DataFrame) -> "RiskModel":
        # Add one featureless pseudo-observation per class so that the fit is always well defined.
        prior = inputs.sparkSession.range(2, numPartitions=1).selectExpr(
            "id = 1 AS attrition_flag"
        )
        train_df = _with_features(inputs.unionByName(prior, allowMissingColumns=True))
        regression = LogisticRegression(
            family="binomial",
            regParam=1 / (WEIGHT_PRIOR_SD**2 * train_df.count()),
            standardization=False,
            tol=TOLERANCE,
            maxIter=MAX_PASSES,
        ).fit(
            train_df.select(
                "features", F.col("attrition_flag").cast("double").alias("label")
            )
        )
        if regression.summary.totalIterations >= MAX_PASSES:
            raise RuntimeError(
                f"the risk model did not converge in {MAX_PASSES} passes"
            )

        # Estimate each team effect with a single Newton step from zero, under a normal prior.
        risk = _sigmoid(F.col("log_odds"))
        residual_sum = F.sum(F.col("attrition_flag").cast("int") - risk)
        information = F.sum(risk * (1 - risk)) + TEAM_PRIOR_SD**-2
        teams = _with_log_odds(regression, inputs).groupBy("manager_name")
        return cls(regression, teams.agg((residual_sum / information).alias("effect")))

    @classmethod
    def load(cls, warehouse: Warehouse) -> "RiskModel":
        regression = LogisticRegressionModel.load(warehouse.path(_REGRESSION))
        return cls(regression, warehouse.read(_TEAM_EFFECTS, _TEAM_SCHEMA))

    def save(self, warehouse: Warehouse) -> None:
        replace_folder(
            warehouse.spark, warehouse.path(_REGRESSION), self._regression.save
        )
        warehouse.replace(_TEAM_EFFECTS, self._team_effects)

    def score(self, inputs: DataFrame) -> DataFrame:
        """Predict ``risk`` for each row. Unseen teams and categories are treated as average."""
        with_team_effects = lookup_join(inputs, self._team_effects, ["manager_name"])
        predictions = _with_log_odds(self._regression, with_team_effects)
        risk = _sigmoid(F.col("log_odds") + F.zeroifnull("effect"))
        return predictions.select(
            "empid", "held_out", "attrition_flag", risk.alias("risk")
        )


def evaluate_risk_model(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC, mean predicted risk and the actual attrition rate on the holdout set."""
    bins = (
        predictions.filter("held_out")
        .groupBy(F.floor(F.col("risk") * _AUC_BINS).alias("bin"))
        .agg(
            F.count_if("attrition_flag").alias("leavers"),
            F.count_if(~F.col("attrition_flag")).alias("stayers"),
            F.sum("risk").alias("risk"),
        )
    )
    num_pos = F.col("leavers")
    num_neg = F.col("stayers")
    ranked = bins.withColumn(
        "outranked", F.sum(num_neg).over(Window.orderBy("bin")) - num_neg / 2
    )
    num_rows = F.sum(num_pos + num_neg)
    num_pairs = F.sum(num_pos).cast("double") * F.sum(num_neg)
    return ranked.agg(
        F.zeroifnull(num_rows).alias("held_out_rows"),
        F.try_divide(F.sum(num_pos * F.col("outranked")), num_pairs).alias(
            "area_under_roc"
        ),
        (F.sum("risk") / num_rows).alias("mean_risk"),
        (F.sum(num_pos) / num_rows).alias("leaver_share"),
    )


def _numeric_features(limits: Mapping[str, int]) -> dict[str, Column]:
    """Build numeric features, capped to limit outliers and scaled to share a single prior."""
    counts = {
        name: clamp(name, 0, limit)
        for name, limit in {**COUNT_LIMITS, **limits}.items()
    }
    return {
        "pay": F.zeroifnull(F.log(plausible_salary()) - math.log(50_000)) * 3,
        "engagement": F.col("engagement_survey") - 3,
        "satisfaction": F.col("emp_satisfaction") - 3,
        # The maximum score may represent a missing value, so it gets its own indicator feature.
        "top_engagement": F.col("engagement_survey") == 5,
        "top_satisfaction": F.col("emp_satisfaction") == 5,
        "projects": counts["special_projects_count"] / 2,
        "days_late": counts["days_late_last_30"],
        "absences": counts["absences"] / 5,
    }


def _with_features(inputs: DataFrame) -> DataFrame:
    columns = inputs.drop(
        "empid", "held_out", "attrition_flag", "manager_name", "effect"
    ).columns
    hasher = FeatureHasher(
        inputCols=columns, outputCol="features", numFeatures=HASHED_FEATURES
    )
    return hasher.transform(inputs)


def _with_log_odds(regression: LogisticRegressionModel, inputs: DataFrame) -> DataFrame:
    margin = vector_to_array(F.col("rawPrediction"))[1]
    return regression.transform(_with_features(inputs)).withColumn("log_odds", margin)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
