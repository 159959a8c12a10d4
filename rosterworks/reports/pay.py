"""Reports on attrition by pay and pay equity within positions. All ranks and medians are exact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterworks.functions.labels import is_known_label
from rosterworks.functions.ratios import (
    decimal_mean,
    percent,
    percent_or_zero,
    sum_or_zero,
)
from rosterworks.scaling.groups import stack
from rosterworks.scaling.joins import lookup_join
from rosterworks.scaling.quantiles import median_of_ranked, rank_values
from rosterworks.sources.scratch import materialize

EQUITY_ATTRIBUTES = {"gender": "gender", "race": "racedesc"}


def pay_attrition_correlation(reported: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between salary and attrition, overall and per position."""
    salary = F.col("salary")
    is_terminated = F.col("is_terminated")
    has_variance = (F.min(salary) < F.max(salary)) & (
        F.min(is_terminated) < F.max(is_terminated)
    )
    # Spark's built-in `corr` raises an error in ANSI mode when either column is constant.
    pearson = F.try_divide(
        F.covar_pop(salary, is_terminated),
        F.stddev_pop(salary) * F.stddev_pop(is_terminated),
    )
    # A rollup of empty input has no grand total. An all-null row ensures one but is not counted.
    placeholder = reported.sparkSession.range(1, numPartitions=1).select()
    rollup_input = reported.select("position", salary, is_terminated).unionByName(
        placeholder, True
    )
    measures = rollup_input.rollup("position").agg(
        F.when(F.grouping("position") == 1, "all").otherwise("position").alias("scope"),
        F.count(is_terminated).alias("employees"),
        sum_or_zero(is_terminated).alias("leavers"),
        decimal_mean(F.when(is_terminated == 1, salary)).alias("avg_salary_leavers"),
        decimal_mean(F.when(is_terminated == 0, salary)).alias("avg_salary_stayers"),
        F.when(has_variance, pearson).alias("correlation"),
    )
    measures = measures.filter("employees > 0 OR scope = 'all'")
    return measures.select("scope", *measures.drop("scope").columns)


def pay_decile_attrition(reported: DataFrame) -> DataFrame:
    """Compute attrition per workforce-wide salary decile. Equal salaries share a decile."""
    salary_ranks = rank_values(
        reported, [], "salary", F.sum("is_terminated").alias("leavers")
    )
    decile = F.expr("int(1 + 10 * rows_below DIV group_rows)")
    return salary_ranks.groupBy(decile.alias("decile")).agg(
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.sum("n_rows").alias("employees"),
        F.sum("leavers").alias("leavers"),
        percent(F.sum("leavers"), F.sum("n_rows")).alias("attrition_percent"),
    )


def pay_equity_by_position(reported: DataFrame) -> DataFrame:
    """Compare the median salary of each gender and race with the position's overall median."""
    group_cols = ["position", "attribute", "label"]
    cases = {
        name: {"label": F.col(column)} for name, column in EQUITY_ATTRIBUTES.items()
    }
    cases["everyone"] = {"label": F.lit("")}
    with_known_position = reported.filter(is_known_label("position"))
    salaries = with_known_position.select(
        "position", stack("attribute", cases), "salary"
    )
    medians = materialize(
        rank_values(salaries, group_cols, "salary")
        .groupBy(*group_cols)
        .agg(
            F.sum("n_rows").alias("employees"),
            median_of_ranked("salary").alias("median_salary"),
        )
    )
    position_medians = medians.filter("attribute = 'everyone'").selectExpr(
        "position", "median_salary AS position_median"
    )
    joined = lookup_join(
        medians.filter("attribute <> 'everyone'"), position_medians, ["position"]
    )
    return joined.withColumn(
        "pay_ratio", F.try_divide("median_salary", "position_median")
    )


def pay_rank_in_position(reported: DataFrame) -> DataFrame:
    """Compute each active employee's salary percentile and compa-ratio within their position."""
    is_eligible = ~F.col("attrition_flag") & is_known_label("position")
    active_employees = materialize(
        reported.filter(is_eligible).select("empid", "position", "salary")
    )
    salary_ranks = materialize(rank_values(active_employees, ["position"], "salary"))
    position_medians = salary_ranks.groupBy("position").agg(
        median_of_ranked("salary").alias("median")
    )
    ranked_employees = lookup_join(
        active_employees, salary_ranks, ["position", "salary"]
    )
    return lookup_join(
        ranked_employees, materialize(position_medians), ["position"]
    ).select(
        *active_employees.columns,
        F.col("group_rows").alias("peers"),
        percent_or_zero("rows_below", F.col("group_rows") - 1).alias("pay_percentile"),
        F.try_divide("salary", "median").alias("compa_ratio"),
    )
