"""Reports on termination reasons, team attrition and attrition drivers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterworks.functions.labels import has_manager
from rosterworks.reports.dashboard import NO_BUCKET
from rosterworks.reports.headcount import headcount_movements
from rosterworks.scaling.groups import count_with_share, stack, with_group_aggregates
from rosterworks.scaling.joins import lookup_join
from rosterworks.schema import NOT_TERMINATED, UNKNOWN
from rosterworks.sources.scratch import materialize

ATTRITION_FACTORS = (
    "department",
    "position",
    "manager_name",
    "recruitment_source",
    "performance_category",
    "gender",
    "racedesc",
    "emp_satisfaction",
    "special_projects_count",
    "days_late_last_30",
)


def termination_reason_breakdown(employees: DataFrame) -> DataFrame:
    """Count leavers per termination reason, overall and by department, team and tenure bucket."""
    breakdowns = {
        "all": F.lit("all"),
        "department": F.col("department"),
        "manager": F.col("manager_name"),
        "tenure": F.coalesce("tenure_bucket", F.lit(NO_BUCKET)),
    }
    leavers = employees.filter("attrition_flag").select(
        stack(
            "breakdown",
            {name: {"member": member} for name, member in breakdowns.items()},
        ),
        "termination_reason",
    )
    return count_with_share(
        leavers, ["breakdown", "member"], ["termination_reason"], "leavers"
    )


def top_exit_reasons(employees: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top known exit reasons per department and year, with prior-year counts."""
    reason = F.col("termination_reason")
    counts = (
        employees.filter(
            F.isnotnull("date_of_termination") & ~reason.isin(NOT_TERMINATED, UNKNOWN)
        )
        .groupBy("department", F.year("date_of_termination").alias("exit_year"), reason)
        .agg(F.count("*").alias("leavers"))
    )
    prior_year_window = (
        Window.partitionBy("department", reason)
        .orderBy("exit_year")
        .rangeBetween(-1, -1)
    )
    rank_window = Window.partitionBy("department", "exit_year").orderBy(
        F.desc("leavers"), reason
    )
    # Spark applies the rank limit within each task before it shuffles a department's reasons.
    return (
        counts.withColumn(
            "leavers_year_before",
            F.zeroifnull(F.sum("leavers").over(prior_year_window)),
        )
        .withColumn("reason_rank", F.row_number().over(rank_window))
        .filter(F.col("reason_rank") <= top_n)
        .select(
            "department",
            "exit_year",
            "reason_rank",
            reason,
            "leavers",
            "leavers_year_before",
        )
    )


def team_exit_waves(spells: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Return each exit with that day's team size and the team's exits in the lookback period.

    Both are computed once per team and day, so window size does not depend on team size.
    """
    members = materialize(
        spells.filter(has_manager()).select(
            "empid", "manager_name", "date_of_hire", "exit_date"
        )
    )
    daily_movements = (
        headcount_movements(members, "manager_name")
        .groupBy("manager_name", F.col("day").alias("exit_date"))
        .agg(F.sum("hires").alias("hires"), F.sum("exits").alias("exits"))
    )
    team_window = Window.partitionBy("manager_name").orderBy(F.unix_date("exit_date"))
    exits = F.col("exits")
    daily_metrics = daily_movements.withColumns(
        {
            f"prior_exits_{lookback_days}d": F.zeroifnull(
                F.sum(exits).over(team_window.rangeBetween(-lookback_days, -1))
            ),
            "team_size": F.sum(F.col("hires") - exits).over(team_window) + exits,
        }
    )
    return lookup_join(
        members.filter("exit_date IS NOT NULL").drop("date_of_hire"),
        daily_metrics.filter("exits > 0").drop("hires", "exits"),
        ["manager_name", "exit_date"],
    )


def manager_attrition_outliers(
    reported: DataFrame, min_team_size: int = 10, z_threshold: float = 2.0
) -> DataFrame:
    """Flag high-attrition teams by z-score against the leavers expected from department rates."""
    counts = reported.groupBy("department", "manager_name").agg(
        F.count("*").alias("staff"), F.sum("is_terminated").alias("leavers")
    )
    counts = with_group_aggregates(
        counts,
        ["department"],
        ["manager_name"],
        F.sum,
        all_staff="staff",
        all_leavers="leavers",
    )
    department_rate = F.col("all_leavers") / F.col("all_staff")
    # Rows without a team get a null size; filtering them out here would cost a second scan.
    team_stats = counts.groupBy("manager_name").agg(
        F.sum(F.when(has_manager(), F.col("staff"))).alias("team_size"),
        F.sum("leavers").alias("leavers"),
        F.sum(F.col("staff") * department_rate).alias("expected_leavers"),
        F.sum(F.col("staff") * department_rate * (1 - department_rate)).alias(
            "variance"
        ),
    )
    z_score = F.try_divide(
        F.col("leavers") - F.col("expected_leavers"), F.sqrt("variance")
    )
    return (
        team_stats.filter(F.col("team_size") >= min_team_size)
        .withColumns(
            {"z_score": z_score, "red_flag": (z_score > z_threshold).eqNullSafe(True)}
        )
        .drop("variance")
    )


def attrition_drivers(
    employees: DataFrame, factors: Sequence[str] = ATTRITION_FACTORS
) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V between each factor and attrition."""
    cases = {name: {"level": F.col(name).cast("string")} for name in factors}
    level_counts = (
        employees.select(stack("factor", cases), "is_terminated")
        .groupBy("factor", "level")
        .agg(F.count("*").alias("staff"), F.sum("is_terminated").alias("leavers"))
    )
    level_counts = with_group_aggregates(
        level_counts,
        ["factor"],
        ["level"],
        F.sum,
        all_staff="staff",
        all_leavers="leavers",
    )
    overall_rate = F.col("all_leavers") / F.col("all_staff")
    expected = F.col("staff") * overall_rate
    # A level's leaver and stayer counts deviate from their expected values by the same amount.
    chi_square_term = F.try_divide(
        (F.col("leavers") - expected) ** 2, expected * (1 - overall_rate)
    )
    chi_square = F.when(F.count("*") > 1, F.sum(chi_square_term))
    return level_counts.groupBy("factor").agg(
        F.count("*").alias("levels"),
        chi_square.alias("chi_square"),
        F.sqrt(chi_square / F.sum("staff")).alias("cramers_v"),
    )
