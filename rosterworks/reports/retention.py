"""Employee retention, early exit, survival and rehire reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterworks.functions.periods import month_label
from rosterworks.functions.ratios import percent
from rosterworks.scaling.groups import stack, with_group_aggregates

RETENTION_HORIZONS = (30, 90, 180, 365)
EARLY_EXIT_DAYS = 180


def new_hire_retention(
    spells: DataFrame, as_of: date, horizons: Sequence[int] = RETENTION_HORIZONS
) -> DataFrame:
    """Compute each monthly hiring cohort's retention rate at the given horizons, in days."""
    agg_exprs, horizon_cols = [], {}
    for days in horizons:
        eligible = _observed_for(days, as_of)
        agg_exprs.append(F.count_if(eligible).alias(f"eligible_{days}"))
        agg_exprs.append(
            F.count_if(eligible & ~_left_within(days)).alias(f"retained_{days}")
        )
        horizon_cols[days] = {
            name: F.col(f"{name}_{days}") for name in ("eligible", "retained")
        }
    return (
        spells.groupBy(month_label(F.col("date_of_hire")).alias("hire_month"))
        .agg(*agg_exprs)
        .select("hire_month", stack("horizon_days", horizon_cols))
        .filter("eligible > 0")
        .withColumn("retention_pct", percent("retained", "eligible"))
    )


def early_exits_by_source(
    spells: DataFrame, as_of: date, days: int = EARLY_EXIT_DAYS
) -> DataFrame:
    """Compare each recruitment source's early exit rate with the overall rate per hire year."""
    counts = (
        spells.filter(_observed_for(days, as_of))
        .groupBy(F.year("date_of_hire").alias("hire_year"), "recruitment_source")
        .agg(
            F.count("*").alias("hires"),
            F.count_if(_left_within(days)).alias("early_exits"),
        )
    )
    totals = {"all_hires": "hires", "all_exits": "early_exits"}
    with_totals = with_group_aggregates(
        counts, ["hire_year"], ["recruitment_source"], F.sum, **totals
    )
    rate = percent("early_exits", "hires")
    return with_totals.select(
        *counts.columns,
        rate.alias("early_exit_pct"),
        F.try_divide(rate, percent("all_exits", "all_hires")).alias("ratio_to_year"),
    )


def tenure_survival(spells: DataFrame, by: str = "department") -> DataFrame:
    """Compute the Kaplan-Meier survival estimate at each tenure with at least one exit."""
    durations = spells.groupBy(by, F.col("duration_days").alias("tenure_days")).agg(
        F.count("*").alias("ended"), F.count("exit_date").alias("exits")
    )
    window = Window.partitionBy(by)
    conditional_survival = (F.col("at_risk") - F.col("exits")) / F.col("at_risk")
    return (
        durations.withColumn(
            "at_risk", F.sum("ended").over(window.orderBy(F.desc("tenure_days")))
        )
        .filter("exits > 0")
        .select(
            by,
            "tenure_days",
            "at_risk",
            "exits",
            F.product(conditional_survival)
            .over(window.orderBy("tenure_days"))
            .alias("survival"),
        )
    )


def rehire_summary(spells: DataFrame, person_mapping: DataFrame) -> DataFrame:
    """Summarize rehires and their average employment gap per hire year.

    ``person_mapping`` maps ``empid`` to ``person_id``. Hires are deduplicated by person and hire
    date.
    """
    hires = (
        spells.join(person_mapping.select("empid", "person_id"), "empid")
        .groupBy("person_id", "date_of_hire")
        .agg(F.max("exit_date").alias("exit_date"))
    )
    prev_exit = F.lag("exit_date").over(
        Window.partitionBy("person_id").orderBy("date_of_hire")
    )
    gap_days = F.datediff("date_of_hire", prev_exit)
    return (
        hires.withColumn("days_away", F.when(gap_days >= 0, gap_days))
        .groupBy(F.year("date_of_hire").alias("hire_year"))
        .agg(
            F.count("*").alias("hires"),
            F.count("days_away").alias("rehires"),
            percent(F.count("days_away"), F.count("*")).alias("rehire_pct"),
            F.avg("days_away").alias("avg_days_away"),
        )
    )


def _observed_for(days: int, as_of: date) -> Column:
    """Return a predicate for employees hired more than ``days`` days before ``as_of``.

    More recent hires are excluded even if they have already left, to avoid biasing the rate.
    """
    return F.date_add("date_of_hire", days) < as_of


def _left_within(days: int) -> Column:
    return F.isnotnull("exit_date") & (F.col("duration_days") <= days)
