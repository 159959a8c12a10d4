"""Sketch-based approximate aggregates and deterministic sampling for manual review."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterworks.scaling.joins import join_null_safe, lookup_join
from rosterworks.schema import NUMBER
from rosterworks.session import shuffle_partitions
from rosterworks.sources.scratch import materialize

# 2^14 registers give a standard error of 0.8% in at most 16 kB.
SKETCH_PRECISION = 14

PAY_PERCENTILES = (10, 25, 50, 75, 90)
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
# Below this, a salary with six decimals has at most 15 digits and round-trips through a double.
_MAX_EXACT_AS_DOUBLE = 10**9


def employee_sketches(employees: DataFrame) -> DataFrame:
    """Build a record count and HyperLogLog sketch of ids per department and event year."""
    # Hash first so that empty ids are counted; the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("employee_id"), SKETCH_PRECISION)
    return (
        employees.filter("event_date IS NOT NULL")
        .groupBy("department", "event_year")
        .agg(F.count("*").alias("records"), sketch.alias("sketch"))
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct employees by department, year, both and overall."""
    return sketches.cube("department", "event_year").agg(
        F.sum("records").alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_employees"),
    )


def salary_percentiles(
    employees: DataFrame, percentiles: Sequence[int] = PAY_PERCENTILES
) -> DataFrame:
    """Estimate salary percentiles per position. Each is a salary observed in that position."""
    salaries = employees.filter("salary IS NOT NULL").select(
        "position", "salary", F.col("salary").cast("double").alias("amount")
    )
    quantiles = F.percentile_approx(
        "amount", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    estimates = materialize(
        salaries.groupBy("position")
        .agg(
            F.count("*").alias("employees"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("bands"),
        )
        .select(
            "position", F.explode("bands").alias("percentile", "amount"), "employees"
        )
    )
    may_lose_precision = F.abs("amount") >= _MAX_EXACT_AS_DOUBLE
    salary = F.col("amount").try_cast(NUMBER)
    if not estimates.filter(may_lose_precision).isEmpty():
        # Only invalid salaries are this large; a second scan recovers their full precision.
        exact_salaries = (
            salaries.filter(may_lose_precision)
            .groupBy("position", "amount")
            .agg(F.min("salary").alias("exact"))
        )
        estimates = join_null_safe(estimates, exact_salaries, ["position", "amount"])
        salary = F.coalesce("exact", salary)
    return estimates.select(
        "position", "percentile", "employees", salary.alias("approx_salary")
    )


def stratified_sample(
    employees: DataFrame,
    strata: Sequence[str] = ("department", "attrition_flag"),
    sampling_interval: int = 20,
    salt: str = "review:",
) -> DataFrame:
    """Sample 1 in ``sampling_interval`` rows per stratum, rounded up, by lowest salted id hash.

    The sample is deterministic. A histogram of hash prefixes identifies the ranges that contain
    sampled rows, so only those ranges are ranked, each independently. Cumulative counts are
    computed in two stages so that no task processes all ranges of a stratum.
    """
    # Use a prefix long enough that even a single stratum's sample spans several ranges per task.
    prefix_length = math.ceil(
        math.log(4 * sampling_interval * shuffle_partitions(employees.sparkSession), 16)
    )
    hashed = materialize(
        employees.select(
            "empid", *strata, F.md5(F.concat(F.lit(salt), "empid")).alias("ticket")
        )
    ).withColumn("range", F.substring("ticket", 1, prefix_length))
    histogram = materialize(
        hashed.groupBy(
            *strata, F.substring("range", 1, prefix_length // 2).alias("span"), "range"
        ).count()
    )
    stratum_window = Window.partitionBy(*strata)
    span_window = Window.partitionBy(*strata, "span")
    sampled_spans = (
        histogram.groupBy(*strata, "span")
        .agg(F.sum("count").alias("count"))
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn(
            "before",
            F.sum("count").over(stratum_window.orderBy("span")) - F.col("count"),
        )
        .withColumn("sample_size", F.ceil(F.col("stratum_size") / sampling_interval))
        .filter("before < sample_size")
    )
    offset_in_span = F.sum("count").over(span_window.orderBy("range")) - F.col("count")
    sampled_ranges = materialize(
        join_null_safe(
            histogram, sampled_spans.drop("count"), [*strata, "span"], "inner"
        )
        .withColumn("before", F.col("before") + offset_in_span)
        .filter("before < sample_size")
    )
    rank_in_range = F.row_number().over(
        Window.partitionBy(*strata, "range").orderBy("ticket", "empid")
    )
    return (
        lookup_join(
            hashed, sampled_ranges, [*strata, "range"], "inner", counted_in="count"
        )
        .withColumn("place", F.col("before") + rank_in_range)
        .filter("place <= sample_size")
        .selectExpr(
            "empid",
            *strata,
            "stratum_size",
            "sample_size",
            "stratum_size / sample_size AS weight"
        )
    )
