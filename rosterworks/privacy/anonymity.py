"""k-anonymity through cell suppression, to prevent re-identification from quasi-identifiers.

Suppression sets are tried on undersized groups in order of increasing information loss, until the
merged group reaches k employees. These iterations never scan the full roster. They use a bounded
sample of ids per group, which is enough to determine exactly whether it has at least k employees.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterworks.operators.constraints import ConstraintError
from rosterworks.scaling.joins import lookup_join
from rosterworks.sources.exports import write_csv
from rosterworks.sources.scratch import IterationCheckpointer, materialize

SUPPRESSED = "*"
QUASI_IDENTIFIERS = ("department", "position", "gender", "racedesc", "hire_year")
MEASURES = ("salary", "emp_satisfaction", "performance_category", "is_terminated")

# Sets of quasi-identifiers to suppress, in the order tried. High-cardinality columns come first.
SUPPRESSION_ORDER = (
    (),
    ("hire_year",),
    ("position",),
    ("racedesc",),
    ("department",),
    ("hire_year", "racedesc"),
    ("hire_year", "position"),
    ("hire_year", "department"),
    ("hire_year", "position", "racedesc"),
    ("hire_year", "position", "racedesc", "department"),
    QUASI_IDENTIFIERS,
)


def anonymize(employees_df: DataFrame, k: int) -> DataFrame:
    """Return each row's ids, ``QUASI_IDENTIFIERS`` (``SUPPRESSED`` where needed) and ``MEASURES``.

    At least ``k`` employee ids share each combination of quasi-identifiers. If the roster has
    fewer, all quasi-identifiers are suppressed. Null is treated as a regular value, and the result
    is independent of row order.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with_year_df = employees_df.withColumn(
        "hire_year", F.year("date_of_hire").cast("string")
    )
    quasi_identifiers = F.array(*QUASI_IDENTIFIERS).alias("traits")
    records_df = materialize(
        with_year_df.select("empid", "employee_id", quasi_identifiers, *MEASURES)
    )
    # Sampling 2k ids also shows whether a group can lose k of them to secondary suppression.
    row_number = F.row_number().over(
        Window.partitionBy("traits").orderBy("employee_id")
    )
    distinct_df = records_df.select("employee_id", "traits").distinct()
    sample_df = _assign_anonymity_groups(
        distinct_df.withColumn("place", row_number).filter(F.col("place") <= 2 * k), k
    )

    mapping_df = materialize(sample_df.select("traits", "shown").distinct())
    suppress_all = F.isnull("shown") | _needs_secondary_suppression(sample_df, k)
    masked_values = F.when(
        suppress_all, _suppress_identifiers(QUASI_IDENTIFIERS)
    ).otherwise(F.col("shown"))
    return lookup_join(records_df, mapping_df, ["traits"]).select(
        "empid",
        "employee_id",
        *[masked_values[i].alias(name) for i, name in enumerate(QUASI_IDENTIFIERS)],
        *MEASURES,
    )


def publish_anonymized(anonymized_df: DataFrame, path: str, k: int) -> None:
    """Validate group sizes, then overwrite the CSV dataset, excluding names and ids."""
    sizes_df = anonymized_df.groupBy(*QUASI_IDENTIFIERS).agg(
        F.count_distinct("employee_id").alias("people")
    )
    has_disclosed_value = F.array(*QUASI_IDENTIFIERS) != _suppress_identifiers(
        QUASI_IDENTIFIERS
    )
    min_group_size, disclosed_group_count = sizes_df.select(
        F.min("people"), F.count_if(has_disclosed_value)
    ).first()
    if disclosed_group_count and min_group_size < k:
        raise ConstraintError(
            f"only {min_group_size} people share a combination of traits, not {k}"
        )
    # Sort the output, since a row's position in roster order would leak its id.
    write_csv(
        anonymized_df.select(*QUASI_IDENTIFIERS, *MEASURES).orderBy(
            *QUASI_IDENTIFIERS, *MEASURES
        ),
        path,
        replace=True,
    )


def _suppress_identifiers(columns: tuple[str, ...]) -> Column:
    values = {name: F.col("traits")[i] for i, name in enumerate(QUASI_IDENTIFIERS)}
    return F.array(
        *[
            F.lit(SUPPRESSED) if name in columns else values[name]
            for name in QUASI_IDENTIFIERS
        ]
    )


def _assign_anonymity_groups(sample_df: DataFrame, k: int) -> DataFrame:
    """Add the masked quasi-identifiers as ``shown``; null if even full suppression can't reach k."""
    checkpointer = IterationCheckpointer()
    state_df = checkpointer.store(
        sample_df.withColumn("shown", F.lit(None).cast("array<string>"))
    )
    for columns in SUPPRESSION_ORDER:
        pending_df = (
            state_df.filter("shown IS NULL")
            .withColumn("tried", _suppress_identifiers(columns))
            .drop("shown")
        )
        valid_groups_df = (
            pending_df.groupBy("tried")
            .agg(
                F.count_distinct("employee_id").alias("people"),
                F.count("*").alias("n_rows"),
            )
            .filter(F.col("people") >= k)
            .selectExpr("tried", "tried AS shown", "n_rows")
        )
        updated_df = lookup_join(
            pending_df, valid_groups_df, ["tried"], counted_in="n_rows"
        ).drop("tried")
        state_df = checkpointer.store(
            state_df.filter("shown IS NOT NULL").unionByName(updated_df)
        )
    return state_df


def _needs_secondary_suppression(sample_df: DataFrame, k: int) -> Column:
    """Flag extra rows to fully suppress so that unassigned rows end up in a group of at least k.

    Selects k ids from the smallest group, or the whole group if fewer than k would remain.
    """
    if sample_df.filter("shown IS NULL").isEmpty():
        return F.lit(False)
    sizes_df = (
        sample_df.dropna(subset="shown")
        .groupBy("shown")
        .agg(F.count_distinct("employee_id"))
    )
    smallest_group = sizes_df.toDF("shown", "people").orderBy("people", "shown").first()
    if smallest_group is None:
        return F.lit(False)
    in_group = F.col("shown") == F.lit(smallest_group.shown).cast("array<string>")
    if smallest_group.people < 2 * k:
        return in_group
    rows_to_suppress = (
        sample_df.filter(in_group)
        .select("employee_id")
        .distinct()
        .orderBy("employee_id")
        .take(k)
    )
    return in_group & F.col("employee_id").isin(
        [row.employee_id for row in rows_to_suppress]
    )
