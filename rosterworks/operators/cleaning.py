"""Clean raw roster records and build the typed employee fact table.

Every step adds or replaces columns and preserves all rows, so the steps work on any table with
the roster's columns, such as the update feed. ``columns`` maps output names to source names.
"""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterworks.functions.labels import first_matching_label, trim_to_null
from rosterworks.functions.parsing import parse_date, parse_number
from rosterworks.functions.ratios import clamp
from rosterworks.scaling.ordering import number_rows
from rosterworks.schema import EMPLOYEE_FACT_SCHEMA, NO_MANAGER, NOT_TERMINATED, UNKNOWN

DATE_COLUMNS = {
    "date_of_birth": "dob",
    "date_of_hire": "dateofhire",
    "date_of_termination": "dateoftermination",
}
SCORE_COLUMNS = {
    "engagement_survey": "engagementsurvey",
    "emp_satisfaction": "empsatisfaction",
}
NUMBER_COLUMNS = {"salary": "salary", **SCORE_COLUMNS}
COUNT_COLUMNS = {
    "special_projects_count": "specialprojectscount",
    "days_late_last_30": "dayslatelast30",
    "absences": "absences",
}
TRIMMED_COLUMNS = {
    "employee_name": "employee_name",
    "employee_id": "empid",
    "racedesc": "racedesc",
    "position": "position",
}
# Labels that must never be blank, mapped to (source column, default value).
DEFAULTED_COLUMNS = {
    "department": ("department", UNKNOWN),
    "manager_name": ("managername", NO_MANAGER),
    "termination_reason": ("termreason", NOT_TERMINATED),
    "recruitment_source": ("recruitmentsource", UNKNOWN),
}
AUDITED_COLUMNS = ("performancescore", "dateofhire", "dateoftermination")

# Gender is matched on the first letter of the free-text value or on the HR system's code.
GENDER_PATTERNS = {"Female": "^ *f", "Male": "^ *m"}
GENDER_CODES = {"Female": 0, "Male": 1}

# Word-stem patterns for performance ratings, in order of precedence.
PERFORMANCE_PATTERNS = {
    "High": "exceed|excel",
    "Medium": "fully|meet|satisf",
    "Low": "need|improv|poor",
}

# Matches employment statuses that indicate termination.
LEAVER_STATUS_PATTERN = "termin"

SCORE_SCALE = (0, 5)
DAYS_PER_YEAR = 365.25


def clean_dates(
    rows: DataFrame, columns: Mapping[str, str] = DATE_COLUMNS
) -> DataFrame:
    """Parse mixed-format date strings. Unparseable values become null."""
    return rows.withColumns(
        {name: parse_date(source) for name, source in columns.items()}
    )


def clean_numbers(
    rows: DataFrame, columns: Mapping[str, str] = NUMBER_COLUMNS
) -> DataFrame:
    """Parse salary and score strings as decimals. Unparseable values become null."""
    return rows.withColumns(
        {name: parse_number(source) for name, source in columns.items()}
    )


def trim_text(
    rows: DataFrame, columns: Mapping[str, str] = TRIMMED_COLUMNS
) -> DataFrame:
    """Trim leading and trailing spaces. Tabs and nulls are preserved; blanks become empty."""
    return rows.withColumns({name: F.trim(source) for name, source in columns.items()})


def fill_blanks(
    rows: DataFrame, columns: Mapping[str, tuple[str, str]] = DEFAULTED_COLUMNS
) -> DataFrame:
    """Trim labels and replace blank or null values with their defaults."""
    return rows.withColumns(
        {
            name: F.coalesce(trim_to_null(source), F.lit(default))
            for name, (source, default) in columns.items()
        }
    )


def clean_labels(rows: DataFrame) -> DataFrame:
    """Trim all names and labels, and fill blanks in columns that have a default."""
    return fill_blanks(trim_text(rows))


def fill_counts(
    rows: DataFrame, columns: Mapping[str, str] = COUNT_COLUMNS
) -> DataFrame:
    """Fill null project, late-day and absence counts with 0."""
    return rows.withColumns(
        {name: F.zeroifnull(source) for name, source in columns.items()}
    )


def clamp_scores(
    rows: DataFrame,
    columns: Iterable[str] = SCORE_COLUMNS,
    scale: tuple[int, int] = SCORE_SCALE,
) -> DataFrame:
    """Clamp parsed scores to ``scale``. Note that null scores become the upper bound."""
    return rows.withColumns({name: clamp(name, *scale) for name in columns})


def normalize_gender(
    rows: DataFrame, text: str = "sex", code: str = "genderid"
) -> DataFrame:
    """Derive ``gender`` from free text, falling back to the numeric code, then 'Unknown'."""
    from_code = [
        F.when(F.col(code) == value, label) for label, value in GENDER_CODES.items()
    ]
    from_text = first_matching_label(text, GENDER_PATTERNS)
    return rows.withColumn("gender", F.coalesce(from_text, *from_code, F.lit(UNKNOWN)))


def classify_performance(
    rows: DataFrame,
    rating: str = "performancescore",
    patterns: Mapping[str, str] = PERFORMANCE_PATTERNS,
) -> DataFrame:
    """Add ``performance_category``. Negation is ignored, so 'Unsatisfactory' is 'Medium'."""
    category = F.coalesce(first_matching_label(rating, patterns), F.lit(UNKNOWN))
    return rows.withColumn("performance_category", category)


def attrition_signals() -> dict[str, Column]:
    """Return three null-safe termination predicates. Requires ``clean_dates`` to run first."""
    has_terminated_status = F.col("employmentstatus").rlike(
        f"(?i){LEAVER_STATUS_PATTERN}"
    )
    return {
        "by_code": F.col("termd").eqNullSafe(1),
        "by_date": F.isnotnull("date_of_termination"),
        "by_status": has_terminated_status.eqNullSafe(True),
    }


def flag_attrition(rows: DataFrame) -> DataFrame:
    """Add ``attrition_flag``, set when any of the ``attrition_signals`` is true."""
    return rows.withColumn("attrition_flag", F.greatest(*attrition_signals().values()))


def add_tenure(rows: DataFrame, as_of: date) -> DataFrame:
    """Add ``tenure_days`` and ``tenure_years`` from hire to termination (``as_of`` if null)."""
    days = F.datediff(F.coalesce("date_of_termination", F.lit(as_of)), "date_of_hire")
    year_hundredths = F.floor(days * (100 / DAYS_PER_YEAR) + 0.5)
    return rows.withColumns(
        {"tenure_days": days, "tenure_years": year_hundredths / 100}
    )


def add_age_at_hire(rows: DataFrame) -> DataFrame:
    """Add ``age_at_hire`` in whole 365.25-day years, which can lag a birthday by a day."""
    years = F.datediff("date_of_hire", "date_of_birth") / DAYS_PER_YEAR
    return rows.withColumn("age_at_hire", F.floor(years).cast("int"))


def keep_raw_columns(
    rows: DataFrame, columns: Iterable[str] = AUDITED_COLUMNS
) -> DataFrame:
    """Copy columns to ``<name>_raw`` so cleaned values can be traced to their source values."""
    return rows.withColumns({f"{name}_raw": F.col(name) for name in columns})


def sort_by_key(rows: DataFrame, key: str = "empid") -> DataFrame:
    """Sort by a string key in code point order ('10' before '9'), with nulls last."""
    return rows.orderBy(F.asc_nulls_last(key))


def evaluate_once(rows: DataFrame) -> DataFrame:
    """Block predicate pushdown past the columns computed so far.

    Pushdown inlines each column's expression into the filter, so a date would be reparsed for
    every predicate on it. Predicates on parsed values can't narrow the scan anyway. A
    non-deterministic column acts as a pushdown barrier while still allowing column pruning.
    """
    return (
        rows.withColumn("_task", F.spark_partition_id())
        .filter("_task >= 0")
        .drop("_task")
    )


def clean_records(raw: DataFrame) -> DataFrame:
    """Apply every cleaning rule that doesn't depend on an as-of date. Requires no shuffle."""
    return (
        raw.transform(keep_raw_columns)
        .transform(clean_dates)
        .transform(clean_numbers)
        .transform(normalize_gender)
        .transform(classify_performance)
        .transform(evaluate_once)
        .transform(clean_labels)
        .transform(clamp_scores)
        .transform(fill_counts)
        .transform(flag_attrition)
        .transform(add_age_at_hire)
    )


def number_employees(rows: DataFrame) -> DataFrame:
    """Add ``id`` and ``surrogate_id``, both 1 to N, ordered by the untrimmed ``empid``."""
    return number_rows(rows, "id", ["empid"]).withColumn("surrogate_id", F.col("id"))


def employee_fact(raw: DataFrame, as_of: date, keep: Iterable[str] = ()) -> DataFrame:
    """Build the fact table: one cleaned, numbered row per raw record, plus the ``keep`` columns."""
    cleaned = add_tenure(clean_records(number_employees(raw)), as_of)
    return cleaned.select(*keep, *EMPLOYEE_FACT_SCHEMA.names)
