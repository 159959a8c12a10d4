"""Named queries that apply one or more operators to the full roster.

They expose the output of each refresh step, which helps when debugging a metric.
Per-record results are keyed by the raw ``empid``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterworks.functions.parsing import register_sql_functions
from rosterworks.operators import (
    cleaning,
    constraints,
    dimensions,
    features,
    monthly,
    publishing,
)
from rosterworks.populations import read_employees
from rosterworks.schema import (
    EMPLOYEE_FACT_SCHEMA,
    MANAGER,
    POSITION,
    ROSTER_DATE,
    Dimension,
)
from rosterworks.sources.inputs import read_roster, read_updates
from rosterworks.sources.scratch import materialize


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the birth, hire and termination dates from mixed-format strings."""
    cleaned = cleaning.clean_dates(read_roster(spark, data_dir))
    return cleaned.select("empid", *cleaning.DATE_COLUMNS)


def clean_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse salary and both scores from strings, without clamping."""
    columns = {
        "salary": "salary",
        "engagement_value": "engagementsurvey",
        "satisfaction_value": "empsatisfaction",
    }
    return cleaning.clean_numbers(read_roster(spark, data_dir), columns).select(
        "empid", *columns
    )


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from name, id, race and position."""
    trimmed = cleaning.trim_text(read_roster(spark, data_dir))
    return trimmed.select("empid", *cleaning.TRIMMED_COLUMNS)


def default_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill blank departments, managers, termination reasons and recruitment sources."""
    filled = cleaning.fill_blanks(read_roster(spark, data_dir))
    return filled.select("empid", *cleaning.DEFAULTED_COLUMNS)


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim all names and labels, and fill blanks with their defaults."""
    cleaned = cleaning.clean_labels(read_roster(spark, data_dir))
    return cleaned.select(
        "empid", *cleaning.TRIMMED_COLUMNS, *cleaning.DEFAULTED_COLUMNS
    )


def fill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null project, late-day and absence counts with 0."""
    filled = cleaning.fill_counts(read_roster(spark, data_dir))
    return filled.select("empid", *cleaning.COUNT_COLUMNS)


def clamp_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp both scores to the range 0 to 5. Null scores become 5."""
    clamped = cleaning.clamp_scores(
        cleaning.clean_numbers(read_roster(spark, data_dir))
    )
    return clamped.select("empid", *cleaning.SCORE_COLUMNS)


def clean_scores_and_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores and counts as stored in the fact table: in range and non-null."""
    columns = [*cleaning.SCORE_COLUMNS, *cleaning.COUNT_COLUMNS]
    return _read_cleaned_records(spark, data_dir).select("empid", *columns)


def normalize_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize gender from free text, falling back to the numeric code."""
    return cleaning.normalize_gender(read_roster(spark, data_dir)).select(
        "empid", "gender"
    )


def classify_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify free-text ratings as High, Medium, Low or Unknown."""
    df = cleaning.classify_performance(
        cleaning.keep_raw_columns(read_roster(spark, data_dir))
    )
    return df.select("empid", "performancescore_raw", "performance_category")


def flag_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag leavers based on the termination code, termination date and employment status."""
    return cleaning.flag_attrition(_read_with_clean_dates(spark, data_dir)).select(
        "empid", "attrition_flag"
    )


def tenure_days_as_of(
    spark: SparkSession, data_dir: str, as_of: date = ROSTER_DATE
) -> DataFrame:
    """Return days from hire to termination, or to ``as_of`` if there is no termination date."""
    return tenure_and_age(spark, data_dir, as_of).select("empid", "tenure_days")


def tenure_years(
    spark: SparkSession, data_dir: str, as_of: date = ROSTER_DATE
) -> DataFrame:
    """Return tenure in years, rounded to two decimal places."""
    return tenure_and_age(spark, data_dir, as_of).select("empid", "tenure_years")


def age_at_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return age at hire in whole years."""
    return cleaning.add_age_at_hire(_read_with_clean_dates(spark, data_dir)).select(
        "empid", "age_at_hire"
    )


def tenure_and_age(
    spark: SparkSession, data_dir: str, as_of: date = ROSTER_DATE
) -> DataFrame:
    """Return each employee's tenure (to termination, otherwise ``as_of``) and age at hire."""
    df = cleaning.add_age_at_hire(
        cleaning.add_tenure(_read_with_clean_dates(spark, data_dir), as_of)
    )
    return df.select("empid", "tenure_days", "tenure_years", "age_at_hire")


def keep_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rating and date strings that the fact table retains for auditing."""
    audit_df = read_roster(spark, data_dir).select("empid", *cleaning.AUDITED_COLUMNS)
    return cleaning.keep_raw_columns(audit_df).drop(*cleaning.AUDITED_COLUMNS)


def surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record a unique surrogate id from 1 to N."""
    return cleaning.number_employees(read_roster(spark, data_dir)).select(
        "empid", "surrogate_id"
    )


def serial_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the records 1 to N in lexicographic ``empid`` order."""
    return cleaning.number_employees(read_roster(spark, data_dir)).select("empid", "id")


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the roster lexicographically by ``empid``."""
    return cleaning.sort_by_key(read_roster(spark, data_dir))


def sql_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the update feed in Spark SQL using the registered date and number parsers."""
    register_sql_functions(spark)
    return spark.sql(
        """
        SELECT DISTINCT update_id,
               empid,
               safe_date(dateofhire) AS date_of_hire,
               safe_date(dateoftermination) AS date_of_termination,
               safe_date(lastperformancereview_date) AS last_review_date,
               safe_numeric(salary) AS salary
        FROM {updates}
        """,
        updates=read_updates(spark, data_dir),
    )


def non_empty_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster's record count, or raise if it is empty."""
    roster = constraints.require_non_empty(read_roster(spark, data_dir), "the roster")
    return roster.agg(F.count("*").alias("records"))


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three date columns, with dates outside the reporting calendar set to null."""
    return features.coerce_dates(_read_with_clean_dates(spark, data_dir)).select(
        "empid", *cleaning.DATE_COLUMNS
    )


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's event date: the termination date, falling back to the hire date."""
    return read_employees(spark, data_dir).select("empid", "event_date")


def event_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's event year and month."""
    return read_employees(spark, data_dir).select("empid", "event_year", "event_month")


def event_tenure_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published tenure: days from hire to event, which is 0 for active employees."""
    return read_employees(spark, data_dir).select("empid", "tenure_days")


def tenure_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucket for each employee's published tenure."""
    return read_employees(spark, data_dir).select("empid", "tenure_bucket")


def flag_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attrition flag cast to 1 or 0."""
    return read_employees(spark, data_dir).select("empid", "is_terminated")


def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's event date and period, tenure at the event and tenure bucket."""
    event_columns = [
        "event_date",
        "event_year",
        "event_month",
        "tenure_days",
        "tenure_bucket",
    ]
    return read_employees(spark, data_dir).select(
        "empid", *cleaning.DATE_COLUMNS, *event_columns, "is_terminated"
    )


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct employees and leavers per event month."""
    return monthly.monthly_counts(read_employees(spark, data_dir))


def guarded_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts with the attrition rate, which is 0 when there are no employees."""
    return monthly.add_attrition_rate(monthly_counts(spark, data_dir))


def rolling_mean(
    spark: SparkSession, data_dir: str, rows: int = monthly.ROLLING_ROWS
) -> DataFrame:
    """Return the rolling mean of the monthly attrition percentage over ``rows`` rows."""
    smoothed = monthly.add_rolling_mean(guarded_rate(spark, data_dir), rows=rows)
    return smoothed.select(
        "event_month", F.col("attrition_rolling3m_pct").alias("rolling_pct")
    )


def monthly_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall monthly attrition series with its rolling mean."""
    return monthly.monthly_attrition(read_employees(spark, data_dir))


def monthly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly attrition series in the format that dashboards import."""
    return publishing.build_monthly_fact(monthly_attrition(spark, data_dir))


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct departments, managers, positions and races."""
    return dimensions.distinct_labels(_read_with_clean_labels(spark, data_dir))


def hash_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every dimension member with its hash key."""
    return distinct_labels(spark, data_dir).withColumn(
        "member_key", dimensions.member_key("label")
    )


def numbered_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manager dimension with integer ids. Its cardinality grows with the roster."""
    return _build_id_table(spark, data_dir, MANAGER)


def numbered_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every dimension member an integer id and flag the publishable members."""
    members = dimensions.assign_member_ids(
        materialize(distinct_labels(spark, data_dir))
    )
    return members.withColumn("published", publishing.is_known(members, "label"))


def clean_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published positions. Null and 'Unknown' are dropped, leaving gaps in the ids."""
    return publishing.clean_dimension(_build_id_table(spark, data_dir, POSITION))


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each record's position id by label. A null position matches the null member."""
    return _read_with_dimension_id(spark, data_dir, POSITION)


def lookup_join_shared_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each record's manager id using a join key with the same name in both tables."""
    return _read_with_dimension_id(spark, data_dir, MANAGER)


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records with every 'Unknown' replaced by null."""
    return publishing.sentinel_to_null(_read_cleaned_records(spark, data_dir))


def drop_label_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records without the dimension label columns."""
    return publishing.drop_label_columns(_read_cleaned_records(spark, data_dir))


def filter_known_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records whose race is neither null nor 'Unknown'."""
    return publishing.keep_complete_rows(
        _read_cleaned_records(spark, data_dir), ["racedesc"]
    )


def filter_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns that dashboards require, for records where all of them are known."""
    complete_df = publishing.keep_complete_rows(read_employees(spark, data_dir))
    return complete_df.select("empid", *publishing.REQUIRED_COLUMNS)


def _read_with_clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_dates(read_roster(spark, data_dir))


def _read_with_clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_labels(read_roster(spark, data_dir))


def _read_cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = cleaning.clean_records(read_roster(spark, data_dir))
    fact_columns = [
        name for name in EMPLOYEE_FACT_SCHEMA.names if name in records.columns
    ]
    return records.select("empid", *fact_columns)


def _build_id_table(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    members = materialize(
        dimensions.distinct_labels(
            _read_with_clean_labels(spark, data_dir), [dimension]
        )
    )
    return dimensions.as_id_table(dimensions.assign_member_ids(members), dimension)


def _read_with_dimension_id(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    labels = _read_with_clean_labels(spark, data_dir).select(
        "empid", dimension.fact_label
    )
    id_table = materialize(_build_id_table(spark, data_dir, dimension))
    return dimensions.attach_ids(labels, {dimension: id_table})
