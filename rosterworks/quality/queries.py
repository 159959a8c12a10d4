"""Named data quality checks over the roster in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterworks.operators.cleaning import clean_dates, clean_labels
from rosterworks.populations import read_employees
from rosterworks.quality import audits, identity, profiles, spellings
from rosterworks.schema import ROSTER_DATE
from rosterworks.sources.inputs import read_built_fact, read_roster
from rosterworks.sources.scratch import materialize


def key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List null and duplicate keys in the raw, fact and dimension tables."""
    return audits.key_check(
        read_roster(spark, data_dir), read_built_fact(spark, data_dir)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing and most frequent values of every raw column before cleaning."""
    return profiles.column_profile(read_roster(spark, data_dir))


def parse_outcome_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often lenient date and number parsing drops, alters or infers a value."""
    return profiles.audit_parse_outcomes(read_roster(spark, data_dir))


def reporting_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the roster records excluded from dashboard counts, with the reason for each."""
    return audits.reporting_exclusions(read_employees(spark, data_dir))


def star_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the star schema for orphaned fact rows and unreferenced dimension members."""
    return audits.star_orphans(read_employees(spark, data_dir))


def attrition_signal_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the three attrition indicators conflict in each department."""
    cleaned = clean_labels(clean_dates(read_roster(spark, data_dir)))
    return audits.attrition_signal_conflicts(cleaned)


def implausible_records(
    spark: SparkSession, data_dir: str, as_of: date = ROSTER_DATE
) -> DataFrame:
    """List records that pass cleaning but fail plausibility checks, for correction upstream."""
    return audits.implausible_records(read_roster(spark, data_dir), as_of)


def code_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that differ from the most frequent label for their source code."""
    return spellings.code_label_conflicts(read_roster(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension members that differ only in case, whitespace or full stops."""
    return spellings.find_label_variants(clean_labels(read_roster(spark, data_dir)))


def job_title_harmonization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every job title and department label, including typos, to its standard spelling."""
    return spellings.build_spelling_map(clean_labels(read_roster(spark, data_dir)))


def harmonized_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's department and position in their standard spellings."""
    cleaned = clean_labels(read_roster(spark, data_dir))
    jobs = cleaned.select("empid", "department", "position")
    return spellings.apply_spellings(
        jobs, materialize(spellings.build_spelling_map(cleaned))
    )


def person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records that refer to the same person, so counts can be deduplicated."""
    return identity.cluster_person_records(read_roster(spark, data_dir))
