"""Test transformations from raw roster to published star schema against hand-computed results."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from rosterworks.operators import cleaning, features, monthly, publishing
from rosterworks.operators.constraints import (
    ConstraintError,
    find_key_violations,
    require_key,
)
from rosterworks.operators.dimensions import hash_dimension
from rosterworks.plans.star import Star
from rosterworks.schema import EMPLOYEE_FACT_SCHEMA, POSITION, ROSTER_DATE
from tests.support import employees, frame, record, collect_sorted_rows

# Each case pairs overrides of the default raw record with a subset of the expected output.
CASES = [
    ({"managername": "  "}, {"manager_name": "No Manager"}),
    ({"department": None}, {"department": "Unknown"}),
    ({"position": "  ", "racedesc": " \tA "}, {"position": "", "racedesc": "\tA"}),
    ({"engagementsurvey": "7.5"}, {"engagement_survey": 5}),
    ({"engagementsurvey": None}, {"engagement_survey": 5}),
    ({"empsatisfaction": "-1"}, {"emp_satisfaction": 0}),
    ({"empsatisfaction": "x"}, {"emp_satisfaction": 5}),
    ({"absences": -3}, {"absences": -3, "days_late_last_30": 0}),
    ({"sex": "M ", "genderid": 0}, {"gender": "Male"}),
    ({"sex": "woman", "genderid": 0}, {"gender": "Female"}),
    ({"sex": "\tf", "genderid": 2}, {"gender": "Unknown"}),
    ({"performancescore": "Meets and often EXCEEDS"}, {"performance_category": "High"}),
    ({"performancescore": "Unsatisfactory"}, {"performance_category": "Medium"}),
    ({"performancescore": "Needs support"}, {"performance_category": "Low"}),
    ({"performancescore": "Outstanding"}, {"performance_category": "Unknown"}),
    ({"termd": 1}, {"is_terminated": 1, "event_month": "2020-01"}),
    ({"termd": 1, "termreason": ""}, {"termination_reason": "Not Terminated"}),
    ({"employmentstatus": "Not terminated"}, {"attrition_flag": True}),
    ({"termd": None, "employmentstatus": None}, {"attrition_flag": False}),
    (
        {"dateoftermination": "12/31/9999"},
        {"attrition_flag": True, "date_of_termination": None},
    ),
    (
        {"dateofhire": "2020-01-01"},
        {"service_days": 1827, "tenure_years": 5.0, "tenure_days": 0},
    ),
    ({"dateoftermination": "1/14/2020"}, {"tenure_days": -1, "tenure_bucket": None}),
    ({"dob": "2001-01-01", "dateofhire": "2019-01-01"}, {"age_at_hire": 17}),
    ({"dob": "1/16/2020"}, {"age_at_hire": -1}),
    ({"dob": "07/10/83"}, {"age_at_hire": 1936, "date_of_birth": None}),
    (
        {"dateofhire": "soon"},
        {"event_date": None, "event_month": None, "tenure_years": None},
    ),
]


def test_cleaning_and_feature_rules(spark):
    cleaned_df = employees(
        spark,
        [record(index, **overrides) for index, (overrides, _) in enumerate(CASES)],
    )
    for row in cleaned_df.collect():
        overrides, expected = CASES[int(row.empid)]
        assert {name: row[name] for name in expected} == expected, overrides


def test_tenure_years_match_decimal_half_up_rounding(spark):
    dates_df = spark.range(-20_000, 20_000).select(
        F.date_sub(F.lit(ROSTER_DATE), F.col("id").cast("int")).alias("date_of_hire"),
        F.lit(None).cast("date").alias("date_of_termination"),
    )
    tenure_df = cleaning.add_tenure(dates_df, ROSTER_DATE)
    for days, years in collect_sorted_rows(tenure_df, "tenure_days", "tenure_years"):
        assert years == float(
            (days / Decimal("365.25")).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


def test_tenure_bucket_upper_bounds_are_inclusive(spark):
    days = [None, -1, 0, 180, 181, 365, 366, 1095, 1096, 99_999, 100_000]
    bucketed_df = features.add_tenure_bucket(
        frame(spark, [(n,) for n in days], "tenure_days int")
    )
    expected_buckets = [name for name in features.TENURE_BUCKETS for _ in range(2)]
    assert [bucket for _, bucket in collect_sorted_rows(bucketed_df)] == [
        None,
        None,
        *expected_buckets,
        None,
    ]


def test_fact_assigns_ids_in_lexicographic_order_and_matches_schema(spark):
    raw_df = frame(spark, [record(empid) for empid in ("9", "10", "100", " 9")])
    fact_df = cleaning.employee_fact(raw_df, date(2020, 1, 25), keep=["empid"])
    assert collect_sorted_rows(fact_df, "id", "empid") == [
        (1, " 9"),
        (2, "10"),
        (3, "100"),
        (4, "9"),
    ]
    assert {row.tenure_days for row in fact_df.collect()} == {10}
    assert (
        fact_df.drop("empid").schema.simpleString()
        == EMPLOYEE_FACT_SCHEMA.simpleString()
    )


def test_sort_by_key_puts_nulls_last(spark):
    keys_df = frame(spark, [("9",), (None,), ("10",), (" 9",)], "empid string")
    assert [row.empid for row in cleaning.sort_by_key(keys_df).collect()] == [
        " 9",
        "10",
        "9",
        None,
    ]


def test_rolling_mean_window_spans_rows_not_calendar_months(spark):
    counts = [
        ("2010-05", 1, 0),
        ("2010-07", 1, 0),
        ("2010-08", 2, 1),
        ("2010-09", 1, 0),
        ("2011-01", 4, 0),
        ("2011-03", 1, 0),
        ("2011-04", 4, 0),
        ("2011-05", 3, 1),
    ]
    counts_df = frame(
        spark, counts, "event_month string, employees_start long, employees_left long"
    )
    series = collect_sorted_rows(
        monthly.attrition_series(counts_df), "event_month", "attrition_rolling3m_pct"
    )
    expected = [0, 0, 50 / 3, 50 / 3, 50 / 3, 0, 0, 100 / 9]
    assert [mean for _, mean in series] == pytest.approx(expected, abs=1e-9)


def test_attrition_rate_is_zero_without_employees(spark):
    counts_df = frame(spark, [(0, 3)], "employees_start long, employees_left long")
    assert collect_sorted_rows(monthly.add_attrition_rate(counts_df)) == [
        (0, 3, 0.0, 0.0)
    ]


def test_duplicate_trimmed_id_counts_as_one_employee_and_two_exits(spark):
    records = [
        record("7", termd=1),
        record(" 7", termd=1),
        record("undated", dateofhire=None),
    ]
    attrition_df = monthly.monthly_attrition(employees(spark, records))
    assert collect_sorted_rows(attrition_df) == [
        (2020, "2020-01", 1, 2, 2.0, 200.0, 200.0)
    ]


def test_null_and_empty_label_share_a_hash_key(spark):
    dimension_df = hash_dimension(
        frame(spark, [(None,), ("",), ("A",)], "position string"), POSITION
    )
    assert collect_sorted_rows(find_key_violations({"position_key": dimension_df})) == [
        ("position_key", "d41d8cd98f00b204e9800998ecf8427e", 2)
    ]


@pytest.mark.parametrize("ids", [[1, 1, 2], [1, None]])
def test_duplicate_or_null_key_raises_constraint_error(spark, ids):
    with pytest.raises(ConstraintError):
        require_key(frame(spark, [(value,) for value in ids], "id long"), "id")


def test_reporting_fact_drops_incomplete_rows_but_keeps_orphans(spark):
    records = [
        record("no position", position=None),
        record("no source", recruitmentsource="Unknown", racedesc=""),
        record("no gender", sex=None),
        record("no race", racedesc="Unknown"),
        record("two-digit year", dateofhire="1/1/20"),
    ]
    star = Star.from_roster(frame(spark, records), ROSTER_DATE)
    columns = ("employee_id", "position_id", "position_title", "recruitment_source")
    assert collect_sorted_rows(star.labelled_fact, *columns) == [
        ("no position", 2, None, None),
        ("no source", 1, "Fitter", None),
    ]
    assert star.wide_table.count() == len(records)


def test_publishing_skips_missing_columns(spark):
    df = frame(
        spark, [("Female", "x"), ("Unknown", "y")], "gender string, position string"
    )
    assert collect_sorted_rows(publishing.reporting_fact(df)) == [("Female",)]
