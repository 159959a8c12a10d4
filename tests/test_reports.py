"""Test reports with no exact SQL equivalent, plus ordering and edge cases of the other reports."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from rosterworks.crosscheck import SqlStatementRegistry
from rosterworks.operators.features import employment_spells
from rosterworks.reports import dashboard, estimates, exits, headcount, pay, queries
from rosterworks.schema import ROSTER_DATE
from tests.support import (
    assert_same_rows,
    employees,
    record,
    collect_sorted_rows,
    run_sql,
    stages_run,
    write_data_dir,
)

EMPLOYEES_SQL = SqlStatementRegistry()["employees"]


def test_approximate_counts_are_within_five_percent(spark, any_data_dir):
    _, exact = run_sql(
        f"""SELECT department, event_year, count(*), count(DISTINCT employee_id)
            FROM ({EMPLOYEES_SQL}) WHERE event_year IS NOT NULL GROUP BY CUBE (1, 2)""",
        any_data_dir,
    )
    result_df = queries.approx_employee_counts(spark, any_data_dir)
    estimated = {row[:2]: row[2:] for row in collect_sorted_rows(result_df)}
    assert len(estimated) == len(exact)
    for department, year, record_count, employee_count in exact:
        assert estimated[department, year][0] == record_count
        assert abs(estimated[department, year][1] - employee_count) <= max(
            2, 0.05 * employee_count
        )


def test_approximate_percentiles_are_observed_salaries_within_rank_tolerance(
    spark, any_data_dir
):
    salaries = defaultdict(list)
    statement = f"SELECT position, salary FROM ({EMPLOYEES_SQL}) WHERE salary NOT NULL ORDER BY 2"
    for position, salary in run_sql(statement, any_data_dir)[1]:
        salaries[position].append(salary)
    bands = defaultdict(list)
    result_df = queries.approx_salary_percentiles(spark, any_data_dir)
    for position, percentile, salary_count, salary in collect_sorted_rows(result_df):
        position_salaries = salaries[position]
        min_rank = bisect_left(position_salaries, salary) + 1
        max_rank = bisect_right(position_salaries, salary)
        tolerance = 0.01 * salary_count + 1
        assert salary_count == len(position_salaries) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= salary_count * percentile / 100
            <= max_rank + tolerance
        )
        bands[position].append(salary)
    assert bands.keys() == salaries.keys()
    assert all(len(band) == 5 and band == sorted(band) for band in bands.values())


def test_percentiles_preserve_precision_of_large_salaries(spark):
    max_salary = "99999999999999.999999"
    employees_df = employees(
        spark, [record(1, salary=max_salary), record(2, salary="0.1", position=None)]
    )
    medians_df = estimates.salary_percentiles(employees_df, [50])
    assert collect_sorted_rows(medians_df, "approx_salary") == [
        (Decimal("0.1"),),
        (Decimal(max_salary),),
    ]


def test_attrition_trend_is_sorted_by_month(spark, awkward_dir):
    points = queries.attrition_trend(spark, awkward_dir).collect()
    assert [row.point_no for row in points] == list(range(1, len(points) + 1))
    assert [row.event_month for row in points] == sorted(
        row.event_month for row in points
    )


def test_drill_through_returns_zero_count_row_for_unmatched_manager(spark):
    employees_df = employees(spark, [record(1), record(2, managername="Unknown")])
    for name in ("ola brenn", "Unknown", "O'Hare"):
        result_df = dashboard.manager_drill_through(employees_df, name)
        assert collect_sorted_rows(result_df) == [(name, 0, 0, 0, None, None)]


def test_statistics_are_null_for_zero_variance(spark):
    employees_df = employees(
        spark, [record(number, salary=str(number)) for number in range(12)]
    )
    assert collect_sorted_rows(
        pay.pay_attrition_correlation(employees_df), "correlation"
    ) == [(None,), (None,)]
    assert collect_sorted_rows(exits.attrition_drivers(employees_df, ["salary"])) == [
        ("salary", 12, None, None)
    ]
    outliers_df = exits.manager_attrition_outliers(employees_df)
    assert collect_sorted_rows(outliers_df) == [("Ola Brenn", 12, 0, 0.0, None, False)]


def test_correlation_returns_overall_row_for_empty_input(spark):
    result_df = pay.pay_attrition_correlation(employees(spark, []))
    assert collect_sorted_rows(result_df) == [("all", None, 0, 0, None, None, None)]


def make_employment_record(
    empid, hire_date: str, termination_date: str | None = None, **overrides
) -> dict:
    return record(
        empid, dateofhire=hire_date, dateoftermination=termination_date, **overrides
    )


def test_exit_waves_match_hand_computed_values(spark, tmp_path):
    records = [
        make_employment_record("a", "2020-01-01", "2021-01-01"),
        make_employment_record("b", "2020-01-01", "2021-04-01"),
        make_employment_record("c", "2021-04-01", "2021-04-01"),
        make_employment_record("d", "2020-01-01", "2021-04-02"),
        make_employment_record("e", "2021-02-01"),
        make_employment_record(
            "other team", "2020-01-01", "2021-03-01", managername="Unknown"
        ),
    ]
    waves_df = queries.team_exit_waves(spark, write_data_dir(tmp_path, records))
    # Window boundary: 1 April is 90 days after 1 January, and 2 April is 91 days after.
    expected = [("a", 0, 3), ("b", 1, 4), ("c", 1, 4), ("d", 2, 2)]
    assert (
        collect_sorted_rows(waves_df, "empid", "prior_exits_90d", "team_size")
        == expected
    )


def test_survival_curve_matches_hand_computed_values(spark, tmp_path):
    terminated = [
        make_employment_record(n, "2024-01-01", f"2024-01-{day}")
        for n, day in enumerate([11, 21, 21, 31])
    ]
    censored_at_15_days = make_employment_record("new", "2024-12-17")
    data_dir = write_data_dir(tmp_path, [*terminated, censored_at_15_days])
    survival_df = queries.tenure_survival(spark, data_dir)
    expected = [(10, 5, 1, 4 / 5), (20, 3, 2, 4 / 15), (30, 1, 1, 0.0)]
    assert_same_rows(survival_df.drop("department").collect(), expected)


def test_rehire_summary_matches_hand_computed_values(spark, tmp_path):
    rehired_employee = {
        "employee_name": "Tarn, Jo",
        "dob": "1980-05-06",
        "zip": "12345",
    }
    hires = [
        make_employment_record(1, "2019-03-01", "2020-01-01", **rehired_employee),
        make_employment_record(2, "2020-01-31", **rehired_employee),
        make_employment_record(" 2", "2020-01-31", **rehired_employee),
        make_employment_record(
            3, "2020-06-01", employee_name="Voss, Ira", dob="1991-02-03"
        ),
    ]
    summary_df = queries.rehire_summary(spark, write_data_dir(tmp_path, hires))
    assert collect_sorted_rows(summary_df) == [
        (2019, 1, 0, 0.0, None),
        (2020, 2, 1, 50.0, 30.0),
    ]


def test_snapshots_are_partitioned_by_month(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, [make_employment_record(1, "2024-11-30")])
    snapshots_df = queries.monthly_employee_snapshots(
        spark, data_dir, location=data_dir
    )
    assert collect_sorted_rows(snapshots_df, "month", "tenure_days") == [
        ("2024-11", 0),
        ("2024-12", 31),
    ]
    assert (
        len(list(tmp_path.glob("fact_employee_month/month=2024-1[12]/*.parquet"))) == 2
    )


def test_snapshot_rows_are_not_shuffled_on_write(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, [make_employment_record(empid, "2023-01-15") for empid in range(20)]
    )
    with stages_run(spark) as stages:
        snapshots_df = queries.monthly_employee_snapshots(spark, data_dir)
    assert snapshots_df.count() == 20 * 24
    assert max(shuffled_rows for _, shuffled_rows in stages) == 20 * 2


def test_each_snapshot_partition_has_one_year_and_bounded_size(spark):
    hires = [
        make_employment_record("early", "2022-12-01"),
        *[make_employment_record(empid, "2024-01-01") for empid in range(399)],
    ]
    spells_df = employment_spells(employees(spark, hires), ROSTER_DATE)
    snapshots_df = headcount.build_month_end_snapshots(
        spells_df, ROSTER_DATE, spells_per_task=100
    )
    partition_counts_df = snapshots_df.groupBy(
        F.spark_partition_id(), F.substring("month", 1, 4)
    ).count()
    partition_ids, years, row_counts = zip(*collect_sorted_rows(partition_counts_df))
    assert (
        sorted(years) == ["2022", "2023", *["2024"] * 4]
        and len(set(partition_ids)) == 6
    )
    assert sum(row_counts) == 13 + 400 * 12 and max(row_counts) < 130 * 12


def test_roster_without_employment_spells_has_no_snapshots(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, [make_employment_record(1, "2025-02-01")])
    assert (
        collect_sorted_rows(queries.monthly_employee_snapshots(spark, data_dir)) == []
    )
