"""Check physical plans for inefficiencies that results on small datasets would not reveal."""

import re

import pytest

from rosterworks.catalog import discover_queries
from rosterworks.operators.cleaning import number_employees
from rosterworks.sources.inputs import read_roster
from tests.support import LARGE_CLUSTER_SETTINGS, settings, stages_run

QUERIES = discover_queries()


def final_plan(df, capsys) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return re.split(
        r"^\+- == Initial Plan ==", capsys.readouterr().out, flags=re.MULTILINE
    )[0]


def test_monthly_series_reads_five_columns_and_parses_each_date_once(
    spark, sample_dir, capsys
):
    plan = final_plan(QUERIES["monthly_attrition"](spark, sample_dir), capsys)
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    expected = ["empid", "termd", "dateofhire", "dateoftermination", "employmentstatus"]
    assert re.findall(r"(\w+)#", scanned_columns) == expected
    assert plan.count("regexp_replace(dateofhire") == 3


@pytest.mark.parametrize(
    "name", ["event_features", "implausible_records", "reporting_exclusions"]
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(
    spark, sample_dir, capsys, name
):
    plan = final_plan(QUERIES[name](spark, sample_dir), capsys)
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "attrition_drivers",
        "code_label_conflicts",
        "column_profile",
        "dashboard_cube",
        "early_exits_by_source",
        "headcount_rollforward",
        "manager_attrition_outliers",
        "termination_reason_breakdown",
        "workforce_mix",
    ],
)
def test_reports_with_totals_scan_once_without_forced_broadcast(
    spark, sample_dir, capsys, name
):
    with settings(spark, LARGE_CLUSTER_SETTINGS):
        plan = final_plan(QUERIES[name](spark, sample_dir), capsys)
    assert plan.count("FileScan") == 1
    assert "Broadcast" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize(
    "name, scans, shuffles",
    [
        ("reporting_fact", 5, 2),
        ("star_navigate", 5, 3),
        ("star_orphans", 1, 0),
        ("key_check", 1, 1),
    ],
)
def test_joins_do_not_recompute_input(spark, sample_dir, name, scans, shuffles):
    """Only the manager dimension is too large to broadcast. Row numbering adds three key scans."""
    row_count = read_roster(spark, sample_dir).count()
    low_broadcast_threshold = {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    with settings(spark, low_broadcast_threshold), stages_run(spark) as stages:
        QUERIES[name](spark, sample_dir).write.format("noop").mode("append").save()
    assert sum(input_rows >= row_count for input_rows, _ in stages) == scans
    assert sum(shuffled_rows > row_count / 2 for _, shuffled_rows in stages) == shuffles


def test_drill_through_pushes_down_manager_filter(spark, sample_dir, capsys):
    plan = final_plan(QUERIES["manager_drill_through"](spark, sample_dir), capsys)
    assert re.search(r"PushedFilters: \[[^]]*StringContains\(managername", plan)


def test_top_reasons_are_limited_before_shuffle(spark, sample_dir, capsys):
    plan = final_plan(QUERIES["top_exit_reasons"](spark, sample_dir), capsys)
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_row_numbering_shuffles_once_and_avoids_single_partition(
    spark, sample_dir, capsys
):
    numbered_df = number_employees(read_roster(spark, sample_dir)).select("empid", "id")
    plan = final_plan(numbered_df, capsys)
    assert plan.count("Exchange") == 1 and "SinglePartition" not in plan
    assert "from_json" not in plan


def test_change_audit_does_not_broadcast_full_records(spark, awkward_dir, capsys):
    plan = final_plan(QUERIES["roster_change_audit"](spark, awkward_dir), capsys)
    assert "Join" in plan and "Broadcast" not in plan
