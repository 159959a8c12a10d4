"""End-to-end CLI tests, from argument parsing to output files."""

import csv
import re

import pytest
from pyspark.sql import DataFrameReader

from rosterworks.catalog import discover_queries
from rosterworks.cli import main
from rosterworks.crosscheck import SqlStatementRegistry
from rosterworks.operators.constraints import union_all
from tests.support import (
    assert_matches_sql,
    csv_line,
    frame,
    record,
    write_data_dir,
    write_delivery,
)


def read_dataset(dataset_dir) -> list[dict]:
    part_files = sorted(dataset_dir.glob("*.csv"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_stages_run_in_sequence(spark, tmp_path):
    hires = [
        record(day, dateofhire=day) for day in ("3/1/2021", "1/1/2019", "2/1/2020")
    ]
    write_delivery(tmp_path / "in" / "a.csv", *map(csv_line, hires))
    output_args = ["--output", str(tmp_path / "out")]
    assert main(["publish", *output_args], spark) == 1
    assert main(["load", "--input", str(tmp_path / "in"), *output_args], spark) == 0
    assert main(["build", "--as-of", "2022-03-01", *output_args], spark) == 0
    assert main(["publish", "--resume", *output_args], spark) == 0
    monthly_rows = read_dataset(tmp_path / "out" / "wide" / "monthly_summary")
    assert [row["event_month"] for row in monthly_rows] == [
        "2019-01",
        "2020-02",
        "2021-03",
    ]
    fact_rows = read_dataset(tmp_path / "out" / "star" / "fact_hr_clean")
    assert min(float(row["tenure_years"]) for row in fact_rows) == 1.0

    report_command = [
        "query",
        "kpi_overview",
        "--data",
        output_args[1],
        "--csv",
        str(tmp_path / "kpis"),
    ]
    empty_extract_args = ["--data", write_data_dir(tmp_path)]
    assert (
        main(
            ["build", "--as-of", "2025-01-01", *empty_extract_args, *output_args], spark
        )
        == 1
    )
    assert main(report_command, spark) == 0
    (kpis,) = read_dataset(tmp_path / "kpis")
    assert float(kpis["avg_tenure_years"]) == pytest.approx((1 + 3.16 + 2.08) / 3)


def test_reports_read_materialized_fact_table_without_reparsing(
    spark, awkward_dir, tmp_path, capsys
):
    command = ["build", "--data", awkward_dir, "--as-of", "2025-01-01"]
    assert main([*command, "--output", str(tmp_path)], spark) == 0
    for name in ("dashboard_figures", "manager_drill_through", "reporting_exclusions"):
        result = discover_queries()[name](spark, str(tmp_path))
        result.explain()
        assert "regexp" not in capsys.readouterr().out
        assert all("/fact_employee_clean/" in file for file in result.inputFiles())
        assert_matches_sql(result, SqlStatementRegistry()[name], awkward_dir)


def test_build_partitions_jdbc_read_by_key_range(spark, tmp_path, monkeypatch):
    roster_df = frame(spark, map(record, "159"))
    jdbc_calls = []

    def fake_jdbc(reader, url, table, predicates, properties):
        """Stub the JDBC read. The URL and user are dummy values."""
        jdbc_calls.append((url, table, len(predicates), properties))
        return union_all(map(roster_df.where, predicates))

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    (tmp_path / "login.json").write_text('{"user": "reader"}')
    source_args = [
        "--jdbc",
        "jdbc:x:hr",
        "--jdbc-options",
        str(tmp_path / "login.json"),
    ]
    command = ["build", *source_args, "--key-cuts", "3", "7", "--as-of", "2025-01-01"]
    assert main([*command, "--output", str(tmp_path)], spark) == 0
    assert jdbc_calls == [("jdbc:x:hr", "raw_employees", 3, {"user": "reader"})]
    assert (
        discover_queries()["kpi_overview"](spark, str(tmp_path)).first().total_employees
        == 3
    )


def test_build_rejects_extract_with_duplicate_ids(spark, tmp_path):
    write_delivery(tmp_path / "roster.csv", csv_line(record(1)), csv_line(record(1)))
    command = ["build", "--csv", str(tmp_path / "roster.csv"), "--as-of", "2025-01-01"]
    assert main([*command, "--output", str(tmp_path / "out")], spark) == 1
    assert not (tmp_path / "out").exists()


def test_query_accepts_parameters_as_options_and_rejects_overwrite(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, [record(1), record(2, managername="Ira Voss", termd=1)]
    )
    command = [
        "query",
        "manager_drill_through",
        "--data",
        data_dir,
        "--manager",
        "Ira Voss",
    ]
    command += ["--csv", str(tmp_path / "team")]
    assert main(command, spark) == 0
    (team,) = read_dataset(tmp_path / "team")
    assert (team["manager_name"], team["attrition_percent"]) == ("Ira Voss", "100.0")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(command, spark)


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "monthly_attrition" in capsys.readouterr().out
