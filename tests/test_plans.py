"""Test the refresh pipeline stages: loading, rerunning, stopping and resuming."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from rosterworks.operators.publishing import keep_complete_rows
from rosterworks.plans import landing, views
from rosterworks.plans.refresh import Refresh, run_refresh
from rosterworks.plans.star import Star
from rosterworks.reports.dashboard import manager_scorecard, tenure_bucket_shift
from rosterworks.schema import ROSTER_DATE
from rosterworks.sources.deliveries import Deliveries
from rosterworks.sources.warehouse import Warehouse
from tests.support import (
    LARGE_CLUSTER_SETTINGS,
    assert_same_rows,
    csv_line,
    employees,
    frame,
    record,
    collect_sorted_rows,
    settings,
    stages_run,
    write_delivery,
)

RECORDS = [
    record(1, employee_name=' Tarn, "Jo" ', zip=""),
    record(2, department="Lab", dateoftermination="3/1/2021"),
    record(3, department=None, salary="n/a"),
]


@pytest.fixture
def landing_folder(tmp_path) -> str:
    folder = tmp_path / "landing"
    write_delivery(folder / "sound.csv", *map(csv_line, RECORDS[:2]))
    write_delivery(folder / "damaged.csv", csv_line(RECORDS[2]), "cut,off")
    write_delivery(folder / "empty.csv")
    return str(folder)


def data_files(location: Path) -> set[Path]:
    return set(location.rglob("part-*"))


def test_malformed_record_rejects_entire_file(spark, landing_folder, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    for _ in range(2):
        rejected_df = landing.load_valid_files(
            Deliveries(spark, landing_folder), warehouse
        )
    assert collect_sorted_rows(rejected_df) == [("damaged.csv", 1, 0, 0, 0)]
    assert collect_sorted_rows(
        landing.read_raw_table(warehouse)
    ) == collect_sorted_rows(frame(spark, RECORDS[:2]))


def test_loaded_and_quarantined_counts_reconcile_with_input(
    spark, landing_folder, tmp_path
):
    deliveries = Deliveries(spark, landing_folder)
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    outputs = landing.load_valid_records(deliveries, warehouse)
    assert collect_sorted_rows(outputs[landing.QUARANTINE_TABLE]) == [
        ("damaged.csv", "cut,off", "bad_shape")
    ]
    assert collect_sorted_rows(
        landing.reconcile_file_counts(deliveries, outputs, warehouse)
    ) == [
        ("damaged.csv", 2, 1, 1, 1, 0, 0, 0),
        ("empty.csv", 0, 0, 0, 0, 0, 0, 0),
        ("sound.csv", 2, 2, 0, 0, 0, 0, 0),
    ]


def test_same_name_files_are_validated_separately_and_skipped_files_are_listed(
    spark, tmp_path
):
    folder = tmp_path / "in 1"
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    write_delivery(folder / "a" / "roster.csv", csv_line(RECORDS[2]), "cut,off")
    write_delivery(folder / "b" / "roster.csv", *map(csv_line, RECORDS[:2]))
    for hidden_path in (
        "_north.csv",
        "b/.upload.csv",
        "_drafts/_south.csv",
        "b/_SUCCESS",
    ):
        write_delivery(folder / hidden_path, csv_line(record(hidden_path)))
    deliveries = Deliveries(spark, str(folder))
    assert collect_sorted_rows(
        landing.load_valid_files(deliveries, warehouse), "file_name"
    ) == [("a/roster.csv",)]
    assert landing.read_raw_table(warehouse).count() == 2

    landing.reconcile_file_counts(
        deliveries, landing.load_valid_records(deliveries, warehouse), warehouse
    )
    reconciliation_df = spark.read.parquet(warehouse.path(landing.RECONCILIATION_TABLE))
    assert collect_sorted_rows(reconciliation_df, "file_name", "loaded") == [
        ("a/roster.csv", 1),
        ("b/roster.csv", 2),
    ]
    skipped_df = spark.read.parquet(warehouse.path(landing.SKIPPED_FILES_TABLE))
    assert collect_sorted_rows(skipped_df) == [
        ("_drafts",),
        ("_north.csv",),
        ("b/.upload.csv",),
    ]


def test_landing_outputs_reuse_one_shuffle_of_input_lines(spark, tmp_path):
    for site in range(20):
        lines = [csv_line(record(f"{site}/{number}")) for number in range(50)]
        write_delivery(tmp_path / "in" / f"{site}.csv", *lines, lines[0], "cut,off")
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    with settings(spark, LARGE_CLUSTER_SETTINGS), stages_run(spark) as stages:
        deliveries = Deliveries(spark, str(tmp_path / "in"))
        outputs = landing.load_valid_records(deliveries, warehouse)
        reconciliation_df = landing.reconcile_file_counts(
            deliveries, outputs, warehouse
        )
    assert {row[1:] for row in collect_sorted_rows(reconciliation_df)} == {
        (52, 49, 3, 1, 0, 0, 2)
    }
    # One shuffle counts the key hashes, and the other repartitions the input lines.
    assert sum(shuffled_rows > 500 for _, shuffled_rows in stages) == 2


def test_refresh_rerun_produces_same_manifest(spark, landing_folder, tmp_path):
    expected = {
        "landing": {"raw_employees": 3, "quarantine": 1},
        "warehouse": {
            "fact_employee_clean": 3,
            "dim_department": 3,
            "dim_manager": 1,
            "dim_position": 1,
            "dim_race": 1,
        },
        "wide": {"wide_table": 3, "monthly_summary": 2},
        "star": {
            "dim_departments": 2,
            "dim_managers": 1,
            "dim_positions": 1,
            "dim_race": 1,
            "fact_hr_clean": 2,
            "fact_attrition_monthly": 2,
        },
    }
    expected_rows = sorted(
        (layer, *item) for layer in expected for item in expected[layer].items()
    )
    for _ in range(2):
        manifest_df = run_refresh(
            spark, landing_folder, str(tmp_path / "out"), ROSTER_DATE
        )
        assert collect_sorted_rows(manifest_df) == expected_rows


def test_key_collision_is_reported_without_failing_build(spark, tmp_path, caplog):
    raw_df = frame(spark, [record(1, position=None), record(2, position=" ")])
    violations_df = Refresh(spark, str(tmp_path)).build(raw_df, ROSTER_DATE)
    assert collect_sorted_rows(violations_df, "key_name", "n_rows") == [
        ("position_key", 2)
    ]
    assert "1 key violations" in caplog.text


@pytest.mark.parametrize("database", [None, "people_mart"])
def test_views_return_new_rows_after_table_overwrite(spark, tmp_path, database):
    if database:
        spark.sql(f"CREATE DATABASE {database}")
    mart = Warehouse(spark, str(tmp_path), database)
    views.store_star(Star.from_roster(frame(spark, RECORDS[:1]), ROSTER_DATE), mart)
    views.create_views(mart)
    assert views.read_view(mart, "labelled_employees").count() == 1

    views.store_star(Star.from_roster(frame(spark, RECORDS), ROSTER_DATE), mart)
    summary_df = views.read_view(mart, "department_summary")
    assert collect_sorted_rows(summary_df, "department_name", "active_records") == [
        ("Assembly", 1),
        ("Lab", 0),
    ]
    labelled_df = views.read_view(mart, "labelled_employees")
    assert collect_sorted_rows(labelled_df, "id", "department_name") == [
        (1, "Assembly"),
        (2, "Lab"),
    ]
    assert_same_rows(
        views.read_view(mart, "manager_scorecard").collect(),
        manager_scorecard(keep_complete_rows(employees(spark, RECORDS))).collect(),
    )


def test_employee_view_spreads_skewed_manager_key_across_partitions(spark, tmp_path):
    managers = (
        ["Ola Brenn"] * 2000 + ["Unknown"] * 200 + [f"Boss {n}" for n in range(600)]
    )
    raw_df = frame(
        spark, [record(n, managername=name) for n, name in enumerate(managers)]
    )
    mart = Warehouse(spark, str(tmp_path))
    views.store_star(Star.from_roster(raw_df, ROSTER_DATE), mart)
    views.create_views(mart)
    with settings(
        spark, {**LARGE_CLUSTER_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        labelled_df = views.read_view(mart, "labelled_employees")
        rows = labelled_df.select(
            "employee_id", "manager_name", F.spark_partition_id()
        ).collect()
    assert {int(row[0]): row[1] or "Unknown" for row in rows} == dict(
        enumerate(managers)
    )
    assert max(Counter(row[2] for row in rows).values()) < len(rows) / 5
