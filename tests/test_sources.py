"""Tests for table and CSV I/O: round trips, reruns and failure handling."""

import gzip
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameReader

from rosterworks.operators.constraints import union_all
from rosterworks.schema import RAW_ROSTER_SCHEMA
from rosterworks.sources.database import build_range_predicates, read_database_table
from rosterworks.sources.deliveries import Deliveries
from rosterworks.sources.inputs import read_roster_csv
from rosterworks.sources.scratch import (
    SHARED_FOLDER_SETTING,
    IterationCheckpointer,
    materialize,
    scratch_folder,
)
from rosterworks.sources.warehouse import Warehouse
from tests.support import (
    HEADER,
    csv_line,
    frame,
    record,
    collect_sorted_rows,
    settings,
    write_delivery,
)


def test_rerun_overwrites_warehouse_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace("numbers", spark.range(5))
    assert collect_sorted_rows(warehouse.replace("numbers", spark.range(2))) == [
        (0,),
        (1,),
    ]


def test_missing_table_reads_as_empty_and_corrupt_table_raises(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    missing_df = warehouse.read("roster", RAW_ROSTER_SCHEMA)
    assert missing_df.schema == RAW_ROSTER_SCHEMA and missing_df.isEmpty()
    # Simulate corruption with a CSV file that has a .parquet extension.
    write_delivery(tmp_path / "roster" / "part-0.parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warehouse.read("roster", RAW_ROSTER_SCHEMA).collect()


def test_range_predicates_read_each_database_row_exactly_once(spark, monkeypatch):
    roster_df = frame(spark, [*map(record, ["", "1", "5", "O'", "z"]), {"empid": None}])

    def fake_jdbc(reader, url, table, predicates, properties):
        """Simulate a JDBC read from a table whose columns are in reverse order."""
        return union_all(
            roster_df.select(*roster_df.columns[::-1]).filter(predicate)
            for predicate in predicates
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    for range_predicates in (
        build_range_predicates("empid", ["5", "O'"]),
        build_range_predicates("empid", []),
    ):
        assert collect_sorted_rows(
            read_database_table(spark, "", "raw", RAW_ROSTER_SCHEMA, range_predicates)
        ) == collect_sorted_rows(roster_df)


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = materialize(spark.range(3))
    assert all(
        shared_dir.removeprefix("file:") in uri for uri in materialized_df.inputFiles()
    )
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]


def test_iteration_checkpointer_deletes_previous_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.store(spark.range(3))
    files = [Path(urlparse(uri).path) for uri in first_df.inputFiles()]
    assert collect_sorted_rows(checkpointer.store(first_df.filter("id > 1"))) == [(2,)]
    assert files and not any(file.exists() for file in files)


def test_shared_folder_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "step")


def test_read_roster_csv_preserves_text_and_fails_on_malformed_rows(spark, tmp_path):
    records = [
        record(" 1", termreason='two\nlines, "quoted" \\', zip="", state=None),
        record(2),
    ]
    write_delivery(
        tmp_path / "good.csv", *map(csv_line, records), header=HEADER.upper()
    )
    roster_df = read_roster_csv(spark, str(tmp_path / "good.csv"), multi_line=True)
    assert collect_sorted_rows(roster_df) == collect_sorted_rows(frame(spark, records))

    write_delivery(tmp_path / "bad.csv", csv_line(record(1, absences="many")))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_roster_csv(spark, str(tmp_path / "bad.csv")).collect()


def test_validation_errors_are_reported_in_precedence_order(spark, tmp_path):
    # Synthetic CSV lines, most of them deliberately invalid.
    expected_faults = {
        "": "bad_shape",
        csv_line(record(1)) + ",": "bad_shape",
        csv_line(record(1)).replace('"Fitter"', 'Fit"ter'): "bad_shape",
        HEADER: "bad_integer",
        csv_line(record(1, absences="")): "bad_integer",
        csv_line({**record(1, absences=2**31), "empid": None}): "bad_integer",
        csv_line({**record(1), "empid": None}): "missing_key",
        csv_line(record(2)): "repeated_key",
        csv_line(record(1, absences=" +7 ")): None,
        csv_line(record(" 2")): None,
        csv_line(record("")): None,
    }
    write_delivery(tmp_path / "a.csv", *expected_faults)
    write_delivery(tmp_path / "b.csv", csv_line(record(2)).replace('"', ""))
    records_df = Deliveries(spark, str(tmp_path)).records
    invalid_df = records_df.filter("file_name = 'a.csv' AND line_text IS NOT NULL")
    assert (
        dict.fromkeys(expected_faults)
        | dict(collect_sorted_rows(invalid_df, "line_text", "fault"))
        == expected_faults
    )
    assert collect_sorted_rows(records_df.filter("fault IS NULL"), "empid") == [
        ("",),
        (" 2",),
        ("1",),
    ]
    assert collect_sorted_rows(records_df.filter("file_name = 'b.csv'"), "fault") == [
        ("repeated_key",)
    ]


def test_skips_one_header_line_per_file_regardless_of_input_splits(spark, tmp_path):
    def make_csv_lines(prefix: str, count: int) -> list[str]:
        return [csv_line(record(f"{prefix}{i}")) for i in range(count)]

    write_delivery(
        tmp_path / "large 1+1%.csv",
        *make_csv_lines("a", 400),
        header=csv_line(record("header")),
    )
    write_delivery(
        tmp_path / "site" / "windows.csv", *make_csv_lines("b", 3), ending="\r\n"
    )
    write_delivery(tmp_path / "file_name=parts.csv" / "0", *make_csv_lines("c", 2))
    write_delivery(tmp_path / "file_name=parts.csv" / "1", *make_csv_lines("d", 2))
    write_delivery(tmp_path / "empty.csv", header="\ufeff" + HEADER)
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress("\n".join(make_csv_lines("e", 6)).encode())
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        deliveries = Deliveries(spark, str(tmp_path))
    assert collect_sorted_rows(
        deliveries.records.groupBy("file_name", "fault").count()
    ) == [
        ("large 1+1%.csv", None, 400),
        ("packed.csv.gz", None, 5),
        ("parts.csv", None, 4),
        ("site/windows.csv", None, 3),
    ]
    assert ("empty.csv",) in collect_sorted_rows(deliveries.files)
