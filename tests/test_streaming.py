"""Tests that streaming matches batch results across micro-batch splits, restarts and replays."""

import os
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rosterworks.catalog import discover_queries
from rosterworks.crosscheck import SqlStatementRegistry
from rosterworks.schema import (
    LONG,
    RAW_ROSTER_SCHEMA,
    ROSTER_UPDATES_SCHEMA,
    make_schema,
)
from rosterworks.streaming.ingest import CsvIngest, stream_deliveries
from rosterworks.streaming.ledger import EditLedger
from tests import awkward
from tests.support import (
    arrow_table,
    assert_matches_sql,
    csv_line,
    edit,
    frame,
    record,
    collect_sorted_rows,
    write_delivery,
)

STREAMING_QUERIES = discover_queries(("streaming",))


def remove_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash right after the sink write."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_streaming_queries_resume_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, name
):
    updates = awkward.updates()
    random.Random(0).shuffle(updates)
    feed_dir = tmp_path / "roster_updates.parquet"
    job_dir = tmp_path / "job"
    feed_dir.mkdir()
    pq.write_table(
        arrow_table(awkward.roster(), RAW_ROSTER_SCHEMA),
        tmp_path / "raw_employees.parquet",
    )

    pq.write_table(
        arrow_table(updates[:500], ROSTER_UPDATES_SCHEMA), feed_dir / "first.parquet"
    )
    STREAMING_QUERIES[name](spark, str(tmp_path), str(job_dir))
    remove_last_commit(job_dir)
    pq.write_table(
        arrow_table(updates[500:], ROSTER_UPDATES_SCHEMA), feed_dir / "second.parquet"
    )
    result_df = STREAMING_QUERIES[name](spark, str(tmp_path), str(job_dir))

    assert_matches_sql(result_df, SqlStatementRegistry()[name], awkward_dir)


def test_ledger_deduplicates_against_relevant_batches_only(spark, tmp_path):
    def add_batch(batch_id: int, *updates: tuple[int, int]) -> list[int]:
        rows = [(update_id, date(2025, month, 1)) for update_id, month in updates]
        ledger = EditLedger(spark, str(tmp_path), make_schema(update_id=LONG))
        new_updates_df = ledger.add(
            frame(spark, rows, "update_id long, sent_on date"), f"batch-{batch_id}"
        )
        return [update_id for (update_id,) in collect_sorted_rows(new_updates_df)]

    assert add_batch(0, (1, 1), (1, 1)) == [1]
    assert add_batch(1) == []
    assert add_batch(2, (2, 3)) == add_batch(2, (2, 3)) == [2]
    assert add_batch(3, (1, 1), (3, 2)) == [3]

    # Corrupt January's batch to verify that it is not read for updates sent in March.
    for part_file in tmp_path.glob("data/00000000-*/*.parquet"):
        part_file.write_text("unreadable")
    assert add_batch(4, (2, 3), (4, 3)) == [4]


def corrupt_files(directories) -> int:
    """Corrupt the Parquet files in each directory so any read fails, and return the file count."""
    return sum(
        bool(part_file.write_text("unreadable"))
        for directory in directories
        for part_file in directory.glob("*.parquet")
    )


def test_exit_alerts_read_only_partitions_for_nearby_weeks(spark, tmp_path):
    def process_exits(*exit_dates: str) -> list[tuple]:
        exits = [
            edit(1, f"left {exit_date}", "2025-01-01", dateoftermination=exit_date)
            for exit_date in exit_dates
        ]
        pq.write_table(
            arrow_table(exits, ROSTER_UPDATES_SCHEMA),
            feed_dir / f"{exit_dates[0]}.parquet",
        )
        alerts_df = STREAMING_QUERIES["stream_team_exit_alerts"](
            spark, str(tmp_path), str(tmp_path / "job")
        )
        return collect_sorted_rows(alerts_df, "window_start", "exits")

    (feed_dir := tmp_path / "roster_updates.parquet").mkdir()
    pq.write_table(
        arrow_table([], RAW_ROSTER_SCHEMA), tmp_path / "raw_employees.parquet"
    )
    assert process_exits("2023-05-01", "2024-06-03", "2024-06-04") == []
    assert corrupt_files([min(tmp_path.glob("job/reports/data/*/part=*"))]) == 1
    assert process_exits("2024-06-30") == [(date(2024, 6, 3), 3)]


def test_each_landing_file_is_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job_dir = tmp_path / "job"

    def run_ingest() -> CsvIngest:
        job = CsvIngest(spark, str(job_dir))
        job.catch_up(stream_deliveries(spark, str(landing_dir), max_bytes_per_batch=1))
        return job

    write_delivery(landing_dir / "a.csv", csv_line(record(1)), "", csv_line(record(1)))
    write_delivery(
        landing_dir / "b.csv", csv_line(record(2, department=" Lab ")), "cut,off"
    )
    run_ingest()
    remove_last_commit(job_dir)
    write_delivery(
        landing_dir / "dated last year.csv", csv_line(record(3, department=None))
    )
    os.utime(
        landing_dir / "dated last year.csv",
        (0, (landing_dir / "a.csv").stat().st_mtime - 4e7),
    )
    job = run_ingest()

    assert collect_sorted_rows(job.read(), "file_name", "empid", "department") == [
        ("a.csv", "1", "Assembly"),
        ("a.csv", "1", "Assembly"),
        ("b.csv", "2", "Lab"),
        ("dated last year.csv", "3", "Unknown"),
    ]
    assert collect_sorted_rows(job.read_quarantine()) == [
        ("a.csv", "", "bad_shape"),
        ("b.csv", "cut,off", "bad_shape"),
    ]


def test_running_job_ingests_new_files_and_preserves_session_config(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    original_conf = spark.conf.getAll
    job = CsvIngest(spark, str(tmp_path / "job"))
    query = job.follow(
        stream_deliveries(spark, str(tmp_path / "landing")), every="1 second"
    )
    try:
        write_delivery(tmp_path / "a.csv", csv_line(record(1)))
        (tmp_path / "a.csv").rename(tmp_path / "landing" / "a.csv")
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().count() == 1
    assert spark.conf.getAll == original_conf
