"""Test k-anonymized exports and the erasure of deleted records. All personal data is synthetic."""

import gzip
import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rosterworks.crosscheck import SqlStatementRegistry
from rosterworks.operators.constraints import ConstraintError
from rosterworks.privacy import queries
from rosterworks.privacy.anonymity import (
    SUPPRESSED,
    MEASURES,
    QUASI_IDENTIFIERS,
    anonymize,
    publish_anonymized,
)
from rosterworks.privacy.erasure import DATASETS, PersonnelRecords, _deduplicate_updates
from rosterworks.schema import ROSTER_DATE, ROSTER_UPDATES_SCHEMA
from rosterworks.sources.files import SUPERSEDED, Folder
from tests.support import (
    edit,
    employees,
    frame,
    record,
    collect_sorted_rows,
    run_sql,
    stages_run,
)

ORIGINALS_SQL = f"""SELECT empid, {", ".join(QUASI_IDENTIFIERS[:4])}, year(date_of_hire)::TEXT,
    {", ".join(MEASURES)} FROM ({SqlStatementRegistry()["employees"]})"""


def anonymity_group_sizes(rows) -> dict[tuple, int]:
    ids_by_group = defaultdict(set)
    for row in rows:
        ids_by_group[tuple(row[1:6])].add(row[0].strip(" "))
    return {
        quasi_identifiers: len(ids) for quasi_identifiers, ids in ids_by_group.items()
    }


def test_export_is_k_anonymous_with_bounded_suppression(spark, any_data_dir, tmp_path):
    rows = collect_sorted_rows(
        queries.anonymized_export(spark, any_data_dir, location=str(tmp_path))
    )
    originals = sorted(run_sql(ORIGINALS_SQL, any_data_dir)[1])
    assert [(row[0], *row[6:]) for row in rows] == [
        (row[0], *row[6:]) for row in originals
    ]
    changed_cells = [
        new for pair in zip(rows, originals) for new, old in zip(*pair) if new != old
    ]
    group_sizes = anonymity_group_sizes(originals)
    assert min(anonymity_group_sizes(rows).values()) >= 5 and set(changed_cells) == {
        SUPPRESSED
    }
    assert len(rows) < 5000 or len(changed_cells) <= 2 * sum(
        group_sizes[row[1:6]] < 5 for row in originals
    )
    headers = {
        part.read_text().partition("\n")[0]
        for part in tmp_path.glob("anonymized/*.csv")
    }
    assert headers == {",".join(QUASI_IDENTIFIERS + MEASURES)}


@pytest.mark.parametrize("crowd, fully_hidden", [(1, 3), (4, 6), (20, 5)])
def test_outlier_is_anonymized_with_minimal_suppression(spark, crowd, fully_hidden):
    outlier = {
        "department": "Lab",
        "position": None,
        "sex": "M",
        "racedesc": "",
        "dateofhire": None,
    }
    records = [
        record("x", **outlier),
        record(" x", **outlier),
        *map(record, range(crowd)),
    ]
    rows = collect_sorted_rows(
        anonymize(employees(spark, records), k=3).drop("employee_id")
    )
    assert sum(set(row[1:6]) == {SUPPRESSED} for row in rows) == fully_hidden
    assert min(anonymity_group_sizes(rows).values()) >= min(3, crowd + 1)
    random.Random(0).shuffle(records)
    assert (
        collect_sorted_rows(
            anonymize(employees(spark, records), k=3).drop("employee_id")
        )
        == rows
    )


def test_publish_rejects_groups_smaller_than_k(spark, tmp_path):
    anonymized_df = anonymize(employees(spark, [record(1), record(2)]), k=2)
    with pytest.raises(ConstraintError):
        publish_anonymized(anonymized_df, str(tmp_path / "out"), k=3)
    assert not (tmp_path / "out").exists()


@pytest.fixture
def records(spark, tmp_path) -> PersonnelRecords:
    deleted_employee = {"employee_name": "Gone, Ida", "department": "Gone"}
    raw_records = [
        record("7", **deleted_employee),
        record(" 7", termreason='a\n"b"'),
        record("back"),
        record(""),
    ]
    updates = [
        *[edit(1, "7", "2025-01-02", salary="1", **deleted_employee)] * 2,
        edit(2, "7", "2025-01-03", change_type="delete"),
        edit(3, "back", "2025-01-03", change_type="delete"),
        edit(4, "back", "2025-01-04"),
    ]
    personnel_records = PersonnelRecords(spark, str(tmp_path))
    personnel_records.store(
        frame(spark, raw_records),
        frame(spark, updates, ROSTER_UPDATES_SCHEMA),
        ROSTER_DATE,
    )
    return personnel_records


def folder_contains_text(folder: Path, substring: str) -> bool:
    parquet_texts = [
        str(pq.ParquetFile(part).read().to_pylist())
        for part in folder.rglob("*.parquet")
    ]
    csv_texts = [part.read_text() for part in folder.rglob("*.csv")]
    gzip_texts = [
        gzip.decompress(part.read_bytes()).decode() for part in folder.rglob("*.csv.gz")
    ]
    return any(substring in text for text in parquet_texts + csv_texts + gzip_texts)


def test_purge_erases_only_deleted_records_and_is_idempotent(records, tmp_path):
    rows_before = {name: collect_sorted_rows(records.read(name)) for name in DATASETS}
    assert folder_contains_text(tmp_path, "Gone")
    assert records.purge() == {"wide": 1, "fact": 1, "raw": 1, "history": 2, "log": 2}
    assert not folder_contains_text(tmp_path, "Gone")
    assert all(
        set(collect_sorted_rows(records.read(name))) < set(rows_before[name])
        for name in DATASETS
    )
    files = set(tmp_path.rglob("*"))
    assert set(records.purge().values()) == {0} and set(tmp_path.rglob("*")) == files


@pytest.mark.parametrize("moves_before_stop", [2, 5, 14])
def test_purge_resumes_after_interrupted_directory_swap(
    spark, records, tmp_path, monkeypatch, moves_before_stop
):
    moves = []

    def move_or_fail(folder, target, original_move=Folder.move_to):
        if len(moves) == moves_before_stop:
            raise OSError("the job is stopped")
        moves.append(original_move(folder, target))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", move_or_fail)
        records.purge()
    PersonnelRecords(spark, str(tmp_path)).purge()
    assert not folder_contains_text(tmp_path, "Gone")
    assert [records.read(name).count() for name in DATASETS] == [3, 3, 3, 4, 2]


def test_purge_reports_but_keeps_superseded_files_from_earlier_run(
    spark, records, tmp_path
):
    next(tmp_path.glob("_BEGUN-*")).rename(tmp_path / "_BEGUN-another-application")
    with pytest.raises(ConstraintError, match=SUPERSEDED):
        PersonnelRecords(spark, str(tmp_path)).purge()
    assert [
        folder_contains_text(tmp_path / name, "Gone")
        for name in (*DATASETS, SUPERSEDED)
    ] == [0] * 5 + [1]


def test_datasets_are_compressed_before_and_after_purge(records, tmp_path):
    def get_compression_formats() -> set[str]:
        footers = filter(
            lambda f: f.num_rows, map(pq.read_metadata, tmp_path.rglob("*.parquet"))
        )
        codecs = {footer.row_group(0).column(0).compression for footer in footers}
        return codecs | {part.suffix for part in tmp_path.glob("wide/part-*")}

    assert get_compression_formats() == {"ZSTD", ".gz"} and folder_contains_text(
        tmp_path / "wide", "Gone"
    )
    records.purge()
    assert get_compression_formats() == {"ZSTD", ".gz"} and not folder_contains_text(
        tmp_path / "wide", "Gone"
    )


def test_deduplicate_updates_shuffles_only_duplicates(spark):
    updates = [edit(number, number, "2025-01-02") for number in range(50)]
    deduplicated_df = _deduplicate_updates(
        frame(spark, updates + updates[:2], ROSTER_UPDATES_SCHEMA)
    )
    with stages_run(spark) as stages:
        assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
            frame(spark, updates, ROSTER_UPDATES_SCHEMA)
        )
    assert sum(shuffled_rows for _, shuffled_rows in stages) <= 4
