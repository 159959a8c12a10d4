"""Tests for archive round trips and conformance to the WARC and seekable Zstandard formats."""

import io
import struct
from datetime import datetime

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from rosterworks.llm import queries, warc_records
from rosterworks.llm.warc import WarcArchive
from tests.llm.support import assert_matches_statement, random_words
from tests.support import LARGE_CLUSTER_SETTINGS, frame, collect_sorted_rows, settings

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2025, 1, 1, 12)


def write_archive(spark, archive_dir, pages, **options) -> WarcArchive:
    archive = WarcArchive(spark, str(archive_dir))
    archive.write(frame(spark, pages, PAGES_SCHEMA), NOON, **options)
    return archive


def site(n_pages: int) -> list[tuple]:
    return [
        (n, f"https://example.org/{n}", " ".join(random_words(n, 200)))
        for n in range(n_pages)
    ]


def test_round_trip_with_heavily_duplicated_payload(spark, tmp_path):
    edge_case_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\né😀\0"
    duplicates = [(n, f"https://example.org/{n}", "not found") for n in range(100, 150)]
    pages = [
        *site(100),
        *duplicates,
        (-1, "https://example.org/é", edge_case_payload),
        (-2, "x:", "y" * 3_000_000),
    ]
    with settings(spark, LARGE_CLUSTER_SETTINGS):
        archive = write_archive(
            spark, tmp_path, pages, frame_bytes=5000, bundle_bytes=30_000
        )
        assert collect_sorted_rows(archive.pages()) == sorted(pages)
    revisits_df = archive.records().filter("record_type = 'revisit'")
    assert collect_sorted_rows(
        revisits_df, "page_id", "refers_to", "payload_bytes", "payload"
    ) == [(n, 149, 9, None) for n in range(100, 149)]
    assert archive.index().select("bundle").distinct().count() > 3


def test_bundle_is_single_zstandard_stream_with_seek_table(spark, tmp_path):
    archive = write_archive(spark, tmp_path, site(60), frame_bytes=5000)
    for bundle in (tmp_path / "bundles").iterdir():
        content = bundle.read_bytes()
        n_frames, _, magic = struct.unpack("<IBI", content[-9:])
        frame_sizes = list(struct.iter_unpack("<II", content[-9 - 8 * n_frames : -9]))
        reader = zstandard.ZstdDecompressor().stream_reader(
            io.BytesIO(content), read_across_frames=1
        )
        decompressed = reader.read()
        assert (
            magic == 0x8F92EAB1
            and n_frames > 1
            and len(decompressed) == sum(size for _, size in frame_sizes)
        )
        for entry in archive.index().filter(f"bundle = '{bundle.name}'").collect():
            start = sum(size for _, size in frame_sizes[: entry.frame]) + entry.offset
            record = decompressed[start : start + entry.length]
            assert record.startswith(b"WARC/1.1\r\n")
            assert b"WARC-Date: 2025-01-01T12:00:00Z" in record
            assert warc_records.decode(record)["record_id"] == entry.record_id


def test_record_lookup_skips_other_frames(spark, tmp_path):
    pages = site(60)
    archive = write_archive(spark, tmp_path, pages, frame_bytes=5000)
    entry = archive.index().filter("frame = 1").first()
    bundle = tmp_path / "bundles" / entry.bundle
    # Corrupt the first frame so that reading it fails.
    bundle.write_bytes(bytes(100) + bundle.read_bytes()[100:])
    rows = archive.records(
        frame(spark, [(entry.record_id,)], "record_id string")
    ).collect()
    assert [row.payload.decode() for row in rows] == [pages[entry.page_id][2]]
    with pytest.raises(PythonException):
        archive.records().collect()


def test_handles_nulls_duplicates_and_small_payloads(spark, tmp_path):
    pages = [
        (1, None, None),
        (2, "", ""),
        (None, "a b\r\nX: 1", "long"),
        *[(3, "u", "long")] * 2,
    ]
    columns = ("page_id", "url", "record_type", "refers_to")
    assert collect_sorted_rows(
        write_archive(spark, tmp_path / "all", pages).records(), *columns
    ) == [
        (None, "a%20b%0D%0AX:%201", "revisit", 3),
        (1, None, "revisit", 2),
        (2, None, "response", None),
        *[(3, "u", "response", None)] * 2,
    ]
    records_df = write_archive(
        spark, tmp_path / "large", pages, min_revisit_bytes=4
    ).records()
    assert records_df.filter("record_type = 'revisit'").count() == 1


def test_ignores_orphan_files_and_rejects_overwrite(spark, tmp_path):
    archive = write_archive(spark, tmp_path, site(3))
    (tmp_path / "bundles" / "of-a-lost-task.warc.zst").write_bytes(b"half")
    with pytest.raises(AnalysisException):
        write_archive(spark, tmp_path, site(1))
    assert archive.records().count() == 3


def test_handles_empty_input_and_column_name_conflicts(spark, tmp_path):
    assert write_archive(spark, tmp_path / "none", []).records().count() == 0
    pages_df = frame(
        spark,
        [(1, "u", "h", 7, 7, 7)],
        f"{PAGES_SCHEMA}, payload int, content int, refers_to int",
    )
    archive = WarcArchive(spark, str(tmp_path / "extra"))
    archive.write(pages_df, NOON)
    assert collect_sorted_rows(archive.pages()) == [(1, "u", "h")]


def test_query_on_sample_data(spark, sample_dir):
    assert_matches_statement(
        queries.archived_pages(spark, sample_dir), "archived_pages", sample_dir
    )
