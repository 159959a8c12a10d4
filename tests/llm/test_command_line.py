"""Tests for running corpus queries from the command line."""

from rosterworks.llm import corpus
from rosterworks.llm.__main__ import main
from rosterworks.llm.warc import WarcArchive
from tests.support import collect_sorted_rows


def test_query_writes_output_and_persists_archive(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    archive_dir = str(tmp_path / "web archive")
    main(
        [
            "archived_pages",
            "--data",
            sample_dir,
            "--output",
            output_dir,
            "--location",
            archive_dir,
        ],
        spark,
    )
    pages_df = corpus.read_pages(spark, sample_dir)
    assert spark.read.parquet(output_dir).count() == pages_df.count()
    assert collect_sorted_rows(
        WarcArchive(spark, archive_dir).pages()
    ) == collect_sorted_rows(pages_df)
