"""Tests for partitioning corpus documents across cores."""

import pytest
from pyspark.sql import functions as F

from rosterworks.llm import corpus
from tests.llm.support import EDGE_CASE_TEXTS, documents, plan_of
from tests.support import collect_sorted_rows


@pytest.fixture
def cores(spark) -> int:
    return spark.sparkContext.defaultParallelism


def test_single_row_group_is_repartitioned_across_all_cores(spark, tmp_path, cores):
    df = documents(spark, EDGE_CASE_TEXTS * 10 * cores)
    df.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    repartitioned_df = corpus.read_documents_repartitioned(spark, str(tmp_path))
    assert repartitioned_df.select(F.spark_partition_id()).distinct().count() == cores
    assert collect_sorted_rows(repartitioned_df) == collect_sorted_rows(df)


def test_multi_file_table_is_not_shuffled(spark, tmp_path, cores):
    df = documents(spark, EDGE_CASE_TEXTS * 10 * cores)
    df.repartition(cores).write.parquet(f"{tmp_path}/documents.parquet")
    assert "Exchange" not in plan_of(
        corpus.read_documents_repartitioned(spark, str(tmp_path))
    )


def test_empty_table_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus.read_documents_repartitioned(spark, str(tmp_path)).collect() == []
