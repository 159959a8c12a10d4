"""End-to-end tests of the corpus pipeline on the sample data with injected test documents."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rosterworks.llm import corpus
from rosterworks.llm.storage import stored
from tests.support import frame, collect_sorted_rows


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    sample_df = corpus.read_documents(spark, sample_dir)
    words = (
        sample_df.filter("lang = 'en' AND n_chars > 3000")
        .orderBy("doc_id")
        .first()
        .text.split()
    )
    new_text = " ".join(words[::-1])
    other_text = " ".join(words[::-2])
    benchmark_text = corpus.read_benchmark(spark, sample_dir).first().text
    injected = {
        -6: new_text,
        -5: new_text,
        -4: f"{new_text} more",
        -3: f"{other_text} {benchmark_text}",
        -2: "1 2",
        -1: None,
    }
    rows = [(doc_id, text, None, "src1", 0) for doc_id, text in injected.items()]
    docs_df, id_counts_by_stage = (
        sample_df.union(frame(spark, rows, sample_df.schema)),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == sample_df.dtypes
        docs_df = stored(stage(spark, docs_df, sample_dir))
        id_counts_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        )

    identified, deduplicated, decontaminated, mixed, sharded = (
        id_counts_by_stage.values()
    )
    assert (
        set(injected) - set(identified) == {-2, -1}
        and len(identified) >= sample_df.count()
    )
    assert set(injected) & set(deduplicated) == {-6, -3}
    assert set(injected) & set(decontaminated) == {-6} and len(
        decontaminated
    ) > 0.9 * len(deduplicated)
    assert set(mixed) < set(decontaminated) and max(mixed.values()) == corpus.MAX_EPOCHS
    assert sharded == mixed and docs_df.filter("lang IS NULL").isEmpty()
    sizes_df = (
        docs_df.selectExpr("shard", "octet_length(text) + 1 AS size")
        .groupBy("shard")
        .sum("size")
    )
    loads = [load for _, load in sizes_df.collect()]
    assert len(loads) == corpus.SHARDS and max(loads) - min(loads) < 100


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", {None, 3, 4, 5}),
        ("near_dedup", {None, 1, 3, 5}),
        ("decontamination", {None, 1, 2, 3, 4, 5}),
        ("mixing", {None, 3, 4, 5}),
        ("sharding", {None, 1, 2, 3, 4, 5}),
    ],
)
def test_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, sample_dir, name, kept
):
    rows = [
        (None, "no id", None, None),
        (1, None, "en", "src0"),
        (2, "", None, "src0"),
        *[(doc_id, "the same", "en", None) for doc_id in (3, 3, 4)],
        (5, "very long " * 500_000, "en", "src9"),
    ]
    conflicting_columns = (
        "row",
        "node",
        "lang_pred",
        "n_hit",
        "epoch",
        "n_tokens",
        "group",
        "a.b",
    )
    docs_df = frame(spark, rows, "doc_id long, text string, lang string, source string")
    docs_df = docs_df.withColumns(
        {column: F.lit(column) for column in conflicting_columns}
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs_df, sample_dir).drop(
        "shard", "slot"
    )
    assert result.dtypes == docs_df.dtypes
    assert set(collect_sorted_rows(result.drop("text", "lang", "source"))) == {
        (n, *conflicting_columns) for n in kept
    }


def test_empty_corpus_produces_empty_training_set(spark, sample_dir, tmp_path):
    for table in ("documents", "benchmark"):
        empty_df = spark.read.parquet(f"{sample_dir}/{table}.parquet").filter("false")
        empty_df.write.parquet(f"{tmp_path}/{table}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns[-2:] == ["shard", "slot"] and result.isEmpty()
