"""Contract tests for column-adding operators: passthrough columns, edge cases and empty input."""

import pytest
from pyspark.sql import functions as F

from rosterworks.llm.decontamination import find_contamination
from rosterworks.llm.language_id import LanguageIdentifier
from rosterworks.llm.language_model import KneserNeyModel
from rosterworks.llm.personal_data import find_personal_data
from rosterworks.llm.quality_rules import judge_quality
from rosterworks.llm.token_counts import count_tokens, default_sections
from rosterworks.sources.scratch import scratch_folder
from tests.llm.support import EDGE_CASE_TEXTS, documents


def scored(table):
    return KneserNeyModel.train(
        table, scratch_folder(table.sparkSession, "model")
    ).score(table)


OPERATORS = {
    "personal_data": find_personal_data,
    "quality": judge_quality,
    "tokens": lambda table: count_tokens(table, default_sections()),
    "scores": scored,
    "leaks": lambda table: find_contamination(
        table, table.withColumn("item_id", F.col("doc_id"))
    ),
    "language": lambda table: LanguageIdentifier.train(table).predict(table),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_overwrites_conflicting_columns_and_preserves_others(spark, operator):
    # The last text is deliberately invalid UTF-8.
    invalid_df = spark.sql(
        "SELECT CAST(NULL AS LONG) AS doc_id, CAST(X'61FF62' AS STRING) AS text"
    )
    base_df = documents(spark, EDGE_CASE_TEXTS).union(invalid_df)
    base_df = (
        base_df.union(base_df)
        .withColumn("lang", F.expr("if(doc_id < 5, 'de', 'en')"))
        .coalesce(2)
    )
    expected = operator(base_df)
    added_cols = expected.columns[len(base_df.columns) :]
    passthrough_cols = {
        name: F.create_map(F.lit(1), F.lit(2))
        for name in ("fields", "row", "a.b", "draw")
    }
    wide_df = base_df.withColumns(
        passthrough_cols | dict.fromkeys(added_cols, F.lit("old"))
    )

    result = operator(wide_df)
    rows = [row.asDict() for row in result.collect()]
    assert (
        result.columns == wide_df.columns and len(rows) == 16 and rows[:8] == rows[8:]
    )
    assert rows == [
        row.asDict() | dict.fromkeys(passthrough_cols, {1: 2})
        for row in expected.collect()
    ]
    assert operator(wide_df.filter("false")).collect() == []
