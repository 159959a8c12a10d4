"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
import re
import string

import duckdb
from pyspark.sql import DataFrame

from rosterworks.crosscheck import SqlStatementRegistry
from tests.support import assert_same_rows, frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "Ünï cödé 😀 ÄB\r\nnul\0l",
    "the same",
    "the same",
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return frame(spark, enumerate(texts), "doc_id long, text string")


def random_words(seed: int, length: int, vocab_size: int = 100_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def fuzz_texts(seed: int, fragments, count: int, fragment_limit: int) -> list[str]:
    """Generate texts from random fragments to exercise unanticipated edge cases."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
        for _ in range(count)
    ]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_sorted_by_id(result: DataFrame) -> list:
    return sorted(result.collect(), key=lambda row: row.doc_id)


def plan_of(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def assert_matches_statement(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the result matches the named DuckDB statement on the columns it returns."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(SqlStatementRegistry()[name])
        assert_same_rows(result.select(expected.columns).collect(), expected.fetchall())
