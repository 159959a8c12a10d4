"""Test suffix-array search against a brute-force comparison of all document and item offsets."""

import re
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rosterworks.llm import queries
from rosterworks.llm.decontamination import (
    MAX_CACHED_BLOCKS,
    BenchmarkSearch,
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from rosterworks.llm.storage import open_file
from rosterworks.llm.suffix_array import SuffixArray
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    documents,
    collect_sorted_by_id,
    ascii_lower,
    plan_of,
    random_words,
    fuzz_texts,
)
from tests.support import frame, collect_sorted_rows


def benchmark(spark, items):
    return frame(spark, items, "item_id long, text string")


def reference_contamination(
    text: str | None, items, window: int
) -> tuple[int, int, set]:
    def tokenize(raw_text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    words = tokenize(text)
    hit_positions = set()
    matches = set()
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        candidates = []
        for doc_start in range(len(words)):
            for item_start in range(len(item)):
                pairs = zip([*words[doc_start:], "."], [*item[item_start:], ","])
                length = next(
                    n for n, (left, right) in enumerate(pairs) if left != right
                )
                if length >= min(window, len(item)):
                    hit_positions.update(range(doc_start, doc_start + length))
                    candidates.append((-length, doc_start, item_start))
        if candidates:
            matches.add((str(item_id), -min(candidates)[0], *min(candidates)[1:]))
    return len(words), len(hit_positions), matches


def test_suffixes_are_sorted():
    rng = np.random.default_rng(0)
    repeated = rng.integers(0, 3, 200).tolist()
    symbols = [*repeated, 10, *[1] * 300, 11, 12, *repeated, 13]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert SuffixArray(np.array(symbols)).order.tolist() == expected


@pytest.mark.parametrize("window", [4, 10])
def test_contamination_matches_reference_implementation(spark, window):
    fragments = ["a ", "a ", "A, ", "a-", "b\n", "b ", "é ", "É_"]
    texts = [*EDGE_CASE_TEXTS, *fuzz_texts(1, fragments, 80, 50), "a " * 60]
    items = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *fuzz_texts(2, fragments, 25, 25), "a " * 30, texts[20]]
        )
    )
    result = find_contamination(
        documents(spark, texts), benchmark(spark, items), window
    )
    actual = [
        (r.n_words, r.n_hit, set(map(tuple, r.matches)))
        for r in collect_sorted_by_id(result)
    ]
    assert actual == [reference_contamination(text, items, window) for text in texts]
    assert "Exchange" not in plan_of(result)


@pytest.mark.parametrize("kept_blocks", [1, MAX_CACHED_BLOCKS])
def test_handles_long_texts_and_multi_block_benchmark(spark, kept_blocks):
    long_doc = random_words(1, 700_000)
    items = [(n, " ".join(random_words(10 + n, 100))) for n in range(7000)]
    items.append((-1, " ".join(long_doc[-3000:])))
    texts = [
        " ".join(long_doc),
        f"so {items[6999][1]}",
        " ".join(long_doc[-20:]),
        items[0][1],
    ]
    input_dfs = documents(spark, texts), benchmark(spark, items)
    result = find_contamination(*input_dfs, kept_blocks=kept_blocks)
    assert collect_sorted_rows(longest_matches(result)) == [
        ("-1", 2, 3000, 0, 697_000, 0),
        ("0", 1, 100, 3, 0, 0),
        ("6999", 1, 100, 1, 1, 0),
    ]


@pytest.mark.parametrize("kept_blocks, further_reads", [(1, 0), (0, 3)])
def test_cached_benchmark_is_read_once_per_task(tmp_path, kept_blocks, further_reads):
    pq.write_table(pa.table({"item_id": ["1"], "text": ["a leak"]}), tmp_path / "items")
    search = BenchmarkSearch([f"{tmp_path}/items"], 10, kept_blocks)
    with patch(
        "rosterworks.llm.decontamination.open_file", wraps=open_file
    ) as open_spy:
        hits = [
            search.findings(pa.array([text]))["n_hit"][0]
            for text in ("a leak", "a", "A LEAK")
        ]
    assert hits == [2, 0, 2] and open_spy.call_count == further_reads


def test_match_does_not_cross_document_boundaries(spark):
    words = random_words(1, 12)
    halves = [" ".join(words[:6]), " ".join(words[6:])]
    corpus_df = documents(spark, halves).coalesce(1)
    assert (
        drop_contaminated(corpus_df, benchmark(spark, [(1, " ".join(words))])).count()
        == 2
    )


def test_drop_contaminated_handles_edge_case_items_and_conflicting_columns(spark):
    corpus_df = documents(spark, ["clean", "a leak here", None]).selectExpr(
        "*", "7 AS n_hit", "8 AS row"
    )
    items_df = benchmark(
        spark, [(None, "LEAK"), (1, "leak here"), (1, "leak here"), (2, None)]
    )
    assert collect_sorted_rows(drop_contaminated(corpus_df, items_df)) == [
        (0, "clean", 7, 8),
        (2, None, 7, 8),
    ]
    contaminated_row = (
        find_contamination(corpus_df, items_df).filter("doc_id = 1").first()
    )
    assert list(map(tuple, contaminated_row.matches)) == [
        ("1", 2, 1, 0),
        (None, 1, 1, 0),
    ]
    assert drop_contaminated(corpus_df, items_df.filter("false")).count() == 3


def test_benchmark_overlap_query_on_sample_data(spark, sample_dir):
    result = queries.benchmark_overlap(spark, sample_dir)
    assert_matches_statement(result, "benchmark_overlap", sample_dir)
    assert result.filter("contaminated").count() > 0
