"""Test signatures against exact similarity, and duplicate clusters against all-pairs comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rosterworks.llm import corpus, queries
from rosterworks.llm.near_duplicates import (
    DedupConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from rosterworks.llm.shingles import Shingles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    ascii_lower,
    random_words,
    fuzz_texts,
    split_words,
)
from tests.support import (
    LARGE_CLUSTER_SETTINGS,
    frame,
    collect_sorted_rows,
    settings,
    stages_run,
)


def weighted(text: str | None, length: int = 5) -> Counter:
    words = split_words(ascii_lower(text))
    return Counter(
        tuple(words[n : n + length]) for n in range(max(1, len(words) - length + 1))
    )


def probability_jaccard(x: Counter, y: Counter) -> float:
    pair_counts = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    return sum(
        count
        / sum(
            other_count * max(c / a, d / b)
            for (c, d), other_count in pair_counts.items()
        )
        for (a, b), count in pair_counts.items()
        if a and b
    )


def brute_force_clusters(texts) -> list[int]:
    shingles, labels = list(map(weighted, texts)), list(range(len(texts)))
    for (i, x), (j, y) in combinations(enumerate(shingles), 2):
        if labels[i] != labels[j] and not x.keys().isdisjoint(y.keys()):
            if probability_jaccard(x, y) >= 0.8 - 1e-9:
                min_label, max_label = sorted((labels[i], labels[j]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> str:
    words, rng = list(words), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_exact_similarity_and_upper_bound():
    texts = fuzz_texts(1, ["a ", "b ", "a b ", "C "], 40, 30)
    shingles = Shingles.of(pa.array(texts), 2)
    bounds = shingles.similarity_bounds()
    for i, j in combinations(range(len(texts)), 2):
        exact = probability_jaccard(weighted(texts[i], 2), weighted(texts[j], 2))
        assert shingles.similarity(i, j) == pytest.approx(exact)
        assert bounds[i, j] >= exact - 1e-12


@pytest.mark.parametrize(
    "texts", [("a a a a a a b c", "a b b b c d"), ("a", "a b"), ("a b", "c")]
)
def test_signatures_estimate_weighted_similarity(texts):
    size = 20_000
    exact = probability_jaccard(*[weighted(text, 1) for text in texts])
    left, right = Shingles.of(pa.array(texts), 1).signatures(size)
    assert abs(np.mean(left == right) - exact) <= 4 * math.sqrt(
        exact * (1 - exact) / size
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [" ".join(random_words(n, 3**n)) for n in range(9)]
    batched = Shingles.of(pa.array(texts), 5).signatures(125)
    unbatched = [Shingles.of(pa.array([text]), 5).signatures(125)[0] for text in texts]
    assert (batched == unbatched).all()


@pytest.mark.parametrize("block_texts", [256, 4])
def test_clusters_match_brute_force(spark, block_texts):
    source_words = random_words(1, 400)
    template = random_words(2, 120)
    prefix = random_words(3, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *[" ".join(source_words[start : start + 200]) for start in range(0, 200, 15)],
        *[apply_random_edits(template, n, 1 + n % 4) for n in range(60)],
        *[" ".join(prefix + random_words(100 + n, 20)) for n in range(40)],
        *[" ".join(random_words(4, 30))] * 60,
        *[apply_random_edits(random_words(5, 60_000), n, 300) for n in range(2)],
    ]
    random.Random(0).shuffle(texts)
    with settings(spark, LARGE_CLUSTER_SETTINGS):
        result = near_duplicate_classes(
            documents(spark, texts), DedupConfig(block_texts=block_texts)
        )
        assert [
            row.class_id for row in collect_sorted_by_id(result)
        ] == brute_force_clusters(texts)


def test_finds_duplicates_across_blocks_of_same_bucket(spark):
    prefix = random_words(1, 200)
    pairs = [prefix + random_words(10 + n // 2, 40) + [f"end{n}"] for n in range(60)]
    texts = [" ".join(words) for words in pairs]
    single_band_config = DedupConfig(bands=1, band_size=1, block_texts=3)
    buckets = single_band_config.buckets(pa.array(texts))["buckets"].to_pylist()
    assert max(Counter(map(tuple, buckets)).values()) > 30
    rows = collect_sorted_by_id(
        near_duplicate_classes(documents(spark, texts), single_band_config)
    )
    expected = [n - n % 2 if buckets[n] == buckets[n - n % 2] else n for n in range(60)]
    assert [row.class_id for row in rows] == expected


def test_star_shaped_cluster_avoids_all_pairs_comparison(spark):
    original = random_words(1, 600)
    config = DedupConfig(block_texts=16)
    texts = [
        *[apply_random_edits(original, n, 10) for n in range(1000)],
        " ".join(original),
    ]
    assert brute_force_clusters(texts[:20]) == list(range(20))
    with stages_run(spark) as stages:
        rows = near_duplicate_classes(documents(spark, texts), config).collect()
    assert {row.class_id for row in rows} == {0}
    assert max(shuffled for _, shuffled in stages) <= len(texts) * config.bands


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(random_words(seed, 104)[:length])
        for seed, length in ((1, 104), (1, 84), (2, 104), (2, 83))
    ]
    rows = collect_sorted_by_id(near_duplicate_classes(documents(spark, texts)))
    assert [row.class_id for row in rows] == [0, 0, 2, 3]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (2, "a b", 1),
        (2, "a b", 1),
        (5, "A  b", 2),
        (None, "a b", 3),
        (None, "c", 4),
        (7, None, 5),
    ]
    df = frame(spark, rows, "doc_id long, text string, node int").selectExpr(
        "*", "0 AS row"
    )
    assert collect_sorted_rows(drop_near_duplicates(df)) == [
        (None, "c", 4, 0),
        (2, "a b", 1, 0),
        (7, None, 5, 0),
    ]
    assert drop_near_duplicates(df.filter("false")).collect() == []


def test_duplicate_classes_query_on_sample_data(spark, sample_dir):
    texts = [
        row.text
        for row in collect_sorted_by_id(corpus.read_documents(spark, sample_dir))
    ]
    class_ids = [
        row.class_id
        for row in collect_sorted_by_id(queries.duplicate_classes(spark, sample_dir))
    ]
    assert class_ids == brute_force_clusters(texts) and len(set(class_ids)) < len(
        set(texts)
    )
