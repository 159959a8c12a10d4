"""Test token budgets and document selection against hand-computed and reference results."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rosterworks.llm import corpus, queries
from rosterworks.llm.mixing import MixtureLevel, Mixture
from tests.llm.support import EDGE_CASE_TEXTS, documents, plan_of, split_words
from tests.support import LARGE_CLUSTER_SETTINGS, frame, collect_sorted_rows, settings

LEAF_SCHEMA = (
    "doc_id long, text string, domain string, lang string, source string, tokens long"
)
LEVEL_COLUMNS = ("level_1", "level_2", "level_3")


def make_mixture(spark, rows, weights, **options) -> Mixture:
    levels = [MixtureLevel(name, weights) for name in ("domain", "lang", "source")]
    df = frame(spark, [(n, None, *row) for n, row in enumerate(rows)], LEAF_SCHEMA)
    return Mixture(df, levels, tokens=F.col("tokens"), **options)


def reference_allocation(
    capacities: dict, weights: dict, budget: float, path: tuple = ()
) -> dict:
    if path in capacities:
        return {path: budget}
    pending, shares = Counter(), {}
    for leaf, capacity in capacities.items():
        if leaf[: len(path)] == path:
            pending[leaf[len(path)]] += capacity
    while pending:
        rate = (budget - sum(shares.values())) / sum(
            weights.get(name, 1) for name in pending
        )
        quotas = {name: rate * weights.get(name, 1) for name in pending}
        capped = [name for name in pending if pending[name] <= quotas[name]]
        shares |= {
            name: min(quotas[name], pending.pop(name))
            for name in capped or list(pending)
        }
    child_allocations = [
        reference_allocation(capacities, weights, share, (*path, name))
        for name, share in shares.items()
    ]
    return {
        leaf: share
        for allocation in child_allocations
        for leaf, share in allocation.items()
    }


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    rows = [
        ("books", "de", "few", 20),
        ("books", "en", "many", 900),
        ("books", "en", "some", 30),
        ("web", "en", "crawl", 900),
    ]
    budgets_df = make_mixture(
        spark, rows, {"web": 3, "books": 2}, total_tokens=1000
    ).budgets()
    assert [
        budget
        for *_, budget in collect_sorted_rows(budgets_df, *LEVEL_COLUMNS, "budget")
    ] == [20, 350, 30, 600]


def test_random_tree_with_skewed_source_matches_reference(spark):
    rng = random.Random(0)
    weights = {"a": 5, "b": 0.5, "x": 3, "s1": 4}
    labels = (["a", "b", "c", None], ["x", "y", None], ["s1", "s2", "s3", "s4"])
    rows = [(*map(rng.choice, labels), rng.randint(1, 50)) for _ in range(1500)]
    rows += [("b", "x", "hot", rng.randint(1, 50)) for _ in range(3000)]
    leaf_tokens = Counter()
    for *leaf, tokens in rows:
        leaf_tokens[tuple(leaf)] += tokens
    expected = reference_allocation(
        {leaf: 3 * n for leaf, n in leaf_tokens.items()}, weights, 70_000
    )
    with settings(spark, LARGE_CLUSTER_SETTINGS):
        mixture = make_mixture(
            spark, rows, weights, total_tokens=70_000, max_epochs=3, seed=7
        )
        selected = {(row.doc_id, row.epoch) for row in mixture.documents().collect()}
    budgets = {
        tuple(leaf): budget
        for *leaf, budget in collect_sorted_rows(
            mixture.budgets(), *LEVEL_COLUMNS, "budget"
        )
    }
    assert budgets == pytest.approx(expected, abs=0.501)

    epochs_df = spark.range(len(rows)).selectExpr(
        "id", "explode(sequence(0L, 2L)) AS epoch"
    )
    running_totals = defaultdict(int)
    expected_selected = set()
    for doc_id, epoch in epochs_df.orderBy(
        "epoch", F.xxhash64(F.lit(7), "epoch", "id")
    ).collect():
        *leaf, tokens = rows[doc_id]
        if running_totals[tuple(leaf)] + tokens / 2 <= budgets[tuple(leaf)]:
            expected_selected.add((doc_id, epoch))
        running_totals[tuple(leaf)] += tokens
    assert selected == expected_selected and {epoch for _, epoch in selected} == {
        0,
        1,
        2,
    }


def test_zero_weight_source_is_excluded_even_when_budget_is_unmet(spark):
    rows = [("web", "en", "spam", 50), ("web", "en", "news", 10)]
    mixture = make_mixture(
        spark, rows, {"spam": 0, "absent": 9}, total_tokens=1000, max_epochs=2
    )
    assert collect_sorted_rows(mixture.documents(), "source", "epoch") == [
        ("news", 0),
        ("news", 1),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    df = documents(spark, [*EDGE_CASE_TEXTS, "long " * 300_000])
    df = df.union(df).selectExpr(
        "nullif(doc_id, 3) AS doc_id", "text", "'x' epoch", "1 key"
    )
    levels = [MixtureLevel(F.lit(None)), MixtureLevel("key")]
    selected_df = Mixture(df, levels).documents()
    assert selected_df.columns == [
        "doc_id",
        "text",
        "key",
        "epoch",
        "epoch_order",
        "n_tokens",
    ]
    assert collect_sorted_rows(selected_df, "doc_id", "epoch") == [
        (n, 0) for n in (None, 4, 5, 6, 7) for _ in "ab"
    ]
    assert Mixture(df.where("false"), levels).documents().collect() == []


def test_training_mixture_query_matches_weights_without_python_udfs(spark, sample_dir):
    selected_df = queries.training_mixture(spark, sample_dir)
    assert not any(
        node in plan_of(selected_df)
        for node in ("Python", "Arrow", "Pandas", "NestedLoop")
    )
    texts = dict(
        corpus.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    tokens = Counter()
    for row in selected_df.collect():
        assert row.n_tokens == len(split_words(texts[row.doc_id]))
        tokens[row.source] += row.n_tokens
    assert tokens.total() == pytest.approx(
        sum(len(split_words(t)) for t in texts.values()), rel=0.03
    )
    for domain, sources in corpus.DOMAIN_SOURCES.items():
        share = sum(tokens[source] for source in sources) / tokens.total()
        assert share == pytest.approx(corpus.DOMAIN_WEIGHTS[domain], abs=0.02)
