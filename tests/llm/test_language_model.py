"""Test the persisted Kneser-Ney model against a recursive pure-Python reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from rosterworks.llm import corpus, queries
from rosterworks.llm.arrays import mix64
from rosterworks.llm.hash_arrays import HashArrays, MappedArrays
from rosterworks.llm.language_model import FALLBACK_DISCOUNTS, KneserNeyModel
from rosterworks.llm.ngrams import NGrams
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    ascii_lower,
    plan_of,
    split_words,
)

START, END = " start", " end"


def tokenize(text: str | None) -> list[str]:
    return [*split_words(ascii_lower(text)), END]


class ReferenceLanguageModel:
    def __init__(self, texts, order: int):
        self.order, self.levels = order, []
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.words = {ngram[-1] for ngram in counts}
        for _ in range(order):
            discounts = self.discounts(counts)
            contexts = defaultdict(lambda: [0, 0])
            for ngram, count in counts.items():
                contexts[ngram[:-1]][0] += count
                contexts[ngram[:-1]][1] += discounts[min(count, 3)]
            self.levels.insert(0, (counts, discounts, contexts))
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def discounts(counts: Counter) -> list[float]:
        n = Counter(counts.values())
        if n[1] and n[2] and n[3]:
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, *FALLBACK_DISCOUNTS]

    def ngrams(self, text: str | None) -> list[tuple]:
        padded = [START] * (self.order - 1) + tokenize(text)
        return list(zip(*[padded[shift:] for shift in range(self.order)]))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        counts, discounts, contexts = self.levels[len(ngram) - 1]
        backoff_prob = self.probability(ngram[1:])
        if ngram[:-1] not in contexts:
            return backoff_prob
        total, discount_mass = contexts[ngram[:-1]]
        return (
            counts[ngram]
            - discounts[min(counts[ngram], 3)]
            + discount_mass * backoff_prob
        ) / total

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))


def zipf_texts(seed: int, count: int, length: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(length))
        for _ in range(count)
    ]


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceLanguageModel(zipf_texts(1, 50, 30), 3)
    for context in [
        (START, START),
        (START, "w1"),
        ("w1", "w2"),
        ("new", "w1"),
        ("w1", "new"),
    ]:
        probabilities = [
            model.probability((*context, word)) for word in [*model.words, "new"]
        ]
        assert sum(probabilities) == pytest.approx(1)


@pytest.mark.parametrize("order, fan_out", [(1, 2), (3, 3), (5, 100)])
def test_scores_match_reference_model(spark, tmp_path, order, fan_out):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *zipf_texts(1, 200, 40),
        *["w1 w2 w1"] * 100,
        *zipf_texts(2, 1, 70_000),
    ]
    eval_texts = [
        *train_texts[:20],
        train_texts[-1],
        *zipf_texts(3, 20, 40),
        "never seen",
    ]
    model = KneserNeyModel.train(
        documents(spark, train_texts), str(tmp_path), order, 9000, fan_out
    )
    assert KneserNeyModel.load(spark, str(tmp_path)) == model
    result = model.score(documents(spark, eval_texts))
    rows = collect_sorted_by_id(result.drop("text"))
    reference = ReferenceLanguageModel(train_texts, order)
    assert [row.score for row in rows] == pytest.approx(
        list(map(reference.score, eval_texts))
    )
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in rows
    )
    assert (rows[0].n_tokens, rows[-1].n_tokens, rows[-1].n_known) == (1, 3, 1)
    assert model.discounts(order) != FALLBACK_DISCOUNTS and "Exchange" not in plan_of(
        result
    )


@pytest.mark.parametrize("training", [[], [None], ["a a a a a a a a a a a a"]])
def test_handles_insufficient_training_data_and_empty_shards(spark, tmp_path, training):
    model = KneserNeyModel.train(
        documents(spark, training), str(tmp_path), tokens_per_shard=1
    )
    eval_texts = [None, "a", "a b a a"]
    scores = [
        row.score
        for row in collect_sorted_by_id(model.score(documents(spark, eval_texts)))
    ]
    assert scores == pytest.approx(
        list(map(ReferenceLanguageModel(training, 3).score, eval_texts))
    )
    with pytest.raises(FileExistsError):
        KneserNeyModel.train(documents(spark, training), str(tmp_path))


def test_blocks_preserve_large_ids_and_counts():
    rng = np.random.default_rng(0)
    ngrams = NGrams.summed([NGrams(*rng.integers(0, 2**40, (2, 3, 5000), np.uint64))])
    blocks = ngrams.to_blocks(HashArrays("unused", 7, 3))
    total = NGrams.total(NGrams.from_blocks([blocks] * 400, 3, 3), 3, 3)
    assert (total.words == ngrams.words).all() and (
        total.counts == 400 * ngrams.counts
    ).all()


@pytest.mark.parametrize("is_wide", [False, True])
def test_hash_arrays_are_memory_mapped_without_copying(tmp_path, is_wide):
    table = HashArrays(str(tmp_path), 3, 2, is_wide)
    numbers = np.arange(600_000, dtype=np.uint64)
    hashes = mix64(numbers)
    counts = np.array([numbers + 1, numbers % 3])
    for shard, indices in table.by_shard(hashes[:500_000]):
        table.write_shard(shard, hashes[indices], counts[:, indices])
    counts[:, 500_000:] = 0
    assert (MappedArrays(table).find(hashes) == counts).all()
    assert not any(
        array.flags.owndata or array.flags.writeable for array in table.map_shard(0)
    )


def test_language_model_scores_query_on_sample_data(spark, sample_dir):
    texts = dict(
        corpus.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    train_texts = {
        n: text for n, text in texts.items() if zlib.crc32(str(n).encode()) % 10
    }
    reference = ReferenceLanguageModel(train_texts.values(), 3)
    counts = Counter(token for text in train_texts.values() for token in tokenize(text))
    total = counts.total()
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        freqs = [counts[token] for token in tokenize(texts[row.doc_id])]
        unigram_score = sum(
            math.log10((c + 0.1) / (total + 0.1 * (len(counts) + 1))) for c in freqs
        )
        assert row[1:5] == (
            row.doc_id not in train_texts,
            len(freqs),
            sum(map(bool, freqs)),
            total,
        )
        assert row[5:7] == pytest.approx(
            (unigram_score, reference.score(texts[row.doc_id]))
        )
