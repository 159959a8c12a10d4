"""Test held-out language identification accuracy on sample data and synthetic languages."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterworks.llm import corpus, queries
from rosterworks.llm.language_id import (
    PENALTY,
    UNDETERMINED,
    LanguageIdentifier,
    train_svm,
)
from tests.llm.support import documents, collect_sorted_by_id, plan_of
from tests.support import frame, collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string"
# Related languages share most of their syllables.
SYLLABLES = {
    "da": "sk en er og hv øj",
    "sv": "sk en er och ä tt",
    "nl": "sk en er ij oe aa",
    "es": "la ra do que ñ ción",
    "pt": "la ra do que ão nh",
    "qq": "zu xi kw yo pu mb",
}


def generate_sentences(
    seed: int, per_language: int, num_words: int
) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (
            " ".join(
                "".join(rng.choices(syllables.split(), k=3)) for _ in range(num_words)
            ),
            language,
        )
        for language, syllables in SYLLABLES.items()
        for _ in range(per_language)
    ]


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [(None, "da"), ("12 34", "xx"), ("no label", None)]
    return frame(
        spark,
        [*generate_sentences(1, 80, 12), *invalid_rows, *[("sken", "sv")] * 300],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def identifier(training):
    return LanguageIdentifier.train(training, sample_per_language=60)


def test_svms_are_trained_only_between_and_within_families(identifier):
    assert identifier.families == (("da", "nl", "sv"), ("es", "pt"), ("qq",))
    assert len(identifier.machines) == 3 + 3 + 1


def test_distinguishes_related_languages(spark, identifier):
    result = identifier.predict(
        frame(spark, generate_sentences(2, 100, 10), LABELLED_SCHEMA)
    )
    rows = result.collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.99 * len(rows)
    assert all(0 <= row.lang_score <= 1 for row in rows) and "Exchange" not in plan_of(
        result
    )


def test_training_is_independent_of_row_order(training, identifier):
    retrained = LanguageIdentifier.train(
        training.orderBy(F.desc("text")).repartition(3), 60
    )
    assert all(
        (retrained.machines[key] == weights).all()
        for key, weights in identifier.machines.items()
    )


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, identifier):
    long_text = "laraño " * 2000 + "ZUXIKW " * 700_000
    texts = [
        None,
        "",
        " 12 + 3 😀",
        long_text,
        "Совсем другой язык, которого модель никогда не видела",
    ]
    rows = collect_sorted_by_id(
        identifier.predict(documents(spark, texts)).drop("text")
    )
    assert [tuple(row[1:]) for row in rows[:3]] == [(UNDETERMINED, 0)] * 3
    identified_df = identifier.keep_identified(documents(spark, texts))
    assert collect_sorted_rows(identified_df, "doc_id", "lang_pred") == [(3, "qq")]


@pytest.mark.parametrize(
    "rows, expected", [([], (UNDETERMINED, 0)), ([("ja", "de")], ("de", 1))]
)
def test_training_with_zero_or_one_language(spark, rows, expected):
    model = LanguageIdentifier.train(frame(spark, rows, LABELLED_SCHEMA))
    assert collect_sorted_rows(
        model.predict(documents(spark, ["hi"])), "lang_pred", "lang_score"
    ) == [expected]


def test_svm_converges_to_known_optimum():
    examples = [
        (np.array([feature]), np.array([value]))
        for feature, value in ((1, 0.1), (2, -0.5))
    ]
    optimum = [2 * PENALTY * x / (1 + 2 * PENALTY * x**2) for x in (0.1, -0.5)]
    non_support_vector = (np.array([1]), np.array([5.0]))
    assert train_svm([non_support_vector, *examples])[1:3] == pytest.approx(
        optimum, rel=0.02
    )


def test_predicted_languages_query_on_sample_data(spark, sample_dir):
    labels_df = corpus.read_documents(spark, sample_dir).select("doc_id", "lang")
    held_out_df = queries.predicted_languages(spark, sample_dir).filter("held_out")
    rows = held_out_df.join(labels_df, "doc_id").collect()
    assert len(rows) > 100 and sum(
        row.lang == row.lang_pred for row in rows
    ) >= 0.98 * len(rows)
