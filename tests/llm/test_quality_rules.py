"""Test quality metrics against a Python reference, and each rule on a text that violates it."""

from collections import Counter

from rosterworks.llm import corpus, queries
from rosterworks.llm.columns import WORD_PATTERN
from rosterworks.llm.quality_rules import DEFAULT_RULES, QualityRule, judge_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    documents,
    collect_sorted_by_id,
    plan_of,
    random_words,
    fuzz_texts,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def by_hand(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    fragments = [
        "a ",
        "b ",
        "A ",
        "a",
        "\n",
        "\r\n",
        "\t",
        "\v",
        " ",
        "\x85",
        "#",
        "<é>",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts(1, fragments, 600, 40),
        " ".join(random_words(1, 150_000, 70)),
        "a " * 50_000,
    ]
    rows = collect_sorted_by_id(judge_quality(documents(spark, texts)).drop("text"))
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == list(
        map(by_hand, texts)
    )
    assert [row.failed_rules for row in rows[:3]] == [["length"]] * 3


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    word, colliding_word, *_ = spark.sql(
        "SELECT collect_list(word) FROM (SELECT md5(string(id)) AS word FROM range(300000)) "
        "GROUP BY hash('a', 'b', word) HAVING count(*) > 1"
    ).first()[0]
    texts = [
        f"a b {word} x a b {colliding_word}",
        f"a b {word} x a b {colliding_word} y a b {word}",
    ]
    rows = collect_sorted_by_id(judge_quality(documents(spark, texts)))
    assert [row.n_repeat_words for row in rows] == [0, 6]


def test_letterless_word_counts_match_python_reference(spark):
    fragments = [" ", " ", "\n", "\v", "\x1c", "\u2003", "12", "-", "a", "é", "𝒜", "😀"]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts(2, fragments, 400, 12),
        "1" * 500_000 + "a 2",
    ]
    expected = [
        sum(not any(map(str.isalpha, word)) for word in split_words(text))
        for text in texts
    ]
    rows = collect_sorted_by_id(judge_quality(documents(spark, texts)))
    assert [row.n_letterless_words for row in rows] == expected


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [f"the {' '.join(random_words(n, 9))}" for n in range(10)]
    valid_text = "\n".join(lines)
    invalid_texts = {
        "length": lines[0],
        "word_length": valid_text.replace("w", "wwwwwwww"),
        "symbols": valid_text.replace("w", "#w"),
        "words_without_letters": valid_text.replace("w", ""),
        "capitals": valid_text.replace("w", "WWWWW").replace("the", "THE"),
        "stop_words": valid_text.replace("the", "eht"),
        "repeated_lines": "\nok\n".join(lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "... \n".join(lines),
        "repeated_phrases": " ".join(lines * 2),
    }
    assert list(invalid_texts) == [rule.name for rule in DEFAULT_RULES]
    valid_row, *invalid_rows = collect_sorted_by_id(
        judge_quality(documents(spark, [valid_text, *invalid_texts.values()]))
    )
    assert valid_row.kept and not valid_row.failed_rules
    assert [(row.kept, row.failed_rules) for row in invalid_rows] == [
        (False, [name]) for name in invalid_texts
    ]


def test_custom_rules_and_inclusive_thresholds(spark):
    rules = [QualityRule("chatty", "n_stop_words", "n_words", least=0.25, most=0.5)]
    texts = ["JA b c d", "ja b", "ja ja b", "b", None]
    quality_df = judge_quality(documents(spark, texts), rules, stop_words=["Ja"])
    assert [row.kept for row in collect_sorted_by_id(quality_df)] == [
        True,
        True,
        False,
        False,
        True,
    ]
    assert all(row.kept for row in judge_quality(documents(spark, texts), []).collect())


def test_plan_has_no_shuffle_and_splits_each_text_once(spark, sample_dir):
    quality_df = judge_quality(corpus.read_documents(spark, sample_dir))
    for plan in map(plan_of, [quality_df, quality_df.filter("kept").select("doc_id")]):
        operators = plan.partition("FileScan")[0]
        assert (
            "Exchange" not in operators
            and "Python" not in operators
            and "Generate" not in operators
        )
        # One sort for the trigram hashes, and one for the trigrams that share a hash.
        assert (
            operators.count(f"{WORD_PATTERN}, 0)") == 1
            and operators.count("sort_array") == 2
        )


def test_query_on_sample_data(spark, sample_dir):
    quality_df = queries.quality_check_results(spark, sample_dir)
    assert_matches_statement(quality_df, "word_and_line_counts", sample_dir)
    labelled_df = quality_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    rows = labelled_df.filter("n_words >= 50").collect()
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.98 * len(rows)
