"""Test token-to-section attribution against a brute-force reference implementation."""

import base64
import os
import random
from collections import Counter
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rosterworks.llm import corpus, queries
from rosterworks.llm.token_counts import (
    CROSSING_RULES,
    DEFAULT_VOCABULARY,
    SPLIT_PATTERN,
    count_tokens,
    concat_fields_with_sections,
    default_sections,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    fuzz_texts,
)
from tests.support import frame

SECTIONED_SCHEMA = (
    "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>"
)


@pytest.fixture(scope="module")
def encoding() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_counts(
    encoding, text: str, sections: list[tuple], rule: str
) -> tuple[Counter, int]:
    """Return token counts by section (key None if outside all) and the boundary-crossing count."""
    sorted_sections = sorted(
        sections, key=lambda section: min(max(section[1], 0), len(text))
    )
    char_to_section = [
        next((name for name, start, end in sorted_sections if start <= pos < end), None)
        for pos in range(len(text))
    ]
    byte_to_char = [
        pos for pos, character in enumerate(text) for _ in character.encode()
    ]
    counts, n_crossing, offset = Counter(), 0, 0
    for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(text)):
        token_sections = [
            char_to_section[pos]
            for pos in sorted(set(byte_to_char[offset : offset + len(token)]))
        ]
        offset += len(token)
        n_crossing += len(set(token_sections)) > 1
        candidates = [name for name in token_sections if name] or [None]
        sections_by_rule = {
            "first": candidates[:1],
            "last": candidates[-1:],
            "majority": [max(candidates, key=candidates.count)],
        }
        for name in (assigned_sections := sections_by_rule.get(rule, candidates)):
            counts[name] += 1 / len(assigned_sections)
    return counts, n_crossing


@pytest.mark.parametrize("rule", CROSSING_RULES)
def test_crossing_rules_match_python_reference(spark, encoding, rule):
    rng = random.Random(0)
    fragments = [
        " international",
        "a",
        " the",
        "\n",
        "  ",
        "é",
        "😀",
        "語",
        "<|endoftext|>",
    ]
    rows = [
        (
            n,
            text,
            [
                (name, rng.randint(-2, 60), rng.randint(-2, 90))
                for name in "abcd"[: n % 5]
            ],
        )
        for n, text in enumerate(fuzz_texts(1, fragments, 400, 25))
    ]
    result = collect_sorted_by_id(
        count_tokens(frame(spark, rows, SECTIONED_SCHEMA), F.col("parts"), rule)
    )
    for (_, text, sections), row in zip(rows, result):
        expected, n_crossing = reference_token_counts(encoding, text, sections, rule)
        actual = {section.name: section.tokens for section in row.section_tokens}
        assert actual == pytest.approx({name: expected[name] for name, *_ in sections})
        assert (row.n_crossing_tokens, row.n_outside_tokens) == (
            n_crossing,
            expected[None],
        )
        assert row.n_tokens == len(encoding.encode_ordinary(text))


def test_fields_are_tokenized_after_concatenation(spark):
    text, sections = concat_fields_with_sections(
        {name: F.col(name) for name in ("head", "gap", "tail")}, ""
    )
    df = frame(
        spark, [("inter", None, "national")], "head string, gap string, tail string"
    )
    row = count_tokens(df.withColumn("text", text), sections).first()
    assert row.n_tokens == row.n_crossing_tokens == 1
    assert [section.tokens for section in row.section_tokens] == [0, 0, 1]


def test_handles_edge_cases_and_very_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a word\n" * 200_000, " " * 1_100_000 + "x"]
    rows = collect_sorted_by_id(
        count_tokens(documents(spark, texts), default_sections()).drop("text")
    )
    assert [row.n_tokens for row in rows[:2] + rows[-2:]] == [0, 0, 600_000, 1_100_000]
    assert all(
        sum(section.tokens for section in row.section_tokens) == row.n_tokens
        for row in rows
    )


def test_null_sections_are_ignored(spark):
    rows = [(0, "a b", None), (1, "a b", [None, ("open", None, 2), (None, 0, 1)])]
    result = collect_sorted_by_id(
        count_tokens(frame(spark, rows, SECTIONED_SCHEMA), F.col("parts"))
    )
    assert [(row.n_outside_tokens, len(row.section_tokens)) for row in result] == [
        (2, 0),
        (1, 1),
    ]


def test_query_matches_huggingface_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    texts = [
        row.text
        for row in collect_sorted_by_id(corpus.read_documents(spark, sample_dir))
    ]
    rows = collect_sorted_by_id(queries.section_token_counts(spark, sample_dir))
    for text, encoded, row in zip(
        texts, tokenizer.encode_batch(texts), rows, strict=True
    ):
        assert row.n_tokens == row.opening_tokens + row.body_tokens + row.closing_tokens
        assert row.n_tokens == len(encoded)
        assert row.opening_tokens == sum(
            end <= len(text.split("\n")[0]) for _, end in encoded.offsets
        )
