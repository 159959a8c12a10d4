"""Test anchor-based PII detection against reference regexes. All addresses and keys are fake."""

import hashlib
import re

import pyarrow as pa
import pytest

from rosterworks.llm import corpus, queries
from rosterworks.llm.personal_data import (
    PiiScanner,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    plan_of,
    fuzz_texts,
)


def passes_luhn(digits: str) -> bool:
    doubled = "".join(
        str(int(d) * (1 + index % 2)) for index, d in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def find_spans_by_regex(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda n: 13 < len(extract_digits(n)) < 20
            and passes_luhn(extract_digits(n)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda number: 9 < len(extract_digits(number)) < 16,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(text: str) -> list[tuple[str, str]]:
    return [
        (pii_type, text[start:end])
        for pii_type, start, end in PiiScanner().scan(pa.array([text]))[0]
    ]


def test_scanner_matches_reference_regexes():
    fragments = [
        *"@@..--++  ()aZ_é😀İ019",
        "255.",
        "256.",
        "1.2.",
        "x.org",
        "4111",
        "1111 ",
        "+49 30",
    ]
    texts = fuzz_texts(1, fragments, 30_000, 30) + fuzz_texts(
        2, [*"0123456789", " 0", "-5"], 5000, 22
    )
    actual = PiiScanner().scan(pa.array(texts))
    assert actual == [find_spans_by_regex(text) for text in texts]
    assert {pii_type for spans in actual for pii_type, *_ in spans} == set(
        queries.BASE_PII_TYPES
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "See (HTTPS://example.org/~ola?id=7).",
            [("url", "HTTPS://example.org/~ola?id=7")],
        ),
        ("http:// and http://nohost are none", []),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 is mine",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("iban GB82WEST12345698765433", []),
        ("Account no. AB-1234567, thanks", [("account", "AB-1234567")]),
        ("on account of 3 things, discount 1234567", []),
        ('auth_token = "f00d4c0ffee5"', [("secret", "f00d4c0ffee5")]),
        ("a secret: friendship, and a token of thanks", []),
        ("1.2.3.256 and 1.2.3.4.5", [("ip", "1.2.3.4")]),
        ("a@b.c@d.e", [("email", "a@b.c")]),
    ],
)
def test_span_boundaries_and_validation(text, expected):
    assert scan(text) == expected


def test_handles_edge_case_and_very_long_texts(spark):
    long_text = (
        "9" * 200_000
        + ".1.1.1 "
        + "a" * 500_000
        + " "
        + "@." * 100_000
        + " 😀 ola@example.org"
    )
    result = find_personal_data(documents(spark, [*EDGE_CASE_TEXTS, long_text]))
    *edge_case_spans, long_text_spans = [
        row.personal_data for row in collect_sorted_by_id(result)
    ]
    assert edge_case_spans == [[]] * len(EDGE_CASE_TEXTS)
    assert list(map(tuple, long_text_spans)) == [
        ("email", len(long_text) - 15, len(long_text))
    ]
    assert "Exchange" not in plan_of(result)


def test_redaction_merges_overlapping_spans(spark):
    texts = [None, "", "to ftp://ola@example.org/x or +49 30 1234567!"]
    redacted = [
        row.text
        for row in collect_sorted_by_id(redact_personal_data(documents(spark, texts)))
    ]
    assert redacted == [None, "", "to [URL] or [PHONE]!"]


def test_personal_data_spans_query_on_sample_data(spark, sample_dir):
    texts = dict(
        corpus.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    rows = queries.personal_data_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts) and sum(row.n_email for row in rows) > 0
    for row in rows:
        spans = [
            ":".join(map(str, span)) for span in find_spans_by_regex(texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(","))
