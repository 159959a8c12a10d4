"""Detect personally identifiable information (PII) in text by anchor expansion.

A single Aho-Corasick pass finds all anchors: at-signs, URL schemes, keywords such as "iban" or
"password", and the leading digits of numbers. A small parser expands each anchor to the boundaries
of a candidate, which a validator then accepts or rejects. Text without anchors costs only that
single pass.

Candidates of the same PII type never overlap: the leftmost takes precedence, and no part of a
rejected candidate is retried. Spans of different types may overlap.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterworks.llm.columns import expand_struct
from rosterworks.llm.workers import ChunkFunction, map_text

SCHEMES = ("ftp://", "http://", "https://", "sftp://", "ssh://")
# Keywords that precede account numbers and credentials, respectively.
ACCOUNT_KEYWORDS = ("account", "acct", "compte", "cuenta", "konto", "passport", "ssn")
SECRET_KEYWORDS = (
    "api_key",
    "api-key",
    "apikey",
    "passwd",
    "password",
    "secret",
    "token",
)

_LOCAL_PART = frozenset(string.ascii_lowercase + string.digits + "._%+-")
_DIGITS = frozenset(string.digits)

# These patterns are matched at a given offset in the lowercased text, never used to search it.
_DOMAIN = re.compile(r"[a-z0-9-]+(?:\.[a-z0-9-]+)+")
_IPV4_TAIL = re.compile(r"(?:\.[0-9]+){3}")
_GROUPED_DIGITS = re.compile(r"(?:[ -]?[0-9])+")
_PHONE_DIGITS = re.compile(r"[ ().0-9-]+[0-9]")
_URL_REST = re.compile(r"""[^\s<>"]*[^\s<>"'.,;:!?)\]]""")
_URL_HOST = re.compile(
    r"\w+://(?:[^/?#@]*@)?[\w-]+(?:\.[\w-]+)+(?::[0-9]{1,5})?(?:[/?#]|$)"
)
_IBAN = re.compile(r"[ :#]{1,3}([a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30})")
_ACCOUNT = re.compile(
    r"(?:[ _]?(?:number|nummer|no|nr|id))?[ .:#=]{1,4}([a-z0-9]+(?:-[a-z0-9]+)*)"
)
_SECRET = re.compile(r"""["']? {0,3}[:=] {0,3}["']?([^\s"',;]+)""")

Span = tuple[int, int]


@dataclass(frozen=True)
class PiiDetector:
    """Detection rules for one PII type, applied to ASCII-lowercased text.

    ``expand`` takes the text, the start and end of an anchor, and the end of this detector's
    previous candidate. It returns the candidate span for that anchor, if there is one.
    """

    name: str
    anchors: Iterable[str]
    expand: Callable[[str, int, int, int], Span | None]
    is_valid: Callable[[str], bool]


def _scan_left(text: str, pos: int, floor: int, allowed_chars: frozenset[str]) -> int:
    while pos > floor and text[pos - 1] in allowed_chars:
        pos -= 1
    return pos


def _expand_email(text: str, start: int, end: int, floor: int) -> Span | None:
    left = _scan_left(text, start, floor, _LOCAL_PART)
    domain = _DOMAIN.match(text, end)
    return (left, domain.end()) if domain and left < start else None


def _expand_ip(text: str, start: int, end: int, floor: int) -> Span | None:
    match = _IPV4_TAIL.match(text, end - 1)
    return match and (_scan_left(text, start, floor, _DIGITS), match.end())


def _expand_iban(text: str, start: int, end: int, floor: int) -> Span | None:
    """Parse an IBAN up to the last word boundary with a valid checksum, as it may contain spaces."""
    left, right = _make_keyword_parser(_IBAN)(text, start, end, floor) or (0, 0)
    boundaries = (
        pos for pos in range(right, left, -1) if not text[pos : pos + 1].isalnum()
    )
    return next(((left, pos) for pos in boundaries if _is_iban(text[left:pos])), None)


def _make_prefix_parser(suffix_pattern: re.Pattern) -> Callable[..., Span | None]:
    """Build a parser for candidates that start with their anchor."""

    def expand(text: str, start: int, end: int, _floor: int) -> Span | None:
        match = suffix_pattern.match(text, end)
        return match and (start, match.end())

    return expand


def _make_keyword_parser(value_pattern: re.Pattern) -> Callable[..., Span | None]:
    """Build a parser for the value after a keyword, ignoring keywords that end a longer word."""

    def expand(text: str, start: int, end: int, _floor: int) -> Span | None:
        match = (
            None
            if text[start - 1 : start].isalpha()
            else value_pattern.match(text, end)
        )
        return match and match.span(1)

    return expand


def _extract_digits(candidate: str) -> list[int]:
    return [int(character) for character in candidate if character in _DIGITS]


def _is_ip(candidate: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(candidate: str) -> bool:
    digits = _extract_digits(candidate)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(candidate: str) -> bool:
    compact = candidate.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


def _is_secret(candidate: str) -> bool:
    return len(candidate) >= 8 and not candidate.isalpha()


PII_DETECTORS = (
    PiiDetector("email", "@", _expand_email, bool),
    PiiDetector("ip", [f"{digit}." for digit in string.digits], _expand_ip, _is_ip),
    PiiDetector("card", string.digits, _make_prefix_parser(_GROUPED_DIGITS), _is_card),
    PiiDetector(
        "phone",
        [f"+{digit}" for digit in string.digits],
        _make_prefix_parser(_PHONE_DIGITS),
        lambda number: 10 <= len(_extract_digits(number)) <= 15,
    ),
    PiiDetector(
        "url",
        SCHEMES,
        _make_prefix_parser(_URL_REST),
        lambda url: bool(_URL_HOST.match(url)),
    ),
    PiiDetector("iban", ["iban"], _expand_iban, _is_iban),
    PiiDetector(
        "account",
        ACCOUNT_KEYWORDS,
        _make_keyword_parser(_ACCOUNT),
        lambda code: len(_extract_digits(code)) >= 6,
    ),
    PiiDetector("secret", SECRET_KEYWORDS, _make_keyword_parser(_SECRET), _is_secret),
)


class PiiScanner:
    """Scan texts for PII using one Aho-Corasick automaton over the anchors of all detectors."""

    def __init__(self):
        detectors_by_anchor = defaultdict(list)
        for idx, detector in enumerate(PII_DETECTORS):
            for anchor in detector.anchors:
                detectors_by_anchor[anchor].append((idx, detector))
        self._automaton = ahocorasick.Automaton()
        for anchor, detectors in detectors_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), detectors))
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return each text's ``(kind, start, end)`` spans by start, then ``PII_DETECTORS`` order."""
        return [self._spans(text) for text in pc.ascii_lower(texts).to_pylist()]

    def _spans(self, text: str) -> list[tuple[str, int, int]]:
        matches, prev_ends = [], [0] * len(PII_DETECTORS)
        for last, (length, detectors) in self._automaton.iter(text):
            start = last + 1 - length
            for idx, detector in detectors:
                span = start >= prev_ends[idx] and detector.expand(
                    text, start, last + 1, prev_ends[idx]
                )
                if span:
                    left, prev_ends[idx] = span
                    if detector.is_valid(text[left : prev_ends[idx]]):
                        matches.append((left, idx, prev_ends[idx]))
        return [
            (PII_DETECTORS[idx].name, start, end) for start, idx, end in sorted(matches)
        ]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add ``personal_data``: the ``(kind, start, end)`` spans in the full text, without a shuffle.

    Offsets are zero-based code point positions, and the end is exclusive. Spans are sorted by
    start, with ties in ``PII_DETECTORS`` order. A null or empty text has no spans, and no other
    column is read.
    """

    def init_task() -> ChunkFunction:
        scanner = PiiScanner()
        return lambda texts: {"personal_data": scanner.scan(texts)}

    schema = "personal_data array<struct<kind: string, start: int, end: int>>"
    return expand_struct(documents, map_text(documents.sparkSession, schema, init_task))


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with its type, such as ``[EMAIL]``. Nulls stay null.

    Overlapping spans are merged and replaced with the type of the first.
    """

    def init_task() -> ChunkFunction:
        scanner = PiiScanner()
        return lambda texts: {
            "text": list(map(_redact_spans, texts.to_pylist(), scanner.scan(texts)))
        }

    redacted = map_text(documents.sparkSession, "text string", init_task)["text"]
    return documents.withColumn("text", F.when(F.col("text").isNotNull(), redacted))


def _redact_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    segments, cursor = [], 0
    for pii_type, start, end in spans:
        if start >= cursor:
            segments += [text[cursor:start], f"[{pii_type.upper()}]"]
        cursor = max(cursor, end)
    return "".join(segments) + text[cursor:]
