"""Quality rules defined as a table of thresholds and compiled into a single Spark expression.

The expression uses only built-in functions, so evaluation is a scan and a projection, with no
shuffle or Python UDFs. The default thresholds follow Rae et al., "Scaling Language Models" (2021).
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterworks.llm.columns import WORD_PATTERN, sanitize_text, expand_struct

REPEAT_WINDOW = 3

# The most frequent function words per language. They occur in prose, but not in lists or spam.
STOP_WORDS = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
    "it": "che con del della di e gli il in la le non per si un una",
    "nl": "dat de die een en het in is met niet op te van voor zijn",
    "pt": "a as com da de do e em não o os para por que um uma",
}

_POSITION_BITS = 32
# Matches whitespace followed by a whole word that contains no letters.
_LETTERLESS_WORD = r"\s[^\s\p{L}]++(?!\S)"

_Step = Callable[[Column], Column]


@dataclass(frozen=True)
class QualityRule:
    """A rule that passes if ``count / per`` is between ``least`` and ``most``, inclusive.

    Without ``per``, the raw count is checked. A ratio with a zero denominator passes.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        value = F.try_divide(
            counts[self.count], counts[self.per] if self.per else F.lit(1)
        )
        return (value < F.lit(self.least)) | (value > F.lit(self.most))


DEFAULT_RULES = (
    QualityRule("length", "n_words", least=50, most=100_000),
    QualityRule("word_length", "word_chars", "n_words", least=3, most=10),
    QualityRule("symbols", "n_symbols", "n_words", most=0.1),
    QualityRule("words_without_letters", "n_letterless_words", "n_words", most=0.2),
    QualityRule("capitals", "n_capitals", "word_chars", most=0.5),
    QualityRule("stop_words", "n_stop_words", "n_words", least=0.04),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", most=0.3),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", "n_lines", most=0.3),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", most=0.5),
)


def judge_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Iterable[str] | None = None,
) -> DataFrame:
    """Add the count columns that rules can reference, ``failed_rules`` in rule order, and ``kept``.

    Words are split on ASCII whitespace, and only lines containing a word are counted.
    ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words`` counts the words
    covered by three-word windows that occur more than once. Stop words match case-insensitively and
    default to those of all languages in ``STOP_WORDS``.

    All counts are 0 for a null or empty text, so it fails only the length rule. Thresholds are
    inclusive. Texts are read in full regardless of length, and no other column is read.
    """
    if stop_words is None:
        stop_words = " ".join(STOP_WORDS.values()).split()
    counters = _build_counters(sorted({word.lower() for word in stop_words}))

    def compute_counts(parts: Column) -> Column:
        return F.struct(
            *[
                counter(parts).cast("long").alias(name)
                for name, counter in counters.items()
            ]
        )

    def apply_rules(counts: Column) -> Column:
        violations = [F.when(rule.is_broken(counts), rule.name) for rule in rules]
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    return expand_struct(
        documents, _chain(sanitize_text(), _split_text, compute_counts, apply_rules)
    )


def _chain(value: Column, *steps: _Step) -> Column:
    """Apply the steps in order, evaluating each result once however often it is referenced."""
    wrapped = F.array(value)
    for step in steps:
        wrapped = F.transform(wrapped, step)
    return wrapped[0]


def _split_text(text: Column) -> Column:
    return F.struct(
        # Prepend a space so that every word, including the first, follows whitespace.
        F.concat(F.lit(" "), text).alias("text"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )


def _build_counters(stop_words: list[str]) -> dict[str, _Step]:
    def count_matches(pattern: str) -> _Step:
        return lambda parts: F.regexp_count(parts.text, F.lit(pattern))

    def count_where(field_name: str, predicate: _Step) -> _Step:
        return lambda parts: F.size(F.filter(parts[field_name], predicate))

    def ends_with_ellipsis(line: Column) -> Column:
        trimmed = F.rtrim(line, F.lit(" \t\r"))
        return trimmed.endswith("...") | trimmed.endswith("…")

    return {
        "n_words": lambda parts: F.size(parts.words),
        "word_chars": lambda parts: F.length(F.array_join(parts.words, "")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_letterless_words": count_matches(_LETTERLESS_WORD),
        "n_stop_words": count_where(
            "words", lambda word: F.lower(word).isin(stop_words)
        ),
        "n_repeat_words": lambda parts: _words_in_repeated_windows(parts.words),
        "n_lines": lambda parts: F.size(parts.lines),
        "n_dup_lines": lambda parts: F.size(parts.lines)
        - F.size(F.array_distinct(parts.lines)),
        "n_bullet_lines": count_where(
            "lines", lambda line: line.rlike(r"^\s*[-*•‣◦▪]\s")
        ),
        "n_ellipsis_lines": count_where("lines", ends_with_ellipsis),
    }


def _words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated windows, sorting to find duplicates in O(n log n) rather than O(n^2).

    Integers sort much faster than strings, so each window is first packed into a long, with its
    hash in the high bits and its position in the low bits. Only the few windows that share a hash
    are then sorted and compared as strings.
    """
    last_start = F.size(words) - REPEAT_WINDOW
    offsets = range(1, REPEAT_WINDOW)

    def get_positions(start: Column) -> list[Column]:
        return [start, *[start + offset for offset in offsets]]

    def pack_window(start: Column) -> Column:
        window_hash = F.hash(*[words[pos] for pos in get_positions(start)])
        return F.shiftleft(window_hash.cast("long"), _POSITION_BITS) + start

    def to_struct(start: Column) -> Column:
        window = F.concat_ws(" ", *[words[pos] for pos in get_positions(start)])
        return F.struct(window.alias("window"), start.alias("start"))

    candidate_starts = _duplicate_window_starts(
        F.transform(F.sequence(F.lit(0), last_start), pack_window),
        key=lambda packed: F.shiftright(packed, _POSITION_BITS),
        start=lambda packed: packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int"),
    )
    repeat_starts = _duplicate_window_starts(
        F.transform(candidate_starts, to_struct),
        key=itemgetter("window"),
        start=itemgetter("start"),
    )
    positions = F.flatten(
        F.transform(repeat_starts, lambda start: F.array(*get_positions(start)))
    )
    return F.when(last_start > 0, F.size(F.array_distinct(positions))).otherwise(0)


def _duplicate_window_starts(windows: Column, key: _Step, start: _Step) -> Column:
    """Return the start position of each window whose key occurs more than once."""

    def find_adjacent_duplicates(ordered: Column) -> Column:
        indices = F.sequence(F.lit(1), F.size(ordered) - 1)
        ties = F.filter(indices, lambda i: key(ordered[i]) == key(ordered[i - 1]))
        pairs = F.transform(
            ties, lambda i: F.array(start(ordered[i - 1]), start(ordered[i]))
        )
        return F.when(
            F.size(ordered) > 1, F.array_distinct(F.flatten(pairs))
        ).otherwise(F.array())

    return _chain(F.sort_array(windows), find_adjacent_duplicates)
