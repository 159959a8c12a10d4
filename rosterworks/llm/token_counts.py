"""Count tokens per field or section, tokenizing each document once.

Tokens can cross section boundaries, so tokenizing sections separately would not match what a model
sees. Instead, the full document is tokenized, each token is mapped back to its character span, and
those spans are joined to the section intervals. The join is local to each document, so it runs
within a task and needs no shuffle.
"""

import base64
import os
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterworks.llm.arrays import expand_ranges, sizes_to_offsets, run_start_mask
from rosterworks.llm.columns import sanitize_text, expand_struct
from rosterworks.llm.storage import open_file
from rosterworks.llm.words import raw_bytes
from rosterworks.llm.workers import ChunkFunction, map_text

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 * 1024**2
# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# How to allocate a token that spans several sections: to the one with the largest character overlap
# (ties go to the earlier one), to the first, to the last, or to all in proportion to their overlap.
CROSSING_RULES = ("majority", "first", "last", "proportional")

_SECTIONS = "array<struct<name: string, start: long, end: long>>"
_FIELDS = (
    "n_tokens long, n_crossing_tokens long, n_outside_tokens long, "
    "section_tokens array<struct<name: string, start: long, end: long, tokens: double>>"
)


def count_tokens(
    documents: DataFrame,
    sections: Column,
    rule: str = "majority",
    vocab_path: str | None = None,
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add ``n_tokens``, ``n_crossing_tokens``, ``n_outside_tokens`` and ``section_tokens``.

    ``sections`` is an array of ``(name, start, end)`` with zero-based, end-exclusive code point
    offsets. ``section_tokens`` lists the sections by start offset with their ``tokens`` counts,
    which sum to ``n_tokens`` together with ``n_outside_tokens``. A crossing token partially
    overlaps a section and is allocated according to ``rule``, one of ``CROSSING_RULES``.
    ``vocab_path`` is a BPE ranks file. It defaults to ``DEFAULT_VOCABULARY`` in the directory set
    by the TOKENIZER_DIR environment variable.

    Null or empty text has no tokens, and special tokens are encoded as ordinary text. Null sections
    and sections with a null bound are dropped. Sections are clipped to the text. Where two overlap,
    the characters belong to the one that starts first, with ties broken by array order.
    """
    if rule not in CROSSING_RULES:
        raise ValueError(f"the rule must be one of {', '.join(CROSSING_RULES)}")
    with open_file(
        vocab_path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"
    ) as file:
        if file.size() > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"a vocabulary may have at most {MAX_VOCABULARY_BYTES} bytes"
            )
        broadcast_ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    def init_task() -> ChunkFunction:
        tokenizer = Tokenizer(broadcast_ranks.value, split_pattern)
        return lambda texts, intervals: _attribute_tokens(
            tokenizer, texts, intervals, rule
        )

    all_sections = F.coalesce(sections.cast(_SECTIONS), F.array().cast(_SECTIONS))
    valid = F.filter(
        all_sections, lambda s: s["start"].isNotNull() & s["end"].isNotNull()
    )
    return expand_struct(
        documents, map_text(documents.sparkSession, _FIELDS, init_task, valid)
    )


def concat_fields_with_sections(
    fields: Mapping[str, Column], separator: str = "\n\n"
) -> tuple[Column, Column]:
    """Concatenate fields such as title and body, returning the text and one section per field."""
    values = [F.coalesce(value, F.lit("")) for value in fields.values()]
    sections, start = [], F.lit(0)
    for name, value in zip(fields, values):
        sections.append(_make_section(name, start, start + F.length(value)))
        start = start + F.length(value) + len(separator)
    return F.concat_ws(separator, *values), F.array(*sections)


def default_sections() -> Column:
    """Return sections for the first line, the body and the last line (empty for one-line text)."""
    text = sanitize_text()
    end = F.length(text)
    body_start = F.length(F.substring_index(text, "\n", 1))
    body_end = F.greatest(body_start, end - F.length(F.substring_index(text, "\n", -1)))
    return F.array(
        _make_section("opening", F.lit(0), body_start),
        _make_section("body", body_start, body_end),
        _make_section("closing", body_end, end),
    )


class Tokenizer:
    """A byte-level BPE tokenizer that reports the byte length of each token in a text."""

    def __init__(self, ranks_file: bytes, split_pattern: str):
        entries = map(bytes.split, filter(None, ranks_file.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._pattern = split_pattern
        self._encoding = self._splitting_by(split_pattern)
        self._sizes = np.zeros(max(self._ranks.values()) + 1, np.int32)
        self._sizes[list(self._ranks.values())] = list(map(len, self._ranks))

    def token_sizes(self, text: str) -> np.ndarray:
        try:
            return self._sizes[
                self._encoding.encode_to_numpy(text, disallowed_special=())
            ]
        except ValueError:
            # tiktoken's splitter overflows its stack on a million consecutive spaces, so fall back
            # to the regex module, which doesn't.
            no_split_encoding = self._splitting_by(r"(?s).+")
            pieces = (match[0] for match in regex.finditer(self._pattern, text))
            tokens = [
                t for piece in pieces for t in no_split_encoding.encode_ordinary(piece)
            ]
            return self._sizes[tokens]

    def _splitting_by(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def _make_section(name: str, start: Column, end: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))


def _attribute_tokens(
    tokenizer: Tokenizer, texts: pa.Array, sections: pa.ListArray, rule: str
) -> dict:
    """Count tokens per section, using character offsets into the chunk's concatenated texts."""
    sizes = [tokenizer.token_sizes(text) for text in texts.to_pylist()]
    token_bounds = sizes_to_offsets(
        np.array([len(token_sizes) for token_sizes in sizes])
    )
    byte_bounds = sizes_to_offsets(np.concatenate(sizes))
    data, text_bytes = raw_bytes(texts)
    char_pos = np.zeros(len(data) + 1, np.int32)
    np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80, out=char_pos[1:])
    # A token containing part of a multi-byte character is treated as covering that character.
    token_spans = char_pos[byte_bounds[:-1] + 1] - 1, char_pos[byte_bounds[1:]]

    text_bounds = char_pos[text_bytes].astype(np.int64)
    counts = sections.value_lengths().to_numpy()
    text_ids = np.repeat(np.arange(len(texts)), counts)
    names, *bounds = sections.flatten().flatten()
    text_starts = text_bounds[text_ids]
    text_lengths = np.diff(text_bounds)[text_ids]
    starts, ends = (
        text_starts + np.clip(bound.to_numpy(), 0, text_lengths) for bound in bounds
    )
    order = np.argsort(starts, kind="stable")
    ends = np.maximum.accumulate(np.maximum(starts, ends)[order])
    starts = np.maximum(starts[order], np.append(0, ends)[:-1])

    contained, shares, crossing_idx = _join_intervals(*token_spans, starts, ends, rule)
    n_crossing = np.diff(np.searchsorted(crossing_idx, token_bounds))
    n_contained = np.bincount(text_ids, contained, len(texts)).astype(np.int64)
    columns = [
        names.take(order),
        starts - text_starts,
        ends - text_starts,
        contained + shares,
    ]
    section_tokens = pa.StructArray.from_arrays(
        columns, ["name", "start", "end", "tokens"]
    )
    return {
        "n_tokens": np.diff(token_bounds),
        "n_crossing_tokens": n_crossing,
        "n_outside_tokens": np.diff(token_bounds) - n_contained - n_crossing,
        "section_tokens": pa.ListArray.from_arrays(
            sizes_to_offsets(counts), section_tokens
        ),
    }


def _join_intervals(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join token spans to section intervals.

    Returns each section's count of fully contained tokens, its share of the crossing tokens, and
    the indices of the crossing tokens. Both sides are sorted, so a section's tokens form a
    contiguous range and only those at its boundaries need to be enumerated.
    """
    first = np.searchsorted(token_ends, starts, "right")
    last = np.where(starts < ends, np.searchsorted(token_starts, ends), first)
    first_contained = np.clip(np.searchsorted(token_starts, starts), first, last)
    last_contained = np.clip(
        np.searchsorted(token_ends, ends, "right"), first_contained, last
    )
    boundary_pairs = expand_ranges(first, first_contained), expand_ranges(
        last_contained, last
    )
    section_idx, token_idx = map(np.concatenate, zip(*boundary_pairs))
    overlap = np.minimum(token_ends[token_idx], ends[section_idx])
    overlap -= np.maximum(token_starts[token_idx], starts[section_idx])

    sort_key = {"first": section_idx, "last": -section_idx}.get(rule, -overlap)
    order = np.lexsort((section_idx, sort_key, token_idx))
    section_idx = section_idx[order]
    token_idx = token_idx[order]
    overlap = overlap[order]
    weights = is_preferred = run_start_mask(token_idx)
    if rule == "proportional":
        group_ids = np.cumsum(is_preferred) - 1
        weights = overlap / np.bincount(group_ids, overlap)[group_ids]
    shares = np.bincount(section_idx, weights, len(starts)).astype(float)
    return last_contained - first_contained, shares, token_idx[is_preferred]
