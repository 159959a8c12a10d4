"""Detect and standardize inconsistent label spellings, which split groups in reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterworks.functions.labels import normalize_text, is_known_label, trim_to_null
from rosterworks.operators.dimensions import label_counts
from rosterworks.scaling.graphs import find_roots
from rosterworks.scaling.groups import frequency_sort_key, stack, with_group_aggregates
from rosterworks.scaling.joins import lookup_join
from rosterworks.schema import DEPARTMENT, DIMENSIONS, POSITION, Dimension
from rosterworks.sources.scratch import materialize

# Maps each source code column to its raw label column.
CODED_LABELS = {
    "deptid": "department",
    "positionid": "position",
    "empstatusid": "employmentstatus",
    "managerid": "managername",
}

# A spelling is a typo of a similar one only if that one is at least TYPO_RATIO times as frequent,
# and an error rate of TYPO_SHARE explains the count within TYPO_DEVIATIONS standard deviations.
TYPO_RATIO = 3
TYPO_SHARE = 0.05
TYPO_DEVIATIONS = 3
# A spelling is assigned a source code only if most of its rows, and at least this many, have it.
MIN_CODED_ROWS = 3
# Shorter labels, such as 'CEO' and 'CFO', are often one edit away from another valid label.
MIN_TYPO_LENGTH = 5
# Numbers, Roman numerals and a single trailing letter distinguish grades and are never typos.
_GRADE_MARKS = r"(?i)\d+|\b[ivx]+\b|(?<=\s)\p{L}\W*$"


def code_label_conflicts(
    raw: DataFrame, label_columns: Mapping[str, str] = CODED_LABELS
) -> DataFrame:
    """Return the code-label pairs whose label is not the most frequent one for that code."""
    cases = {
        code_col: {
            "code": trim_to_null(F.col(code_col).cast("string")),
            "label": trim_to_null(label_col),
        }
        for code_col, label_col in label_columns.items()
    }
    counts = (
        raw.select(stack("code_column", cases))
        .dropna()
        .groupBy("code_column", "code", "label")
        .agg(F.count("*").alias("n_rows"))
    )
    sort_key = frequency_sort_key("n_rows", "label")
    return (
        with_group_aggregates(
            counts, ["code_column", "code"], ["label"], F.min, usual=sort_key
        )
        .filter("label IS DISTINCT FROM usual.label")
        .selectExpr(
            *counts.columns, "usual.label AS usual_label", "usual.n_rows AS usual_rows"
        )
    )


def find_label_variants(cleaned: DataFrame) -> DataFrame:
    """Find labels differing only in case, whitespace or full stops, with their preferred label."""
    labels = materialize(
        label_counts(cleaned, DIMENSIONS)
        .withColumn("folded", normalize_text("label"))
        .filter("folded <> ''")
    )
    variant_groups = (
        labels.groupBy("dimension", "folded")
        .agg(
            F.count("*").alias("spellings"),
            _most_frequent_label().alias("preferred_label"),
        )
        .filter("spellings > 1")
    )
    variants = lookup_join(labels, variant_groups, ["dimension", "folded"], "inner")
    return variants.select("dimension", "label", "folded", "n_rows", "preferred_label")


def build_spelling_map(
    cleaned: DataFrame, dimensions: Sequence[Dimension] = (POSITION, DEPARTMENT)
) -> DataFrame:
    """Map every known label to its ``standard_label`` and ``match`` type.

    Labels with the same normalized form are a 'variant' of their most frequent spelling. A rare
    form one edit away from a much more frequent one is a 'typo' of it, unless their source codes
    differ. All other labels are 'standard'. Code columns missing from the input are skipped.
    """
    normalized_label = F.regexp_replace(F.lower("label"), r"[\s\p{Z}.,;:'’_-]+", "")
    labels = materialize(
        _labels_with_codes(cleaned, dimensions)
        .filter(is_known_label("label"))
        .withColumn("letters", normalized_label)
        .withColumn("node", F.md5(F.concat_ws(":", "dimension", "letters")))
    )
    normalized_forms = materialize(
        labels.groupBy("node", "dimension", "letters").agg(
            F.sum("n_rows").alias("n_rows"),
            _most_frequent_label().alias("standard_label"),
            F.min_by("code", frequency_sort_key("n_rows", "label")).alias("code"),
        )
    )
    corrections = normalized_forms.select("node").join(
        _find_likely_typos(normalized_forms), "node", "left"
    )
    roots = find_roots(materialize(corrections))
    standard_labels = normalized_forms.selectExpr("node AS top", "standard_label")
    match_type = (
        F.when(F.col("label") == F.col("standard_label"), "standard")
        .when(F.col("depth") == 0, "variant")
        .otherwise("typo")
    )
    mapped = lookup_join(lookup_join(labels, roots, ["node"]), standard_labels, ["top"])
    return mapped.select(
        "dimension", "label", "n_rows", "standard_label", match_type.alias("match")
    )


def apply_spellings(
    cleaned: DataFrame,
    spelling_map: DataFrame,
    dimensions: Sequence[Dimension] = (POSITION, DEPARTMENT),
) -> DataFrame:
    """Standardize labels using ``build_spelling_map`` output. Unmapped labels are unchanged."""
    for dimension in dimensions:
        standard_labels = spelling_map.filter(
            F.col("dimension") == dimension.name
        ).select(F.col("label").alias(dimension.fact_label), "standard_label")
        cleaned = (
            lookup_join(cleaned, standard_labels, [dimension.fact_label])
            .withColumn(
                dimension.fact_label, F.coalesce("standard_label", dimension.fact_label)
            )
            .drop("standard_label")
        )
    return cleaned


def _find_likely_typos(normalized_forms: DataFrame) -> DataFrame:
    """Set each form's ``parent`` to its most frequent fuzzy match, if that is far more frequent.

    Uses symmetric delete matching: two forms match if deleting at most one character from each
    makes them equal, which covers an insertion, deletion, substitution or transposition. Each
    deletion key keeps only its most frequent form, so the cost is one narrow row per character
    and label pairs are never enumerated.
    """
    sort_key = frequency_sort_key("n_rows", "node").withField("code", F.col("code"))
    expected_typos = F.col("best.n_rows") * TYPO_SHARE
    candidates = with_group_aggregates(
        _generate_deletion_keys(normalized_forms),
        ["key"],
        ["node"],
        F.min,
        best=sort_key,
    )
    return (
        candidates.filter(F.col("best.n_rows") >= F.col("n_rows") * TYPO_RATIO)
        .filter(
            F.col("n_rows") <= expected_typos + TYPO_DEVIATIONS * F.sqrt(expected_typos)
        )
        .filter("(code <> best.code) IS NOT TRUE")
        .groupBy("node")
        .agg(F.min("best")["node"].alias("parent"))
    )


def _generate_deletion_keys(normalized_forms: DataFrame) -> DataFrame:
    """Generate a hash ``key`` for each form and for each of its single-character deletions.

    A string's digest is the XOR of its (character, position) hashes. A deletion shifts later
    characters left by one, so a cumulative XOR yields all digests in time linear in string length.
    """
    grade = normalize_text(
        F.array_join(
            F.regexp_extract_all("standard_label", F.lit(_GRADE_MARKS), 0), "/"
        )
    )
    characters = normalized_forms.select(
        "node",
        "n_rows",
        "code",
        F.xxhash64("dimension", grade).alias("kind"),
        F.length("letters").alias("size"),
        # The sentinel space adds nothing to the digest, so deleting it yields the original form.
        F.split(F.concat("letters", F.lit(" ")), "").alias("letters"),
    ).selectExpr("* EXCEPT (letters)", "posexplode(letters) AS (place, letter)")
    char_index = F.col("place")
    form_window = Window.partitionBy("node")
    is_label_char = char_index < F.col("size")
    char_hash = F.when(is_label_char, F.xxhash64("letter", char_index)).otherwise(0)
    shifted_hash = F.when(
        is_label_char, F.xxhash64("letter", char_index - 1)
    ).otherwise(0)
    prefix_xor = F.bit_xor(char_hash.bitwiseXOR(shifted_hash)).over(
        form_window.orderBy(char_index)
    )
    digest = (
        F.bit_xor(shifted_hash)
        .over(form_window)
        .bitwiseXOR(prefix_xor)
        .bitwiseXOR(char_hash)
    )
    return (
        characters.withColumn("key", F.xxhash64("kind", digest))
        .filter((F.col("size") >= MIN_TYPO_LENGTH) | ~is_label_char)
        .select("node", "n_rows", "code", "key")
    )


def _labels_with_codes(
    cleaned: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Return each label's ``n_rows`` and majority source ``code`` (null if none qualifies)."""
    code_columns = {
        label_col: F.col(code_col)
        for code_col, label_col in CODED_LABELS.items()
        if code_col in cleaned.columns
    }
    cases = {
        dimension.name: {
            "label": F.col(dimension.fact_label),
            "code": code_columns.get(dimension.fact_label, F.lit(None)).cast("string"),
        }
        for dimension in dimensions
    }
    top_code = F.min(F.when(F.isnotnull("code"), frequency_sort_key("count", "code")))
    total_rows = F.sum("count")
    is_majority_code = (top_code["count"] >= MIN_CODED_ROWS) & (
        2 * top_code["count"] > total_rows
    )
    return (
        cleaned.select(stack("dimension", cases))
        .groupBy("dimension", "label", "code")
        .count()
        .groupBy("dimension", "label")
        .agg(
            total_rows.alias("n_rows"),
            F.when(is_majority_code, top_code["code"]).alias("code"),
        )
    )


def _most_frequent_label() -> Column:
    return F.min(frequency_sort_key("n_rows", "label"))["label"]
