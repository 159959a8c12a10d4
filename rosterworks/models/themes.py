"""Classify termination reasons, from stock phrases to long interview notes, into themes.

Texts are tokenized into terms (unigrams and bigrams); a keyword is a term associated with a theme.
Keywords are learned from notes labeled by HR staff, with a short seed list to bootstrap themes
that have no labeled notes. Reasons that match no keyword go through a second pass using keywords
learned from the classified reasons. Keywords are stored in a DataFrame, so they scale to any size.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterworks.scaling.groups import count_with_share, stack
from rosterworks.scaling.joins import join_null_safe, lookup_join
from rosterworks.schema import NOT_TERMINATED, UNKNOWN
from rosterworks.sources.scratch import materialize

NOT_STATED = "Not stated"
OTHER = "Other"

# Comma-separated seed keywords (unigrams and bigrams) for each theme.
SEED_KEYWORDS = {
    "Pay": "pay, wage, wages, salary, raise, bonus, underpaid, money, compensation",
    "Other job": "offer, elsewhere, competitor, headhunted, new job, another job, other employer",
    "Working hours": "shift pattern, night shift, night shifts, rota, weekend, overtime, schedule",
    "Management": "conflict, unfair, unfairly, ignored, feedback, bullying, harassment, unhappy",
    "Career": "training, promotion, career, move up, dull, boring, bored, prospects",
    "Location": "commute, bus, closer, moved, moving, relocated, relocation",
    "Family": "family care, daily care, parent, child, children, childcare, maternity",
    "Health": "health, pain, injury, illness, medical, sick, burnout",
    "Study": "study, studies, school, college, university, degree",
    "Retirement": "pension, retired, retiring, retirement",
    "End of contract": "contract, seasonal, fixed term",
    "Restructuring": "site closed, closure, redundancy, redundant, layoff, laid off, outsourced",
    "Attendance": "missed shifts, attendance, absenteeism, no show",
    "Performance": "goals missed, targets missed, performance, probation",
    "Conduct": "breach, misconduct, theft, fraud, violation",
}

# A keyword's share is the fraction of texts containing it that have its theme, smoothed by adding
# SMOOTHING_COUNT to the denominator. Seed keywords have a share of 1.
SMOOTHING_COUNT = 2
MIN_SHARE = 0.4

# Correct a word only if a word with one extra letter is at least this many times as frequent in the
# same context (previous and next word). Valid words that resemble a keyword have other contexts.
MISSPELLING_RATIO = 20
MISSPELT_WORD_LENGTHS = (3, 30)


class ThemeModel:
    """Keyword classifier built from seeds and optional ``(note_text, coded_theme)`` rows."""

    def __init__(
        self,
        spark: SparkSession,
        notes: DataFrame | None = None,
        seeds: Mapping[str, str] = SEED_KEYWORDS,
    ):
        keywords = _build_seed_keywords(spark, seeds)
        if notes is not None:
            labeled = notes.select(
                _words("note_text"), F.col("coded_theme").alias("theme")
            )
            terms = labeled.dropna().select(
                F.explode(_extract_terms()).alias("term"), "theme"
            )
            # Learned keywords override seed keywords for the same term.
            learned_keywords = materialize(_learn_keywords(terms))
            keywords = learned_keywords.unionByName(
                keywords.join(learned_keywords, "term", "anti")
            )
        self._cues = materialize(keywords)

    def add_theme(self, df: DataFrame, column: str) -> DataFrame:
        """Add the predicted ``theme`` of a text column, or ``OTHER`` if no keyword matches.

        Selects the highest total keyword weight, breaking ties by first match. Scans ``df`` twice.
        """
        # Use the text's hash as the join key to avoid copying a long text onto every term row.
        keyed = df.withColumn("text_key", F.md5(column))
        texts = materialize(
            keyed.groupBy("text_key", _words(column)).agg(F.count("*").alias("uses"))
        )
        terms = materialize(_extract_corrected_terms(texts))
        first_pass = materialize(_select_best_themes(terms, self._cues))
        labeled_terms = terms.join(first_pass, "text_key")
        learned_keywords = materialize(_learn_keywords(labeled_terms))
        unmatched_terms = materialize(terms.join(first_pass, "text_key", "anti"))
        themes = first_pass.unionByName(
            _select_best_themes(unmatched_terms, learned_keywords)
        )
        themes = materialize(
            texts.select("text_key", "uses").join(themes, "text_key", "left")
        )
        classified = lookup_join(keyed, themes, ["text_key"], counted_in="uses")
        return classified.fillna(OTHER, "theme").drop("text_key")


def exit_reason_themes(
    employees: DataFrame, notes: DataFrame | None = None
) -> DataFrame:
    """Count leavers per theme overall, by department and by manager. Each leaver has one theme."""
    leavers = materialize(
        employees.filter("attrition_flag").select(
            "department", "manager_name", "termination_reason"
        )
    )
    classified = ThemeModel(employees.sparkSession, notes).add_theme(
        leavers, "termination_reason"
    )
    unstated = F.when(
        F.col("termination_reason").isin(NOT_TERMINATED, UNKNOWN), NOT_STATED
    )
    groups = {
        "all": {"member": F.lit("all")},
        "department": {"member": F.col("department")},
        "manager": {"member": F.col("manager_name")},
    }
    df = classified.select(
        stack("breakdown", groups), F.coalesce(unstated, "theme").alias("theme")
    )
    return count_with_share(df, ["breakdown", "member"], ["theme"], "leavers")


def theme_accuracy(notes: DataFrame) -> DataFrame:
    """Compute classification accuracy per labeled theme on a holdout set.

    Holds out about 25% of distinct tokenized texts, keeping duplicates in the same split.
    """
    labeled = notes.filter("coded_theme IS NOT NULL AND note_text RLIKE r'\\p{L}'")
    is_held_out = F.pmod(F.xxhash64(_words("note_text")), 4) == 0
    model = ThemeModel(notes.sparkSession, labeled.filter(~is_held_out))
    is_correct = F.col("theme") == F.col("coded_theme")
    return (
        model.add_theme(labeled.filter(is_held_out), "note_text")
        .groupBy("coded_theme")
        .agg(
            F.count("*").alias("notes"),
            F.count_if(is_correct).alias("agreed"),
            F.count_if(F.col("theme") == OTHER).alias("unthemed"),
            (F.avg(is_correct.cast("int")) * 100).alias("agreed_pct"),
        )
    )


def _words(column: str) -> Column:
    return F.regexp_extract_all(F.lower(column), F.lit(r"\p{L}+"), 0).alias("words")


def _extract_terms() -> Column:
    """Return distinct unigrams and bigrams. Bigrams omit the space to match any spacing."""
    ngrams_sql = (
        "transform(words, (word, i) -> array(word, concat(word, get(words, i + 1))))"
    )
    return F.array_distinct(F.array_compact(F.flatten(F.expr(ngrams_sql))))


def _extract_corrected_terms(texts: DataFrame) -> DataFrame:
    """Correct misspellings and return each text's distinct terms with their first position."""
    context_cols = ["word", "before", "after"]
    token_sql = "struct(word, get(words, i - 1) AS before, get(words, i + 1) AS after, i AS place)"
    tokens = texts.selectExpr(
        "text_key", "uses", f"inline(transform(words, (word, i) -> {token_sql}))"
    )
    trigram_counts = materialize(
        tokens.groupBy(*context_cols).agg(F.sum("uses").alias("uses"))
    )
    typo_candidates = (
        trigram_counts.filter(F.col("uses") >= MISSPELLING_RATIO)
        .filter(F.length("word").between(*MISSPELT_WORD_LENGTHS))
        .selectExpr("*", "explode(sequence(1, length(word))) AS gap")
        .selectExpr(
            "overlay(word, '', gap, 1)", *context_cols[1:], "struct(uses, word)"
        )
        .toDF(*context_cols, "meant")
    )
    corrections = materialize(
        join_null_safe(trigram_counts, typo_candidates, context_cols, "inner")
        .filter(F.col("meant.uses") >= F.col("uses") * MISSPELLING_RATIO)
        .groupBy(*context_cols)
        .agg(F.max("meant")["word"].alias("meant"))
    )
    corrected_token = F.struct("place", F.coalesce("meant", "word").alias("word"))
    return (
        lookup_join(tokens, corrections, context_cols)
        .groupBy("text_key")
        .agg(F.array_sort(F.collect_list(corrected_token))["word"].alias("words"))
        .select("text_key", F.posexplode(_extract_terms()).alias("place", "term"))
    )


def _learn_keywords(terms: DataFrame) -> DataFrame:
    """Select terms with a dominant theme, given one ``(term, theme)`` row per text and term."""
    top_theme = F.max(F.struct("count", "theme"))
    share = top_theme["count"] / (F.sum("count") + SMOOTHING_COUNT)
    return (
        terms.groupBy("term", "theme")
        .count()
        .groupBy("term")
        .agg(top_theme["theme"].alias("theme"), share.alias("share"))
        .filter(F.col("share") >= MIN_SHARE)
    )


def _select_best_themes(terms: DataFrame, keywords: DataFrame) -> DataFrame:
    """Pick each text's top theme, cubing shares so a strong keyword outweighs several weak ones."""
    weight = F.sum((F.col("share") ** 3).cast("decimal(10, 9)"))
    return (
        lookup_join(terms, keywords, ["term"], "inner")
        .groupBy("text_key", "theme")
        .agg(weight.alias("weight"), (-F.min("place")).alias("earliness"))
        .groupBy("text_key")
        .agg(F.max(F.struct("weight", "earliness", "theme"))["theme"].alias("theme"))
    )


def _build_seed_keywords(spark: SparkSession, seeds: Mapping[str, str]) -> DataFrame:
    seed_rows = stack(
        "theme", {theme: {"cues": F.lit(text)} for theme, text in seeds.items()}
    )
    term = F.explode(F.split(F.replace(F.lower("cues"), F.lit(" ")), ","))
    themes = spark.range(1, numPartitions=1).select(seed_rows)
    return themes.select(term.alias("term"), "theme", F.lit(1.0).alias("share"))
