"""Two-stage language identification: predict the family, then the language within that family.

Both stages use voting among one-vs-one linear SVMs over hashed byte n-grams of the words. A
classifier for two related languages is trained on only those two, so all of its weights go toward
distinguishing them, and far fewer classifiers are needed than for all language pairs.

Spark draws a bounded sample per language and trains each classifier in its own task. Prediction
reads full texts and requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterworks.llm.arrays import expand_ranges
from rosterworks.llm.columns import sanitize_text, expand_struct
from rosterworks.llm.words import NOT_LETTERS, Words, raw_bytes
from rosterworks.llm.workers import map_text, ship_library, text_chunks

UNDETERMINED = "und"
# ISO 639-1 codes by language family. Unlisted languages form one additional family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "germanic": "af da de en fy is lb nb nl nn no sv",
    "indic": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "malayic": "id jv ms tl",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
}

SAMPLE_PER_LANGUAGE = 1000
# A text in an unknown script is ambiguous at both stages and scores about 0.25. One that quotes a
# second known language at length is ambiguous at one stage, scores about 0.5, and should be kept.
MIN_SCORE = 0.35
FEATURE_BITS = 16
LONGEST_NGRAM = 4
# Excerpt lengths in words. Training on excerpts as well as full texts helps on short texts.
EXCERPT_WORDS = (2, 4, 8, 32)
# The SVM penalty for margin violations (C), and the gradient tolerance for convergence.
PENALTY = 300.0
TOLERANCE = 0.02
# The model is collected and broadcast. This many classifiers take 256 MB.
MAX_CLASSIFIERS = 1024

# Knuth's multiplier for hashing 32-bit keys.
_HASH_MULTIPLIER = np.uint32(2654435761)

LanguageGroup = tuple[str, ...]
Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Languages grouped by family, with one SVM per pair of families or of related languages."""

    families: tuple[LanguageGroup, ...]
    machines: Mapping[tuple[LanguageGroup, LanguageGroup], np.ndarray]

    @classmethod
    def train(
        cls,
        labelled_df: DataFrame,
        sample_per_language: int = SAMPLE_PER_LANGUAGE,
        families: Mapping[str, str] = FAMILIES,
    ) -> "LanguageIdentifier":
        """Train on ``text`` and ``lang``, using at most ``sample_per_language`` texts per language.

        Sampling is hash-based, so it does not depend on row order. Rows with a null language or no
        letters are ignored, and duplicate texts count once. If there are no valid rows, the model
        predicts ``UNDETERMINED`` for every text.
        """
        ship_library(labelled_df.sparkSession)
        valid_df = labelled_df.filter(F.col("lang").isNotNull() & _has_letter())
        valid_df = valid_df.select(
            F.col("lang").cast("string"), sanitize_text().alias("text")
        )
        distinct_count = F.approx_count_distinct("text")
        text_counts = dict(
            valid_df.groupBy("lang").agg(distinct_count).take(MAX_CLASSIFIERS + 2)
        )
        family_by_lang = {
            code: name for name, codes in families.items() for code in codes.split()
        }
        langs_by_family = defaultdict(tuple)
        for language in sorted(text_counts):
            langs_by_family[family_by_lang.get(language)] += (language,)
        class_pairs = list(combinations(langs_by_family.values(), 2))
        for family in langs_by_family.values():
            class_pairs += combinations(_singleton_groups(family), 2)
        if len(class_pairs) > MAX_CLASSIFIERS:
            raise ValueError(
                f"more than {MAX_CLASSIFIERS} machines are needed; name more families"
            )
        classifiers = _train_classifiers(
            _sample_per_language(valid_df, text_counts, sample_per_language),
            class_pairs,
        )
        return cls(tuple(langs_by_family.values()), classifiers)

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``lang_score`` (0 to 1), based only on the untruncated ``text``.

        The score is the product of the family and language probabilities, each against the closest
        competing class. A text that is null or has no letters is ``UNDETERMINED`` with score 0.
        Ties are broken by the largest minimum margin, then alphabetically.
        """
        spark = documents.sparkSession
        model = spark.sparkContext.broadcast(self)
        schema = "lang_pred string, lang_score double"
        return expand_struct(
            documents,
            map_text(spark, schema, lambda: model.value._classify, _has_letter()),
        )

    def keep_identified(
        self, documents: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Run ``predict`` and keep documents identified with a score of at least ``min_score``."""
        predictions = self.predict(documents)
        is_identified = (F.col("lang_pred") != UNDETERMINED) & (
            F.col("lang_score") >= min_score
        )
        return predictions.filter(is_identified)

    def _classify(self, texts: pa.Array, has_letter: pa.Array) -> dict[str, np.ndarray]:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = _Features(texts)
            has_letter = has_letter.to_numpy(zero_copy_only=False)
            family_preds, family_probs = self._vote(features, self.families)
            for family_idx in np.unique(family_preds[has_letter]):
                members = self.families[family_idx]
                mask = has_letter & (family_preds == family_idx)
                lang_preds, lang_probs = self._vote(
                    features, _singleton_groups(members)
                )
                languages[mask] = np.array(members, object)[lang_preds[mask]]
                scores[mask] = (family_probs * lang_probs)[mask]
        return {"lang_pred": languages, "lang_score": scores}

    def _vote(
        self, features: "_Features", classes: Sequence[LanguageGroup]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's class with the most votes and its lowest pairwise probability.

        Under squared hinge loss, a margin in [-1, 1] estimates ``2 * probability - 1``.
        """
        votes = np.zeros((len(classes), features.n_texts))
        min_probs = np.ones_like(votes)
        for i, j in combinations(range(len(classes)), 2):
            margins = features.margins(self.machines[classes[i], classes[j]]).clip(
                -1, 1
            )
            for class_idx, margin in ((i, margins), (j, -margins)):
                votes[class_idx] += margin > 0
                min_probs[class_idx] = np.minimum(
                    min_probs[class_idx], (1 + margin) / 2
                )
        predictions = np.argmax(2 * votes + min_probs, axis=0)
        return predictions, min_probs[predictions, np.arange(features.n_texts)]


class _Features:
    """Relative byte n-gram frequencies per text, with n-grams extracted once per distinct word."""

    def __init__(self, texts: pa.Array):
        self.n_texts = len(texts)
        self._words = Words.split(pc.utf8_lower(texts), NOT_LETTERS)
        vocab_bytes, offsets = raw_bytes(self._words.vocabulary)
        # Pad the distinct words with spaces to mark word boundaries.
        padded = np.insert(
            np.frombuffer(vocab_bytes, np.uint8), offsets, ord(" ")
        ).astype(np.uint32)
        self._starts = offsets + np.arange(len(offsets))
        # Feature index of the n-gram starting at each byte (0 if none), one row per n-gram length.
        self._features = np.zeros((LONGEST_NGRAM, len(padded) - 1), np.uint16)
        ngrams = np.zeros_like(padded)
        within_word = np.ones(len(padded), bool)
        for shift in range(LONGEST_NGRAM):
            next_bytes = np.roll(padded, -shift)
            ngrams = ngrams << 8 | next_bytes
            features = (ngrams * _HASH_MULTIPLIER) >> (32 - FEATURE_BITS)
            self._features[shift] = (
                features * (within_word if shift else next_bytes != ord(" "))
            )[:-1]
            within_word &= (next_bytes != ord(" ")) | (shift == 0)
        self._sizes = np.maximum(self._per_text(self._features > 0), 1)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return self._per_text(weights.take(self._features)) / self._sizes

    def examples(self, text_idx: int) -> Iterator[Example]:
        """Yield sparse feature vectors for a full text and for evenly spaced excerpts of it."""
        word_ids = self._words.ids[slice(*self._words.bounds[text_idx : text_idx + 2])]
        yield self._vector(word_ids)
        for i, length in enumerate(EXCERPT_WORDS, 1):
            if length < len(word_ids):
                start = (len(word_ids) - length) * i // (len(EXCERPT_WORDS) + 1)
                yield self._vector(word_ids[start : start + length])

    def _vector(self, word_ids: np.ndarray) -> Example:
        word_ids, word_counts = np.unique(word_ids, return_counts=True)
        word_indices, positions = expand_ranges(
            self._starts[word_ids], self._starts[word_ids + 1]
        )
        hashes = self._features[:, positions]
        features, inverse = np.unique(hashes[hashes > 0], return_inverse=True)
        counts = np.bincount(
            inverse,
            np.broadcast_to(word_counts[word_indices], hashes.shape)[hashes > 0],
        )
        return features, (counts / max(counts.sum(), 1)).astype(np.float32)

    def _per_text(self, ngram_values: np.ndarray) -> np.ndarray:
        word_sums = np.add.reduceat(
            ngram_values.sum(axis=0, dtype=float), self._starts[:-1]
        )
        return np.bincount(self._words.owners, word_sums[self._words.ids], self.n_texts)


def train_svm(examples: Sequence[Example]) -> np.ndarray:
    """Fit linear SVM weights with squared hinge loss on examples premultiplied by their labels.

    Uses dual coordinate descent (Hsieh et al., 2008), which always converges. Between full passes
    it iterates over the support vectors only, and it runs until gradients are within ``TOLERANCE``.
    """
    weights = np.zeros(1 << FEATURE_BITS)
    duals = [0.0] * len(examples)
    ridge = 1 / (2 * PENALTY)
    hessian_diag = [float(values @ values) + ridge for _, values in examples]
    rng = np.random.default_rng(0)

    def run_descent_pass(indices: np.ndarray) -> float:
        max_gradient = 0.0
        for i in rng.permutation(indices).tolist():
            features, values = examples[i]
            gradient = float(weights.take(features) @ values) - 1 + ridge * duals[i]
            if step := max(-gradient / hessian_diag[i], -duals[i]):
                max_gradient = max(max_gradient, abs(gradient))
                duals[i] += step
                weights[features] += step * values
        return max_gradient

    while (max_gradient := run_descent_pass(np.arange(len(examples)))) > TOLERANCE:
        while run_descent_pass(np.flatnonzero(duals)) > max_gradient / 4:
            pass
    return weights.astype(np.float32)


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _singleton_groups(family: LanguageGroup) -> list[LanguageGroup]:
    return [(language,) for language in family]


def _sample_per_language(
    df: DataFrame, text_counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Sample the lowest-hash texts per language, adding their rank scaled to [0, 1) as ``place``.

    Each language is prefiltered to about twice the sample size, so no task sorts a whole language.
    """
    fractions = [
        min(1.0, 2 * sample_size / max(count, 1)) for count in text_counts.values()
    ]
    fraction_by_lang = F.map_from_arrays(
        F.lit(list(text_counts)), F.lit(fractions)
    ).cast("map<string, double>")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        df.withColumn(
            "draw", F.shiftrightunsigned(F.xxhash64("text", "lang"), 11) / 2**53
        )
        .filter(F.col("draw") < fraction_by_lang[F.col("lang")])
        .distinct()
        .withColumn("place", (rank - 1) / sample_size)
        .filter("place < 1")
    )


def _train_classifiers(
    sample_df: DataFrame, class_pairs: Sequence[tuple[LanguageGroup, LanguageGroup]]
) -> dict:
    """Train one classifier per task. Languages in a class split one sample quota evenly."""
    if not class_pairs:
        return {}

    def train_pair(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        examples_by_hash = {}
        for batch in batches:
            for chunk in (batch[span] for span in text_chunks(batch["text"])):
                features, labels = _Features(chunk["text"]), chunk["sign"].to_pylist()
                for i, text_hash in enumerate(chunk["draw"].to_pylist()):
                    examples_by_hash[text_hash] = [
                        (f, labels[i] * v) for f, v in features.examples(i)
                    ]
        weights = train_svm(
            [
                example
                for text_hash in sorted(examples_by_hash)
                for example in examples_by_hash[text_hash]
            ]
        )
        yield pa.record_batch({"contest": key, "weights": [weights.tobytes()]})

    assignments = [
        {"lang": language, "contest": pair_idx, "sign": label, "share": 1 / len(group)}
        for pair_idx, pair in enumerate(class_pairs)
        for label, group in zip((1, -1), pair)
        for language in group
    ]
    # Safe to broadcast: bounded by MAX_CLASSIFIERS and the number of languages, which is no larger.
    assignments = F.broadcast(
        sample_df.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
    )
    weights_df = (
        sample_df.join(assignments, "lang")
        .filter("place < share")
        .groupBy("contest")
        .applyInArrow(train_pair, "contest long, weights binary")
    )
    return {
        class_pairs[n]: np.frombuffer(weights, np.float32)
        for n, weights in weights_df.collect()
    }
