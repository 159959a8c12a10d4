"""Queries that run each corpus operator on its full input table in a corpus directory."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterworks.llm import corpus
from rosterworks.llm.columns import fingerprint
from rosterworks.llm.decontamination import find_contamination
from rosterworks.llm.language_id import LanguageIdentifier
from rosterworks.llm.language_model import KneserNeyModel
from rosterworks.llm.near_duplicates import near_duplicate_classes
from rosterworks.llm.personal_data import find_personal_data
from rosterworks.llm.quality_rules import judge_quality
from rosterworks.llm.sharding import assign_shards, text_size
from rosterworks.llm.token_counts import count_tokens, default_sections
from rosterworks.llm.warc import WarcArchive
from rosterworks.sources.scratch import scratch_folder

# PII types detected without a context keyword. They get their own counts and digest.
BASE_PII_TYPES = ("email", "ip", "card", "phone")
# Every WARC record requires a capture timestamp, but the pages table has none.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return find_personal_data(corpus.read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_TYPES
        ],
        F.sha2(format_spans(filter_spans(*BASE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(F.col("personal_data")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, deduplicating payloads, and read the records back."""
    archive = WarcArchive(spark, location or scratch_folder(spark, "archive"))
    archive.write(corpus.read_pages(spark, data_dir), UNKNOWN_CAPTURE_TIME)
    return archive.records().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality results per document. ``base_failed`` flags short or repetitive text."""
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return judge_quality(corpus.read_documents_repartitioned(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, labeling each document with its cluster's smallest id."""
    return near_duplicate_classes(corpus.read_documents_repartitioned(spark, data_dir))


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing by bytes and colocating exact duplicates."""
    sized_df = corpus.read_documents(spark, data_dir).select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        fingerprint(F.col("text")).alias("content"),
    )
    return assign_shards(
        sized_df, corpus.SHARDS, F.col("size"), F.col("content")
    ).select(
        *("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot"),
        # Balancing by bytes gives no guarantee about assignments after a shard is added.
        F.lit(None).cast("int").alias("grown_shard"),
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, in total and for its first line, body and last line."""
    documents_df = corpus.read_documents_repartitioned(spark, data_dir)
    counts_df = count_tokens(documents_df, default_sections())
    tokens_by_section = F.map_from_arrays(
        "section_tokens.name", "section_tokens.tokens"
    )
    sections = ("opening", "body", "closing")
    return counts_df.select(
        "doc_id",
        "n_tokens",
        *[
            tokens_by_section[name].cast("long").alias(f"{name}_tokens")
            for name in sections
        ],
        "n_crossing_tokens",
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard mixture, with one row per document for each epoch it appears in."""
    mixture_df = corpus.build_standard_mixture(
        corpus.read_documents(spark, data_dir)
    ).documents()
    leaf_cols = (corpus.domain().alias("domain"), "lang", "source")
    return mixture_df.select("doc_id", *leaf_cols, "n_tokens", "epoch", "epoch_order")


def language_model_scores(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Score every document with a trigram model trained on 90% of the documents."""
    documents_df = corpus.read_documents_repartitioned(spark, data_dir)
    documents_df = documents_df.withColumn("held_out", corpus.is_held_out(10))
    location = location or scratch_folder(spark, "model")
    model = KneserNeyModel.train(documents_df.filter("NOT held_out"), location)
    return model.score(documents_df).select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        *("score", "perplexity"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize benchmark contamination per document: overlapping words and matched items."""
    contamination_df = find_contamination(
        corpus.read_documents_repartitioned(spark, data_dir),
        corpus.read_benchmark(spark, data_dir),
    )
    item_ids = F.array_sort(F.array_distinct(F.array_compact("matches.item_id")))
    return contamination_df.select(
        *("doc_id", "n_words", "n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.zeroifnull(F.array_max("matches.length")).alias("longest_match"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 20% of the documents from training."""
    documents_df = corpus.read_documents(spark, data_dir)
    documents_df = documents_df.withColumn("held_out", corpus.is_held_out(5))
    identifier = LanguageIdentifier.train(documents_df.filter("NOT held_out"))
    return identifier.predict(documents_df).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")
    )
