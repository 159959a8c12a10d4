"""Corpus table readers and the default training set configuration."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterworks.llm.mixing import MixtureLevel, Mixture

SHARDS = 8

# Sources by domain. Unlisted sources have a null domain and share the default weight.
DOMAIN_SOURCES = {
    "web": [f"src{number}" for number in range(8)],
    "wiki": [f"src{number}" for number in range(8, 14)],
    "books": [f"src{number}" for number in range(14, 20)],
}
DOMAIN_WEIGHTS = {"web": 0.45, "wiki": 0.3, "books": 0.25}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}
DEFAULT_WEIGHT = 0.05
MAX_EPOCHS = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_documents_repartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if needed, for work that costs far more than a shuffle.

    Each row group is read by one task, so a table with a few large ones leaves most cores idle.
    Only such tables are repartitioned; others keep their existing partitioning.
    """
    docs_df = read_documents(spark, data_dir)
    parallelism = spark.sparkContext.defaultParallelism
    # Count files in the JVM to avoid transferring every path of a large table to Python.
    if 2 * len(docs_df._jdf.inputFiles()) > parallelism:
        return docs_df
    nonempty_partitions = docs_df.select(F.spark_partition_id()).distinct().count()
    return (
        docs_df
        if 2 * nonempty_partitions > parallelism
        else docs_df.repartition(parallelism, "doc_id")
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def is_held_out(num_folds: int) -> Column:
    """Flag about one in ``num_folds`` documents as held out by id hash; false for a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(False)
    )


def domain() -> Column:
    """Map a document's source to its domain, or null if the source is unlisted."""
    return F.coalesce(
        *[
            F.when(F.col("source").isin(sources), name)
            for name, sources in DOMAIN_SOURCES.items()
        ]
    )


def build_standard_mixture(docs_df: DataFrame) -> Mixture:
    """Build a mixture with the input's token count.

    Domains and languages use their configured weights; sources are weighted equally.
    """
    levels = [
        MixtureLevel(domain(), DOMAIN_WEIGHTS, DEFAULT_WEIGHT),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, DEFAULT_WEIGHT),
        MixtureLevel("source"),
    ]
    return Mixture(docs_df, levels, max_epochs=MAX_EPOCHS)
