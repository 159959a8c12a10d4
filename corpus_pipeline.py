"""Build a sharded training set from a raw corpus in five stages.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the
cluster's shared storage, so losing an executor recomputes at most part of one stage.

Every stage processes full texts and returns no rows for empty input. Extra columns pass through
unchanged regardless of name, except that the last stage sets ``shard`` and ``slot``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterworks.llm import corpus
from rosterworks.llm.columns import pack, unpack
from rosterworks.llm.decontamination import drop_contaminated
from rosterworks.llm.language_id import LanguageIdentifier
from rosterworks.llm.near_duplicates import drop_near_duplicates
from rosterworks.llm.sharding import assign_shards
from rosterworks.llm.storage import stored
from rosterworks.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no corpus language, and fill in missing language labels.

    The model is trained on the labelled documents; if there are none, every document is dropped.
    Null, empty and letter-free texts are always dropped. Duplicates are kept or dropped together.
    """
    identified_df = LanguageIdentifier.train(docs).keep_identified(
        pack(docs, text=F.col("text"))
    )
    labelled_row = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return unpack(identified_df.withColumn("row", labelled_row))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group.

    Identical rows count as duplicates, texts with no words form one group, and null ids sort last.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, corpus.read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources above their target weight and upsample those below it.

    A null language or source forms its own group. Texts with no words are dropped, and duplicate
    rows are sampled together.
    """
    input_cols = {name: F.col(name) for name in ("doc_id", "text", "lang", "source")}
    return unpack(corpus.build_standard_mixture(pack(docs, **input_cols)).documents())


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, roughly balancing shards by bytes.

    Identical texts share a shard, as do null texts. Each duplicate row gets its own slot.
    """
    return assign_shards(docs, corpus.SHARDS)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a corpus folder."""
    docs = corpus.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder that gets one subfolder per shard")
    options = parser.parse_args()
    training_set = run(build_session(), options.corpus).sortWithinPartitions(
        "shard", "slot"
    )
    training_set.write.partitionBy("shard").parquet(options.output)
