"""Read and validate roster CSV deliveries: a header, then one 36-field record per line.

A delivery is a file anywhere under the landing directory, identified by its relative path. A
delivery too large for a single file can be a directory named ``file_name=<name>`` of part files,
each with a header. Files are read as text, so Spark can split large ones and no malformed line is
dropped. Names starting with '_' or '.' are reported but not read, which lets a site upload under
such a name and rename when done.
"""

import logging
import re
from collections.abc import Iterator
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rosterworks.functions.csv_fields import (
    is_well_formed,
    split_fields,
    parse_field,
    unquote,
)
from rosterworks.scaling.joins import lookup_join
from rosterworks.schema import INT, RAW_ROSTER_SCHEMA
from rosterworks.session import preferring
from rosterworks.sources.files import Folder
from rosterworks.sources.scratch import materialize, materialize_partitions

# Validation failure reasons, in the order they are checked.
FAULTS = ("bad_shape", "bad_integer", "missing_key", "repeated_key")
BAD_SHAPE, BAD_INTEGER, MISSING_KEY, REPEATED_KEY = FAULTS

# Spark's default file open cost is 4 MB. Parsing makes each byte much more expensive than usual, so
# with that default small files would get most of the tasks and large files would share a few.
CSV_SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}

# Extracts the key (the second field of a line) without parsing the other fields.
_KEY_FIELD_PATTERN = r'^(?:(?:"[^"]*+")++|[^,]*+),((?:"[^"]*+")++|[^,]*+)'

log = logging.getLogger(__name__)


def read_lines(
    reader: DataFrameReader | DataStreamReader,
    landing_dir: str,
    line_ending: str | None = None,
) -> DataFrame:
    """Read all delivery lines as a batch or a stream. Accepts any line ending by default.

    ``is_header`` flags each file's first line, regardless of content. It depends on read order,
    so materialize or cache the lines before filtering them.
    """
    lines_df = reader.text(landing_dir, lineSep=line_ending, recursiveFileLookup=True)
    path = F.col("_metadata.file_path")
    first_split_id = F.when(
        F.col("_metadata.file_block_start") == 0, F.xxhash64(path)
    ).otherwise(0)
    return lines_df.select(
        _delivery_name(path, Folder(lines_df.sparkSession, landing_dir)).alias(
            "file_name"
        ),
        F.col("value").alias("line_text"),
        (_differs_from_previous(first_split_id) & (first_split_id != 0)).alias(
            "is_header"
        ),
    )


def skipped_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Log and return the ``file_name`` of each file or directory skipped because of its name."""
    landing, glob_prefix, skipped = Folder(spark, landing_dir), "", []
    while landing.has(glob_prefix + "*"):
        skipped += landing.names(glob_prefix + "{_*,.*,*._COPYING_}")
        glob_prefix += "[^_.]*/"
    # _SUCCESS markers aren't deliveries, and Spark does read names like "_a=b".
    skipped = [
        path for path in skipped if not re.search(r"(^|/)_(SUCCESS|[^/]*=[^/]*)$", path)
    ]
    for path in skipped:
        log.warning("%s is not read as long as it has that name", path)
    return spark.createDataFrame(
        pa.table({"file_name": pa.array(skipped, pa.string())})
    )


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into 36 typed columns and record any row-level error in ``fault``."""
    line = F.col("line_text")
    fields = F.col("_fields")
    indexed_fields = list(enumerate(RAW_ROSTER_SCHEMA))
    columns = {
        field.name: parse_field("_texts", i, field.dataType)
        for i, field in indexed_fields
    }
    has_invalid_integer = " OR ".join(
        f"({field.name} IS NULL AND get(_texts, {i}) IS NOT NULL)"
        for i, field in indexed_fields
        if field.dataType == INT
    )
    fault = (
        F.when(~is_well_formed(line, fields, len(RAW_ROSTER_SCHEMA)), BAD_SHAPE)
        .when(F.expr(has_invalid_integer), BAD_INTEGER)
        .when(F.isnull("empid"), MISSING_KEY)
    )
    return (
        lines_df.withColumn("_fields", split_fields(line))
        .withColumn("_texts", F.transform(fields, unquote))
        .withColumns(columns)
        .withColumn("fault", fault)
        .drop("_fields", "_texts")
    )


def flag_duplicate_keys(records_df: DataFrame) -> DataFrame:
    """Set ``fault`` on all otherwise valid records that share an ``empid``, across all files."""
    flagged_df = _mark_duplicates(
        records_df, records_df.filter("fault IS NULL"), "empid"
    )
    fault = F.coalesce("fault", F.when(F.col("_is_repeated"), REPEATED_KEY))
    return flagged_df.withColumn("fault", fault).drop("_is_repeated")


class Deliveries:
    """The deliveries in a landing directory, parsed once and validated.

    ``records`` has ``file_name``, the 36 fields, and ``fault`` and ``line_text`` for invalid
    records. ``files`` lists every delivery, including header-only files, and ``skipped`` lists
    those that weren't read. All three are materialized, so using them triggers no recomputation.

    A cheap first pass finds keys that appear on multiple lines. The lines are then joined to those
    keys, with at most one shuffle, and are parsed and written. Only the duplicate candidates, which
    may share a key with another valid record, are checked again.
    """

    def __init__(
        self, spark: SparkSession, landing_dir: str, line_ending: str | None = None
    ):
        key = F.xxhash64(
            F.replace(F.regexp_extract("line_text", _KEY_FIELD_PATTERN, 1), F.lit('"'))
        )
        lines_df = read_lines(spark.read, landing_dir, line_ending).withColumn(
            "_key", key
        )
        outcome = (
            F.when(F.col("is_header"), "header")
            .when(F.isnull("fault") & F.col("_is_repeated"), "suspect")
            .otherwise("settled")
        )
        with preferring(spark, CSV_SCAN_SETTINGS):
            flagged_df = _mark_duplicates(lines_df, lines_df, "_key")
            parsed_df = parse_records(flagged_df).withColumn("outcome", outcome)
            pruned_df = _keep_line_text_if(
                parsed_df, "fault IS NOT NULL OR outcome = 'suspect'"
            )
            pruned_df = pruned_df.drop("_key", "_is_repeated", "is_header")
            partitions = materialize_partitions(
                pruned_df, "outcome", ("header", "suspect", "settled")
            )
        rechecked_df = materialize(
            _keep_line_text_if(
                flag_duplicate_keys(partitions["suspect"]), "fault IS NOT NULL"
            )
        )
        self.records = partitions["settled"].unionByName(rechecked_df)
        self.files = partitions["header"].select("file_name").distinct()
        self.skipped = skipped_files(spark, landing_dir)


def find_invalid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the invalid records in a table of numbered lines, each with its ``fault``."""
    parsed_df = parse_records(lines_df.filter("line_no <> 1"))
    checked_df = materialize(parsed_df.select(*lines_df.columns, "empid", "fault"))
    return flag_duplicate_keys(checked_df).filter("fault IS NOT NULL").drop("empid")


def _mark_duplicates(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Add ``_is_repeated``: true if the key is duplicated in ``reference_df``, otherwise null."""
    duplicate_keys_df = materialize(
        reference_df.groupBy(key).count().filter("count > 1")
    )
    flags_df = duplicate_keys_df.withColumn("_is_repeated", F.lit(True))
    return lookup_join(df, flags_df, [key], counted_in="count")


def _keep_line_text_if(records_df: DataFrame, condition: str) -> DataFrame:
    return records_df.withColumn(
        "line_text", F.when(F.expr(condition), F.col("line_text"))
    )


def _differs_from_previous(column: Column) -> Column:
    """Compare each row with the previous one in its partition, avoiding the shuffle of ``lag``."""

    @F.arrow_udf("boolean")
    def detect_changes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = np.zeros(1, np.int64)
        for batch in batches:
            values = np.concatenate([previous, batch.to_numpy()])
            previous = values[-1:]
            yield pa.array(values[1:] != values[:-1])

    return detect_changes.asNondeterministic()(column)


def _delivery_name(path: Column, landing: Folder) -> Column:
    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    # Path segments matched by a glob in the landing path are part of the delivery name.
    depth = len(
        list(takewhile(lambda segment: not set(segment) & set("*?[{"), landing.parts()))
    )
    rel_path = F.regexp_replace(path, f"^[^/]*(?://[^/]*)?(?:/[^/]+){{0,{depth}}}/", "")
    # Paths are URL-encoded, and partition values are encoded a second time.
    parent, name = (
        F.regexp_extract(rel_path, "^(.*/)?file_name=([^/]*)/", n) for n in (1, 2)
    )
    multipart_name = F.concat(parent, percent_decode(name))
    return percent_decode(
        F.when(rel_path.rlike("(?:^|/)file_name=.*/"), multipart_name).otherwise(
            rel_path
        )
    )
