"""Read and write web archives as seekable Zstandard bundles of WARC records.

An archive is a directory. ``bundles/`` holds files of independent frames followed by a seek table,
and the Parquet table ``index/`` maps each record id to its bundle, frame and offset within that
frame. Reading a record decompresses only one frame, and any number of tasks can read a bundle in
parallel.

Each task attempt writes bundles under unique names, and Spark commits the index rows of only one
attempt. The index is therefore the source of truth, and files orphaned by a lost executor are never
read.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterworks.llm import warc_records
from rosterworks.llm.columns import fingerprint
from rosterworks.llm.seekable import FrameReader, FrameWriter
from rosterworks.llm.storage import new_file, open_file, shuffle_cleanup, stored
from rosterworks.llm.workers import ship_library
from rosterworks.scaling.joins import lookup_join
from rosterworks.session import shuffle_partitions
from rosterworks.sources.files import Folder

INDEX_FIELDS = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)

# Adjacent frames go to the same partition, so the task opens their bundle only once.
FRAMES_PER_READ = 16
_ROWS_PER_BATCH = 500


class WarcArchive:
    """A WARC archive in a directory accessible to all executors."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._index = f"{location}/index"
        self._bundles = Folder(spark, f"{location}/bundles").full_path()

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime,
        min_revisit_bytes: int = 0,
        frame_bytes: int = 256 * 1024,
        bundle_bytes: int = 1024**3,
        level: int = 3,
    ) -> None:
        """Write one record per ``(page_id, url, html)`` row. Fails if the archive already exists.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
        largest id becomes a response record, and the others become revisit records that refer to
        it. A naive ``captured_at`` is treated as UTC.

        Null html is written as an empty payload, and a null id sorts lowest. A null or empty URL is
        read back as null; spaces and control characters in URLs are percent-encoded. Duplicate rows
        produce duplicate records. A page larger than ``frame_bytes`` closes its frame. Empty input
        produces an empty archive, and extra columns are ignored.
        """
        utc_time = (
            captured_at.astimezone(timezone.utc) if captured_at.tzinfo else captured_at
        )
        warc_date = utc_time.strftime("%Y-%m-%dT%H:%M:%SZ")
        bundles_dir = self._bundles
        index_schema = to_arrow_schema(StructType.fromDDL(INDEX_FIELDS))

        def write_bundle(rows: Iterator[dict]) -> Iterator[dict]:
            bundle = f"{uuid.uuid4().hex}.warc.zst"
            with new_file(f"{bundles_dir}/{bundle}") as stream:
                writer = FrameWriter(stream, frame_bytes, level)
                for row in rows:
                    record_id, record = warc_records.encode(**row, date=warc_date)
                    entry = (
                        record_id,
                        row["page_id"],
                        bundle,
                        *writer.add(record),
                        len(record),
                    )
                    yield dict(zip(index_schema.names, entry))
                    if writer.plain_bytes >= bundle_bytes:
                        break
                writer.finish()

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = _iter_rows(batches)
            for first_row in rows:
                entries = write_bundle(chain([first_row], rows))
                while entry_batch := list(islice(entries, _ROWS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(entry_batch, index_schema)

        ship_library(self._spark)
        captures = _with_revisits(pages, min_revisit_bytes)
        with shuffle_cleanup(self._spark):
            captures.mapInArrow(write_partition, INDEX_FIELDS).write.parquet(
                self._index
            )

    def index(self) -> DataFrame:
        return self._spark.read.schema(INDEX_FIELDS).parquet(self._index)

    def records(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read all records, or only those whose ``record_id`` or ``page_id`` is in ``keys_df``.

        Only frames containing those records are fetched. A revisit record has no ``payload``; its
        size and digest describe the full payload, and ``refers_to`` is the response's page id.
        """
        bundles_dir = self._bundles
        schema = to_arrow_schema(StructType.fromDDL(warc_records.RECORD_FIELDS))

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for bundle, bundle_entries in groupby(
                _iter_rows(batches), itemgetter("bundle")
            ):
                with open_file(f"{bundles_dir}/{bundle}") as file:
                    reader = FrameReader(file)
                    for frame_idx, frame_entries in groupby(
                        bundle_entries, itemgetter("frame")
                    ):
                        frame = reader.frame(frame_idx)
                        spans = map(itemgetter("offset", "length"), frame_entries)
                        rows = [
                            warc_records.decode(frame[pos : pos + size])
                            for pos, size in spans
                        ]
                        yield pa.RecordBatch.from_pylist(rows, schema)

        ship_library(self._spark)
        entries = self.index()
        if keys_df is not None:
            entries = entries.join(keys_df, keys_df.columns, "semi")
        frame_bucket = F.floor(F.col("frame") / FRAMES_PER_READ)
        return (
            entries.select("bundle", "frame", "offset", "length")
            .repartition(shuffle_partitions(self._spark), "bundle", frame_bucket)
            .sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(read_partition, warc_records.RECORD_FIELDS)
        )

    def pages(self) -> DataFrame:
        """Reconstruct ``(page_id, url, html)`` rows, resolving revisits to their response html."""
        records = stored(self.records())
        responses = records.where("record_type = 'response'")
        payloads = responses.selectExpr(
            "page_id AS refers_to", "payload_digest", "payload"
        )
        keys = ["refers_to", "payload_digest"]
        revisits = records.where("record_type = 'revisit'").drop("payload")
        restored = responses.unionByName(
            lookup_join(revisits, payloads.dropDuplicates(keys), keys)
        )
        return restored.select(
            "page_id", "url", F.col("payload").cast("string").alias("html")
        )


def _with_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``, linking each page with a duplicate payload to its response page.

    Groups by fingerprint rather than by payload, and spreads duplicates out to avoid skew.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        fingerprint(payload).alias("content"),
    )
    duplicates = stored(
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return lookup_join(
        captures, duplicates, ["content"], counted_in="copies"
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "if(page_id <=> response, NULL, response) AS refers_to",
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()
