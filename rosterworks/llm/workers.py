"""Helpers for running Python functions on size-bounded chunks of text in Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rosterworks.llm.arrays import chunk_by_size
from rosterworks.llm.columns import sanitize_text
from rosterworks.llm.storage import new_file
from rosterworks.sources.files import Folder
from rosterworks.sources.scratch import scratch_folder

# Target chunk size per worker. A larger text is not split and gets its own chunk.
CHUNK_BYTES = 4 * 1024**2

# Takes a chunk of texts and returns an array or list per field name, with one value per text.
ChunkFunction = Callable[..., Mapping[str, object]]

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped, _shipping = WeakSet(), threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to all current and future executors, once per SparkContext."""
    with _shipping:
        # If the package is running from an archive, it has already been submitted to Spark.
        if spark.sparkContext in _shipped or not _PACKAGE.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source in _PACKAGE.rglob("*.py"):
                archive.write(source, source.relative_to(_PACKAGE.parent))
        folder = Folder(spark, scratch_folder(spark, "code"))
        zip_path = f"{folder.full_path()}/{_PACKAGE.name}-tasks.zip"
        with new_file(zip_path) as stream:
            stream.write(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(quote(zip_path, safe="/:@"))
        _shipped.add(spark.sparkContext)


def text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Return slices that split a batch of texts into chunks of about ``CHUNK_BYTES``."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def map_text(
    spark: SparkSession,
    schema: str,
    init_task: Callable[[], ChunkFunction],
    *extra_cols: Column,
) -> Column:
    """Apply an Arrow UDF to each row's text, returning a struct with the given DDL ``schema``.

    ``init_task`` runs once per task to load resources and returns the function that processes each
    chunk of texts. That function also receives the chunk's ``extra_cols`` values. No other columns
    are sent to Python.
    """
    ship_library(spark)
    result_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(result_type))

    def to_struct_array(values: Mapping[str, object]) -> pa.Array:
        arrays = [pa.array(values[field.name], field.type) for field in arrow_fields]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @F.arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_chunk = init_task()
        for batch in batches:
            chunks = (
                batch[chunk_slice].flatten()
                for chunk_slice in text_chunks(batch.field(0))
            )
            yield pa.concat_arrays(
                [to_struct_array(process_chunk(*chunk)) for chunk in chunks]
            )

    # Mark the UDF nondeterministic so that pushing down a filter on its result can't run it twice.
    return process_batches.asNondeterministic()(F.struct(sanitize_text(), *extra_cols))
