"""Base class for streaming jobs: one checkpoint and output location, and two trigger modes."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rosterworks.session import preferring


class StreamJob(ABC):
    """A job that writes a stream to a table and resumes when restarted with the same location.

    The checkpoint is stored next to the table because they must stay in sync: the table identifies
    micro-batches by the checkpoint's batch IDs.
    """

    preferred_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def follow(self, stream_df: DataFrame, every: str = "15 minutes") -> StreamingQuery:
        """Start the job with a processing-time trigger and return the running query."""
        return self._writer(stream_df).trigger(processingTime=every).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        with preferring(self.spark, self.preferred_settings):
            self._writer(stream_df).trigger(
                availableNow=True
            ).start().awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the output table."""

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply row-level transformations. Spark can prune source columns only at this step."""
        return stream_df

    @abstractmethod
    def _apply(self, batch_df: DataFrame, label: str) -> None:
        """Write a prepared micro-batch. A replayed batch has the same label."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._prepare(stream_df)
            .writeStream.foreachBatch(
                lambda df, batch_id: self._apply(df, f"batch-{batch_id}")
            )
            .option("checkpointLocation", f"{self.location}/checkpoint")
        )
