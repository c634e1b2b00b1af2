"""Shared source reader and base class for streaming jobs.

Results arrive out of order and a rerun may correct any block, so there are no watermarks and late data is never
dropped. A job's state is retained for the lifetime of its study: use one folder per study.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridloom.session import with_setting
from gridloom.sources.case import from_stored, stored_schema
from gridloom.sources.layouts import EntityKind
from gridloom.storage import literal


def read_result_stream(
    spark: SparkSession,
    folder: str,
    kind: EntityKind,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an entity kind's Parquet result files from `folder`, using the declared schema."""
    reader = spark.readStream.schema(stored_schema(kind.results)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return from_stored(reader.parquet(literal(folder)), kind.results)


class StreamingJob(ABC):
    """A streaming query that stores its checkpoint and output in one folder.

    Restarting with the same folder resumes from the checkpoint without losing or duplicating rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the stream writer, without a checkpoint location or trigger."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, state_partitions: int | None = None, **trigger) -> StreamingQuery:
        """Start the query, passing extra keyword arguments to `DataStreamWriter.trigger`.

        The number of state partitions cannot change after the first start. It defaults to the session's number
        of shuffle partitions.
        """
        writer = self.writer().option("checkpointLocation", f"{self.folder}/progress")
        writer = writer.trigger(**trigger) if trigger else writer
        if not state_partitions:
            return writer.start()
        with with_setting(self.spark, "spark.sql.shuffle.partitions", state_partitions):
            return writer.start()

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.start(state_partitions, availableNow=True).awaitTermination()
        return self.read()
