"""Read a raw table as a Structured Streaming file source."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tenantlens.sinks.store import TableStore
from tenantlens.sources.schemas import TABLES


@dataclass(frozen=True)
class FileStreamSource:
    """A landing folder for Parquet files, with its batch size and trigger settings.

    With `every_seconds`, the stream runs until it is stopped. Otherwise it stops after
    processing all available files, and the next run resumes from the checkpoint.
    """

    folder: str
    files_per_batch: int | None = None
    every_seconds: int | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the files as a stream with the declared schema of `table`."""
        reader = spark.readStream.schema(TABLES[table])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default Spark would skip files that are a week older than the newest one.
        reader = reader.option("maxFileAge", "36500d")
        # Use a glob so that the path can also point to a single-file table.
        parent, name = posixpath.split(self.folder.rstrip("/"))
        return reader.parquet(posixpath.join(parent, f"{{{name}}}"))

    def run(self, writer: DataStreamWriter, store: TableStore, name: str) -> None:
        """Run the streaming query that writes table `name`, checkpointing next to that table."""
        if self.every_seconds:
            writer = writer.trigger(processingTime=f"{self.every_seconds} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        query = writer.option(
            "checkpointLocation", store.path(f"{name}_progress")
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
