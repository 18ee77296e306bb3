"""Base classes for streaming jobs that read from an inbox directory, and a helper to backfill them from a table.

Input can arrive arbitrarily late and no pitch may be dropped, so watermarks are only used for state eviction.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moundwatch.schema import to_ddl
from moundwatch.sources.merging import MergeTable


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint in one directory and resumes from it on restart."""

    input_columns: ClassVar[Mapping[str, str]]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's writer for a stream with the `input_columns` schema."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def close(self) -> DataFrame:
        """Return the job's final output. Call only when no more input will arrive."""
        return self.result()

    def read_inbox(self, inbox_dir: str, **options: str | int) -> DataFrame:
        """Read a directory of Parquet files as a stream. Options such as `maxBytesPerTrigger` control batch size."""
        return (
            self.spark.readStream.schema(to_ddl(self.input_columns))
            .options(**options)
            .parquet(str(inbox_dir))
        )

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query on any stream matching `input_columns`, passing `trigger` to `DataStreamWriter.trigger`."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, inbox_dir: str, **options: str | int) -> None:
        """Process all files that arrived since the last run, then stop."""
        self.start(
            self.read_inbox(inbox_dir, **options), availableNow=True
        ).awaitTermination()


class StreamingMergeJob(StreamingJob):
    """A streaming job that persists its state in tables, so executor state does not grow with history."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._tables: dict[str, MergeTable] = {}

    @abstractmethod
    def merge(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch. Must be idempotent, because Spark retries interrupted batches."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build a writer that calls `merge` on each micro-batch."""
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self.merge(batch_df)
        )

    def table(self, name: str, **table_options: str) -> MergeTable:
        """Return the job's table with the given name."""
        return self._tables.setdefault(
            name, MergeTable(self.spark, f"{self.folder}/{name}", **table_options)
        )


def replay(
    job: StreamingJob, df: DataFrame, arrival_order: Column, n_batches: int = 3
) -> DataFrame:
    """Backfill a new job from a stored table and return its result.

    Rows are passed unchanged, split into roughly equal batches by the numeric `arrival_order`; ties share a batch.
    The job stops after each batch and resumes from its checkpoint, as it would under a scheduler.
    """
    quantiles = [k / n_batches for k in range(1, n_batches)]
    boundaries = (
        df.agg(F.percentile_approx(arrival_order, quantiles)).first()[0]
        if quantiles
        else []
    )
    inbox_dir = f"{job.folder}/inbox"
    for lower, upper in pairwise([None, *sorted(set(boundaries or [])), None]):
        batch_df = df if lower is None else df.filter(arrival_order > lower)
        batch_df = (
            batch_df if upper is None else batch_df.filter(arrival_order <= upper)
        )
        batch_df.write.parquet(inbox_dir, mode="append")
        job.catch_up(inbox_dir)
    return job.close()
