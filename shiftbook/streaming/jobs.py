"""Shared building blocks for streaming jobs: file sources, output folders and checkpointing.

Punches can arrive weeks late and must never be dropped, so no watermarks are used. State that
grows only with headcount lives in Spark's state store. State that also grows over time lives in
date-partitioned tables, and each micro-batch reads only the partitions it affects.

Spark replays a micro-batch if a run stops before committing it, so every `apply_batch` must be
idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from shiftbook.schemas import INPUT_TABLES
from shiftbook.sources.filesystem import escape_glob


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader for files of any age. By default Spark skips those a week older than the latest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_feed(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `folder` using the schema of the given input table."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        INPUT_TABLES[table_name]
    )
    return reader.parquet(escape_glob(folder))


def start_foreach_batch(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call `apply_batch` with each micro-batch and its id, resuming from `checkpoint_dir`.

    The query stops after processing all available data, unless `every` sets a trigger interval
    such as '1 minute'.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(apply_batch)
        .outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under `root`.

    A new instance with the same `root` resumes from the last checkpoint.

    Attributes:
        feeds: the input tables the job consumes, in the order their streams are passed.
    """

    feeds: tuple[str, ...] = ("punches",)

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        checkpoint_dir = f"{self.root}/progress"
        return start_foreach_batch(
            self.prepare(*streams), self.apply_batch, checkpoint_dir, every
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams).awaitTermination()

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `apply_batch`."""

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of the prepared stream into the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the data processed so far."""
