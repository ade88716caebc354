"""Helpers for file stream sources and micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from basketweave.cluster import temporary_scratch

# By default Spark ignores files more than a week older than the newest one seen, which can skip moved files.
MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    file_format: str = "parquet",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the files under ``input_dir`` recursively as a stream with the given schema."""
    reader = spark.readStream.schema(schema).format(file_format)
    reader = reader.options(recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.load(input_dir)


def create_stream_writer(
    stream: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    """Create a writer that checkpoints under ``folder`` and triggers every ``interval`` (``availableNow`` if unset)."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).trigger(**trigger)


def for_each_batch(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start calling ``process_batch(batch, step)``. On restart, an unfinished batch is replayed with the same rows."""

    def process_with_cleanup(batch: DataFrame, step: int) -> None:
        with temporary_scratch(batch.sparkSession):
            process_batch(batch, step)

    return (
        create_stream_writer(stream, folder, interval)
        .foreachBatch(process_with_cleanup)
        .start()
    )
