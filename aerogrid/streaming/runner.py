"""Shared helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from aerogrid.sources.files import BINARY_FILE_SCHEMA, Storage, to_file_listing

# Batch size limits. Bounded batches process a backlog in steps, so a failure costs only one batch.
BOUNDED_BATCHES = {"maxBytesPerTrigger": 64 * 2**30}
UNLIMITED_BATCH_OPTIONS = {}


def read_file_listing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``path``, ``file_name`` and ``byte_count`` of files arriving in ``folder``."""
    reader = _build_stream_reader(spark, BINARY_FILE_SCHEMA, BOUNDED_BATCHES)
    return to_file_listing(reader.format("binaryFile").load(folder))


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    batching: Mapping[str, int] = BOUNDED_BATCHES,
) -> DataFrame:
    """Stream Parquet data from ``path``, which may be a directory or a single file."""
    if Storage(spark, path).is_file(path):
        # The file source accepts only directories and glob patterns.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return _build_stream_reader(spark, schema, batching).parquet(path)


def _build_stream_reader(
    spark: SparkSession, schema: str, batching: Mapping[str, int]
) -> DataStreamReader:
    # The default maxFileAge skips files a week older than the newest, which can miss copied files.
    return spark.readStream.schema(schema).options(maxFileAge="36500d", **batching)


def start(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``process_batch``, which must be idempotent.

    Spark replays the in-flight batch after a restart. By default the query processes all available
    data and stops; with a trigger interval in ``every``, such as ``"1 minute"``, it keeps running.
    """
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    ).start()
