"""Streaming queries that each run until all available files in the input table are processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerogrid.plans import layouts
from aerogrid.session import work_folder
from aerogrid.sources.published import PublishedTable
from aerogrid.sources.tables import TABLES, read_species, table_path
from aerogrid.streaming import deliveries, level_changes, requests
from aerogrid.streaming.runner import read_parquet_stream


def refresh_forecast_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest valid delivery as data arrives and return the final served forecast."""
    target, checkpoint = _new_stream_paths(spark)
    messages = deliveries.read_delivery_stream(
        spark, table_path(data_dir, "grid_messages")
    )
    deliveries.serve_newest_run(messages, target, checkpoint).awaitTermination()
    serving_table = PublishedTable(spark, target, layouts.SERVED_FORECAST)
    run_id = (
        F.lit(serving_table.current().notes.get("run_id"))
        .cast("string")
        .alias("run_id")
    )
    return serving_table.read().select(run_id, "*").drop("load_timestamp")


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how complete each delivery is, and whether it is large enough to load."""
    target, checkpoint = _new_stream_paths(spark)
    messages = _read_table_stream(spark, data_dir, "grid_messages")
    species = read_species(spark, data_dir)
    deliveries.track_progress(messages, target, checkpoint, species).awaitTermination()
    return PublishedTable(spark, target, deliveries.PROGRESS).read()


def stream_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the locations and hours whose severity level changed in the latest run."""
    target, checkpoint = _new_stream_paths(spark)
    snapshots = _read_table_stream(spark, data_dir, "forecast_snapshots")
    species = read_species(spark, data_dir)
    level_changes.track_level_changes(
        snapshots, target, checkpoint, species
    ).awaitTermination()
    return PublishedTable(spark, target, level_changes.CHANGES).read()


def stream_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each forecast request exactly once with the maximum value for its city and hour."""
    target, checkpoint = _new_stream_paths(spark)
    lookup_paths = (table_path(data_dir, name) for name in ("cities", "live_forecast"))
    request_log = _read_table_stream(spark, data_dir, "city_requests")
    requests.answer_requests(
        request_log, *lookup_paths, target, checkpoint
    ).awaitTermination()
    return PublishedTable(spark, target, requests.ANSWERS).read().drop("requested_at")


def stream_city_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count forecast requests per city and hour, handling late and duplicate log rows."""
    target, checkpoint = _new_stream_paths(spark)
    request_log = _read_table_stream(spark, data_dir, "city_requests")
    cities_path = table_path(data_dir, "cities")
    requests.count_demand(
        request_log, cities_path, target, checkpoint
    ).awaitTermination()
    return PublishedTable(spark, target, requests.DEMAND).read()


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, name), TABLES[name])


def _new_stream_paths(spark: SparkSession) -> tuple[str, str]:
    root = work_folder(spark, "stream")
    return f"{root}/table", f"{root}/checkpoint"
