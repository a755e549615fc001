"""Streaming jobs over the request log.

Log rows can be duplicated and arrive arbitrarily late, so no watermark could safely evict
streaming state. Requests are deduplicated against the stored table instead. Duplicates share a
timestamp and the table is partitioned by date, so each batch reads only the affected partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerogrid.functions.clock import hour_start
from aerogrid.operators.responses import get_current_conditions
from aerogrid.operators.search import (
    FORECAST_ENDPOINTS,
    deduplicate_requests,
    resolve_requests,
)
from aerogrid.schemas import CITIES, LIVE_FORECAST
from aerogrid.session import materialize
from aerogrid.sources.parquet import Layout
from aerogrid.sources.published import PublishedTable
from aerogrid.sources.tables import read_rows
from aerogrid.streaming.runner import start

ANSWERS = Layout(
    """request_id bigint, requested_at timestamp_ntz, status string, geoname_id bigint,
    top_species string, top_value double""",
    part_by="date(requested_at)",
)

COUNTED_REQUESTS = Layout(
    "request_id bigint, requested_at timestamp_ntz, geoname_id bigint",
    part_by="date(requested_at)",
)

DEMAND = Layout(
    """window_start timestamp_ntz, geoname_id bigint, request_count bigint,
    last_requested_at timestamp_ntz""",
    part_by="date(window_start)",
)


def answer_requests(
    requests: DataFrame,
    cities_path: str,
    forecast_path: str,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append one response per forecast request to ``target``, with that hour's worst species.

    The cities and the forecast are reloaded for each batch, so updates take effect immediately.
    """
    spark = requests.sparkSession
    answers_table = PublishedTable(spark, target, ANSWERS)

    def process_batch(batch_df: DataFrame) -> None:
        cities = read_rows(spark, cities_path, CITIES)
        forecast = read_rows(spark, forecast_path, LIVE_FORECAST)
        answers_table.append(
            get_current_conditions(
                _filter_new_requests(batch_df, answers_table), cities, forecast
            )
        )

    return start(requests, checkpoint, process_batch, every)


def count_demand(
    requests: DataFrame,
    cities_path: str,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain forecast request counts per city and hour at ``target``.

    Each batch recomputes the affected date partitions from the stored requests, so late rows
    update their hourly count and replaying a batch is idempotent.
    """
    spark = requests.sparkSession
    requests_table = PublishedTable(spark, f"{target}/_requests", COUNTED_REQUESTS)
    demand_table = PublishedTable(spark, target, DEMAND)

    def process_batch(batch_df: DataFrame) -> None:
        requests_table.append(
            resolve_requests(
                _filter_new_requests(batch_df, requests_table),
                read_rows(spark, cities_path, CITIES),
            )
        )
        matched_requests = requests_table.read_overlapping(batch_df).dropna(
            subset="geoname_id"
        )
        window_start = hour_start(F.col("requested_at")).alias("window_start")
        demand = matched_requests.groupBy(window_start, "geoname_id").agg(
            F.count("*").alias("request_count"),
            F.max("requested_at").alias("last_requested_at"),
        )
        demand_table.replace_parts(demand)

    return start(requests, checkpoint, process_batch, every)


def _filter_new_requests(batch_df: DataFrame, table: PublishedTable) -> DataFrame:
    """Return the batch's deduplicated forecast requests that are not yet in ``table``."""
    unique_requests = deduplicate_requests(batch_df, FORECAST_ENDPOINTS, "requested_at")
    return materialize(
        unique_requests.join(
            table.read_overlapping(batch_df), "request_id", "left_anti"
        )
    )
