"""Filters and basic transformations for the live forecast."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogrid.defaults import Box
from aerogrid.functions.clock import hours_interval, timestamp_literal, valid_time
from aerogrid.functions.geo import (
    as_coordinate,
    from_micro_degrees,
    in_box,
    to_micro_degrees,
)
from aerogrid.schemas import POINT, SERIES


def conform_forecast(snapshot: DataFrame, loaded_at: datetime) -> DataFrame:
    """Conform a snapshot to the live table schema. Coordinates that overflow become null."""
    return snapshot.withColumns(
        {
            "load_timestamp": timestamp_literal(loaded_at),
            "latitude": from_micro_degrees(to_micro_degrees(F.col("lat"))),
            "longitude": from_micro_degrees(to_micro_degrees(F.col("lon"))),
        }
    ).drop("lat", "lon")


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, batches)


def filter_box(
    df: DataFrame, box: Box, coordinates: Sequence[str] = POINT
) -> DataFrame:
    """Filter to rows inside ``box``, bounds inclusive, with predicate pushdown."""
    coordinate_type = df.schema[coordinates[0]].dataType.simpleString()
    return df.filter(in_box(*map(F.col, coordinates), box, coordinate_type))


def filter_point(forecast: DataFrame, lat: float, lon: float) -> DataFrame:
    """Filter to rows at an exact grid point, with predicate pushdown."""
    point_df = forecast.filter(F.col("latitude") == as_coordinate(F.lit(lat))).filter(
        F.col("longitude") == as_coordinate(F.lit(lon))
    )
    return point_df.select(
        "start_date", "forecast_time", "constituent_type", "constituent_value"
    )


def distinct_points(forecast: DataFrame) -> DataFrame:
    """Return the distinct grid points in the forecast."""
    return forecast.select(*POINT).distinct()


def with_valid_time(forecast: DataFrame) -> DataFrame:
    """Select the series key, ``valid_utc`` and ``value`` of each row, keeping duplicates."""
    value = F.col("constituent_value").alias("value")
    return forecast.select(*SERIES, valid_time().alias("valid_utc"), value)


def deduplicate_hourly_values(forecast: DataFrame) -> DataFrame:
    """Deduplicate by series and ``valid_utc``, keeping the maximum ``value``.

    Duplicates are aggregated before the shuffle, so a series has at most one row per forecast hour.
    """
    return (
        with_valid_time(forecast)
        .groupBy(*SERIES, "valid_utc")
        .agg(F.max("value").alias("value"))
    )


def filter_horizon(
    values: DataFrame, now: datetime, horizon_hours: int | None = 24
) -> DataFrame:
    """Keep values from ``now`` through ``horizon_hours`` elapsed hours; ``None`` keeps all rows."""
    if horizon_hours is None:
        return values
    start = timestamp_literal(now)
    return values.filter(
        F.col("valid_utc").between(start, start + hours_interval(horizon_hours))
    )


def peak_time() -> Column:
    """Return an aggregate expression for the earliest ``valid_utc`` with the maximum ``value``."""
    return F.min(F.struct(-F.col("value"), "valid_utc"))["valid_utc"]
