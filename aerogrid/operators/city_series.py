"""Hourly city forecasts in local time.

Many cities share a grid point and a time zone. Results that depend only on that key are
computed once per key and joined to the cities in the final step.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogrid.functions.clock import (
    resolve_timezone,
    timestamp_literal,
    to_local_time,
    utc_offset_label,
)
from aerogrid.functions.species import SpeciesCatalog
from aerogrid.operators.forecast import with_valid_time, filter_horizon
from aerogrid.operators.geocoding import with_grid_point
from aerogrid.operators.joins import Audience, repartition_evenly
from aerogrid.operators.series import clip_to_chart_floor, collect_sorted_points
from aerogrid.schemas import POINT, SERIES

POINT_ZONE_KEY = [*POINT, "zone"]


def with_point_and_zone(cities: DataFrame, *columns: str | Column) -> DataFrame:
    """Select each city's stored grid point and resolved time zone, plus ``columns``."""
    return with_grid_point(cities, resolve_timezone().alias("zone"), *columns)


def city_audience(cities: DataFrame) -> Audience:
    """Build an :class:`Audience` of ``geoname_id`` rows keyed by grid point and time zone."""
    return Audience(
        with_point_and_zone(cities, "geoname_id"), POINT_ZONE_KEY, "geoname_id"
    )


def localize_values(values: DataFrame, audience: Audience) -> DataFrame:
    """Join ``values`` to each ``zone`` used at their grid point and add ``valid_local``."""
    local_time = to_local_time(F.col("valid_utc"), F.col("zone"))
    return audience.per_key(values).withColumn("valid_local", local_time)


def fan_out_values(values: DataFrame, audience: Audience) -> DataFrame:
    """Join each ``audience`` row to the :func:`localize_values` output for its grid point."""
    audience, values = audience.in_lanes(values)
    values = localize_values(values, audience)
    if audience.is_small:
        # Spread each point's hours across tasks to reduce skew from hot grid points.
        # The shuffle also stops Spark from repeating the local time conversion per output row.
        values = repartition_evenly(values, [*SERIES, "valid_utc"])
    return audience.multiply(values)


def get_city_values(
    cities: DataFrame, forecast: DataFrame, species: SpeciesCatalog
) -> DataFrame:
    """Return all forecast rows for each city, with label, clipped value, level and local time."""
    code = F.col("constituent_type")
    enriched = clip_to_chart_floor(with_valid_time(forecast)).withColumns(
        {
            "display_label": species.label(code),
            "level": species.level(code, F.col("value")),
        }
    )
    return fan_out_values(enriched, city_audience(cities)).select(
        "geoname_id",
        code,
        "display_label",
        "valid_utc",
        "valid_local",
        "value",
        "level",
    )


def get_upcoming_series(
    cities: DataFrame,
    forecast: DataFrame,
    now: datetime,
    horizon_hours: int | None = 24,
) -> DataFrame:
    """Return each city's series from ``now`` to the horizon as a sorted ``points`` array."""
    audience = city_audience(cities)
    upcoming = clip_to_chart_floor(
        filter_horizon(with_valid_time(forecast), now, horizon_hours)
    )
    series = (
        localize_values(upcoming, audience)
        .groupBy(*POINT_ZONE_KEY, "constituent_type")
        .agg(collect_sorted_points("valid_utc", "valid_local", "value").alias("points"))
    )
    return audience.join(series).select("geoname_id", "constituent_type", "points")


def get_series_coverage(
    cities: DataFrame, forecast: DataFrame, now: datetime
) -> DataFrame:
    """Return the time range of each city's series and, if covered, ``now`` in local time."""
    audience = city_audience(cities)
    time_ranges = (
        with_valid_time(audience.wanted(forecast))
        .groupBy(*SERIES)
        .agg(
            F.min("valid_utc").alias("first_utc"),
            F.max("valid_utc").alias("last_utc"),
            F.count_distinct("valid_utc").alias("hour_count"),
        )
    )
    zone = F.col("zone")
    covers_now = timestamp_literal(now).between(F.col("first_utc"), F.col("last_utc"))
    coverage = audience.per_key(time_ranges).withColumns(
        {
            "covers_now": covers_now,
            "now_local": F.when(
                covers_now, to_local_time(timestamp_literal(now), zone)
            ),
            "offset_label": utc_offset_label(zone, now),
        }
    )
    return audience.join(coverage).drop(*POINT_ZONE_KEY)
