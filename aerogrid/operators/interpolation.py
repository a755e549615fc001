"""Interpolate forecasts at each city's coordinates from the surrounding grid points.

Nearby cities share most of their source points, so they are processed in spatial blocks, and each
block receives one copy of every point it needs. Values are shuffled as daily arrays and exploded
into hourly rows only after the last shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerogrid.functions.clock import hours_interval
from aerogrid.functions.geo import to_micro_degrees, encode_point
from aerogrid.operators.forecast import with_valid_time
from aerogrid.operators.geocoding import with_grid_point
from aerogrid.operators.joins import (
    MIN_SLICE_ROWS,
    Audience,
    lookup_join,
    repartition_evenly,
)
from aerogrid.operators.nearest import find_nearest_points
from aerogrid.operators.series import clip_to_chart_floor, collect_sorted_points
from aerogrid.schemas import GRID_POINT, POINT, SERIES
from aerogrid.session import materialize, get_shuffle_partitions

# Minimum distance used for weighting, so a city exactly on a grid point gets a finite weight.
_MIN_DISTANCE_KM = 0.001

# Bounds the points per block on any grid, so only dense clusters of cities need salting.
_CITIES_PER_BLOCK = MIN_SLICE_ROWS // 2

_BLOCK_DAY_KEY = ["block", "constituent_type", "day"]


def interpolate(
    cities: DataFrame, forecast: DataFrame, source_count: int = 4
) -> DataFrame:
    """Interpolate city values from the nearest grid points by inverse-square distance weighting.

    Values are clipped to the chart floor. A point missing an hour is excluded from that hour's mean.
    """
    city_weights, block_points = _build_source_sets(cities, forecast, source_count)
    audience = Audience(city_weights, ["block"], "geoname_id")
    # Any partitioning works if cities are broadcast. A shuffle join needs partitioning by block.
    daily = _side_by_side(
        block_points, forecast, _BLOCK_DAY_KEY if audience.is_small else audience.on
    )
    terms = [(F.get("weights", i), F.col(f"value_{i}")) for i in range(source_count)]
    weighted_sum = sum(F.zeroifnull(weight * value) for weight, value in terms)
    total_weight = sum(
        F.when(value.isNotNull(), weight).otherwise(0.0) for weight, value in terms
    )
    return _get_hourly_source_values(audience.multiply(daily), source_count).select(
        "geoname_id",
        "constituent_type",
        "valid_utc",
        (weighted_sum / total_weight).alias("value"),
        sum(value.isNotNull().cast("int") for _, value in terms).alias("source_count"),
    )


def _build_source_sets(
    cities: DataFrame, forecast: DataFrame, source_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return cities with their ``block``, ``points`` and ``weights``, and each block's points."""
    places = repartition_evenly(cities.select("geoname_id", *POINT), ["geoname_id"])
    weight = F.greatest("distance_km", F.lit(_MIN_DISTANCE_KM)) ** -2
    sorted_points = collect_sorted_points("point", "weight")
    sources = materialize(
        find_nearest_points(places, "geoname_id", forecast, source_count)
        .withColumns({"point": F.struct(*GRID_POINT), "weight": weight})
        .groupBy("geoname_id")
        .agg(
            sorted_points["point"].alias("points"),
            sorted_points["weight"].alias("weights"),
        )
    )
    point_sets = materialize(_assign_blocks(sources))
    with_blocks = lookup_join(
        sources, point_sets, ["points"], "geoname_id", point_sets.count()
    )
    point_keys = F.transform(
        "points", lambda point: _point_key(*(point[name] for name in GRID_POINT))
    )
    return (
        with_blocks.withColumn("points", point_keys),
        with_grid_point(
            point_sets.select("block", F.inline("points")), "block"
        ).distinct(),
    )


def _assign_blocks(sources: DataFrame) -> DataFrame:
    """Assign each set of ``points`` a ``block``: a one-degree tile, split if it has many cities."""
    point_sets = (
        sources.groupBy("points")
        .agg(F.count("geoname_id").alias("cities"))
        .filter("cities > 0")
    )
    tile = [F.floor(F.col("points")[0][name]) for name in GRID_POINT]
    running_city_count = F.sum("cities").over(
        Window.partitionBy(*tile).orderBy("points")
    )
    split_index = F.floor(running_city_count / _CITIES_PER_BLOCK)
    return point_sets.select("points", F.xxhash64(*tile, split_index).alias("block"))


def _side_by_side(
    block_points: DataFrame, forecast: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Build one row per block, species and day with hourly ``times`` and a ``by_point`` value map."""
    hour, value = F.col("hour"), F.col("value")
    audience = Audience(block_points, POINT, "block")
    daily = (
        clip_to_chart_floor(with_valid_time(audience.wanted(forecast)))
        .withColumn("hour", F.hour("valid_utc"))
        .groupBy(*SERIES, (F.col("valid_utc") - hours_interval(hour)).alias("day"))
        .agg(
            F.array(*(F.max(F.when(hour == h, value)) for h in range(24))).alias(
                "values"
            )
        )
    )
    return (
        audience.join(daily)
        .withColumn("point", _point_key(*map(F.col, POINT)))
        .repartition(get_shuffle_partitions(forecast.sparkSession), *partition_cols)
        .groupBy(*_BLOCK_DAY_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("point", "values"))).alias(
                "by_point"
            )
        )
        .withColumn(
            "times", F.array(*(F.col("day") + hours_interval(h) for h in range(24)))
        )
    )


def _get_hourly_source_values(city_days: DataFrame, source_count: int) -> DataFrame:
    """Explode daily arrays to hourly rows with a column per source point, dropping empty hours."""
    value_cols = [f"value_{i}" for i in range(source_count)]
    source_arrays = (
        F.coalesce(F.try_element_at("by_point", F.get("points", i)), F.array()).alias(
            name
        )
        for i, name in enumerate(value_cols)
    )
    hourly_values = F.inline(
        F.arrays_zip(F.col("times").alias("valid_utc"), *source_arrays)
    )
    return city_days.select("*", hourly_values).dropna(how="all", subset=value_cols)


def _point_key(latitude: Column, longitude: Column) -> Column:
    return encode_point(to_micro_degrees(latitude), to_micro_degrees(longitude))
