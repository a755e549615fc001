"""Geocode places into the cities table and maintain each city's grid point assignment."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogrid.defaults import GLOBAL_AREA
from aerogrid.functions.clock import timestamp_literal
from aerogrid.operators.forecast import distinct_points, filter_box
from aerogrid.operators.joins import lookup_join, repartition_evenly
from aerogrid.operators.nearest import EXACT, Tolerance, find_nearest_points
from aerogrid.operators.places import CITY_FIELDS, to_city_schema, deduplicate_places
from aerogrid.operators.ranking import assign_ids, top_n_rows
from aerogrid.schemas import GRID_POINT, POINT
from aerogrid.session import materialize


def snap_places(
    gazetteer: DataFrame, forecast: DataFrame, tolerance: Tolerance = EXACT
) -> DataFrame:
    """Return the nearest grid point and its distance for each place with valid coordinates."""
    places = deduplicate_places(
        filter_box(gazetteer, GLOBAL_AREA), ["geonameid", *POINT]
    )
    nearest = find_nearest_points(places, "geonameid", forecast, tolerance=tolerance)
    return nearest.select("geonameid", *GRID_POINT, "distance_km")


def geocode(places: DataFrame, forecast: DataFrame) -> DataFrame:
    """Convert distinct places to cities at their nearest grid points, without id or timestamp."""
    nearest = find_nearest_points(places.select(*CITY_FIELDS), "geonameid", forecast)
    return materialize(to_city_schema(nearest.drop("distance_km", "position")))


def assign_city_ids(
    geocoded: DataFrame, created_at: datetime, first_id: int = 1
) -> DataFrame:
    """Assign ids to new cities in ``geoname_id`` order and set ``created_at``."""
    with_ids = assign_ids(geocoded, "geoname_id", first_id)
    return with_ids.withColumn("created_at", timestamp_literal(created_at))


def get_next_id(cities: DataFrame) -> int:
    """Return the maximum city id plus one, or 1 if there are no cities."""
    return (cities.agg(F.max("id")).first()[0] or 0) + 1


def upsert_cities(
    cities: DataFrame, geocoded: DataFrame, created_at: datetime
) -> DataFrame:
    """Upsert ``geocoded`` into ``cities`` and record the ``action`` taken on each row.

    Existing cities are ``updated`` but retain their id and creation time, new cities are
    ``inserted``, and cities missing from the batch are ``kept``.
    """
    existing_keys = cities.select("geoname_id", "id", "created_at")
    new_cities = geocoded.join(existing_keys, "geoname_id", "left_anti")
    inserted = assign_city_ids(new_cities, created_at, get_next_id(cities))
    updated = geocoded.join(existing_keys, "geoname_id")
    unchanged = cities.join(geocoded, "geoname_id", "left_anti")
    return (
        unchanged.withColumn("action", F.lit("kept"))
        .unionByName(updated.withColumn("action", F.lit("updated")))
        .unionByName(inserted.withColumn("action", F.lit("inserted")))
        .select(*cities.columns, "action")
    )


def resnap_cities(cities: DataFrame, forecast: DataFrame) -> DataFrame:
    """Snap cities to their nearest current grid points, adding ``distance_km`` and ``status``.

    A city is ``orphaned`` if its stored point has no forecast, ``moved`` if another point is
    nearer, and ``unchanged`` otherwise. If the forecast is empty, the new point is null.
    """
    grid = materialize(distinct_points(forecast))
    stored_cols = ["stored_latitude", "stored_longitude"]
    stored_cities = cities.withColumnsRenamed(dict(zip(GRID_POINT, stored_cols)))
    nearest = find_nearest_points(
        repartition_evenly(cities.select("id", *POINT), ["id"]), "id", grid
    )
    active_points = grid.toDF(*stored_cols).withColumn("in_service", F.lit(True))
    status = (
        F.when(F.isnull("in_service"), "orphaned")
        .when(F.array(*stored_cols) != F.array(*GRID_POINT), "moved")
        .otherwise("unchanged")
    )
    return (
        lookup_join(stored_cities, active_points, stored_cols, "id", grid.count())
        .join(
            nearest.select("id", *GRID_POINT, "distance_km").hint("merge"), "id", "left"
        )
        .select(*cities.columns, "distance_km", status.alias("status"))
    )


def with_grid_point(cities: DataFrame, *columns: str | Column) -> DataFrame:
    """Select each city's stored grid point, aliased to the forecast's names, plus ``columns``."""
    point_cols = (
        F.col(source).alias(target) for source, target in zip(GRID_POINT, POINT)
    )
    return cities.select(*point_cols, *columns)


def aggregate_population(cities: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Aggregate ``city_count`` and ``population`` by stored grid point and ``group_cols``."""
    point_cols = (
        F.col(source).alias(target) for source, target in zip(GRID_POINT, POINT)
    )
    return cities.groupBy(*point_cols, *group_cols).agg(
        F.count("*").alias("city_count"),
        F.sum(F.zeroifnull("population")).alias("population"),
    )


def summarize_grid_usage(forecast: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the row count, species count, city count and population of each grid point."""
    points = forecast.groupBy(*POINT).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("constituent_type").alias("species_count"),
    )
    return points.join(aggregate_population(cities), POINT, "left").fillna(
        0, ["city_count", "population"]
    )


def get_top_countries(cities: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` countries by city count."""
    city_counts = cities.groupBy("country_code").agg(F.count("*").alias("city_count"))
    return top_n_rows(city_counts, [F.desc("city_count"), "country_code"], limit)
