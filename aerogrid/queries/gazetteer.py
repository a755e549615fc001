"""Queries for profiling and validating a gazetteer extract before loading it."""

from pyspark.sql import DataFrame, SparkSession

from aerogrid.operators import geocoding, places
from aerogrid.operators.nearest import Tolerance
from aerogrid.operators.quality import build_constraint_report
from aerogrid.sources.tables import read_countries, read_table

APPROX_TOLERANCE = Tolerance(factor=1.04, extra_km=0.9)


def validate_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would violate each constraint of the cities table."""
    return build_constraint_report(
        _read_gazetteer_table(spark, data_dir), "geonameid", places.city_rules()
    )


def flag_places_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each place is in the forecast area, the export area and a supported country."""
    return places.flag_places(
        _read_gazetteer_table(spark, data_dir), read_countries(spark, data_dir)
    )


def geocode_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each filter of the geocoding job."""
    forecast = _read_forecast(spark, data_dir)
    countries = read_countries(spark, data_dir)
    return places.count_rows_by_stage(
        _read_gazetteer_table(spark, data_dir), forecast, countries
    )


def preview_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows that pass the geocoding filters."""
    return places.preview(_read_served_places(spark, data_dir))


def gazetteer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts, deletes and updates of a cities table rebuild from the gazetteer."""
    cities = read_table(spark, data_dir, "cities")
    return places.compare_with_cities(_read_served_places(spark, data_dir), cities)


def duplicate_place_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely duplicate places, which should appear only once in suggestions."""
    return places.find_duplicate_groups(_read_gazetteer_table(spark, data_dir))


def nearest_grid_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact nearest forecast grid point for every place worldwide."""
    return geocoding.snap_places(
        _read_gazetteer_table(spark, data_dir), _read_forecast(spark, data_dir)
    )


def approx_nearest_grid_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each place to a grid point at most 5 percent plus 1 km farther than the nearest."""
    forecast = _read_forecast(spark, data_dir)
    return geocoding.snap_places(
        _read_gazetteer_table(spark, data_dir), forecast, APPROX_TOLERANCE
    )


def _read_gazetteer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gazetteer")


def _read_served_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.filter_served_places(
        _read_gazetteer_table(spark, data_dir), read_countries(spark, data_dir)
    )


def _read_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "live_forecast")
