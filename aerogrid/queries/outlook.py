"""Outlooks, alerts and rankings for cities and countries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aerogrid.operators import outlook
from aerogrid.operators.places import filter_served_places
from aerogrid.queries import AS_OF
from aerogrid.sources.tables import read_countries, read_species, read_tables

_TABLES = ("cities", "live_forecast")


def city_species_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's active species and peaks directly from the gazetteer and forecast."""
    gazetteer, forecast = read_tables(spark, data_dir, "gazetteer", "live_forecast")
    places = filter_served_places(gazetteer, read_countries(spark, data_dir))
    return outlook.species_outlook(places, forecast, read_species(spark, data_dir))


def city_daily_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each city's forecast by local date to highlight high-severity days."""
    species = read_species(spark, data_dir)
    return outlook.daily_outlook(*read_tables(spark, data_dir, *_TABLES), species)


def city_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily history, with a running total that measures season severity."""
    return outlook.season_totals(
        *read_tables(spark, data_dir, "cities", "forecast_snapshots")
    )


def city_best_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three daytime hours with the lowest exposure for each city and day."""
    species = read_species(spark, data_dir)
    return outlook.find_best_hours(*read_tables(spark, data_dir, *_TABLES), species)


def city_alerts(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Return alerts for cities where a species reaches High or worse within 24 hours."""
    species = read_species(spark, data_dir)
    return outlook.find_alerts(*read_tables(spark, data_dir, *_TABLES), species, now)


def population_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the cities and population at each severity level by country, species and hour."""
    return outlook.summarize_exposure(
        *read_tables(spark, data_dir, *_TABLES), read_species(spark, data_dir)
    )


def worst_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by peak value for each country and species."""
    return outlook.rank_cities_by_peak(*read_tables(spark, data_dir, *_TABLES))


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each species by country and local hour to show when it typically peaks."""
    return outlook.hourly_profile(*read_tables(spark, data_dir, *_TABLES))
