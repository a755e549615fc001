"""Serving queries for the site: time series, panels, documents and pages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aerogrid.operators import city_series, interpolation, responses, search
from aerogrid.plans import publishing
from aerogrid.queries import AS_OF
from aerogrid.session import work_folder
from aerogrid.sources.tables import read_species, read_tables

_CITY_TABLES = ("cities", "live_forecast")
_REQUEST_TABLES = ("city_requests", *_CITY_TABLES)


def city_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's labelled hourly forecast in local time, with severity levels."""
    tables = read_tables(spark, data_dir, *_CITY_TABLES)
    return city_series.get_city_values(*tables, read_species(spark, data_dir))


def next_24_hours(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Filter each city's series to the default view: the 24 hours starting at ``now``."""
    return city_series.get_upcoming_series(
        *read_tables(spark, data_dir, *_CITY_TABLES), now
    )


def series_coverage(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Check whether each city's series covers ``now`` and locate the current-time marker."""
    return city_series.get_series_coverage(
        *read_tables(spark, data_dir, *_CITY_TABLES), now
    )


def interpolate_city_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the forecast at each city's coordinates from its four nearest grid points."""
    return interpolation.interpolate(*read_tables(spark, data_dir, *_CITY_TABLES))


def city_panels(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Return ranked per-species series, or the failure reason, for each panel request."""
    tables = read_tables(spark, data_dir, *_REQUEST_TABLES)
    return responses.build_panel_responses(*tables, read_species(spark, data_dir), now)


def city_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one time-ordered trace per species for each combined-chart request."""
    tables = read_tables(spark, data_dir, *_REQUEST_TABLES)
    return responses.build_trace_responses(*tables, read_species(spark, data_dir))


def forecast_documents(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Write a JSON response for every panel request, then read back and summarize each."""
    return _write_and_summarize_documents(spark, data_dir, now, search.PANELS)


def chart_documents(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Write a JSON response for every combined-chart request, then read back and summarize each."""
    return _write_and_summarize_documents(spark, data_dir, now, search.CHART)


def render_forecast_pages(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Publish a chart page for every city and named location, and return the page index."""
    tables = read_tables(spark, data_dir, "cities", "named_locations", "live_forecast")
    site_dir = work_folder(spark, "site")
    return publishing.publish_pages(
        *tables, site_dir, now, read_species(spark, data_dir)
    ).read()


def location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the raw UTC time series of the named locations."""
    tables = read_tables(spark, data_dir, "named_locations", "live_forecast")
    return publishing.publish_location_report(
        *tables, work_folder(spark, "report")
    ).read()


def _write_and_summarize_documents(
    spark: SparkSession, data_dir: str, now: datetime, endpoint: str
) -> DataFrame:
    output_dir = work_folder(spark, "documents")
    species = read_species(spark, data_dir)
    tables = read_tables(spark, data_dir, *_REQUEST_TABLES)
    publishing.write_documents(
        *tables, output_dir, now, species, endpoint, compression="gzip"
    )
    return responses.summarize_documents(
        publishing.read_documents(spark, output_dir), endpoint
    )
