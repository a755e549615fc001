"""Grid-level queries over the live forecast: time series, maps and connected regions."""

from pyspark.sql import DataFrame, SparkSession

from aerogrid.operators import geocoding, maps, nearest, series, zones
from aerogrid.operators.forecast import with_valid_time
from aerogrid.sources.tables import read_species, read_table


def grid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the cities and population served by each live grid point."""
    return geocoding.summarize_grid_usage(
        _read_forecast(spark, data_dir), read_table(spark, data_dir, "cities")
    )


def pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance from every named location to every grid point."""
    locations = read_table(spark, data_dir, "named_locations")
    return nearest.compute_pairwise_distances(
        locations, _read_forecast(spark, data_dir)
    )


def collect_grid_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ranked panels per grid point, so any city can be served with a single lookup."""
    return series.build_panels(
        with_valid_time(_read_forecast(spark, data_dir)), read_species(spark, data_dir)
    )


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each period of consecutive hours in which a grid point is High or worse."""
    return series.find_exceedance_episodes(
        _read_forecast(spark, data_dir), read_species(spark, data_dir)
    )


def rolling_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour mean and hour-over-hour change for each series."""
    return series.compute_rolling_means(_read_forecast(spark, data_dir))


def fit_daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the strength and peak time of the daily cycle for each active series."""
    return series.fit_daily_cycles(_read_forecast(spark, data_dir))


def severity_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the forecast values in each of the four severity bands, per species."""
    return maps.count_by_band(
        _read_forecast(spark, data_dir), read_species(spark, data_dir)
    )


def worst_species_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot species into one row per grid point and hour, and identify the most severe."""
    return maps.find_worst_species(
        _read_forecast(spark, data_dir), read_species(spark, data_dir)
    )


def map_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each field to three resolutions for overview maps."""
    return maps.build_map_pyramid(_read_forecast(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected regions where a species is High or worse, for each hour."""
    return maps.find_hotspots(
        _read_forecast(spark, data_dir), read_species(spark, data_dir)
    )


def plume_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each Very High plume from its first hour to its last."""
    return maps.find_plumes(
        _read_forecast(spark, data_dir), read_species(spark, data_dir)
    )


def cluster_grid_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster grid points into five zones by species mix, for regional summaries."""
    return zones.cluster_zones(
        _read_forecast(spark, data_dir), read_species(spark, data_dir)
    )


def _read_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "live_forecast")
