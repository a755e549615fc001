"""Validation, maintenance and analysis queries for the snapshot archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aerogrid.operators import audit, skill, snapshots
from aerogrid.operators.quality import build_release_report
from aerogrid.plans import archive, ingest, layouts
from aerogrid.session import work_folder
from aerogrid.sources.published import PublishedTable
from aerogrid.sources.tables import read_species, read_table

# Train/test split: models are trained on hours before this time and evaluated on the rest.
TEST_FROM = datetime(2026, 3, 25)


def select_forecast(
    spark: SparkSession, data_dir: str, start: datetime = datetime(2026, 3, 22)
) -> DataFrame:
    """Return one run, filtered to the catalog species, standard lead hours and forecast area."""
    return snapshots.select_slice(
        _read_snapshots(spark, data_dir), read_species(spark, data_dir), start
    )


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report constraint violations and failed release checks for each snapshot."""
    return build_release_report(_read_snapshots(spark, data_dir), ["run_id"])


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing lead hours, missing cells and duplicates per snapshot and catalog species."""
    return audit.check_completeness(
        _read_snapshots(spark, data_dir), read_species(spark, data_dir)
    )


def grid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid points added or removed between snapshots, with the affected cities."""
    return audit.diff_snapshot_grids(
        _read_snapshots(spark, data_dir), read_table(spark, data_dir, "cities")
    )


def forecast_age_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot that was live at the time of each request, and its age."""
    requests = read_table(spark, data_dir, "city_requests")
    return audit.get_snapshot_age_at_request(requests, _read_snapshots(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate value quantiles per species, for calibrating thresholds."""
    return audit.compute_value_quantiles(_read_snapshots(spark, data_dir))


def approx_snapshot_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct point and cell counts per snapshot and overall, as a cheap size check."""
    return audit.estimate_cardinalities(_read_snapshots(spark, data_dir))


def snapshot_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each snapshot to its own partition and return its file statistics."""
    table = PublishedTable(spark, work_folder(spark, "snapshots"), layouts.SNAPSHOTS)
    table.replace(_read_snapshots(spark, data_dir))
    return ingest.compute_snapshot_sizes(table)


def compact_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive to one valid row per cell and return the result."""
    compacted = archive.compact_archive(
        _read_snapshots(spark, data_dir), work_folder(spark, "compact")
    )
    return snapshots.to_cells(compacted.read(), "copies")


def merge_forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all snapshots into a history table with the latest value per series and hour."""
    return archive.update_history(
        _read_snapshots(spark, data_dir), work_folder(spark, "history")
    ).read()


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the missing values that block a snapshot's release, using neighbouring values."""
    return snapshots.impute_missing_values(_read_snapshots(spark, data_dir))


def repair_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write imputed copies of snapshots with missing values and run the release checks on them."""
    repaired = archive.repair_archive(
        _read_snapshots(spark, data_dir), work_folder(spark, "repaired")
    )
    return build_release_report(repaired.read(), ["run_id"])


def run_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change between consecutive runs for the same grid points and hours."""
    return skill.compute_revisions(_read_snapshots(spark, data_dir))


def lead_time_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error by lead time, using the same-day run as ground truth."""
    return skill.compute_lead_errors(
        _read_snapshots(spark, data_dir), read_species(spark, data_dir)
    )


def fit_lead_correction(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Fit a correction for longer-lead forecasts on earlier days and evaluate it on later days."""
    return skill.fit_lead_corrections(_read_snapshots(spark, data_dir), test_from)


def predict_exceedance(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Predict the probability that the actual level is High or worse for each next-day hour."""
    species = read_species(spark, data_dir)
    return skill.predict_exceedance_probability(
        _read_snapshots(spark, data_dir), species, test_from
    )


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_snapshots")
