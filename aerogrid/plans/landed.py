"""Load landed GRIB files into the served forecast, skipping duplicates and corrupt files."""

import logging
import re
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerogrid.defaults import RELEASE_THRESHOLDS, ReleaseThresholds
from aerogrid.functions.species import STANDARD_SPECIES, SpeciesCatalog
from aerogrid.plans import layouts
from aerogrid.plans.ingest import index_files
from aerogrid.plans.loading import DAILY_RUN_TIME, LoadReport, load_snapshot
from aerogrid.plans.publishing import publish_location_report
from aerogrid.session import create_local_dataframe, materialize
from aerogrid.sources import grib
from aerogrid.sources.files import Storage, list_files
from aerogrid.sources.published import PublishedTable

log = logging.getLogger(__name__)

# Returned when part of a run has no valid file. In that case none of the run is decoded.
INCOMPLETE_REPORT = LoadReport("incomplete", 0, 0)


def refresh_from_files(
    spark: SparkSession,
    landing_path: str,
    archive_path: str,
    serving_path: str,
    loaded_at: datetime,
    run_date: date | None = None,
    species: SpeciesCatalog = STANDARD_SPECIES,
    gate: ReleaseThresholds = RELEASE_THRESHOLDS,
) -> LoadReport:
    """Decode the latest run in the GRIB file or folder ``landing_path`` and load it as a snapshot.

    A file's first header identifies its run; files from other runs are not read any further. If
    ``run_date`` is given, only runs that started on that date are considered. A field present in
    several valid files is taken from the file whose name sorts last. The run is ``incomplete`` if
    one of its files is corrupt and no valid file contains the same fields. The snapshot's
    ``run_id`` is derived from ``loaded_at``.
    """
    headers = grib.index_messages(list_files(spark, landing_path), per_file=1)
    run_start = F.col("start_date")
    files = materialize(
        headers.groupBy("path", "file_name", "byte_count").agg(
            F.max(run_start).alias("start_date")
        )
    )
    eligible_files = (
        files.filter(run_start.cast("date") == run_date) if run_date else files
    )
    latest_start = eligible_files.agg(F.max(run_start)).scalar()

    snapshots = PublishedTable(spark, archive_path, layouts.SNAPSHOTS)
    messages, corrupt_files = index_files(
        files.filter(run_start.isNull() | (run_start == latest_start)), snapshots
    )
    messages_with_status = messages.filter(run_start == latest_start).join(
        corrupt_files.select("file_name", "status"), "file_name", "left"
    )
    valid_file_name = F.when(F.isnull("status"), F.col("file_name"))
    candidates = messages_with_status.withColumn(
        "chosen", F.max(valid_file_name).over(Window.partitionBy(*grib.FIELD_COLUMNS))
    )
    return _load_selected_files(
        materialize(candidates), snapshots, serving_path, loaded_at, species, gate
    )


def run_daily_from_files(
    landing_path: str,
    locations: DataFrame,
    output_root: str,
    run_date: date,
    species: SpeciesCatalog = STANDARD_SPECIES,
    gate: ReleaseThresholds = RELEASE_THRESHOLDS,
) -> LoadReport:
    """Run the scheduled job for ``run_date``: select downloads, transform, load and report.

    Each download attempt is stored at ``<landing_path>/<yyyymmdd>/<area>/<name>``, and only the
    folder for ``run_date`` is read. For each area, the valid file whose name sorts last is used;
    the run is ``incomplete`` if an area has none. The steps write the ``snapshots``, ``forecast``
    and ``report`` tables under ``output_root``, each reading the previous step's stored output. An
    error or rejection skips the remaining steps. Every step replaces its output atomically, so an
    interrupted run is safe to retry.
    """
    spark = locations.sparkSession
    serving_path = f"{output_root}/forecast"
    snapshots = PublishedTable(spark, f"{output_root}/snapshots", layouts.SNAPSHOTS)
    files = list_files(spark, f"{landing_path}/{run_date:%Y%m%d}", "*/*")
    messages, _ = index_files(files, snapshots)

    area = F.substring_index("file_name", "/", 1).alias("area")
    valid_file_name = F.when(F.col("status") == "ok", F.col("file_name"))
    selected_files = (
        grib.get_file_status(messages)
        .groupBy(area)
        .agg(F.max(valid_file_name).alias("chosen"))
    )
    candidates = materialize(messages.select("*", area).join(selected_files, "area"))
    loaded_at = datetime.combine(run_date, DAILY_RUN_TIME)
    load_report = _load_selected_files(
        candidates, snapshots, serving_path, loaded_at, species, gate
    )
    if load_report.published:
        forecast = PublishedTable(spark, serving_path, layouts.SERVED_FORECAST).read()
        publish_location_report(locations, forecast, f"{output_root}/report")
    return load_report


def backfill_daily_runs(
    landing_path: str,
    locations: DataFrame,
    output_root: str,
    species: SpeciesCatalog = STANDARD_SPECIES,
    gate: ReleaseThresholds = RELEASE_THRESHOLDS,
) -> PublishedTable:
    """Call :func:`run_daily_from_files` for each day after the last processed day.

    Return the ``journal`` table under ``output_root``, which records each day's outcome with its
    report rows, or with nulls if there are none. A rejected day does not block later days.
    """
    spark = locations.sparkSession
    journal = PublishedTable(spark, f"{output_root}/journal", layouts.DAILY_JOURNAL)
    report_table = PublishedTable(
        spark, f"{output_root}/report", layouts.LOCATION_REPORT
    )
    last_processed_day = max(journal.current().parts, default="")
    for day in Storage(spark, landing_path).names(landing_path):
        if re.fullmatch("[0-9]{8}", day) and day > last_processed_day:
            run_date = date.fromisoformat(day)
            load_report = run_daily_from_files(
                landing_path, locations, output_root, run_date, species, gate
            )
            report_rows = report_table.read()
            if not load_report.published or report_rows.isEmpty():
                report_rows = create_local_dataframe(
                    spark,
                    [[None] * len(report_rows.columns)],
                    report_table.layout.schema,
                )
            audit_columns = {
                "run_date": F.lit(int(day)),
                "outcome": F.lit(load_report.outcome),
            }
            journal.replace_parts(report_rows.withColumns(audit_columns))
    return journal


def _load_selected_files(
    messages: DataFrame,
    snapshots: PublishedTable,
    serving_path: str,
    loaded_at: datetime,
    species: SpeciesCatalog,
    gate: ReleaseThresholds,
) -> LoadReport:
    """Archive and load the messages from the ``chosen`` files, unless any ``chosen`` is null."""
    if unmatched_message := messages.filter(F.isnull("chosen")).select("path").first():
        log.warning("no whole file takes the place of %s", unmatched_message.path)
        return INCOMPLETE_REPORT
    run_id = loaded_at.strftime("%Y%m%d_%H%M%S")
    decoded_rows = grib.decode_messages(messages.filter("file_name = chosen"), species)
    snapshots.discard_leftovers()
    snapshots.replace_parts(decoded_rows.withColumn("run_id", F.lit(run_id)), [run_id])
    return load_snapshot(snapshots.read([run_id]), serving_path, loaded_at, gate)
