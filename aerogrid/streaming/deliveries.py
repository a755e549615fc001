"""Streaming ingestion of forecasts from landed files and deliveries of decoded messages."""

import logging
import posixpath
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerogrid.defaults import LEAD_HOURS, RELEASE_THRESHOLDS, ReleaseThresholds
from aerogrid.functions.species import STANDARD_SPECIES, SpeciesCatalog
from aerogrid.operators.forecast import conform_forecast
from aerogrid.operators.messages import (
    cell_count,
    flatten_evenly,
    get_latest_start_dates,
)
from aerogrid.operators.quality import load_outcome, build_release_report
from aerogrid.operators.snapshots import select_run
from aerogrid.plans import layouts
from aerogrid.schemas import GRID_MESSAGES, POINT
from aerogrid.session import materialize
from aerogrid.sources import grib
from aerogrid.sources.files import list_files
from aerogrid.sources.parquet import Layout
from aerogrid.sources.published import (
    UNPARTITIONED,
    PartitionFolders,
    PublishedTable,
    list_partition_folders,
)
from aerogrid.streaming.runner import (
    UNLIMITED_BATCH_OPTIONS,
    start,
    read_file_listing_stream,
    read_parquet_stream,
)

log = logging.getLogger(__name__)

LEDGER = Layout(
    """file_name string, status string, byte_count bigint, message_count bigint,
    row_count bigint, missing_count bigint, peak double"""
)

PROGRESS = Layout(
    """run_id string, message_count bigint, cell_count bigint, species_count bigint,
    field_count bigint, complete boolean, large_enough boolean"""
)

# Compact folders of decoded rows into one once this many have the same batch count.
FOLDERS_PER_MERGE = 16


def decode_landed_files(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    species: SpeciesCatalog = STANDARD_SPECIES,
    every: str | None = None,
) -> StreamingQuery:
    """Append the rows of each new GRIB file to ``<target>/rows`` and record it in ``.../ledger``.

    The ledger tracks ingested files so that none is processed twice. It is committed first and
    lists the folders that the rows table must then publish, so a failure between the two commits
    neither loses nor duplicates rows.
    """
    rows_table = PublishedTable(spark, f"{target}/rows", layouts.DECODED_FORECAST)
    ledger = PublishedTable(spark, f"{target}/ledger", LEDGER)

    def process_batch(batch_df: DataFrame) -> None:
        # The source skips empty files and duplicates a batch if a file name contains a wildcard.
        files = batch_df.unionByName(
            list_files(spark, landing).filter("byte_count = 0")
        ).distinct()
        messages = materialize(
            grib.index_messages(files.join(ledger.read(), "file_name", "anti"))
        )
        batch_counts = _compact_folders(
            rows_table, ledger.current().notes.get("row_folders", {})
        )
        staged = rows_table.stage(grib.decode_messages(messages, species))
        batch_counts |= {
            posixpath.basename(folder): 1 for folder in list_partition_folders(staged)
        }
        entries = _build_ledger_entries(messages, rows_table.read_folders(staged))
        ledger.append(entries, {"row_folders": batch_counts})
        rows_table.publish(_to_partition_folders(rows_table, batch_counts))

    return start(
        read_file_listing_stream(spark, landing), checkpoint, process_batch, every
    )


def _compact_folders(
    rows: PublishedTable, batch_counts: dict[str, int]
) -> dict[str, int]:
    """Merge the latest ``FOLDERS_PER_MERGE`` folders for as long as their batch counts are equal.

    Folder count and write amplification both grow logarithmically with the number of batches.
    """
    names = list(batch_counts)
    older = names[:-FOLDERS_PER_MERGE]
    latest = names[-FOLDERS_PER_MERGE:]
    sizes = [batch_counts[name] for name in latest]
    if len(sizes) < FOLDERS_PER_MERGE or len(set(sizes)) > 1:
        return batch_counts
    (merged_folder,) = list_partition_folders(
        rows.stage(rows.read_folders(_to_partition_folders(rows, latest)))
    )
    older_counts = {name: batch_counts[name] for name in older}
    return _compact_folders(
        rows, older_counts | {posixpath.basename(merged_folder): sum(sizes)}
    )


def _to_partition_folders(
    rows: PublishedTable, names: Iterable[str]
) -> PartitionFolders:
    return {UNPARTITIONED: [f"{rows.path}/{name}" for name in names]}


def _build_ledger_entries(messages: DataFrame, rows: DataFrame) -> DataFrame:
    file_stats = rows.groupBy("file_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("constituent_value")).alias("missing_count"),
        F.max("constituent_value").alias("peak"),
    )
    entries = grib.get_file_status(messages).join(file_stats, "file_name", "left")
    return entries.fillna(0, ["row_count", "missing_count"])


def read_delivery_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream messages with no batch size limit, so a delivery is never split across batches."""
    return read_parquet_stream(spark, path, GRID_MESSAGES, UNLIMITED_BATCH_OPTIONS)


def serve_newest_run(
    messages: DataFrame,
    served: str,
    checkpoint: str,
    gate: ReleaseThresholds = RELEASE_THRESHOLDS,
    every: str | None = None,
) -> StreamingQuery:
    """Publish the latest valid run to ``served`` as complete deliveries arrive.

    A delivery is published only if it contains a newer run than the served one, or is a later
    delivery of the same run; its ID is stored in the table's ``notes``. Deliveries are flattened
    and validated one at a time, newest first, so superseded grids in a backlog are never read.
    """
    table = PublishedTable(messages.sparkSession, served, layouts.SERVED_FORECAST)

    def process_batch(batch_df: DataFrame) -> None:
        latest_run = _get_served_run(table)
        latest_df = None
        for candidate_run in sorted(
            map(tuple, get_latest_start_dates(batch_df).collect()), reverse=True
        ):
            if candidate_run <= latest_run:
                break
            run_id = candidate_run[1]
            flattened_df = flatten_evenly(
                select_run(batch_df, run_id), delivery_count=1
            )
            forecast_df = materialize(conform_forecast(flattened_df, datetime.now(UTC)))
            # Recompute the start date: the run may be older if its latest message is invalid.
            max_start_date = F.max("start_date").alias("start_date")
            report = build_release_report(
                forecast_df, coordinates=POINT, gate=gate, also=[max_start_date]
            )
            validation = report.withColumn("outcome", load_outcome()).first()
            if not validation.publishable:
                log.warning("delivery %s rejected: %s", run_id, validation.outcome)
            elif (validation.start_date, run_id) > latest_run:
                latest_run = (validation.start_date, run_id)
                latest_df = forecast_df
        if latest_df is not None:
            table.replace(latest_df, {"run_id": latest_run[1]})

    return start(messages, checkpoint, process_batch, every)


def _get_served_run(table: PublishedTable) -> tuple[datetime, str]:
    """Return the served run's start date and ``run_id`` (empty if a batch job loaded it)."""
    version = table.current()
    start_date = (
        table.read().agg(F.max("start_date")).first()[0] if version.parts else None
    )
    return start_date or datetime.min, version.notes.get("run_id", "")


def track_progress(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    species: SpeciesCatalog = STANDARD_SPECIES,
    gate: ReleaseThresholds = RELEASE_THRESHOLDS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each delivery's arrival progress at ``target``, including invalid messages.

    Streaming state is two counters per forecast field of a delivery, regardless of grid size.
    """
    table = PublishedTable(messages.sparkSession, target, PROGRESS)
    field_counts = messages.groupBy("run_id", "constituent_type", "forecast_time").agg(
        F.count("*").alias("message_count"), F.sum(cell_count()).alias("cell_count")
    )

    def process_batch(state_df: DataFrame) -> None:
        code = F.col("constituent_type")
        in_lead_range = F.col("forecast_time").between(LEAD_HOURS[0], LEAD_HOURS[-1])
        deliveries = state_df.groupBy("run_id").agg(
            F.sum("message_count").alias("message_count"),
            F.sum("cell_count").alias("cell_count"),
            F.count_distinct(code).alias("species_count"),
            F.count_if(species.lists(code) & in_lead_range).alias("field_count"),
        )
        has_enough_species = F.col("species_count") >= gate.min_species
        status_columns = {
            "complete": F.col("field_count") == len(LEAD_HOURS) * len(species.codes),
            "large_enough": has_enough_species & (F.col("cell_count") >= gate.min_rows),
        }
        table.replace(deliveries.withColumns(status_columns))

    return start(field_counts, checkpoint, process_batch, every, output_mode="complete")
