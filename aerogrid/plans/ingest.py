"""Ingest landed files and decoded grids into long-format tables.

Invalid input is quarantined in a separate table under ``<target_path>/_rejected``, with the reason.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerogrid.functions.species import STANDARD_SPECIES, SpeciesCatalog
from aerogrid.operators.messages import flatten_evenly, find_invalid_messages
from aerogrid.operators.places import line_reject_reason, required_field_rules
from aerogrid.operators.snapshots import list_run_ids
from aerogrid.plans import layouts
from aerogrid.session import create_local_dataframe, materialize
from aerogrid.sources import grib
from aerogrid.sources.files import list_files
from aerogrid.sources.gazetteer import read_zipped_gazetteer
from aerogrid.sources.parquet import Layout, get_file_stats
from aerogrid.sources.published import PublishedTable


def get_rejects_table(table: PublishedTable, layout: Layout) -> PublishedTable:
    """Return the table of records rejected by the job that writes ``table``."""
    return PublishedTable(table.spark, f"{table.path}/_rejected", layout)


def index_files(files: DataFrame, table: PublishedTable) -> tuple[DataFrame, DataFrame]:
    """Index GRIB ``files`` for loading into ``table``; return the messages and the corrupt files.

    A corrupt, empty or non-GRIB file does not fail the job. Any messages before the corruption are
    returned, and the file is recorded in the rejects table.
    """
    messages = materialize(grib.index_messages(files))
    rejects = get_rejects_table(table, layouts.DAMAGED_FILES)
    rejects.replace(grib.get_file_status(messages).filter(F.col("status") != "ok"))
    return messages, rejects.read()


def transform_files(
    spark: SparkSession,
    landing_path: str,
    target_path: str,
    species: SpeciesCatalog = STANDARD_SPECIES,
) -> PublishedTable:
    """Decode the GRIB file or folder at ``landing_path`` and overwrite the target table."""
    table = PublishedTable(spark, target_path, layouts.DECODED_FORECAST)
    messages, _ = index_files(list_files(spark, landing_path), table)
    table.replace(grib.decode_messages(messages, species))
    return table


def transform_messages(messages: DataFrame, target_path: str) -> PublishedTable:
    """Write each ``run_id`` in ``messages`` as a snapshot to the archive at ``target_path``.

    An existing snapshot with the same ``run_id`` is fully overwritten; the others are unchanged.
    """
    archive = PublishedTable(messages.sparkSession, target_path, layouts.SNAPSHOTS)
    run_ids = list_run_ids(messages)
    rejects = get_rejects_table(archive, layouts.REJECTED_MESSAGES)
    rejects.replace_parts(find_invalid_messages(messages), run_ids)
    archive.replace_parts(flatten_evenly(messages, len(run_ids)), run_ids)
    return archive


def compute_snapshot_sizes(archive: PublishedTable) -> DataFrame:
    """Return the row count, file count and file sizes of each stored snapshot."""
    partitions = archive.current().parts
    run_folders = [(run_id, folder) for run_id, (folder,) in partitions.items()]
    file_stats = get_file_stats(
        archive.spark, [folder for _, folder in run_folders]
    ).join(
        create_local_dataframe(
            archive.spark, run_folders, "run_id string, folder string"
        ),
        "folder",
    )
    row_counts = (
        archive.read_folders(partitions)
        .groupBy("run_id")
        .agg(F.count("*").alias("row_count"))
    )
    return row_counts.join(file_stats.drop("folder"), "run_id")


def record_snapshot_sizes(archive: PublishedTable) -> PublishedTable:
    """Write :func:`compute_snapshot_sizes` output to the archive's ``_sizes`` monitoring table."""
    report = PublishedTable(
        archive.spark, f"{archive.path}/_sizes", layouts.SNAPSHOT_SIZES
    )
    report.replace(compute_snapshot_sizes(archive))
    return report


def import_gazetteer(
    spark: SparkSession, landing_path: str, target_path: str
) -> PublishedTable:
    """Parse the zipped gazetteer in ``landing_path`` into a typed table at ``target_path``.

    Lines with the wrong field count or a missing required field go to the rejects table.
    """
    lines = read_zipped_gazetteer(spark, landing_path)
    lines = materialize(
        lines.withColumn("reason", line_reject_reason(required_field_rules()))
    )
    table = PublishedTable(spark, target_path, layouts.PLACES)
    get_rejects_table(table, layouts.REJECTED_LINES).replace(
        lines.filter(F.isnotnull("reason"))
    )
    table.replace(lines.filter(F.isnull("reason")))
    return table
