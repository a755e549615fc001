"""Snapshot archive maintenance: compaction, repair and incremental merges into a history table."""

import math
from collections.abc import Mapping
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerogrid.functions.values import is_finite
from aerogrid.operators.snapshots import (
    to_history_schema,
    deduplicate_cells,
    get_latest_values,
    apply_imputed_values,
    list_run_ids,
    find_unusable_rows,
)
from aerogrid.plans import layouts
from aerogrid.plans.ingest import get_rejects_table
from aerogrid.sources.published import PublishedTable

MAX_SNAPSHOTS_PER_MERGE = 30


def compact_archive(snapshots: DataFrame, target_path: str) -> PublishedTable:
    """Write ``snapshots`` to ``target_path`` deduplicated by cell, quarantining unusable rows."""
    table = PublishedTable(
        snapshots.sparkSession, target_path, layouts.COMPACT_SNAPSHOTS
    )
    get_rejects_table(table, layouts.REJECTED_ROWS).replace(
        find_unusable_rows(snapshots)
    )
    table.replace(deduplicate_cells(snapshots))
    return table


def repair_archive(snapshots: DataFrame, target_path: str) -> PublishedTable:
    """Write an imputed copy of each snapshot with missing values to the archive at ``target_path``.

    Each copy keeps its ``run_id`` and is loaded like any other snapshot. Snapshots without missing
    values are not copied.
    """
    run_ids_to_repair = list_run_ids(
        snapshots.filter(~is_finite(F.col("constituent_value")))
    )
    table = PublishedTable(snapshots.sparkSession, target_path, layouts.SNAPSHOTS)
    table.replace_parts(
        apply_imputed_values(snapshots.filter(F.col("run_id").isin(run_ids_to_repair)))
    )
    return table


def update_history(
    snapshots: DataFrame, target_path: str, versions: Mapping[str, str] | None = None
) -> PublishedTable:
    """Upsert new or changed snapshots into the history table at ``target_path``.

    A repaired or redelivered snapshot keeps its ``run_id``, so changes are detected by version.
    The version defaults to a checksum of the snapshot's rows; pass ``versions`` to avoid that full
    scan. A backlog is always split into batches of at most a month of snapshots. Each batch is
    committed with the versions merged so far, so an interruption loses at most one batch.
    """
    history = PublishedTable(snapshots.sparkSession, target_path, layouts.HISTORY)
    versions = versions or _compute_checksums(snapshots)
    merged_versions = history.current().notes.get("versions", {})
    backlog = sorted(
        run_id for run_id in versions if merged_versions.get(run_id) != versions[run_id]
    )
    batch_size = min(MAX_SNAPSHOTS_PER_MERGE, math.ceil(len(backlog) / 2))
    for batch in batched(backlog, max(batch_size, 1)):
        merged_versions |= {run_id: versions[run_id] for run_id in batch}
        incoming = _with_date_partition(
            to_history_schema(snapshots.filter(F.col("run_id").isin(*batch)))
        )
        existing = _with_date_partition(history.read_overlapping(incoming))
        latest_values = get_latest_values(
            incoming, existing, part=layouts.HISTORY.part_by
        )
        history.replace_parts(latest_values, notes={"versions": merged_versions})
    return history


def get_snapshot_versions(archive: PublishedTable) -> dict[str, str]:
    """Return versions for :func:`update_history`: each snapshot's folders, which change on rewrite."""
    return {
        run_id: " ".join(folders) for run_id, folders in archive.current().parts.items()
    }


def _with_date_partition(history: DataFrame) -> DataFrame:
    return history.withColumn(layouts.HISTORY.part_by, F.col("valid_utc").cast("date"))


def _compute_checksums(snapshots: DataFrame) -> dict[str, str]:
    checksum = F.sum(F.xxhash64(*snapshots.columns).cast("decimal(38, 0)")).cast(
        "string"
    )
    return dict(snapshots.groupBy("run_id").agg(checksum).collect())
