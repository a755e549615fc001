"""Streaming detection of severity level changes in the latest run, by location and hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerogrid.functions.clock import valid_time
from aerogrid.functions.species import STANDARD_SPECIES, SpeciesCatalog
from aerogrid.operators.skill import newest_first_window, run_values
from aerogrid.operators.snapshots import (
    MICRO_POINT,
    decimal_coordinates,
    filter_usable_rows,
)
from aerogrid.schemas import COORDINATE
from aerogrid.sources.parquet import Layout
from aerogrid.sources.published import PublishedTable
from aerogrid.streaming.runner import start

# Columns stored per run. The previous run has the same columns, prefixed with ``previous_``.
_RUN_COLUMNS = ("start_date", "forecast_time", "run_id", "value")

# The tasks that pair runs are already sized by row count, so each writes its share of a partition.
LAST_TWO_RUNS = Layout(
    """valid_utc timestamp_ntz, lat_micro int, lon_micro int, constituent_type string,
    start_date timestamp_ntz, forecast_time int, run_id string, value double,
    previous_start_date timestamp_ntz, previous_forecast_time int, previous_run_id string,
    previous_value double""",
    part_by="date(valid_utc)",
    arrive_in_parts=True,
)

CHANGES = Layout(
    f"""latitude {COORDINATE}, longitude {COORDINATE}, constituent_type string,
    valid_utc timestamp_ntz, start_date timestamp_ntz, level string,
    previous_start timestamp_ntz, previous_level string""",
    part_by="date(valid_utc)",
    arrive_in_parts=True,
)


def track_level_changes(
    snapshots: DataFrame,
    target: str,
    checkpoint: str,
    species: SpeciesCatalog = STANDARD_SPECIES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table at ``target`` of the hours whose level differs between the two latest runs.

    Only those two runs are stored, since an older run can never re-enter the top two. They are
    kept in a date-partitioned table rather than executor state because late rows are always
    processed. Each batch overwrites only the affected partitions, which also removes stale changes.
    """
    runs_table = PublishedTable(
        snapshots.sparkSession, f"{target}/_runs", LAST_TWO_RUNS
    )
    changes_table = PublishedTable(snapshots.sparkSession, target, CHANGES)

    def process_batch(batch_df: DataFrame) -> None:
        existing_pairs = runs_table.read_overlapping(
            batch_df.withColumn("valid_utc", valid_time())
        )
        partitions = runs_table.replace_parts(
            _get_last_two_runs(batch_df.unionByName(_unpivot_run_pairs(existing_pairs)))
        )
        changes_table.replace_parts(
            _detect_level_changes(runs_table.read(partitions), species),
            emptied=partitions,
        )

    known_species_df = snapshots.filter(species.lists(F.col("constituent_type")))
    return start(filter_usable_rows(known_species_df), checkpoint, process_batch, every)


def _get_last_two_runs(df: DataFrame) -> DataFrame:
    previous_columns = {
        f"previous_{name}": F.lead(name).over(newest_first_window())
        for name in _RUN_COLUMNS
    }
    newer_run = F.lag("run_id").over(newest_first_window())
    run_pairs = run_values(df).withColumns(previous_columns | {"newer_run": newer_run})
    return run_pairs.filter(F.isnull("newer_run"))


def _unpivot_run_pairs(run_pairs: DataFrame) -> DataFrame:
    """Unpivot stored run pairs back into the usable snapshot rows they were built from."""
    previous_run = F.struct(
        *(F.col(f"previous_{name}").alias(name) for name in _RUN_COLUMNS)
    )
    exploded_runs = F.inline(F.array(F.struct(*_RUN_COLUMNS), previous_run))
    unpivoted_df = run_pairs.select(
        *MICRO_POINT, "constituent_type", exploded_runs
    ).dropna(subset="run_id")
    return unpivoted_df.withColumnRenamed("value", "constituent_value")


def _detect_level_changes(run_pairs: DataFrame, species: SpeciesCatalog) -> DataFrame:
    code = F.col("constituent_type")
    return run_pairs.select(
        *decimal_coordinates(),
        code,
        "valid_utc",
        "start_date",
        species.level(code, F.col("value")).alias("level"),
        F.col("previous_start_date").alias("previous_start"),
        species.level(code, F.col("previous_value")).alias("previous_level"),
    ).filter(F.col("level") != F.col("previous_level"))
