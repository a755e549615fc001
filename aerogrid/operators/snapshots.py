"""Select, clean, impute and merge snapshots from the long-range forecast archive.

This is the largest table. Its coordinates contain floating-point noise, so points are compared
as integer microdegrees and converted back to decimals only in results.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerogrid.defaults import FORECAST_AREA, LEAD_HOURS, Box
from aerogrid.functions.clock import timestamp_literal, valid_time
from aerogrid.functions.geo import (
    MICRO_PER_DEGREE,
    from_micro_degrees,
    to_micro_degrees,
)
from aerogrid.functions.species import SpeciesCatalog
from aerogrid.functions.values import is_finite
from aerogrid.operators import lattice
from aerogrid.operators.dealing import TASK_COL, repartition_by_part
from aerogrid.operators.forecast import union_batches, filter_box
from aerogrid.operators.joins import Audience, hint_by_size
from aerogrid.operators.quality import (
    first_violated_rule,
    has_long_species,
    has_storable_coordinates,
)
from aerogrid.operators.ranking import first_per_key
from aerogrid.schemas import POINT, RAW_POINT, SERIES
from aerogrid.session import materialize

MICRO_POINT = ["lat_micro", "lon_micro"]

# Keys for one species in a snapshot, and for a field: that species at one lead hour.
RUN_SPECIES_KEY = ["run_id", "start_date", "constituent_type"]
FIELD_KEY = [*RUN_SPECIES_KEY, "forecast_time"]


def list_run_ids(df: DataFrame) -> list[str]:
    """Return the snapshot or delivery ids, oldest first. There are one or two per day."""
    return sorted(row.run_id for row in df.select("run_id").distinct().collect())


def get_latest_run_id(df: DataFrame) -> str | None:
    """Return the id of the latest snapshot or delivery, or ``None`` if there is none."""
    return df.select("run_id").distinct().agg(F.max("run_id")).first()[0]


def select_run(df: DataFrame, run_id: str | None = None) -> DataFrame:
    """Select one snapshot or delivery, by default the latest. Other partitions are pruned."""
    return df.filter(
        F.col("run_id") == (get_latest_run_id(df) if run_id is None else run_id)
    )


def filter_storable_points(snapshots: DataFrame) -> DataFrame:
    """Keep rows with storable coordinates and convert the coordinates to microdegrees."""
    micro_cols = {
        micro_name: to_micro_degrees(F.col(name))
        for micro_name, name in zip(MICRO_POINT, RAW_POINT)
    }
    return (
        snapshots.filter(has_storable_coordinates())
        .withColumns(micro_cols)
        .drop(*RAW_POINT)
    )


def filter_usable_rows(snapshots: DataFrame) -> DataFrame:
    """Return the :func:`filter_storable_points` rows that have a finite value."""
    return filter_storable_points(
        snapshots.filter(is_finite(F.col("constituent_value")))
    )


def decimal_coordinates() -> list[Column]:
    """Return decimal ``latitude`` and ``longitude`` for :func:`filter_storable_points` rows."""
    return [
        from_micro_degrees(F.col(micro_name)).alias(name)
        for micro_name, name in zip(MICRO_POINT, POINT)
    ]


def select_slice(
    snapshots: DataFrame,
    species: SpeciesCatalog,
    run_start: datetime,
    lead_hours: range = LEAD_HOURS,
    area: Box = FORECAST_AREA,
) -> DataFrame:
    """Select catalog species from the run at ``run_start``, within ``lead_hours`` and ``area``."""
    selected = snapshots.filter(
        species.lists(F.col("constituent_type"))
        & (F.col("start_date") == timestamp_literal(run_start))
        & F.col("forecast_time").between(lead_hours[0], lead_hours[-1])
    )
    # The box applies to rounded coordinates; a slightly wider one on raw values is pushed down.
    prefiltered = filter_box(selected, area.widened(1e-6), RAW_POINT)
    return filter_box(to_cells(prefiltered), area)


def to_cells(snapshots: DataFrame, *extra_cols: str) -> DataFrame:
    """Return :func:`filter_storable_points` rows with decimal coordinates and ``extra_cols``."""
    cell_cols = [
        *RUN_SPECIES_KEY,
        *decimal_coordinates(),
        "forecast_time",
        "constituent_value",
    ]
    return filter_storable_points(snapshots).select(*cell_cols, *extra_cols)


def find_unusable_rows(snapshots: DataFrame) -> DataFrame:
    """Return the rows that :func:`deduplicate_cells` rejects, each with a ``reason``."""
    rules = {
        "missing_value": ~is_finite(F.col("constituent_value")),
        "long_species": has_long_species(),
        "bad_coordinate": ~has_storable_coordinates(),
    }
    return snapshots.withColumn("reason", first_violated_rule(rules)).dropna(
        subset="reason"
    )


def deduplicate_cells(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot and cell, with its maximum value and number of ``copies``.

    The result keeps the archive's columns, so it can be loaded and analysed like any snapshot.
    Each partition holds cells from a single snapshot.
    """
    cell_key = [*FIELD_KEY, *MICRO_POINT]
    value_col = "constituent_value"

    def pre_aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*cell_key).agg(
            F.max(value_col).alias(value_col), F.count("*").alias("copies")
        )

    usable = filter_usable_rows(snapshots.filter(~has_long_species())).select(
        *cell_key, value_col
    )
    # The writer reuses the window's sort. An aggregation would also need two hash tables.
    dedup_window = Window.partitionBy(*cell_key, TASK_COL).orderBy(F.desc(value_col))
    unbounded_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = F.row_number().over(dedup_window)
    copies = F.sum("copies").over(unbounded_window)
    deduplicated = (
        repartition_by_part(
            usable.withColumn("copies", F.lit(1)),
            F.col("run_id"),
            cell_key,
            pre_aggregate,
        )
        .withColumns({"position": position, "copies": copies})
        .filter(F.col("position") == 1)
        .drop("position", TASK_COL)
    )
    rounded_cols = {
        name: F.col(micro_name) / MICRO_PER_DEGREE
        for name, micro_name in zip(RAW_POINT, MICRO_POINT)
    }
    return deduplicated.withColumns(rounded_cols).drop(*MICRO_POINT)


def to_history_schema(snapshots: DataFrame) -> DataFrame:
    """Convert the usable rows to the history table's schema."""
    return filter_usable_rows(snapshots).select(
        *decimal_coordinates(),
        "constituent_type",
        valid_time().alias("valid_utc"),
        "constituent_value",
        "start_date",
        "run_id",
    )


def get_latest_values(
    history: DataFrame, existing: DataFrame | None = None, part: str | None = None
) -> DataFrame:
    """Return the maximum value from the newest run's latest delivery, per series and hour.

    The result depends only on row contents, so merging is idempotent and order-independent.
    Any ``existing`` rows are included, but new rows from the same delivery take precedence.
    If ``part`` names the column that assigns each hour to a table partition, every output
    partition holds a bounded slice of one table partition, ready to be written.
    """
    candidates = history.withColumn("is_new", F.lit(True))
    if existing is not None:
        candidates = candidates.unionByName(existing.withColumn("is_new", F.lit(False)))
    order_by = [
        F.desc(name) for name in ("start_date", "run_id", "is_new", "constituent_value")
    ]
    if part is None:
        return first_per_key(candidates, ["valid_utc", *SERIES], order_by).drop(
            "is_new"
        )

    keys = ["valid_utc", "constituent_type", *POINT]
    value_col = "constituent_value"
    cell_key = ["start_date", "run_id", "is_new", part, *keys]

    def pre_aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*cell_key).agg(F.max(value_col).alias(value_col))

    partitioned = repartition_by_part(
        candidates.select(*cell_key, value_col), F.col(part), keys, pre_aggregate
    )
    # Putting the partition column first avoids an extra sort in the writer.
    return first_per_key(partitioned, [part, *keys, TASK_COL], order_by).drop(
        "is_new", TASK_COL
    )


def impute_missing_values(snapshots: DataFrame) -> DataFrame:
    """Impute missing values by iteratively propagating known neighbours within the same field.

    Returns the missing points with a ``filled_value`` and the ``fill_round`` that filled them, both
    null if no known value is connected. Only missing sites and their neighbours are processed.
    """

    def add_lattice_site(df: DataFrame) -> DataFrame:
        point_cols = map(F.col, MICRO_POINT)
        return lattice.with_lattice_site(
            filter_storable_points(df),
            RUN_SPECIES_KEY,
            F.col("forecast_time"),
            *point_cols,
        )

    value = F.col("constituent_value")
    site_key = ["lattice", "site"]
    missing_sites = materialize(
        add_lattice_site(snapshots.filter(~is_finite(value)))
        .select(*FIELD_KEY, *site_key)
        .distinct()
    )
    neighbourhood = F.array(
        *(F.col("site") + offset for offset in (0, *lattice.SPATIAL_STEPS))
    )
    required_sites = missing_sites.select(
        "lattice", F.explode(neighbourhood).alias("site")
    ).distinct()
    # The optimizer pushes a broadcast join below the aggregate. A shuffle join sees no duplicates.
    sites = (
        add_lattice_site(Audience(missing_sites, FIELD_KEY, "site").wanted(snapshots))
        .groupBy(*site_key, "forecast_time", *MICRO_POINT)
        .agg(F.max(F.when(is_finite(value), value)).alias("value"))
        .join(hint_by_size(required_sites), site_key, "left_semi")
    )
    return lattice.fill_missing_values(sites).select(
        *(f"lattice.{name}" for name in RUN_SPECIES_KEY),
        "forecast_time",
        *decimal_coordinates(),
        F.col("value").alias("filled_value"),
        F.col("ring").alias("fill_round"),
    )


def apply_imputed_values(snapshots: DataFrame) -> DataFrame:
    """Replace missing values with the estimates from :func:`impute_missing_values`.

    Points with no connected known value stay null, and rows with unstorable coordinates pass
    through unchanged, so the release checks still detect anything that could not be repaired.
    """
    unchanged = snapshots.filter(
        is_finite(F.col("constituent_value")) | ~has_storable_coordinates()
    )
    imputed = impute_missing_values(snapshots).select(
        *FIELD_KEY,
        F.col("latitude").cast("double").alias("lat"),
        F.col("longitude").cast("double").alias("lon"),
        F.col("filled_value").alias("constituent_value"),
    )
    return union_batches(unchanged, imputed)
