"""Validate and filter decoded grid messages, and flatten them into long format."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogrid.defaults import LEAD_HOURS
from aerogrid.functions.clock import run_start
from aerogrid.functions.species import SpeciesCatalog
from aerogrid.session import get_shuffle_partitions

_GRID_COLUMNS = ("lats", "lons", "grid_values")

# A message is distributed across partitions in bands of this many grid rows.
_ROWS_PER_BAND = 8
_SLICES_PER_TASK = 16


def select_run(
    messages: DataFrame,
    run_date: date,
    species: SpeciesCatalog,
    lead_hours: range = LEAD_HOURS,
) -> DataFrame:
    """Filter messages to the midnight run of ``run_date`` and the given species and lead hours."""
    return messages.filter(
        (F.col("run_date") == int(run_date.strftime("%Y%m%d")))
        & (F.col("run_hour") == 0)
        & F.col("forecast_time").between(lead_hours[0], lead_hours[-1])
        & species.lists(F.col("constituent_type"))
    )


def get_latest_start_dates(messages: DataFrame) -> DataFrame:
    """Return the latest ``start_date`` for each ``run_id``, without reading the grid columns."""
    start_dates = messages.groupBy("run_id").agg(
        F.max(_run_start_time()).alias("start_date")
    )
    return start_dates.select("start_date", "run_id").dropna()


def flatten_evenly(messages: DataFrame, delivery_count: int) -> DataFrame:
    """Flatten valid messages into one snapshot row per grid cell. NaN values become null.

    Grid rows are shuffled while they are still arrays. This spreads even one huge message over
    many tasks and, when there are many deliveries, limits each task to a few of them.
    """
    num_partitions = get_shuffle_partitions(messages.sparkSession)
    num_salts = math.ceil(_SLICES_PER_TASK * num_partitions / max(delivery_count, 1))
    band = F.floor(F.col("row") / _ROWS_PER_BAND)
    salt = F.pmod(F.xxhash64("message_id", band), F.lit(num_salts))
    return _cells(_explode_grid_rows(messages).repartition("run_id", salt))


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that :func:`flatten_evenly` skips, with their rejection ``reason``."""
    return messages.withColumn("reason", _rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def cell_count() -> Column:
    """Count the entries in a message's ``grid_values``, including nulls."""
    row_sizes = F.array_compact(_shape("grid_values"))
    return F.aggregate(row_sizes, F.lit(0).cast("bigint"), lambda acc, size: acc + size)


def _explode_grid_rows(messages: DataFrame) -> DataFrame:
    """Explode valid messages by grid ``row``, each with a ``line`` of three aligned arrays."""
    valid = messages.filter(_rejection_reason().isNull()).withColumn(
        "start_date", _run_start_time()
    )
    grid_rows = F.posexplode(F.arrays_zip(*_GRID_COLUMNS)).alias("row", "line")
    return valid.select("*", grid_rows).drop(*_GRID_COLUMNS)


def _cells(grid_rows: DataFrame) -> DataFrame:
    cells = F.inline(F.arrays_zip(*(f"line.{grid_col}" for grid_col in _GRID_COLUMNS)))
    return grid_rows.select("*", cells.alias("lat", "lon", "value")).select(
        "run_id",
        "constituent_type",
        "lat",
        "lon",
        F.when(~F.isnan("value"), F.col("value")).alias("constituent_value"),
        "forecast_time",
        "start_date",
    )


def _run_start_time() -> Column:
    return run_start(F.col("run_date"), F.col("run_hour"))


def _shape(grid_col: str) -> Column:
    return F.transform(grid_col, lambda row: F.array_size(row))


def _rejection_reason() -> Column:
    def has_null(grid_col: str) -> Column:
        # Precheck with array_contains, which is far faster than the lambdas below. On a miss it
        # returns false only if the array has no nulls.
        may_have_null = ~F.array_contains(F.flatten(grid_col), math.inf).eqNullSafe(
            False
        )
        any_null = F.exists(
            grid_col, lambda row: row.isNull() | F.exists(row, lambda x: x.isNull())
        )
        return may_have_null & any_null

    shapes_match = (_shape("lats") == _shape("lons")) & (
        _shape("lats") == _shape("grid_values")
    )
    return (
        F.when(_run_start_time().isNull(), "impossible_start")
        .when(~shapes_match.eqNullSafe(True), "unequal_shapes")
        .when(has_null("lats") | has_null("lons"), "null_coordinate")
    )
