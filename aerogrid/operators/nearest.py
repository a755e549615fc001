"""Nearest-neighbour search and distances between places and the forecast grid."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerogrid.defaults import GLOBAL_AREA
from aerogrid.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    as_coordinate,
    haversine_km,
    in_box,
    unit_vector,
)
from aerogrid.operators.forecast import distinct_points
from aerogrid.operators.joins import Audience
from aerogrid.operators.ranking import top_n_per_key
from aerogrid.operators.sphere_index import (
    AXIS_BITS,
    build_index,
    find_candidate_cells,
    candidate_points,
)
from aerogrid.schemas import GRID_POINT, POINT
from aerogrid.session import materialize, get_shuffle_partitions

# Regions per Earth radius. They are about 400 km wide, and the whole sphere intersects fewer
# than 5,000 of them, which bounds the index size for any grid.
_REGIONS_PER_RADIUS = 16

# An exact search indexes subregions, about 100 km wide and fewer than 80,000 for any grid. They
# give much tighter distance bounds than whole regions, which prunes most neighbouring regions.
_PARTS_PER_RADIUS = 4 * _REGIONS_PER_RADIUS

_LOCATIONS_PER_BLOCK = 64


@dataclass(frozen=True)
class Tolerance:
    """Accepts any point within ``factor`` times the minimum distance plus ``extra_km``."""

    factor: float = 1.0
    extra_km: float = 0.0


EXACT = Tolerance()


def find_nearest_points(
    places: DataFrame,
    key: str,
    forecast: DataFrame,
    count: int = 1,
    tolerance: Tolerance = EXACT,
) -> DataFrame:
    """Join each place to its ``count`` nearest forecast points, with no distance limit.

    ``places`` must have a unique ``key``, a ``latitude`` and a ``longitude``. The result adds
    ``grid_latitude``, ``grid_longitude``, ``distance_km`` and a 1-based ``position``. Distances
    are compared to the millimetre, with ties broken by the lowest latitude, then longitude.

    A two-level spatial index avoids a cross join. A small index of the regions that the grid
    occupies selects candidate regions for each place, then an index within each region selects
    candidate points. Skewed regions are split across tasks. Gaps in the grid, remote places,
    the poles and the date line need no special handling.
    """
    points = distinct_points(forecast).toDF(*GRID_POINT)
    point_vectors = points.withColumns(unit_vector(*map(F.col, GRID_POINT)))
    grid = materialize(
        point_vectors.withColumn("region", _cube_id(_REGIONS_PER_RADIUS))
    )

    def build_candidate_pairs(queries: pa.Table, targets: pa.Table) -> pa.Table:
        place_idx, point_idx = candidate_points(
            _stack_vectors(targets), _stack_vectors(queries), count
        )
        pairs = queries.select(place_cols).take(place_idx)
        for name in GRID_POINT:
            pairs = pairs.append_column(
                targets.field(name), targets[name].take(point_idx)
            )
        return pairs

    place_cols = places.columns
    schema = StructType([*places.schema, *points.schema])
    place_regions = places.withColumns(unit_vector(*map(F.col, POINT))).withColumn(
        "region", F.explode_outer(_regions_to_search(grid, count, tolerance))
    )
    candidates = (
        Audience(materialize(place_regions), ["region"], key)
        .cogroup(grid)
        .applyInArrow(build_candidate_pairs, schema)
        .withColumn("distance_km", haversine_km(*map(F.col, POINT + GRID_POINT)))
        .withColumn("rounded_km", F.round("distance_km", 6))
    )
    return top_n_per_key(candidates, [key], ["rounded_km", *GRID_POINT], count).drop(
        "rounded_km"
    )


def _cube_id(cubes_per_radius: int) -> Column:
    """Return the ID of the cube that contains a row's unit vector."""
    x, y, z = (F.floor((F.col(axis) + 1) * cubes_per_radius) for axis in AXES)
    return F.shiftleft(x, 2 * AXIS_BITS) + F.shiftleft(y, AXIS_BITS) + z


def _stack_vectors(rows: pa.Table, prefix: str = "") -> np.ndarray:
    return np.column_stack([rows[prefix + axis].to_numpy() for axis in AXES])


def _regions_to_search(grid: DataFrame, count: int, tolerance: Tolerance) -> Column:
    """Return an array column of the regions that may contain a place's nearest points."""
    cell = _cube_id(_PARTS_PER_RADIUS if tolerance == EXACT else _REGIONS_PER_RADIUS)
    bounding_boxes = grid.groupBy("region", cell.alias("cell")).agg(
        F.count("*").alias("count"),
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
    )
    summary = bounding_boxes.toArrow().sort_by("cell")
    if not summary.num_rows:
        return F.array().cast("array<bigint>")
    regions, cells, counts = (
        summary[name].to_numpy() for name in ("region", "cell", "count")
    )
    index = build_index(
        cells, counts, _stack_vectors(summary, "low_"), _stack_vectors(summary, "high_")
    )
    factor = tolerance.factor
    margin = tolerance.extra_km / EARTH_RADIUS_KM

    @F.arrow_udf("array<bigint>")
    def find_regions(x: pa.Array, y: pa.Array, z: pa.Array) -> pa.Array:
        offsets, ids = find_candidate_cells(
            index, np.column_stack([x, y, z]), count, factor, margin
        )
        candidate_regions = regions[np.searchsorted(cells, ids)]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), candidate_regions)

    return F.array_distinct(find_regions(*AXES))


def compute_pairwise_distances(locations: DataFrame, forecast: DataFrame) -> DataFrame:
    """Compute the distance from each named location with valid coordinates to each forecast point.

    The result is inherently a Cartesian product. Locations are grouped into small blocks and
    the grid is hash-partitioned into slices; a task compares one block with one slice, so neither
    side has to fit in memory.
    """
    lat = as_coordinate(F.col("lat"))
    lon = as_coordinate(F.col("lon"))
    valid_locations = locations.filter(in_box(F.col("lat"), F.col("lon"), GLOBAL_AREA))
    block_count = valid_locations.count() // _LOCATIONS_PER_BLOCK + 1
    slice_count = get_shuffle_partitions(forecast.sparkSession)

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    location = F.struct(
        "name", lat.cast("double").alias("lat"), lon.cast("double").alias("lon")
    )
    blocks = (
        valid_locations.groupBy(
            F.pmod(F.hash("name"), F.lit(block_count)).alias("block")
        )
        .agg(F.collect_list(location).alias("locations"))
        .withColumn("slice", explode_range(slice_count))
    )
    slices = (
        distinct_points(forecast)
        .withColumn("slice", F.pmod(F.hash(*POINT), F.lit(slice_count)))
        .withColumn("block", explode_range(block_count))
    )
    pairs = slices.join(blocks, ["block", "slice"]).select(
        *POINT, F.inline("locations")
    )
    distance = haversine_km(F.col("lat"), F.col("lon"), *map(F.col, POINT))
    return pairs.select("name", *POINT, distance.alias("distance_km"))
