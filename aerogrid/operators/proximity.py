"""Distance-based clustering of places, using a spatial grid to avoid an all-pairs comparison.

The ``kind`` column is the blocking key that places must share to be linked. A *point* is a distinct
position within one blocking key. Points lie on a sphere, scaled so that grid cells are unit cubes.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogrid.functions.geo import AXES, EARTH_RADIUS_KM, haversine_km, unit_vector
from aerogrid.operators.components import connected_components
from aerogrid.operators.joins import Audience
from aerogrid.schemas import POINT
from aerogrid.session import materialize

# Maximum number of point pairs for which two cells are compared by brute force.
DIRECT_COMPARISONS = 1024

# At this subdivision depth a cell is microns wide, and is compared directly regardless of point count.
MAX_HALVINGS = 30

# The neighbour search groups cells into blocks of this many cells per axis.
_CELLS_PER_BLOCK = 8

# For a pair of cells ``a`` and ``b``, the columns holding a bounding box around some points of each.
_BOX_ALIASES = ("p", "q")

# The link distance in cell widths, with a floating-point tolerance on either side:
# a cell's diagonal is slightly shorter, and the pruning threshold is slightly longer.
_LINK_DISTANCE_IN_CELLS = math.sqrt(3) * (1 + 1e-9)
_SEARCH_DISTANCE_IN_CELLS = math.sqrt(3) * (1 + 2e-9)


def cluster_by_proximity(
    places: DataFrame, key: str, blocking_keys: Sequence[str], radius_km: float
) -> DataFrame:
    """Add a ``cluster`` id shared by places transitively connected by links of at most ``radius_km``.

    Only places that match on ``blocking_keys`` are linked, and isolated places are dropped. Grid
    cells are small enough that all places in one are linked, so each cell is a single graph node
    however dense it is. One pair of points within the radius is enough to link two cells.
    """
    cell_size = (
        2 * math.sin(radius_km / (2 * EARTH_RADIUS_KM)) / _LINK_DISTANCE_IN_CELLS
    )
    scaled_coords = {
        axis: value / cell_size
        for axis, value in unit_vector(*map(F.col, POINT)).items()
    }
    projected = materialize(
        places.withColumns(scaled_coords | {"kind": F.struct(*blocking_keys)})
    )
    points = materialize(
        projected.groupBy("kind", *POINT, *AXES).agg(F.count("*").alias("places"))
    )
    cells = materialize(
        _compute_bounding_boxes(points, 0).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )

    components = connected_components(_build_cell_edges(cells, points, radius_km))
    clusters = (
        cells.join(components.hint("merge"), "node", "left")
        .filter(F.isnotnull("component") | (F.col("places") > 1))
        .select("kind", "cell", F.coalesce("component", "node").alias("cluster"))
    )
    places_by_cell = Audience(
        projected.withColumn("cell", _cell_key(0)), ["kind", "cell"], key
    )
    return places_by_cell.join(clusters).select(*places.columns, "cluster")


def _build_cell_edges(
    cells: DataFrame, points: DataFrame, radius_km: float
) -> DataFrame:
    """Build edges ``a``-``b`` between cells that have a pair of points within the radius.

    One sample point from each cell usually resolves a pair. Otherwise, small cells are compared by
    brute force and dense ones are subdivided, pruning pairs whose bounding boxes are too far apart.
    """
    within_radius = (
        haversine_km(
            *(F.col(f"{side}.{axis}") for side in _BOX_ALIASES for axis in POINT)
        )
        <= radius_km
    )
    comparisons = F.col("p.count") * F.col("q.count")
    pairs, edges = _pair_neighbouring_cells(cells), []
    for depth in range(MAX_HALVINGS + 1):
        pairs = materialize(pairs.filter(_within_link_distance()))
        matched = pairs.filter(within_radius).select("a", "b")
        unresolved = pairs.filter(~within_radius & (comparisons > 1))
        use_brute_force = (comparisons <= DIRECT_COMPARISONS) | F.lit(
            depth == MAX_HALVINGS
        )
        small_pairs = unresolved.filter(use_brute_force)
        cell_points = points.select(
            "kind", _cell_key(depth).alias("parent"), F.struct(*POINT).alias("box")
        )
        edges += [
            matched,
            _subdivide_cell_pairs(small_pairs, cell_points)
            .filter(within_radius)
            .select("a", "b"),
        ]
        dense_pairs = unresolved.filter(~use_brute_force)
        if dense_pairs.isEmpty():
            break
        remaining_pairs = dense_pairs.join(
            matched.hint("merge"), ["a", "b"], "left_anti"
        )
        pairs = _subdivide_cell_pairs(
            remaining_pairs, _compute_bounding_boxes(points, depth + 1)
        )
    return reduce(DataFrame.unionByName, edges)


def _cell_key(depth: int) -> Column:
    return F.struct(*(F.floor(F.col(axis) * 2.0**depth).alias(axis) for axis in AXES))


def _compute_bounding_boxes(points: DataFrame, depth: int) -> DataFrame:
    """Compute the bounds, point count and a sample point of each non-empty cell at ``depth``."""
    cells = points.withColumns(
        {"cell": _cell_key(depth), "parent": _cell_key(depth - 1)}
    )
    box = F.struct(
        "cell",
        F.count("*").alias("count"),
        *(F.min(F.struct(*POINT))[axis].alias(axis) for axis in POINT),
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
    )
    place_count = F.sum("places").alias("places")
    return cells.groupBy("kind", "parent", "cell").agg(box.alias("box"), place_count)


def _pair_neighbouring_cells(boxes: DataFrame) -> DataFrame:
    """Pair each cell with the cells in blocks within search distance. Each block has few cells."""
    left = boxes.select("kind", F.col("node").alias("a"), F.col("box").alias("p"))
    right = boxes.select("kind", F.col("node").alias("b"), F.col("box").alias("q"))
    for axis in AXES:
        first_block = F.floor(
            (F.col(f"p.low_{axis}") - _SEARCH_DISTANCE_IN_CELLS) / _CELLS_PER_BLOCK
        )
        last_block = F.floor(
            (F.col(f"p.high_{axis}") + _SEARCH_DISTANCE_IN_CELLS) / _CELLS_PER_BLOCK
        )
        left = left.withColumn(axis, F.explode(F.sequence(first_block, last_block)))
        right = right.withColumn(
            axis, F.floor(F.col(f"q.low_{axis}") / _CELLS_PER_BLOCK)
        )
    pairs = left.join(right.hint("merge"), ["kind", *AXES]).filter(
        F.col("a") < F.col("b")
    )
    return pairs.drop(*AXES)


def _subdivide_cell_pairs(pairs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Expand each pair of cells into all pairs of their children in ``pieces``."""
    for side in _BOX_ALIASES:
        parents = pairs.withColumn("parent", F.col(f"{side}.cell")).drop(side)
        children = pieces.select("kind", "parent", F.col("box").alias(side))
        pairs = parents.join(children.hint("merge"), ["kind", "parent"]).drop("parent")
    return pairs


def _within_link_distance() -> Column:
    """Check whether bounding boxes ``p`` and ``q`` are within the link distance of each other."""
    gaps = (
        F.greatest(
            F.col(f"p.low_{axis}") - F.col(f"q.high_{axis}"),
            F.col(f"q.low_{axis}") - F.col(f"p.high_{axis}"),
            F.lit(0.0),
        )
        for axis in AXES
    )
    return sum(gap**2 for gap in gaps) <= _SEARCH_DISTANCE_IN_CELLS**2
