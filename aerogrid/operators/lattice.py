"""Tiled neighbourhood operations on the 0.1-degree grid.

Two points are neighbours when one coordinate is equal and the other differs by exactly one step.
Rows that can be neighbours share a ``lattice``, and a row's ``site`` packs its layer (an hour),
row and column into one integer. Neighbours are then found by addition and tiles by bit mask, and
a task processes only one tile at a time, however large a field or a connected region is.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogrid.operators.components import connected_components, label_locally
from aerogrid.session import materialize

STEP_MICRO_DEGREES = 100_000

# Site offsets for one step along each axis. Any row or column index fits in 15 bits.
EAST, NORTH, LATER = 1, 1 << 15, 1 << 30
SPATIAL_STEPS = (-NORTH, -EAST, EAST, NORTH)
_CENTRE = (1 << 14) * (EAST + NORTH)

# Bit masks for a site's offset within its tile of 64 columns, 64 rows and 32 layers.
_TILE_OFFSET_MASKS = {EAST: 63 * EAST, NORTH: 63 * NORTH, LATER: 31 * LATER}
_TILE_MASK = ~sum(_TILE_OFFSET_MASKS.values())

# A halo this many steps wide lets a tile run the same number of fill iterations independently.
_HALO_WIDTH = 16


def with_lattice_site(
    df: DataFrame, keys: Sequence[Column | str], layer: Column, lat: Column, lon: Column
) -> DataFrame:
    """Add ``lattice`` and ``site`` columns from a ``layer`` number and microdegree coordinates.

    Rows are never neighbours if they differ in ``keys``, or lie on grids offset from each other
    by a fraction of a step.
    """
    step = F.lit(STEP_MICRO_DEGREES)
    lattice = F.struct(
        *keys, F.pmod(lat, step).alias("lat"), F.pmod(lon, step).alias("lon")
    )
    spatial_offset = F.floor(lat / step) * NORTH + F.floor(lon / step) * EAST
    site = layer.cast("bigint") * LATER + spatial_offset + _CENTRE
    return df.withColumns({"lattice": lattice, "site": site})


def label_regions(sites: DataFrame, steps: Sequence[int]) -> DataFrame:
    """Add a ``region`` label, shared within a lattice by sites connected through ``steps``.

    Connected components (fragments) are first labelled within each tile. Only fragments that touch
    across a tile boundary enter the global graph, which is far smaller than the graph of sites.
    """

    def label_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("site")
        site_ids = tile["site"].to_numpy()
        neighbours = _find_neighbours(site_ids, steps)
        step_idx, site_idx = np.nonzero(neighbours >= 0)
        root_idx = label_locally(
            len(site_ids), site_idx, neighbours[step_idx, site_idx]
        )
        return tile.append_column("fragment", pa.array(site_ids[root_idx]))

    site = F.col("site")
    tiled = sites.withColumn("tile", site.bitwiseAND(_TILE_MASK))
    schema = tiled.withColumn("fragment", site).schema
    labelled = materialize(
        tiled.groupBy("lattice", "tile").applyInArrow(label_tile, schema)
    )

    def is_boundary(step: int, upper: bool) -> Column:
        return site.bitwiseAND(_TILE_OFFSET_MASKS[step]) == (
            _TILE_OFFSET_MASKS[step] if upper else 0
        )

    node = F.to_json(F.struct("lattice", "fragment"))
    next_sites = F.array(
        *(F.when(is_boundary(step, upper=True), site + step) for step in steps)
    )
    sources = labelled.withColumn("site", F.explode(next_sites)).filter(
        site.isNotNull()
    )
    targets = labelled.filter(
        reduce(Column.__or__, (is_boundary(step, upper=False) for step in steps))
    )
    edges = sources.select("lattice", "site", node.alias("a")).join(
        targets.select("lattice", "site", node.alias("b")), ["lattice", "site"]
    )
    node_schema = labelled.select("lattice", "fragment").schema
    components = connected_components(edges).select(
        F.from_json("node", node_schema).alias("node"),
        F.from_json("component", node_schema)["fragment"].alias("region"),
    )
    regions = labelled.join(
        components.select("node.*", "region"), ["lattice", "fragment"], "left"
    )
    return regions.withColumn("region", F.coalesce("region", "fragment")).drop(
        "tile", "fragment"
    )


def fill_missing_values(sites: DataFrame) -> DataFrame:
    """Fill each null ``value`` with the mean of its non-null neighbours, iterating inwards.

    Returns the originally null sites with their ``value`` and ``ring``, the iteration that filled
    them; both stay null for unreachable sites. One pass over the data fills 16 rings; only the
    unfilled sites and the last ring carry over to the next pass.
    """
    value, ring = F.col("value"), F.col("ring")
    pending = sites.withColumn("ring", F.lit(None).cast("int"))
    completed = []
    rings_done = 0
    while True:
        filled = materialize(_fill_tiles(pending, rings_done))
        rings_done += _HALO_WIDTH
        if filled.filter(ring == rings_done).isEmpty():
            return reduce(DataFrame.unionByName, completed, filled)
        completed.append(filled.filter(value.isNotNull()))
        pending = filled.filter(value.isNull() | (ring == rings_done))


def _fill_tiles(sites: DataFrame, rings_done: int) -> DataFrame:
    """Run one fill pass on each tile, padded with a halo of sites from adjacent tiles."""

    def fill_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("site")
        site_ids = tile["site"].to_numpy()
        # Append a NaN sentinel for missing neighbours, which have index -1.
        values = np.append(tile["value"].to_numpy(), np.nan)
        rings = np.zeros(len(site_ids), np.int32)
        was_null = np.isnan(values[:-1])
        neighbours = _find_neighbours(site_ids, SPATIAL_STEPS)
        null_idx = np.flatnonzero(was_null)
        for ring in range(rings_done + 1, rings_done + _HALO_WIDTH + 1):
            neighbour_values = values[neighbours[:, null_idx]]
            can_fill = ~np.isnan(neighbour_values).all(axis=0)
            if not can_fill.any():
                break
            values[null_idx[can_fill]] = np.nanmean(
                neighbour_values[:, can_fill], axis=0
            )
            rings[null_idx[can_fill]] = ring
            null_idx = null_idx[~can_fill]
        filled = (
            tile.drop_columns(["value", "ring", "tile"])
            .append_column("value", pa.array(values[:-1], mask=rings == 0))
            .append_column("ring", pa.array(rings, mask=rings == 0))
        )
        return filled.filter(
            was_null & (site_ids & _TILE_MASK == tile["tile"][0].as_py())
        )

    corners = [
        _HALO_WIDTH * (north + east)
        for north in (-NORTH, NORTH)
        for east in (-EAST, EAST)
    ]
    tiles = F.array(
        *((F.col("site") + corner).bitwiseAND(_TILE_MASK) for corner in corners)
    )
    with_halo = sites.withColumn("tile", F.explode(F.array_distinct(tiles)))
    return with_halo.groupBy("lattice", "tile").applyInArrow(fill_tile, sites.schema)


def _find_neighbours(site_ids: np.ndarray, steps: Sequence[int]) -> np.ndarray:
    """Return the neighbour's index for each step and site, or -1. ``site_ids`` must be sorted."""
    neighbour_ids = site_ids + np.array(steps)[:, None]
    indices = np.minimum(np.searchsorted(site_ids, neighbour_ids), len(site_ids) - 1)
    return np.where(site_ids[indices] == neighbour_ids, indices, -1)
