"""A small tree of bounding spherical caps that finds candidate cells for nearest-neighbour search.

Space is divided into cubic cells, and the index has one leaf per cell that the grid occupies. It
only prunes the search: exact distances and tie-breaking are handled in :mod:`.nearest`. All
distances here are angles on the unit sphere, in radians.
"""

from typing import TypedDict

import numpy as np

# Bits per axis in a cell id, which packs three integer coordinates.
AXIS_BITS = 13

# About 6 m: covers floating-point error and distances that tie after rounding.
_MARGIN = 1e-6

# Cells per Earth radius in a point index, giving cells about 3 km wide.
_POINT_CELLS_PER_RADIUS = 2048

# Places per traversal batch, which bounds the number of candidate pairs in memory.
_PLACES_PER_BATCH = 2048


class IndexLevel(TypedDict):
    """The cells of one tree level as parallel arrays. A plain dict, so it can be broadcast."""

    cell: np.ndarray
    count: np.ndarray
    # The bounding cap of each cell's points.
    centre: np.ndarray
    radius: np.ndarray
    # The children of cell i in the parent level are ``by_parent[starts[i] : starts[i + 1]]``.
    by_parent: np.ndarray
    starts: np.ndarray


def build_index(
    cells: np.ndarray, counts: np.ndarray, box_min: np.ndarray, box_max: np.ndarray
) -> list[IndexLevel]:
    """Build an octree bottom-up from ``cells`` and return its levels from the top down.

    ``box_min`` and ``box_max`` define the bounding box of each cell's ``counts`` unit vectors.
    """
    parents, parent_idx = np.unique(_parent_ids(cells), return_inverse=True)
    by_parent = np.argsort(parent_idx, kind="stable")
    starts = np.searchsorted(parent_idx[by_parent], np.arange(len(parents) + 1))
    centre, radius = _enclosing_caps(box_min, box_max)
    level = IndexLevel(
        cell=cells,
        count=counts,
        centre=centre,
        radius=radius,
        by_parent=by_parent,
        starts=starts,
    )
    if len(parents) == 1:
        return [level]

    def reduce_by_parent(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        return reducer.reduceat(values[by_parent], starts[:-1])

    parent_stats = (
        reduce_by_parent(np.add, counts),
        reduce_by_parent(np.minimum, box_min),
        reduce_by_parent(np.maximum, box_max),
    )
    return [*build_index(parents, *parent_stats), level]


def candidate_points(
    points: np.ndarray, places: np.ndarray, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (place, point) index pairs that include each place's ``wanted`` nearest points."""
    if not len(points) or not len(places):
        return np.empty(0, int), np.empty(0, int)
    cell_coordinates = np.floor((points + 1) * _POINT_CELLS_PER_RADIUS).astype(int)
    cell_ids = (cell_coordinates << [2 * AXIS_BITS, AXIS_BITS, 0]).sum(axis=1)
    by_cell = np.argsort(cell_ids)
    cells, starts, counts = np.unique(
        cell_ids[by_cell], return_index=True, return_counts=True
    )
    box_min, box_max = (
        reducer.reduceat(points[by_cell], starts)
        for reducer in (np.minimum, np.maximum)
    )
    offsets, candidate_cells = find_candidate_cells(
        build_index(cells, counts, box_min, box_max), places, wanted
    )
    leaves = {"by_parent": by_cell, "starts": np.append(starts, len(points))}
    parent_idx, point_idx = _expand_children(
        leaves, np.searchsorted(cells, candidate_cells)
    )
    return np.repeat(np.arange(len(places)), np.diff(offsets))[parent_idx], point_idx


def find_candidate_cells(
    index: list[IndexLevel],
    places: np.ndarray,
    wanted: int,
    approx_factor: float = 1.0,
    abs_tolerance: float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets and ids of the cells to search for each place's ``wanted`` nearest points.

    During traversal, a cap is pruned if it lies entirely beyond another cap that already holds
    enough points. With ``approx_factor`` or ``abs_tolerance``, it is also pruned if it could
    improve on that cap by no more than the given tolerance.
    """
    batches = np.split(places, range(_PLACES_PER_BATCH, len(places), _PLACES_PER_BATCH))
    counts, cells = zip(
        *(
            _traverse_index(index, batch, wanted, approx_factor, abs_tolerance)
            for batch in batches
        )
    )
    return np.cumsum(np.concatenate([[0], *counts])), np.concatenate(cells)


def _traverse_index(
    index: list[IndexLevel],
    places: np.ndarray,
    wanted: int,
    approx_factor: float,
    abs_tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    # Candidate (place, node) pairs, sorted by place. Each place starts at the root.
    all_place_idx = np.arange(len(places))
    place_idx = all_place_idx
    node_idx = np.zeros_like(all_place_idx)
    max_distance = np.full(len(places), np.pi)
    # Per place, an upper bound on the distance to its ``wanted`` nearest points.
    search_radius = np.full(len(places), np.pi)
    for level in index:
        parent_idx, node_idx = _expand_children(level, node_idx)
        place_idx = place_idx[parent_idx]
        centre_distance = _chord_to_angle(places[place_idx] - level["centre"][node_idx])
        radius = level["radius"][node_idx]
        min_distance = centre_distance - radius
        max_distance = np.minimum(max_distance[parent_idx], centre_distance + radius)

        # The appended sentinel handles places without coordinates, which have no pairs left.
        upper_bounds = np.append(
            np.where(level["count"][node_idx] >= wanted, max_distance, np.pi), np.pi
        )
        search_radius = np.minimum(
            search_radius,
            np.minimum.reduceat(
                upper_bounds, np.searchsorted(place_idx, all_place_idx)
            ),
        )
        limit = search_radius[place_idx] + _MARGIN
        keep = (min_distance * approx_factor + abs_tolerance <= limit) | (
            max_distance <= limit
        )
        place_idx = place_idx[keep]
        node_idx = node_idx[keep]
        max_distance = max_distance[keep]
    return np.bincount(place_idx, minlength=len(places)), index[-1]["cell"][node_idx]


def _expand_children(
    level: IndexLevel, parents: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each child, its parent's index in ``parents`` and its own index in ``level``."""
    child_starts = level["starts"][parents]
    child_counts = level["starts"][parents + 1] - child_starts
    parent_idx = np.repeat(np.arange(len(parents)), child_counts)
    sibling_offsets = (
        np.arange(len(parent_idx))
        - (np.cumsum(child_counts) - child_counts)[parent_idx]
    )
    return parent_idx, level["by_parent"][child_starts[parent_idx] + sibling_offsets]


def _parent_ids(cells: np.ndarray) -> np.ndarray:
    shifts = np.array([2 * AXIS_BITS, AXIS_BITS, 0])
    coordinates = (cells[:, None] >> shifts) & ((1 << AXIS_BITS) - 1)
    return ((coordinates // 2) << shifts).sum(axis=1)


def _enclosing_caps(
    box_min: np.ndarray, box_max: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    midpoint = (box_min + box_max) / 2
    centre = midpoint / np.linalg.norm(midpoint, axis=1, keepdims=True)
    return centre, _chord_to_angle(np.maximum(box_max - centre, centre - box_min))


def _chord_to_angle(chords: np.ndarray) -> np.ndarray:
    """Return the central angle of each chord of the unit sphere."""
    return 2 * np.arcsin(
        np.minimum(np.sqrt(np.einsum("ij,ij->i", chords, chords)) / 2, 1.0)
    )
