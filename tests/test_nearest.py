import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerogrid.operators import nearest
from aerogrid.operators.geocoding import snap_places
from aerogrid.operators.sphere_index import AXIS_BITS, build_index, find_candidate_cells
from aerogrid.queries.gazetteer import APPROX_TOLERANCE
from tests.brute_force import distance_km
from tests.builders import degrees, live_row, place_row, create_dataframe
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.limits import as_if_large


def generate_grid_and_positions():
    """Generate sparse grid patches, including at the date line and pole, and query positions."""
    rng = random.Random(3)
    corners = [
        (60.05, 24.05),
        (-0.45, 179.45),
        (-0.45, -179.95),
        (89.05, 3.05),
        (-33.95, -70.95),
    ]
    grid = [
        (round(lat + north / 10, 6), round(lon + east / 10, 6))
        for lat, lon in corners
        for north in range(10)
        for east in range(6)
        if rng.random() < 0.7
    ]
    near = [
        (min(90.0, lat + rng.random() - 0.5), lon + rng.random() / 20)
        for lat, lon in grid
    ]
    midpoints = [(lat, lon + 0.05) for lat, lon in grid[:30]]
    far = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)]
    return grid, [
        *near,
        *midpoints,
        *far,
        *grid[:5],
        (90.0, 0.0),
        (-90.0, 0.0),
        (0.0, -180.0),
    ]


def create_input_dfs(spark, grid, positions):
    places = create_dataframe(
        spark,
        "gazetteer",
        (place_row(i, *coords) for i, coords in enumerate(positions)),
    )
    return places, create_dataframe(
        spark, "live_forecast", (live_row(*point) for point in grid)
    )


@pytest.mark.parametrize("count", [1, 4])
def test_nearest_points_match_brute_force(spark, either_size, count):
    grid, positions = generate_grid_and_positions()
    expected = []
    for i, coords in enumerate(positions):
        ranked = sorted(
            grid, key=lambda point: (round(distance_km(coords, point), 6), point)
        )
        for rank, point in enumerate(ranked[:count], 1):
            expected.append((i, rank, *map(degrees, point), distance_km(coords, point)))
    places, forecast = create_input_dfs(spark, grid, positions)
    result = nearest.find_nearest_points(places, "geonameid", forecast, count)
    columns = (
        "geonameid",
        "position",
        "grid_latitude",
        "grid_longitude",
        "distance_km",
    )
    assert_same_rows(result.select(*columns), expected)


def test_approximate_nearest_points_are_within_tolerance(spark, either_size):
    grid, positions = generate_grid_and_positions()
    result = collect_sorted_rows(
        snap_places(*create_input_dfs(spark, grid, positions), APPROX_TOLERANCE)
    )
    assert [row[0] for row in result] == list(range(len(positions)))
    for (_, lat, lon, distance), coords in zip(result, positions):
        assert (float(lat), float(lon)) in grid
        assert distance == pytest.approx(distance_km(coords, (lat, lon)), abs=1e-6)
        assert distance <= 1.05 * min(distance_km(coords, point) for point in grid) + 1


def test_places_inside_grid_are_replicated_to_few_regions(spark, monkeypatch):
    grid = [(50 + north / 5, east / 5) for north in range(75) for east in range(100)]
    positions = [
        (53.03 + north, 4.07 + east) for north in range(10) for east in range(10)
    ]
    row_counts = []
    original_audience = nearest.Audience

    def record_row_count(df, *args):
        row_counts.append(df.count())
        return original_audience(df, *args)

    monkeypatch.setattr(nearest, "Audience", record_row_count)
    places, forecast = create_input_dfs(spark, grid, positions)
    assert nearest.find_nearest_points(places, "geonameid", forecast, 4).count() == 400
    assert sum(row_counts) < 4 * len(positions)


def test_places_with_null_coordinates_are_dropped(spark):
    grid = [(0.55, 0.55), (3.05, 3.05)]
    places, forecast = create_input_dfs(
        spark, grid, [(None, 1.0), (3.0, 3.0), (None, None)]
    )
    result = nearest.find_nearest_points(places.coalesce(1), "geonameid", forecast)
    assert collect_sorted_rows(result, "geonameid", "grid_latitude") == [
        (1, degrees(3.05))
    ]


def test_skewed_grid_point_is_split_across_tasks(spark, monkeypatch):
    grid, positions = generate_grid_and_positions()
    skewed_positions = [grid[0]] * (len(positions) // 2)
    original_search = nearest.candidate_points

    def search_with_size_limit(points, places, k):
        if len(places) > len(skewed_positions) // 4:
            raise ValueError("too many places in one group")
        return original_search(points, places, k)

    monkeypatch.setattr(nearest, "candidate_points", search_with_size_limit)
    with as_if_large(spark):
        result = snap_places(
            *create_input_dfs(spark, grid, positions + skewed_positions)
        )
        assert len(collect_sorted_rows(result)) == len(positions) + len(
            skewed_positions
        )


@pytest.mark.parametrize(
    "where, grid, winner",
    [
        ((60.199995, 24.999), [(60.15, 24.95), (60.25, 24.95)], (60.25, 24.95)),
        ((0.0, 0.0), [(0.0, 0.05), (0.0, -0.05)], (0.0, -0.05)),
        ((0.0, 179.99), [(0.0, 179.85), (0.0, -179.95)], (0.0, -179.95)),
        ((-60.0, -160.0), [(60.0, 20.0)], (60.0, 20.0)),
    ],
    ids=["not the enclosing square", "tie", "date line", "antipode"],
)
def test_snap_places_edge_cases(spark, where, grid, winner):
    result = snap_places(*create_input_dfs(spark, grid, [where]))
    assert collect_sorted_rows(result, "grid_latitude", "grid_longitude") == [
        tuple(map(degrees, winner))
    ]


positions_strategy = st.lists(
    st.tuples(st.floats(-90, 90), st.floats(-180, 180)), min_size=1, max_size=40
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    positions_strategy,
    positions_strategy,
    st.integers(1, 5),
    st.sampled_from([4, 128, 2048]),
)
def test_index_never_prunes_cells_with_nearest_neighbors(grid, places, k, resolution):
    def to_unit_vectors(points):
        lat, lon = np.radians(points).T
        return np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    grid_vectors = to_unit_vectors(grid)
    axis_indices = ((grid_vectors + 1) * resolution).astype(int)
    cell_ids = (axis_indices << [2 * AXIS_BITS, AXIS_BITS, 0]).sum(axis=1)
    cells, counts = np.unique(cell_ids, return_counts=True)
    low = np.array([grid_vectors[cell_ids == cell].min(axis=0) for cell in cells])
    high = np.array([grid_vectors[cell_ids == cell].max(axis=0) for cell in cells])
    offsets, candidates = find_candidate_cells(
        build_index(cells, counts, low, high), to_unit_vectors(places), k
    )
    for i, coords in enumerate(places):
        nearest_indices = np.argsort([distance_km(coords, point) for point in grid])[:k]
        assert set(cell_ids[nearest_indices]) <= set(
            candidates[offsets[i] : offsets[i + 1]]
        )


def test_pairwise_distances_are_complete_across_location_blocks(spark):
    grid, positions = generate_grid_and_positions()
    rounded = (tuple(round(coord, 6) for coord in coords) for coords in positions)
    coords_by_name = {f"site {i}": coords for i, coords in enumerate(rounded)}
    rows = [
        {"name": name, "lat": lat, "lon": lon}
        for name, (lat, lon) in coords_by_name.items()
    ]
    locations = create_dataframe(
        spark, "named_locations", [*rows, {"name": "off", "lat": 91.0, "lon": 0.0}]
    )
    result = nearest.compute_pairwise_distances(
        locations, create_input_dfs(spark, grid[:9], [])[1]
    )
    expected = [
        (name, *map(degrees, point), distance_km(coords, point))
        for name, coords in coords_by_name.items()
        for point in grid[:9]
    ]
    assert_same_rows(result, expected)
