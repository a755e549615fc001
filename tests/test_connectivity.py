"""Check hotspots, plumes, imputation and duplicate places against brute force across many tiles."""

import math
import random
import statistics
from datetime import timedelta

import pytest

from aerogrid.functions.species import STANDARD_SPECIES
from aerogrid.operators import maps, proximity
from aerogrid.operators.components import connected_components
from aerogrid.operators.places import find_duplicate_groups
from aerogrid.operators.snapshots import impute_missing_values
from aerogrid.session import create_local_dataframe
from tests.brute_force import distance_km, groups
from tests.builders import (
    START,
    degrees,
    live_row,
    place_row,
    snapshot_row,
    create_dataframe,
)
from tests.compare import assert_same_rows, collect_sorted_rows

# Positions below are in hundredths of a degree, and times in minutes.
NEIGHBOUR_OFFSETS = [(-10, 0), (0, -10), (0, 10), (10, 0)]


def test_connected_components_of_chain_and_star_graphs(spark, either_size):
    chain = [(node, node + 1) for node in range(120)]
    star = [(1000, leaf) for leaf in range(1001, 1060)]
    edges_df = create_local_dataframe(
        spark, [*chain, *star, *star, (7, 7), (500, 501)], "a bigint, b bigint"
    )
    nodes_by_component = {}
    for node, component in collect_sorted_rows(connected_components(edges_df)):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(121)),
        [500, 501],
        list(range(1000, 1060)),
    ]


def generate_clustered_cells():
    """Generate random clusters where four tiles meet, a long row of cells and a persistent cell."""
    rng = random.Random(4)
    cells = {
        (code, minute, lat, lon)
        for code in ("Betula", "Poaceae")
        for minute in (0, 30, 60, 120, 240)
        for lat in range(-75, 76, 5)
        for lon in range(-75, 76, 10)
        if rng.random() < 0.45
    }
    cells |= {("Alnus", 0, 6005, lon) for lon in range(-1505, 1505, 10) if lon != 1005}
    cells |= {("Alnus", 60 * hour, 6005, 5) for hour in range(97) if hour != 80}
    return {cell: rng.uniform(201, 900) for cell in sorted(cells)}


def create_forecast_df(spark, cells):
    rows = [
        live_row(
            lat / 100,
            lon / 100,
            value,
            minute // 60,
            code,
            START + timedelta(minutes=minute % 60),
        )
        for (code, minute, lat, lon), value in cells.items()
    ]
    lower_value_duplicates = [row | {"constituent_value": 0.0} for row in rows[::7]]
    gap_rows = [
        live_row(60.05, 10.05, 100.0, 0, "Alnus"),
        live_row(60.05, 10.05, 999.0, 0, "64017"),
    ]
    return create_dataframe(
        spark, "live_forecast", rows + lower_value_duplicates + gap_rows
    )


def beside(cell):
    *field_key, lat, lon = cell
    return [(*field_key, lat + dlat, lon + dlon) for dlat, dlon in NEIGHBOUR_OFFSETS]


def test_hotspots_match_flood_fill(spark, either_size):
    cells, expected = generate_clustered_cells(), []
    for region in groups(cells, beside):
        code, minute, lat, lon = min(region)
        lats, lons = zip(*(cell[2:] for cell in region))
        corner = [degrees(coord / 100) for coord in (lat, lon)]
        extent = [degrees(coord / 100) for coord in (max(lats), min(lons), max(lons))]
        valid_time = START + timedelta(minutes=minute)
        peak = max(map(cells.get, region))
        expected.append((code, valid_time, *corner, len(region), peak, *extent))
    assert_same_rows(
        maps.find_hotspots(create_forecast_df(spark, cells), STANDARD_SPECIES), expected
    )


def test_plumes_match_flood_fill(spark, either_size):
    def get_space_time_neighbours(cell):
        code, minute, *point = cell
        return [*beside(cell), (code, minute - 60, *point), (code, minute + 60, *point)]

    cells, expected = generate_clustered_cells(), []
    for plume in groups(cells, get_space_time_neighbours):
        code, first_minute, lat, lon = min(plume)
        times = [
            START + timedelta(minutes=minute)
            for minute in (first_minute, max(plume)[1])
        ]
        stats = (
            len(plume),
            len({cell[2:] for cell in plume}),
            max(map(cells.get, plume)),
        )
        expected.append(
            (code, times[0], degrees(lat / 100), degrees(lon / 100), times[1], *stats)
        )
    assert_same_rows(
        maps.find_plumes(create_forecast_df(spark, cells), STANDARD_SPECIES), expected
    )


def test_imputation_matches_single_node_reference(spark, either_size):
    rng = random.Random(5)
    cell_values = {
        (lead, lat, lon): (
            None
            if math.hypot(lat, lon) < radius or rng.random() < 0.1
            else rng.random()
        )
        for lead, radius in ((0, 250), (1, 30))
        for lat in range(-275, 276, 10)
        for lon in range(-275, 276, 10)
        if rng.random() < 0.9
    }
    cell_values |= {(2, 5, lon): None for lon in range(5, 700, 10)} | {
        (2, 5, -5): 3.0,
        (3, 5, 5): None,
    }
    rows = [
        snapshot_row(
            lat / 100 + 1e-12, lon / 100, rng.choice([None, math.nan, math.inf]), lead
        )
        | ({} if value is None else {"constituent_value": value})
        for (lead, lat, lon), value in cell_values.items()
    ]
    rows += [row | {"constituent_value": None} for row in rows[::50]]
    rows.append(snapshot_row(9999.0, 0.05, None))

    fill_iterations = {
        cell: None for cell, value in cell_values.items() if value is None
    }
    for iteration in range(1, len(fill_iterations)):
        neighbour_values = {
            cell: [
                cell_values[other]
                for other in beside(cell)
                if cell_values.get(other) is not None
            ]
            for cell in fill_iterations
            if cell_values[cell] is None
        }
        imputed = {
            cell: statistics.fmean(values)
            for cell, values in neighbour_values.items()
            if values
        }
        if not imputed:
            break
        cell_values |= imputed
        fill_iterations |= dict.fromkeys(imputed, iteration)
    expected = [
        (
            lead,
            degrees(lat / 100),
            degrees(lon / 100),
            cell_values[lead, lat, lon],
            iteration,
        )
        for (lead, lat, lon), iteration in fill_iterations.items()
    ]
    assert {None, 70} <= set(fill_iterations.values())
    actual_df = impute_missing_values(
        create_dataframe(spark, "forecast_snapshots", rows)
    )
    assert_same_rows(
        actual_df.drop("run_id", "start_date", "constituent_type"), expected
    )


@pytest.mark.parametrize(
    "either_size, halvings",
    [("small", 30), ("large", 30), ("large", 0)],
    indirect=["either_size"],
)
def test_duplicate_groups_match_pairwise_comparison(
    spark, either_size, monkeypatch, halvings
):
    monkeypatch.setattr(proximity, "MAX_HALVINGS", halvings)
    rng = random.Random(6)

    def generate_cluster(lat, lon, spread, size):
        return [
            (lat + rng.uniform(0, spread), lon + rng.uniform(0, spread))
            for _ in range(size)
        ]

    positions_by_name = {
        "scattered": generate_cluster(60.0, 20.0, 0.9, 150),
        "chain": [(10 + step * 0.044, 5.0) for step in range(40)],
        "barely apart": generate_cluster(0.0, 0.0, 0.005, 60)
        + generate_cluster(0.037, 0.037, 0.005, 60),
        "barely linked": generate_cluster(0.0, 0.0, 0.005, 60)
        + generate_cluster(0.035, 0.035, 0.005, 60),
        "date line": [(0.0, 179.99), (0.0, -179.99), (0.0, 179.9)],
        "pole": [(90.0, 0.0), (90.0, 120.0), (89.99, -60.0), (89.9, 0.0)],
        "crowd": [(45.0, 7.0)] * 150 + [(45.04, 7.0), (45.09, 7.0)],
    }
    rows = [
        place_row(
            0,
            *position,
            rng.choice([name, name.upper()]),
            population=rng.choice([None, 0, 7])
        )
        for name, positions in positions_by_name.items()
        for position in positions
    ]
    rows += [
        place_row(0, 45.0, 7.0, "crowd", country_code="SE"),
        place_row(0, 45.0, 7.0, "crowd "),
    ]
    rng.shuffle(rows)

    def find_matches(index):
        def get_key_and_position(row):
            position = row["latitude"], row["longitude"]
            return (row["asciiname"].lower(), row["country_code"]), position

        match_key, origin = get_key_and_position(rows[index])
        indexed_places = enumerate(map(get_key_and_position, rows))
        candidates = (
            (i, position) for i, (key, position) in indexed_places if key == match_key
        )
        return [i for i, position in candidates if distance_km(origin, position) <= 5]

    def get_rank_key(index):
        return rows[index]["population"] is not None, rows[index]["population"], -index

    expected = [
        (index, min(group), len(group), index == max(group, key=get_rank_key))
        for group in groups(range(len(rows)), find_matches)
        if len(group) > 1
        for index in group
    ]
    rows_with_ids = [row | {"geonameid": index} for index, row in enumerate(rows)]
    invalid_rows = [
        place_row(-1, 45.0, 7.0, None),
        place_row(-2, 45.0, 7.0, None),
        place_row(-3, None, 7.0, "crowd"),
    ]
    gazetteer_df = create_dataframe(
        spark, "gazetteer", rows_with_ids + rows_with_ids[:20] + invalid_rows
    )
    assert_same_rows(find_duplicate_groups(gazetteer_df), expected)
