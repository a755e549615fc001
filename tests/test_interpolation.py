"""Test interpolated forecast values and the amount of data shuffled to compute them."""

import math
from datetime import timedelta
from itertools import product

import duckdb

from aerogrid.operators import interpolation
from aerogrid.queries.catalog import load_sql
from aerogrid.sources.tables import TABLES
from tests.builders import (
    START,
    create_arrow_table,
    city_row,
    live_row,
    create_dataframe,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.limits import broadcasting_up_to

# Four points equidistant from (0, 0), each in a different one-degree cell.
CORNER_OFFSETS = list(product((-0.05, 0.05), repeat=2))


def build_city_and_forecast_rows(south, west, side):
    """Build ``side`` x ``side`` cities within a 5 x 5 forecast grid that has some hours missing."""
    positions = enumerate(product(range(side), repeat=2))
    cities = [
        city_row(city_id, at=(south + 0.39 * y / side, west + 0.37 * x / side))
        for city_id, (y, x) in positions
    ]
    forecast = [
        live_row(
            south + y / 10, west + x / 10, value=float(y * 7 + x + lead), lead=lead
        )
        for y, x, lead in product(range(5), range(5), (0, 23, 24))
        if (y + x + lead) % 5
    ]
    return cities, forecast


def create_input_dfs(spark, cities, forecast):
    return create_dataframe(spark, "cities", cities), create_dataframe(
        spark, "live_forecast", forecast
    )


def test_hourly_rows_are_not_shuffled(spark):
    with broadcasting_up_to(spark, "64b"):
        plan = get_physical_plan(
            interpolation.interpolate(
                *create_input_dfs(spark, *build_city_and_forecast_rows(60.05, 20.05, 5))
            )
        )
    shuffles = [node for node in plan.split("\n\n") if ") Exchange" in node]
    assert shuffles and not any(
        "valid_utc" in node or "by_point" in node for node in shuffles
    )


def test_source_points_are_deduplicated_across_neighbouring_cities(spark):
    _, source_points_df = interpolation._build_source_sets(
        *create_input_dfs(spark, *build_city_and_forecast_rows(60.05, 20.05, 12)), 4
    )
    assert source_points_df.count() == 25


def test_interpolation_uses_points_across_block_boundaries(spark, either_size):
    cities, forecast = build_city_and_forecast_rows(59.95, -0.05, 50)
    connection = duckdb.connect()
    rows_by_table = {"cities": cities, "live_forecast": forecast}
    for name in TABLES:
        connection.register(name, create_arrow_table(name, rows_by_table.get(name, [])))
    actual_df = interpolation.interpolate(*create_input_dfs(spark, cities, forecast))
    assert_matches_sql(
        actual_df.toArrow(), connection, load_sql("interpolate_city_forecast")
    )


def test_handles_forecast_edge_cases(spark, either_size):
    half_past = START + timedelta(minutes=30)
    forecast = [
        *(
            live_row(*point, value=value)
            for point, value in zip(CORNER_OFFSETS, (0.5, 3.0, 5.0, 7.0))
        ),
        live_row(*CORNER_OFFSETS[3], value=6.0),
        live_row(*CORNER_OFFSETS[0], value=None, lead=1),
        live_row(*CORNER_OFFSETS[1], value=8.0, lead=1),
        live_row(*CORNER_OFFSETS[0], value=math.nan, lead=2),
        live_row(*CORNER_OFFSETS[0], value=math.nan, lead=3),
        live_row(*CORNER_OFFSETS[1], value=8.0, lead=3),
        live_row(*CORNER_OFFSETS[2], value=9.0, lead=48, code=None),
        live_row(*CORNER_OFFSETS[3], value=2.0, start=half_past),
        live_row(*CORNER_OFFSETS[3], start=None),
        live_row(*CORNER_OFFSETS[3], lead=None),
        live_row(1.05, 1.05, lead=4),
    ]
    assert_same_rows(
        interpolation.interpolate(
            *create_input_dfs(spark, [city_row(1, at=(0, 0))], forecast)
        ),
        [
            (1, "Betula", START, 4.0, 4),
            (1, "Betula", half_past, 2.0, 1),
            (1, "Betula", START + timedelta(hours=1), 8.0, 1),
            (1, "Betula", START + timedelta(hours=3), math.nan, 2),
            (1, None, START + timedelta(hours=48), 9.0, 1),
        ],
    )


def test_handles_duplicate_and_null_city_ids(spark, either_size):
    forecast = [
        live_row(*point, value=value)
        for point, value in zip(CORNER_OFFSETS, (2.0, 4.0, 6.0, 8.0))
    ]
    cities = [city_row(1, at=(0, 0)), city_row(1, at=(0, 0)), city_row(None, at=(0, 0))]
    actual_df = interpolation.interpolate(*create_input_dfs(spark, cities, forecast))
    assert_same_rows(actual_df, [(1, "Betula", START, 3.0, 4)])


def test_handles_grid_with_fewer_points_than_requested_sources(spark):
    actual_df = interpolation.interpolate(
        *create_input_dfs(spark, [city_row(1, at=(0, 0))], [live_row()])
    )
    assert collect_sorted_rows(actual_df, "geoname_id", "source_count") == [(1, 1)]
