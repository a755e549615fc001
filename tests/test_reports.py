"""Test outlooks and archive reports on small inputs against hand-computed results."""

from datetime import date, datetime
from pathlib import Path

import pytest

from aerogrid.functions.species import STANDARD_SPECIES
from aerogrid.operators import audit, outlook, skill
from aerogrid.queries import archive
from tests.builders import (
    START,
    city_row,
    live_row,
    snapshot_row,
    create_dataframe,
    write_table,
)
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture
def birch(spark):
    """Return a factory for birch forecasts from values by lead hour. Birch is High above 100."""

    def create_forecast(values_by_lead):
        rows = (
            live_row(value=float(value), lead=lead)
            for lead, value in values_by_lead.items()
        )
        return create_dataframe(spark, "live_forecast", rows)

    return create_forecast


@pytest.fixture
def town(spark):
    """Return a single city whose offset is UTC+2 when the forecast starts."""
    return create_dataframe(spark, "cities", [city_row(1)])


def timestamp_at_hour(hour):
    return START.replace(hour=hour)


def test_daily_outlook_splits_days_at_local_midnight(town, birch):
    result = outlook.daily_outlook(
        town, birch({20: 0, 21: 11, 22: 150, 23: 150}), STANDARD_SPECIES
    )
    assert collect_sorted_rows(result) == [
        (1, "Betula", date(2026, 3, 27), 2, 6.0, 11.0, timestamp_at_hour(21), "Medium"),
        (
            1,
            "Betula",
            date(2026, 3, 28),
            2,
            150.0,
            150.0,
            timestamp_at_hour(22),
            "High",
        ),
    ]


@pytest.mark.parametrize(
    "season_start, totals",
    [((1, 1), [100, 110, 1]), ((4, 2), [100, 10, 11]), ((4, 3), [100, 110, 1])],
)
def test_running_total_resets_each_season(spark, town, season_start, totals):
    values_by_day = {
        datetime(2025, 4, 1): 2400.0,
        datetime(2025, 4, 2): 240.0,
        datetime(2026, 4, 1): 24.0,
    }
    rows = (
        snapshot_row(value=value, start=day) for day, value in values_by_day.items()
    )
    result = outlook.season_totals(
        town, create_dataframe(spark, "forecast_snapshots", rows), season_start
    )
    expected = [(day.date(), total) for day, total in zip(values_by_day, totals)]
    assert collect_sorted_rows(result, "local_date", "season_total") == expected


def test_best_hours_are_three_consecutive_daytime_hours(town, birch):
    values = {1: 1, 2: 1, 3: 1, 4: 90, 5: 20, 6: 30, 7: 10, 8: 50, 10: 2, 11: 2}
    result = outlook.find_best_hours(town, birch(values), STANDARD_SPECIES)
    assert collect_sorted_rows(result) == [
        (1, date(2026, 3, 27), timestamp_at_hour(5), timestamp_at_hour(7), 0.3)
    ]


def test_alerts_count_only_high_hours_within_horizon(town, birch):
    forecast = birch({0: 900, 2: 100, 3: 101, 25: 201, 26: 900})
    result = outlook.find_alerts(
        town, forecast, STANDARD_SPECIES, now=timestamp_at_hour(1)
    )
    assert collect_sorted_rows(result) == [
        (1, "Betula", timestamp_at_hour(3), timestamp_at_hour(5), 2, 201.0, "Very High")
    ]


def test_exposure_ranking_and_hourly_profile_by_country(spark):
    north = (61.05, 20.05)
    rows = [
        city_row(1, population=5),
        city_row(2, population=7),
        city_row(3, at=north, population=1),
    ]
    cities = create_dataframe(spark, "cities", rows)
    forecast = create_dataframe(
        spark, "live_forecast", [live_row(value=8.0), live_row(*north, value=50.0)]
    )
    assert collect_sorted_rows(
        outlook.summarize_exposure(cities, forecast, STANDARD_SPECIES)
    ) == [
        ("FI", "Betula", START, "Low", 2, 12),
        ("FI", "Betula", START, "Medium", 1, 1),
    ]
    ranked = outlook.rank_cities_by_peak(cities, forecast, count=2)
    assert collect_sorted_rows(ranked, "position", "geoname_id", "peak") == [
        (1, 3, 50.0),
        (2, 2, 8.0),
    ]
    profile = outlook.hourly_profile(cities, forecast)
    assert collect_sorted_rows(profile) == [("FI", "Betula", 2, 3, 22.0, 8.0, 50.0)]


def test_revisions_and_errors_compare_runs_at_same_valid_time(spark):
    previous_start = datetime(2026, 3, 26)
    predicted_and_actual = [(110.0, 120.0), (90.0, 130.0), (120.0, 100.0)]
    rows = [snapshot_row(lead=99)]
    for lon, (predicted, actual) in enumerate(predicted_and_actual):
        rows += [snapshot_row(lon=lon, value=actual)]
        rows += [
            snapshot_row(
                lon=lon, value=predicted, lead=24, start=previous_start, run_id="a"
            )
        ]
    snapshots = create_dataframe(spark, "forecast_snapshots", rows)
    revisions = skill.compute_revisions(snapshots)
    assert_same_rows(
        revisions, [(START, "Betula", previous_start, 3, 10.0, 70 / 3, 40.0, 2)]
    )
    errors = skill.compute_lead_errors(snapshots, STANDARD_SPECIES)
    assert_same_rows(errors, [("Betula", 24, 3, -10.0, 70 / 3, 700**0.5, 1, 1, 1)])


def test_cardinalities_include_total_when_no_rows_are_usable(spark):
    invalid_df = create_dataframe(
        spark, "forecast_snapshots", [snapshot_row(lat=9999.0)]
    )
    assert collect_sorted_rows(audit.estimate_cardinalities(invalid_df)) == [
        ("all", 0, 0, 0)
    ]


def test_file_stats_match_files_on_disk(spark, tmp_path, monkeypatch):
    rows = [
        snapshot_row(run_id=run_id, lead=lead) for run_id in "aab" for lead in range(5)
    ]
    write_table(tmp_path / "forecast_snapshots.parquet", "forecast_snapshots", rows)
    monkeypatch.setattr(archive, "work_folder", lambda *_: str(tmp_path / "stored"))
    result = collect_sorted_rows(archive.snapshot_file_stats(spark, str(tmp_path)))
    expected = []
    for run_id, row_count in (("a", 10), ("b", 5)):
        files = Path(tmp_path, "stored").glob(f"*/part={run_id}/*.parquet")
        sizes = [file.stat().st_size for file in files]
        mean_kib = sum(sizes) / len(sizes) / 1024
        expected.append((run_id, row_count, len(sizes), sum(sizes) / 2**20, mean_kib))
    assert_same_rows(result, expected)
