"""Check sketches against exact results, and models against their definitions or held-out data."""

import math
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerogrid.functions.species import STANDARD_SPECIES
from aerogrid.operators import audit, search, series, skill, zones
from aerogrid.queries import archive, grid
from aerogrid.queries.catalog import with_shared_views
from aerogrid.sources.tables import read_table
from tests.builders import degrees, live_row, snapshot_row, create_dataframe
from tests.compare import assert_same_rows, connect, collect_sorted_rows


def test_approximate_quantiles_are_input_values_within_rank_error(spark):
    rng = random.Random(9)
    birch_values = [rng.lognormvariate(0, 2) for _ in range(60_000)] + [0.0] * 999
    values = {"Betula": birch_values, "x": [-1.0]}
    rows = [
        snapshot_row(value=value, code=code)
        for code in values
        for value in values[code]
    ]
    invalid_values = (None, math.nan, math.inf)
    rows += [
        snapshot_row(value=value, code=code)
        for value in invalid_values
        for code in "xy"
    ]
    actual = collect_sorted_rows(
        audit.compute_value_quantiles(
            create_dataframe(spark, "forecast_snapshots", rows).repartition(40)
        )
    )
    assert [row[0] for row in actual] == ["Betula", "x"]
    for code, count, *estimates, peak in actual:
        sorted_values = sorted(values[code])
        assert (count, peak) == (len(sorted_values), sorted_values[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                abs(sorted_values.index(estimate) + 1 - quantile * count)
                <= 0.001 * count + 1
            )


def test_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(240_000).selectExpr(
        "IF(id < 200000, 'a', 'b') AS run_id",
        "'Betula' AS constituent_type",
        "IF(id = 0, 9999, id % 50000 / 1000 + id % 3 * 1e-12) AS lat",
        "20.05D AS lon",
        "CAST(id % 200000 DIV 50000 AS INT) AS forecast_time",
        "TIMESTAMP_NTZ '2026-03-27' AS start_date",
    )
    actual = collect_sorted_rows(audit.estimate_cardinalities(df))
    assert actual == [
        (run_id, count, pytest.approx(points, rel=0.05), pytest.approx(cells, rel=0.05))
        for run_id, count, points, cells in [
            ("a", 199_999, 50_000, 199_999),
            ("all", 239_999, 50_000, 200_000),
            ("b", 40_000, 40_000, 40_000),
        ]
    ]
    with_duplicates = collect_sorted_rows(
        audit.estimate_cardinalities(df.union(df).repartition(3))
    )
    assert with_duplicates == [
        (run_id, 2 * count, *estimates) for run_id, count, *estimates in actual
    ]


def test_frequent_searches_exclude_long_tail(spark):
    counts = {"capital": 30_000, "town": 201, "village": 99}
    query_text = F.expr(
        """CASE WHEN id < 30000 THEN ' Capital' WHEN id < 30201 THEN 'TOWN'
                WHEN id < 30300 THEN 'village' WHEN id < 100000 THEN string(id) END"""
    )
    requests_df = spark.range(100_500).select(
        F.col("id").alias("request_id"),
        F.lit("plot").alias("endpoint"),
        query_text.alias("query_text"),
    )
    assert collect_sorted_rows(
        search.find_frequent_searches(requests_df.union(requests_df))
    ) == [
        (name, pytest.approx(counts[name], abs=100), 100_000)
        for name in ("capital", "town")
    ]


def test_daily_cycles_match_least_squares_fit(spark):
    rng = random.Random(10)
    fittable_series = {
        "full": {lead: rng.uniform(0, 90) for lead in range(97)},
        "gappy": {lead: rng.uniform(2, 90) for lead in rng.sample(range(97), 12)},
        "three hours": {
            24 * day + hour: rng.uniform(2, 9) for day in range(4) for hour in (1, 2, 3)
        },
    }
    edge_case_series = {
        "flat": dict.fromkeys(range(30), 7.0),
        "two hours": {lead: 2.0 + lead for lead in range(0, 240, 12)},
        "quiet": {lead: 2.0 if lead < 9 else 1.0 for lead in range(97)},
    }
    rows = [
        live_row(value=row_value, lead=lead, code=code)
        for code, values in (fittable_series | edge_case_series).items()
        for lead, value in values.items()
        for row_value in (value, value - 0.5)
    ]
    expected = [("flat", 30, math.log(7), 0.0, None)]
    for code, values in fittable_series.items():
        angle = np.array(list(values)) * math.tau / 24
        design_matrix = np.column_stack(
            [np.ones_like(angle), np.cos(angle), np.sin(angle)]
        )
        baseline, a, b = np.linalg.lstsq(
            design_matrix, np.log(np.maximum(list(values.values()), 1))
        )[0]
        peak_hour = math.atan2(b, a) % math.tau * 24 / math.tau
        expected.append(
            (code, len(values), float(baseline), math.hypot(a, b), peak_hour)
        )
    actual_df = series.fit_daily_cycles(create_dataframe(spark, "live_forecast", rows))
    assert_same_rows(actual_df.drop("latitude", "longitude"), expected)


def test_zones_are_a_converged_clustering_of_profiles(spark, sample_dir):
    actual = collect_sorted_rows(grid.cluster_grid_zones(spark, sample_dir))
    profiles_sql = """
        SELECT latitude, longitude, list(mean ORDER BY constituent_type)
        FROM (SELECT latitude, longitude, constituent_type, coalesce(avg(ln(value)), 0) AS mean
              FROM live_grid CROSS JOIN species NATURAL LEFT JOIN live_hours GROUP BY ALL)
        GROUP BY ALL"""
    expected_profiles = (
        connect(sample_dir).sql(with_shared_views(profiles_sql)).fetchall()
    )
    assert_same_rows([row[:3] for row in actual], expected_profiles)

    features, labels = (np.array([row[index] for row in actual]) for index in (2, 3))
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        distances.min(axis=1).sum()
        >= 0.98 * distances[np.arange(len(labels)), labels].sum()
    )


def test_each_profile_gets_own_zone_when_fewer_profiles_than_zones(spark):
    rows = [live_row(lat=i, value=(5.0, 50.0, 0.0)[i % 3]) for i in range(9)]
    forecast_df = create_dataframe(
        spark, "live_forecast", [*rows, live_row(lat=11, code="unlisted")]
    )
    zone_by_lat = dict(
        collect_sorted_rows(
            zones.cluster_zones(forecast_df, STANDARD_SPECIES), "latitude", "zone"
        )
    )
    assert sorted(zone_by_lat[lat] for lat in range(3)) == [0, 1, 2]
    assert all(zone == zone_by_lat[lat % 3] for lat, zone in zone_by_lat.items())


def test_exceedance_model_outperforms_base_rate_on_held_out_days(spark, sample_dir):
    examples_sql = """
        SELECT latitude, longitude, constituent_type, f.start_date, f.forecast_time,
               later.value > medium, valid_utc < TIMESTAMP '2026-03-25'
        FROM run_values f JOIN species USING (constituent_type)
        JOIN run_values later USING (latitude, longitude, constituent_type, valid_utc)
        WHERE f.forecast_time BETWEEN 24 AND 47 AND later.forecast_time = f.forecast_time - 24"""
    rows = connect(sample_dir).sql(with_shared_views(examples_sql)).fetchall()
    actual = collect_sorted_rows(archive.predict_exceedance(spark, sample_dir))
    assert_same_rows(
        [row[:6] for row in actual], [row[:6] for row in rows if not row[6]]
    )

    base_rate = np.mean([row[5] for row in rows if row[6]])
    labels, probabilities = np.array([row[5:] for row in actual]).T
    assert 0 <= probabilities.min() <= probabilities.max() <= 1
    assert np.mean((probabilities - labels) ** 2) <= 0.8 * np.mean(
        (base_rate - labels) ** 2
    )


def test_exceedance_model_has_no_target_leakage(spark, sample_dir):
    snapshots_df = read_table(spark, sample_dir, "forecast_snapshots")
    value = F.col("constituent_value")
    is_outcome = F.col("start_date") >= "2026-03-26"
    scaled_value = F.when(is_outcome, value * 9).otherwise(value)
    perturbed_df = snapshots_df.withColumn("constituent_value", scaled_value)

    def collect_predictions(df):
        predictions_df = skill.predict_exceedance_probability(
            df, STANDARD_SPECIES, archive.TEST_FROM
        )
        return collect_sorted_rows(predictions_df.filter(~is_outcome).drop("exceeded"))

    assert collect_predictions(perturbed_df) == collect_predictions(snapshots_df) != []


@pytest.mark.parametrize(
    "later_values", [[5.0], [5.0] * 30, [500.0] * 30, [5.0, 500.0]]
)
def test_predicts_base_rate_for_single_class_or_tiny_training_sets(spark, later_values):
    def generate_example_rows(day, lat, later_value):
        yield snapshot_row(lat, lead=30, start=datetime(2026, 3, day))
        yield snapshot_row(
            lat, value=later_value, lead=6, start=datetime(2026, 3, day + 1)
        )

    rows = [
        row
        for lat, value in enumerate(later_values)
        for row in generate_example_rows(20, lat, value)
    ]
    snapshots_df = create_dataframe(
        spark, "forecast_snapshots", [*rows, *generate_example_rows(27, 0, 5.0)]
    )
    (prediction,) = skill.predict_exceedance_probability(
        snapshots_df, STANDARD_SPECIES, archive.TEST_FROM
    ).collect()
    base_rate = np.mean([value > 100 for value in later_values])
    assert prediction.probability == pytest.approx(base_rate, abs=0.01)


def test_probability_defaults_to_half_without_training_data(spark):
    first_start = datetime(2026, 3, 27)
    second_start = datetime(2026, 3, 28)
    rows = [
        snapshot_row(lead=30, start=first_start),
        snapshot_row(value=101.0, lead=6, start=second_start),
    ]
    snapshots_df = create_dataframe(spark, "forecast_snapshots", rows)
    assert collect_sorted_rows(
        skill.predict_exceedance_probability(
            snapshots_df, STANDARD_SPECIES, archive.TEST_FROM
        )
    ) == [(degrees(60.05), degrees(20.05), "Betula", first_start, 30, True, 0.5)]
