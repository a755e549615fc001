"""Test forecast run comparisons against hand-computed results and check their shuffle cost."""

import math
from collections import Counter
from contextlib import contextmanager, suppress
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from aerogrid import session
from aerogrid.functions.species import STANDARD_SPECIES
from aerogrid.operators import skill
from aerogrid.operators.snapshots import filter_usable_rows
from aerogrid.sources.published import PublishedTable
from aerogrid.sources.tables import TABLES
from aerogrid.streaming import level_changes
from aerogrid.streaming.runner import read_parquet_stream
from tests.builders import (
    NOW,
    START,
    degrees,
    snapshot_row,
    create_dataframe,
    write_table,
)
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows

DAY_BEFORE = datetime(2026, 3, 26)


def build_two_run_rows(older_value, newer_value, lon):
    """Build two runs' rows for one hour, plus a duplicate, a lower value and a superseded row."""
    return [
        snapshot_row(lon=lon, value=999.0, lead=24, start=DAY_BEFORE, run_id="a"),
        snapshot_row(lon=lon, value=older_value, lead=24, start=DAY_BEFORE, run_id="b"),
        *(
            snapshot_row(lon=lon, value=value, run_id="c")
            for value in (0.0, newer_value, newer_value)
        ),
    ]


def shuffles_of_cells(plan):
    return sum(
        ") Exchange" in node and "lon_micro" in node for node in plan.split("\n\n")
    )


def get_recorded_stages(context, job_id):
    """Return a job's stages from the status store.

    Long sessions evict skipped stages early, but every completed stage must still be present.
    """
    store = context._jsc.sc().statusStore()
    stages = []
    for stage_id in context.statusTracker().getJobInfo(job_id).stageIds:
        with suppress(Py4JJavaError):
            stages.append(store.lastStageAttempt(stage_id))
    completed = sum(stage.status().name() == "COMPLETE" for stage in stages)
    assert completed >= store.job(job_id).numCompletedStages()
    return stages


@contextmanager
def counting_shuffles(spark):
    """Yield a counter of the ``records`` and ``bytes`` shuffled in the block, populated on exit."""
    context = spark.sparkContext
    shuffle_metrics = Counter()
    tracker = context.statusTracker()
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    yield shuffle_metrics
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = set(tracker.getJobIdsForGroup()) - previous_job_ids
    stages = {
        stage.stageId(): stage
        for job_id in job_ids
        for stage in get_recorded_stages(context, job_id)
    }
    for metrics in stages.values():
        shuffle_metrics.update(
            records=metrics.shuffleWriteRecords(), bytes=metrics.shuffleWriteBytes()
        )


def test_level_changes_shuffle_batch_once(spark, tmp_path, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    rows = build_two_run_rows(5.0, 150.0, lon=-1.05) + build_two_run_rows(
        5.0, 6.0, lon=1.05
    )
    write_table(tmp_path / "landing" / "0.parquet", "forecast_snapshots", rows)
    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    stream = read_parquet_stream(
        spark, f"{tmp_path}/landing", TABLES["forecast_snapshots"]
    )
    changes = PublishedTable(spark, f"{tmp_path}/changes", level_changes.CHANGES)
    level_changes.track_level_changes(
        stream, changes.path, f"{tmp_path}/state"
    ).awaitTermination()
    result = collect_sorted_rows(
        changes.read(), "longitude", "previous_start", "previous_level", "level"
    )
    assert result == [(degrees(-1.05), DAY_BEFORE, "Low", "High")]
    assert sum(map(shuffles_of_cells, plans)) == 1


def test_skewed_cell_is_partially_aggregated_before_shuffle(spark):
    cell = create_dataframe(spark, "forecast_snapshots", [snapshot_row(lat=50.05)])
    duplicates = (
        spark.range(300_000)
        .crossJoin(cell)
        .withColumn("constituent_value", F.col("id") / 1)
    )
    other_cells = create_dataframe(
        spark, "forecast_snapshots", build_two_run_rows(5.0, 6.0, lon=1.05)
    )
    values = skill.run_values(
        filter_usable_rows(other_cells.unionByName(duplicates.drop("id")))
    )
    assert "partial_max" in get_physical_plan(values)
    expected = [(DAY_BEFORE, 5.0), (START, 6.0), (START, 299_999.0)]
    assert collect_sorted_rows(values, "start_date", "value") == expected


def test_sort_partitions_scale_with_archive_size(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 5_000)
    cell = create_dataframe(spark, "forecast_snapshots", [snapshot_row()])
    archive = (
        spark.range(200_000).crossJoin(cell).withColumn("lat", F.col("id") / 10_000)
    )
    rows_per_partition = (
        skill.run_values(filter_usable_rows(archive))
        .groupBy(F.spark_partition_id())
        .count()
    )
    sizes = [size for _, size in rows_per_partition.collect()]
    assert sum(sizes) == 200_000 and max(sizes) < 7_500


def test_revisions_shuffle_archive_once(spark, monkeypatch):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return session.materialize(df)

    monkeypatch.setattr(skill, "materialize", record_plan_and_materialize)
    rows = build_two_run_rows(5.0, 11.0, lon=-1.05) + build_two_run_rows(
        5.0, 3.0, lon=1.05
    )
    revisions = skill.compute_revisions(
        create_dataframe(spark, "forecast_snapshots", rows)
    )
    assert collect_sorted_rows(revisions) == [
        (START, "Betula", DAY_BEFORE, 2, 2.0, 4.0, 6.0, 1)
    ]
    assert sum(map(shuffles_of_cells, plans)) == 1


def test_corrections_shuffle_archive_once(spark):
    rows = [
        row
        for x in (1, 2, 3)
        for row in build_two_run_rows(math.exp(x), math.exp(2 * x + 1), lon=x)
    ]
    fits = skill.fit_lead_corrections(
        create_dataframe(spark, "forecast_snapshots", rows), test_from=NOW
    )
    plan = get_physical_plan(fits)
    assert_same_rows(fits, [("Betula", 1, 3, 0, 1.0, 2.0, None, None)])
    assert shuffles_of_cells(plan) == 1


def test_lead_errors_shuffle_archive_once(spark):
    rows = build_two_run_rows(104.0, 97.0, lon=-1.05) + build_two_run_rows(
        150.0, 151.0, lon=1.05
    )
    errors = skill.compute_lead_errors(
        create_dataframe(spark, "forecast_snapshots", rows), STANDARD_SPECIES
    )
    plan = get_physical_plan(errors)
    assert collect_sorted_rows(errors) == [("Betula", 24, 2, 3.0, 4.0, 5.0, 1, 0, 1)]
    assert shuffles_of_cells(plan) == 1


def test_points_are_deduplicated_before_shuffle_without_skewed_hours(spark):
    older_rows = [
        snapshot_row(lead=24 + hour, start=DAY_BEFORE, run_id="a") for hour in range(20)
    ]
    newer_rows = [snapshot_row(lead=hour, run_id="b") for hour in range(20)]
    cells = create_dataframe(spark, "forecast_snapshots", older_rows + newer_rows)
    duplicates = spark.range(10_000).crossJoin(F.broadcast(cells))
    archive = duplicates.withColumn(
        "constituent_value", F.col("id") - F.col("forecast_time") / 8
    )
    with counting_shuffles(spark) as shuffle_metrics:
        revisions = collect_sorted_rows(skill.compute_revisions(archive))
    assert revisions == [(START, "Betula", DAY_BEFORE, 20, 3.0, 3.0, 3.0, 20)]
    assert 40 <= shuffle_metrics["records"] < 2_000


def test_corrections_clamp_values_to_floor_before_shuffle(spark):
    def measure_shuffle_bytes(small_value):
        older_row = snapshot_row(lead=24, start=DAY_BEFORE, run_id="a")
        cells = create_dataframe(
            spark, "forecast_snapshots", [older_row, snapshot_row(run_id="b")]
        )
        points = spark.range(5_000).crossJoin(F.broadcast(cells))
        value = (
            F.when(F.col("id") == 0, math.e)
            .when(F.col("id") == 1, -math.inf)
            .otherwise(small_value)
        )
        archive = points.withColumns(
            {"lon": F.col("id") / 100, "constituent_value": value}
        )
        with counting_shuffles(spark) as shuffle_metrics:
            fits = skill.fit_lead_corrections(archive, test_from=NOW)
            assert_same_rows(fits, [("Betula", 1, 4_999, 0, 0.0, 1.0, None, None)])
        return shuffle_metrics["bytes"]

    assert measure_shuffle_bytes(
        F.sin(F.hash("id", "run_id"))
    ) < 1.1 * measure_shuffle_bytes(F.lit(1.0))


def test_lead_errors_do_not_shuffle_hours_without_ground_truth(spark):
    unverified = create_dataframe(
        spark, "forecast_snapshots", [snapshot_row(lead=48, run_id="c")]
    )
    points = (
        spark.range(5_000)
        .crossJoin(F.broadcast(unverified))
        .withColumn("lon", F.col("id") / 100)
    )
    verified = create_dataframe(
        spark, "forecast_snapshots", build_two_run_rows(104.0, 97.0, lon=1.05)
    )
    archive = verified.unionByName(points.drop("id"))
    with counting_shuffles(spark) as shuffle_metrics:
        errors = collect_sorted_rows(
            skill.compute_lead_errors(archive, STANDARD_SPECIES)
        )
    assert errors == [("Betula", 24, 1, 7.0, 7.0, 7.0, 0, 0, 1)]
    assert 5 <= shuffle_metrics["records"] < 100


def test_noon_run_provides_ground_truth_for_next_morning(spark):
    older_row = snapshot_row(
        value=5.0, lead=47, start=DAY_BEFORE.replace(hour=12), run_id="a"
    )
    newer_row = snapshot_row(
        value=3.0, lead=23, start=START.replace(hour=12), run_id="b"
    )
    errors = skill.compute_lead_errors(
        create_dataframe(spark, "forecast_snapshots", [older_row, newer_row]),
        STANDARD_SPECIES,
    )
    assert collect_sorted_rows(errors) == [("Betula", 47, 1, 2.0, 2.0, 2.0, 0, 0, 0)]
