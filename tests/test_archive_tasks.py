"""Tests for archive maintenance: task sizing and edge-case rows."""

import math
from contextlib import contextmanager
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from aerogrid.operators import dealing, snapshots
from aerogrid.plans import archive, ingest, layouts
from aerogrid.sources.parquet import PARTITION_COLUMN
from tests.builders import START, snapshot_row, create_dataframe
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows

DAY_BEFORE = START - timedelta(days=1)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_WRITER", 500)


@pytest.fixture(params=[500_000, 2], ids=["even", "crowded"])
def either_task_size(request, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_WRITER", request.param)


@contextmanager
def plans_written_in_parts():
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        if PARTITION_COLUMN in writer._df.columns:
            plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", parquet_spy)
        yield plans


def count_plan_operators(plan, name):
    return plan.count(f") {name}\n")


def create_snapshots_df(spark, rows):
    return create_dataframe(spark, "forecast_snapshots", rows)


def build_grid_rows(num_rows, **overrides):
    return [
        snapshot_row(lat=n // 4 / 100, lon=n % 4 / 100, **overrides)
        for n in range(num_rows)
    ]


def get_partition_stats(df, column):
    """Return the row count and number of distinct ``column`` values for each partition."""
    by_partition = df.withColumn("task", F.spark_partition_id()).groupBy("task")
    return collect_sorted_rows(
        by_partition.agg(F.count("*"), F.count_distinct(column)).drop("task")
    )


def test_compaction_shuffles_once_without_hash_aggregation(spark, tmp_path):
    with plans_written_in_parts() as plans:
        archive.compact_archive(
            create_snapshots_df(spark, build_grid_rows(8)), str(tmp_path)
        )
    (plan,) = plans
    assert [
        count_plan_operators(plan, name)
        for name in ("Exchange", "Sort", "HashAggregate")
    ] == [1, 1, 0]


def test_compaction_task_count_scales_with_snapshot_size(spark, small_tasks):
    df = create_snapshots_df(
        spark, build_grid_rows(400, run_id="a") + build_grid_rows(10_000, run_id="b")
    )
    row_counts, run_counts = zip(
        *get_partition_stats(snapshots.deduplicate_cells(df), "run_id")
    )
    assert (
        sum(row_counts) == 10_400 and max(row_counts) < 750 and run_counts == (1,) * 21
    )


@pytest.mark.parametrize(
    "size, fits", [(10**6, True), (3 * 10**7, True), (10**9, False)]
)
def test_caps_shuffle_partitions_unless_tasks_would_exceed_row_limit(spark, size, fits):
    task_counts = dealing._allocate_tasks(spark, [size] * 10)
    assert (sum(task_counts) <= 200) == fits and size / min(
        task_counts
    ) <= dealing.ROWS_PER_TASK


def test_skewed_cell_duplicates_are_counted_before_shuffle(spark, small_tasks):
    duplicates = [snapshot_row(value=float(n)) for n in range(3_000)]
    cells_df = snapshots.deduplicate_cells(
        create_snapshots_df(spark, build_grid_rows(2_000) + duplicates)
    )
    assert "partial_count" in get_physical_plan(cells_df)
    assert_same_rows(
        cells_df.select("constituent_value", "copies"),
        [(2_999.0, 3_000), *[(5.0, 1)] * 2_000],
    )


def test_cells_of_skewed_latitude_are_distributed_across_tasks(spark, small_tasks):
    df = create_snapshots_df(spark, [snapshot_row(lon=n / 100) for n in range(3_000)])
    row_counts, _ = zip(*get_partition_stats(snapshots.deduplicate_cells(df), "run_id"))
    assert sum(row_counts) == 3_000 and max(row_counts) < 750


def test_compaction_distinguishes_null_and_empty_keys(
    spark, either_task_size, tmp_path
):
    edge_case_keys = [
        {},
        {"run_id": None},
        {"run_id": ""},
        {"start": None},
        {"lead": None},
        {"code": ""},
    ]
    rows = [
        snapshot_row(value=value, **key)
        for key in edge_case_keys
        for value in (1.0, 2.0, 2.0)
    ]
    rows += [
        snapshot_row(code=None),
        snapshot_row(lat=None),
        snapshot_row(value=math.inf),
    ]
    compacted = archive.compact_archive(create_snapshots_df(spark, rows), str(tmp_path))
    expected = [(*snapshot_row(value=2.0, **key).values(), 3) for key in edge_case_keys]
    assert_same_rows(compacted.read(), expected)
    rejects_df = ingest.get_rejects_table(compacted, layouts.REJECTED_ROWS).read()
    assert collect_sorted_rows(rejects_df, "reason") == [
        ("bad_coordinate",),
        ("missing_value",),
    ]


def test_each_history_increment_is_shuffled_and_sorted_once(spark, tmp_path):
    rows = build_grid_rows(8, run_id="a", start=DAY_BEFORE, lead=24) + build_grid_rows(
        4, run_id="b"
    )
    with plans_written_in_parts() as plans:
        history = archive.update_history(
            create_snapshots_df(spark, rows), str(tmp_path)
        )
    assert [
        (count_plan_operators(plan, "Exchange"), count_plan_operators(plan, "Sort"))
        for plan in plans
    ] == [(1, 1), (1, 1)]
    assert collect_sorted_rows(history.read(), "run_id") == [("a",)] * 4 + [("b",)] * 4


def test_merge_task_count_scales_with_daily_partition_size(
    spark, small_tasks, tmp_path
):
    df = create_snapshots_df(
        spark, build_grid_rows(400) + build_grid_rows(10_000, lead=24)
    )
    history = archive.update_history(df, str(tmp_path))
    assert sorted(history.current().parts) == ["2026-03-27", "2026-03-28"]
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(row_counts) == 10_400 and max(row_counts) < 750 and len(row_counts) == 21


def test_skewed_hour_duplicates_are_aggregated_before_shuffle(
    spark, small_tasks, tmp_path
):
    duplicates = [snapshot_row(value=float(n)) for n in range(3_000)]
    older_row = snapshot_row(value=9_999.0, start=DAY_BEFORE, lead=24)
    with plans_written_in_parts() as plans:
        history = archive.update_history(
            create_snapshots_df(spark, [*duplicates, older_row]), str(tmp_path)
        )
    assert "partial_max" in plans[0]
    assert collect_sorted_rows(history.read(), "constituent_value", "start_date") == [
        (2_999.0, START)
    ]


def test_history_distinguishes_null_and_empty_keys(spark, either_task_size, tmp_path):
    edge_case_keys = [{}, {"code": None}, {"code": ""}, {"lead": None}, {"start": None}]
    rows = [
        snapshot_row(value=value, run_id="b", **key)
        for key in edge_case_keys
        for value in (1.0, 2.0, 2.0)
    ]
    rows += [snapshot_row(value=9.0, run_id="a", **key) for key in edge_case_keys]
    rows += [
        snapshot_row(value=math.nan, run_id="c"),
        snapshot_row(lat=None, run_id="c"),
    ]
    history_df = archive.update_history(
        create_snapshots_df(spark, rows), str(tmp_path)
    ).read()
    expected_keys = [("Betula", START), (None, START), ("", START), ("Betula", None)]
    assert_same_rows(
        history_df.drop("latitude", "longitude"),
        [(*key, 2.0, START, "b") for key in expected_keys],
    )
