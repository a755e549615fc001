"""Test that streaming matches batch results regardless of arrival order, batching and restarts."""

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from aerogrid.defaults import ReleaseThresholds
from aerogrid.plans import layouts
from aerogrid.queries.catalog import load_sql
from aerogrid.sources.published import PublishedTable, list_partition_folders
from aerogrid.sources.tables import TABLES, table_path
from aerogrid.streaming import deliveries, level_changes, requests, runner
from aerogrid.streaming.runner import read_parquet_stream
from tests.awkward import write_edge_case_tables
from tests.builders import build_grib_message, message_row, snapshot_row, write_table
from tests.compare import assert_matches_sql, connect, collect_sorted_rows
from tests.faults import stopping_at_swap


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def land(tmp_path):
    def write_landing_file(table_name, rows):
        file_index = len(list(tmp_path.glob("landing/*")))
        write_table(tmp_path / "landing" / f"{file_index}.parquet", table_name, rows)

    return write_landing_file


@pytest.fixture
def catch_up(spark, tmp_path):
    """Run a streaming job from its checkpoint until all landing files are processed."""

    def run_stream(job, table_name, *inputs, **options):
        read_options = {"maxFilesPerTrigger": 1}
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "landing"), TABLES[table_name], read_options
        )
        folders = str(tmp_path / "target"), str(tmp_path / "checkpoint")
        job(stream_df, *inputs, *folders, **options).awaitTermination()

    return run_stream


@pytest.mark.parametrize(
    "query, job, layout, tables",
    [
        (
            "stream_run_progress",
            deliveries.track_progress,
            deliveries.PROGRESS,
            ["grid_messages"],
        ),
        (
            "stream_city_demand",
            requests.count_demand,
            requests.DEMAND,
            ["city_requests", "cities"],
        ),
        (
            "stream_answer_requests",
            requests.answer_requests,
            requests.ANSWERS,
            ["city_requests", "cities", "live_forecast"],
        ),
        (
            "stream_level_changes",
            level_changes.track_level_changes,
            level_changes.CHANGES,
            ["forecast_snapshots"],
        ),
    ],
    ids=["progress", "demand", "answers", "levels"],
)
def test_stream_matches_batch_after_out_of_order_input_and_restart(
    spark, data_dir, tmp_path, land, catch_up, query, job, layout, tables
):
    source_table, *static_tables = tables
    static_paths = [table_path(data_dir, name) for name in static_tables]
    rows = pq.read_table(table_path(data_dir, source_table)).to_pylist()
    random.Random(13).shuffle(rows)
    land(source_table, rows[0::3])
    land(source_table, rows[1::3])
    with stopping_at_swap("/target", after=1), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        catch_up(job, source_table, *static_paths)
    land(source_table, rows[2::3])
    catch_up(job, source_table, *static_paths)
    result_df = (
        PublishedTable(spark, str(tmp_path / "target"), layout)
        .read()
        .drop("requested_at")
    )
    assert_matches_sql(result_df.toArrow(), connect(data_dir), load_sql(query))


def test_only_newer_valid_run_replaces_served_run(spark, tmp_path, land, catch_up):
    served_table = PublishedTable(
        spark, str(tmp_path / "target"), layouts.SERVED_FORECAST
    )

    def process_deliveries(*messages):
        for message in messages:
            land("grid_messages", [message])
        catch_up(
            deliveries.serve_newest_run, "grid_messages", gate=ReleaseThresholds(1, 1)
        )
        return served_table.current().number, served_table.current().notes["run_id"]

    initial_run = message_row("b", run_date=20260328)
    late_run = message_row("c", run_date=20260327)
    invalid_run = message_row("d", run_date=20260329, value=None)
    assert process_deliveries(initial_run) == (1, "b")
    assert process_deliveries(
        late_run, invalid_run, initial_run, message_row("a", run_date=20260328)
    ) == (1, "b")
    assert process_deliveries(message_row("e", run_date=20260328)) == (2, "e")


def test_missing_landing_folder_raises_path_not_found(catch_up):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        catch_up(deliveries.track_progress, "grid_messages")


def test_running_stream_deletes_superseded_versions(tmp_path, land, catch_up):
    for message_id in range(4):
        land("grid_messages", [message_row(message_id=message_id)])
    catch_up(deliveries.track_progress, "grid_messages")
    assert len(list(tmp_path.glob("target/data-*"))) == 2


def test_late_row_retracts_level_change(spark, tmp_path, land, catch_up):
    changes_table = PublishedTable(
        spark, str(tmp_path / "target"), level_changes.CHANGES
    )
    older_snapshot = snapshot_row(
        value=5.0, lead=24, start=datetime(2026, 3, 26), run_id="a"
    )
    land("forecast_snapshots", [older_snapshot, snapshot_row(value=150.0, run_id="b")])
    catch_up(level_changes.track_level_changes, "forecast_snapshots")
    assert collect_sorted_rows(changes_table.read(), "previous_level", "level") == [
        ("Low", "High")
    ]
    land(
        "forecast_snapshots",
        [older_snapshot | {"run_id": "c", "constituent_value": 101.0}],
    )
    catch_up(level_changes.track_level_changes, "forecast_snapshots")
    assert collect_sorted_rows(changes_table.read()) == []


@pytest.mark.parametrize("stopped_table", ["/ledger", "/rows"])
def test_each_landed_file_is_processed_exactly_once(spark, tmp_path, stopped_table):
    (landing_dir := tmp_path / "landing").mkdir()

    def run_stream():
        folders = (str(tmp_path / name) for name in ("landing", "target", "checkpoint"))
        deliveries.decode_landed_files(spark, *folders).awaitTermination()

    content = build_grib_message([[7, None]])
    (landing_dir / "a.grib").write_bytes(content)
    with stopping_at_swap(stopped_table), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        run_stream()
    (landing_dir / "b.grib").write_bytes(content + content[:40])
    run_stream()
    (landing_dir / "c.grib").write_bytes(b"")
    run_stream()

    ledger_table = PublishedTable(
        spark, str(tmp_path / "target/ledger"), deliveries.LEDGER
    )
    assert collect_sorted_rows(ledger_table.read()) == [
        ("a.grib", "ok", len(content), 1, 2, 1, 7.0),
        ("b.grib", "damaged", len(content) + 40, 1, 2, 1, 7.0),
        ("c.grib", "empty", 0, 0, 0, 0, None),
    ]
    decoded_df = PublishedTable(
        spark, str(tmp_path / "target/rows"), layouts.DECODED_FORECAST
    ).read()
    assert collect_sorted_rows(
        decoded_df, "file_name", "constituent_type", "constituent_value"
    ) == [
        (name, "Betula", value)
        for name in ("a.grib", "b.grib")
        for value in (None, 7.0)
    ]


def test_wildcard_in_file_name_does_not_duplicate_other_files(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for value, name in enumerate(["plain.grib", "odd*.grib"]):
        (tmp_path / "landing" / name).write_bytes(build_grib_message([[value]]))
    folders = (str(tmp_path / name) for name in ("landing", "target", "checkpoint"))
    deliveries.decode_landed_files(spark, *folders).awaitTermination()
    decoded_df = PublishedTable(
        spark, str(tmp_path / "target/rows"), layouts.DECODED_FORECAST
    ).read()
    assert collect_sorted_rows(decoded_df, "file_name", "constituent_value") == [
        ("odd*.grib", 1),
        ("plain.grib", 0),
    ]


def test_decoded_folders_are_compacted_as_batches_accumulate(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(deliveries, "FOLDERS_PER_MERGE", 2)
    monkeypatch.setattr(runner, "BOUNDED_BATCHES", {"maxFilesPerTrigger": 1})
    (tmp_path / "landing").mkdir()
    for value in range(5):
        (tmp_path / "landing" / f"{value}.grib").write_bytes(
            build_grib_message([[value]])
        )
    folders = (str(tmp_path / name) for name in ("landing", "target", "checkpoint"))
    deliveries.decode_landed_files(spark, *folders).awaitTermination()
    decoded_table = PublishedTable(
        spark, str(tmp_path / "target/rows"), layouts.DECODED_FORECAST
    )
    assert collect_sorted_rows(decoded_table.read(), "constituent_value") == [
        (value,) for value in range(5)
    ]
    assert len(list_partition_folders(decoded_table.current().parts)) == 2


def test_only_newest_deliveries_in_backlog_are_flattened(
    spark, tmp_path, land, monkeypatch
):
    original_flatten = deliveries.flatten_evenly
    flattened_run_ids = []

    def flatten_spy(messages, delivery_count):
        flattened_run_ids.append(messages.first().run_id)
        return original_flatten(messages, delivery_count)

    monkeypatch.setattr(deliveries, "flatten_evenly", flatten_spy)
    backlog = [
        message_row(f"day {day}", run_date=20260300 + day) for day in range(1, 9)
    ]
    invalid_message = message_row("invalid", run_date=20260309, value=None)
    older_messages = [
        message_row("older", run_date=20260301),
        message_row("older", run_date=20260310, lats=[]),
    ]
    land("grid_messages", [*backlog, invalid_message, *older_messages])
    stream_df = deliveries.read_delivery_stream(spark, str(tmp_path / "landing"))
    served_table = PublishedTable(
        spark, str(tmp_path / "target"), layouts.SERVED_FORECAST
    )
    query = deliveries.serve_newest_run(
        stream_df, served_table.path, str(tmp_path / "cp"), ReleaseThresholds(1, 1)
    )
    query.awaitTermination()
    assert flattened_run_ids == ["older", "invalid", "day 8"]
    assert (served_table.current().number, served_table.current().notes) == (
        1,
        {"run_id": "day 8"},
    )
