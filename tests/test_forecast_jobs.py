"""Test forecast ingestion, loading, archiving and copying, including reruns and interruptions."""

import math
from datetime import date, datetime

import pytest

from aerogrid.defaults import ReleaseThresholds
from aerogrid.plans import archive, ingest, landed, layouts
from aerogrid.sources.published import PublishedTable
from tests.builders import (
    SPECIES_CODES,
    NOW,
    city_row,
    build_grib_message,
    live_row,
    message_row,
    snapshot_row,
    create_dataframe,
)
from tests.compare import collect_sorted_rows
from tests.faults import Stop, stopping_at_swap

PERMISSIVE_GATE = ReleaseThresholds(min_species=1, min_rows=1)


@pytest.fixture
def snapshots(spark):
    return lambda *rows: create_dataframe(spark, "forecast_snapshots", rows)


@pytest.fixture
def served_values(spark):
    def read_values(path):
        served_df = PublishedTable(spark, str(path), layouts.SERVED_FORECAST).read()
        return [
            value for (value,) in collect_sorted_rows(served_df, "constituent_value")
        ]

    return read_values


def test_invalid_messages_are_rejected_and_rerun_is_idempotent(spark, tmp_path):
    messages = [
        message_row("a", value=math.nan),
        message_row("a", run_hour=24),
        message_row("b"),
        message_row("b", grid_values=[[1.0, 2.0, 3.0], [4.0]]),
        message_row("c", lons=[[1.0, None], [1.0, 2.0]]),
    ]
    for batch in (messages, messages[:2]):
        snapshots_table = ingest.transform_messages(
            create_dataframe(spark, "grid_messages", batch), str(tmp_path)
        )
    expected_values = {"a": [None, 2.0, 3.0, 4.0], "b": [2.0, 3.0, 4.0, 5.0]}
    assert collect_sorted_rows(
        snapshots_table.read(), "run_id", "constituent_value"
    ) == [
        (run_id, value)
        for run_id in expected_values
        for value in expected_values[run_id]
    ]
    rejects_df = ingest.get_rejects_table(
        snapshots_table, layouts.REJECTED_MESSAGES
    ).read()
    reasons = ["impossible_start", "unequal_shapes", "null_coordinate"]
    assert collect_sorted_rows(rejects_df, "run_id", "reason") == list(
        zip("abc", reasons)
    )
    sizes_df = ingest.record_snapshot_sizes(snapshots_table).read()
    assert collect_sorted_rows(sizes_df, "run_id", "row_count", "file_count") == [
        ("a", 4, 1),
        ("b", 4, 1),
    ]


def test_file_decoding_is_idempotent_and_latest_run_is_served(
    spark, served_values, tmp_path
):
    # The corrupt files are synthetic test data.
    files = {
        "old.grib": build_grib_message([[1]]),
        "new run.grib": build_grib_message([[2, 3]], run=(2026, 4, 2, 0)) + b"GRIB",
        "empty.grib": b"",
        "error.grib": b"<html>",
    }
    (landing_dir := tmp_path / "landing").mkdir()
    for name, content in files.items():
        (landing_dir / name).write_bytes(content)
    for _ in range(2):
        decoded_table = ingest.transform_files(
            spark, str(landing_dir), str(tmp_path / "decoded")
        )
    assert collect_sorted_rows(decoded_table.read(), "constituent_value") == [
        (1.0,),
        (2.0,),
        (3.0,),
    ]
    corrupt_files_df = ingest.get_rejects_table(
        decoded_table, layouts.DAMAGED_FILES
    ).read()
    assert dict(collect_sorted_rows(corrupt_files_df, "file_name", "status")) == {
        "empty.grib": "empty",
        "error.grib": "damaged",
        "new run.grib": "damaged",
    }

    paths = [str(tmp_path / name) for name in ("landing", "snapshots", "served")]
    assert (
        landed.refresh_from_files(spark, *paths, NOW, gate=PERMISSIVE_GATE).outcome
        == "incomplete"
    )
    (landing_dir / "new run again.grib").write_bytes(
        files["new run.grib"].removesuffix(b"GRIB")
    )
    assert landed.refresh_from_files(spark, *paths, NOW, gate=PERMISSIVE_GATE).published
    assert served_values(tmp_path / "served") == [2.0, 3.0]


def test_history_is_unaffected_by_load_order_reruns_and_interruptions(
    snapshots, tmp_path
):
    earlier_start = datetime(2026, 3, 26)
    rows = [
        snapshot_row(value=1.0, lead=0, start=earlier_start, run_id="a"),
        snapshot_row(value=2.0, run_id="b"),
        snapshot_row(value=3.0, run_id="b", lat=60.05 + 1e-12),
        snapshot_row(value=9.0, lead=24, start=earlier_start, run_id="c"),
        snapshot_row(value=None, run_id="d"),
    ]
    with stopping_at_swap("/forward", after=1), pytest.raises(Stop):
        archive.update_history(snapshots(*rows), str(tmp_path / "forward"))
    archive.update_history(snapshots(*rows[3:]), str(tmp_path / "backward"))
    for name in ("forward", "backward", "backward"):
        history_table = archive.update_history(snapshots(*rows), str(tmp_path / name))
        assert collect_sorted_rows(
            history_table.read(), "run_id", "constituent_value"
        ) == [("a", 1.0), ("b", 3.0)]


@pytest.mark.parametrize("by_folder", [False, True])
def test_corrected_snapshot_is_merged_into_history(spark, tmp_path, by_folder):
    def ingest_snapshot(values):
        messages_df = create_dataframe(
            spark, "grid_messages", [message_row("a", grid_values=values)]
        )
        return ingest.transform_messages(messages_df, str(tmp_path / "snapshots"))

    def merge_into_history(snapshots_table):
        versions = archive.get_snapshot_versions(snapshots_table) if by_folder else None
        return archive.update_history(
            snapshots_table.read(), str(tmp_path / "history"), versions
        )

    merge_into_history(ingest_snapshot([[None, 9.0], [3.0, 4.0]]))
    corrected_table = ingest_snapshot([[1.0, 2.0], [3.0, 4.0]])
    assert collect_sorted_rows(
        merge_into_history(corrected_table).read(), "constituent_value"
    ) == [(1.0,), (2.0,), (3.0,), (4.0,)]
    assert merge_into_history(corrected_table).current().number == 2


def test_compaction_accounts_for_every_row(snapshots, tmp_path):
    invalid_overrides = [
        {"constituent_value": math.inf},
        {"constituent_type": "x" * 51},
        {"lat": math.nan},
    ]
    duplicate_rows = [
        snapshot_row(value=1.0),
        snapshot_row(value=2.0, lon=20.05 - 1e-12),
    ]
    df = snapshots(
        *duplicate_rows, *(snapshot_row() | override for override in invalid_overrides)
    )
    for _ in range(2):
        compacted_table = archive.compact_archive(df, str(tmp_path))
    assert collect_sorted_rows(
        compacted_table.read(), "constituent_value", "copies"
    ) == [(2.0, 2)]
    rejects_df = ingest.get_rejects_table(compacted_table, layouts.REJECTED_ROWS).read()
    reasons = [reason for (reason,) in collect_sorted_rows(rejects_df, "reason")]
    assert reasons == ["bad_coordinate", "long_species", "missing_value"]
