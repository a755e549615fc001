"""Test the pipeline from landed files to the served table. All file corruption is synthetic."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from aerogrid.defaults import ReleaseThresholds
from aerogrid.plans import ingest, landed, layouts
from aerogrid.sources import grib
from aerogrid.sources.files import list_files
from aerogrid.sources.published import PublishedTable
from tests.builders import NOW, build_grib_message, snapshot_row, create_dataframe
from tests.compare import collect_sorted_rows
from tests.faults import Stop, stopping_at_swap

PERMISSIVE_GATE = ReleaseThresholds(min_species=1, min_rows=1)


def build_run_file(day, *values, lat=60.15):
    """Build the contents of a single-point GRIB file with one message per lead hour."""
    lead_values = enumerate(values)
    options = {"run": (2026, 4, day, 0), "corner": (lat, 20.05)}
    return b"".join(
        build_grib_message([[value]], lead=lead, **options)
        for lead, value in lead_values
    )


@pytest.fixture
def land(tmp_path):
    def write_file(name, content):
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)

    return write_file


@pytest.fixture
def served(spark, tmp_path):
    forecast_table = PublishedTable(
        spark, str(tmp_path / "forecast"), layouts.SERVED_FORECAST
    )
    return lambda: [
        value
        for (value,) in collect_sorted_rows(forecast_table.read(), "constituent_value")
    ]


def test_refresh_deduplicates_fields_and_rejects_truncated_runs(
    spark, tmp_path, land, served
):
    def refresh(source="landing"):
        paths = (str(tmp_path / name) for name in (source, "snapshots", "forecast"))
        return (
            landed.refresh_from_files(spark, *paths, NOW, gate=PERMISSIVE_GATE).outcome,
            served(),
        )

    land("a cut off", build_run_file(1, 1, 2)[:-9])
    land("b", build_run_file(1, 1, 2))
    land("c landed again", build_run_file(1, 1, 2))
    assert refresh() == ("published", [1, 2])
    land("d cut off", build_run_file(2, 3, 4)[:-9])
    assert refresh() == ("incomplete", [1, 2])
    land("e", build_run_file(2, 3, 4))
    land("f corrected", build_run_file(2, 5, 6))
    assert refresh() == ("published", [5, 6])

    # The first day's file is truncated after its first header, so the corruption is not detected.
    snapshots_table = PublishedTable(
        spark, str(tmp_path / "snapshots"), layouts.SNAPSHOTS
    )
    corrupt_files_df = ingest.get_rejects_table(
        snapshots_table, layouts.DAMAGED_FILES
    ).read()
    assert collect_sorted_rows(corrupt_files_df, "file_name") == [("d cut off",)]
    assert refresh("landing/b") == ("published", [1, 2])


def test_backfill_continues_after_failed_days_and_interruption(
    spark, tmp_path, land, served
):
    land("20260401/north/1", build_run_file(1, 9))
    land("20260401/north/2", build_run_file(1, 1))
    land("20260401/north/3", b"<html>")
    land("20260401/south/1", build_run_file(1, 2, lat=50.15))
    land("20260402/north/1", build_run_file(2, 3))
    land("20260402/south/1", b"")
    land("20260403/south/1", build_run_file(3, 4, lat=50.15))
    land("20260404/north/1", build_run_file(4, 5))
    land("20260405/north/1", build_run_file(5, None))
    locations_df = create_dataframe(
        spark, "named_locations", [{"name": "Pier", "lat": 60.15, "lon": 20.05}]
    )

    def run_backfill():
        return landed.backfill_daily_runs(
            str(tmp_path / "landing"), locations_df, str(tmp_path), gate=PERMISSIVE_GATE
        )

    with stopping_at_swap("/forecast", after=2), pytest.raises(Stop):
        run_backfill()
    assert served() == [1, 2]
    assert collect_sorted_rows(run_backfill().read()) == [
        (20260401, "published", "Pier", "Betula", datetime(2026, 4, 1), 1),
        (20260402, "incomplete", None, None, None, None),
        (20260403, "published", None, None, None, None),
        (20260404, "published", "Pier", "Betula", datetime(2026, 4, 4), 5),
        (20260405, "constraint", None, None, None, None),
    ]
    assert served() == [5]
    assert [
        len(list(tmp_path.glob(f"{name}/data-*"))) for name in ("forecast", "report")
    ] == [2, 2]

    rerun_result = landed.run_daily_from_files(
        str(tmp_path / "landing"),
        locations_df,
        str(tmp_path),
        date(2026, 4, 1),
        gate=PERMISSIVE_GATE,
    )
    assert rerun_result.published and served() == [1, 2]


def test_high_shuffle_partition_count_does_not_inflate_read_parallelism(
    spark, tmp_path, land
):
    land("run", build_grib_message([[1] * 250] * 200) * 20)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 64)
    messages_df = grib.index_messages(list_files(session, str(tmp_path / "landing")))
    num_cores = spark.sparkContext.defaultParallelism
    assert messages_df.rdd.getNumPartitions() <= 2 * num_cores
    bands_df = grib.split_into_bands(messages_df)
    assert bands_df.rdd.getNumPartitions() == num_cores
    assert collect_sorted_rows(bands_df.groupBy().sum("size")) == [(1_000_000,)]
