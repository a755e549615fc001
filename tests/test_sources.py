import math
import random
import struct
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from aerogrid.functions.species import STANDARD_SPECIES
from aerogrid.operators.forecast import union_batches, filter_point
from aerogrid.plans import layouts
from aerogrid.session import materialize
from aerogrid.sources import grib
from aerogrid.sources.files import list_files
from aerogrid.sources.gazetteer import read_gazetteer, read_zipped_gazetteer
from aerogrid.sources.parquet import get_file_stats, write_with_layout
from tests.builders import (
    city_row,
    gazetteer_line,
    build_grib_message,
    live_row,
    place_row,
    create_dataframe,
    write_zip,
)
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def messages_of(spark, tmp_path):
    def write_and_index(files):
        for name, content in files.items():
            (tmp_path / name).write_bytes(content)
        return materialize(grib.index_messages(list_files(spark, str(tmp_path))))

    return write_and_index


@pytest.mark.parametrize("band_points", [8, grib.BAND_POINTS])
def test_grib_round_trip_at_every_bit_width(messages_of, monkeypatch, band_points):
    monkeypatch.setattr(grib, "BAND_POINTS", band_points)
    rng, files, expected = random.Random(11), {}, []
    for bits in range(33):
        missing_ratio = rng.choice([0, 0.3, 1])
        packed = [
            [
                None if rng.random() < missing_ratio else rng.getrandbits(bits)
                for _ in range(5)
            ]
            for _ in range(3)
        ]
        reference, binary_scale, decimal_scale = scaling = rng.choice(
            [(0.0, 0, 0), (-2.5, -7, 2), (8.0, 3, -1)]
        )
        files[f"{bits}"] = build_grib_message(
            packed, bits, 62300, bits, (0.05, 179.85), scaling
        )
        for lat, row in zip((0.05, -0.05, -0.15), packed):
            for lon, cell in zip((179.85, 179.95, -179.95, -179.85, -179.75), row):
                value = (
                    None
                    if cell is None
                    else (reference + cell * 2.0**binary_scale) / 10.0**decimal_scale
                )
                expected.append(
                    (f"{bits}", "Poaceae", lat, lon, value, bits, datetime(2026, 4, 1))
                )
    assert_same_rows(
        grib.decode_messages(messages_of(files), STANDARD_SPECIES), expected
    )


def test_grib_reading_stops_at_first_corrupt_message(messages_of):
    # All of these corruption cases are synthetic.
    valid_message = build_grib_message([[1, 2, None]])
    corrupt_suffixes = {
        f"cut at {offset}": valid_message[:offset]
        for offset in range(1, len(valid_message))
    } | {
        "no end mark": valid_message[:-1] + b"8" + valid_message,
        "other edition": valid_message[:7] + b"\1" + valid_message[8:] + valid_message,
        "impossible date": build_grib_message([[1]], run=(2026, 2, 30, 0))
        + valid_message,
        "error page": b"<html>503</html>" + valid_message,
    }
    files = {
        name: valid_message + suffix for name, suffix in corrupt_suffixes.items()
    } | {"empty": b"", "ok": valid_message * 3}
    status_df = grib.get_file_status(messages_of(files))
    actual = collect_sorted_rows(status_df, "file_name", "status", "message_count")
    expected = [(name, "damaged", 1) for name in corrupt_suffixes] + [
        ("empty", "empty", 0),
        ("ok", "ok", 3),
    ]
    assert_same_rows(actual, expected)


def test_large_message_is_split_across_tasks_without_losing_later_messages(messages_of):
    def build_constant_field(declared_points):
        message = bytearray(
            build_grib_message([[0]], bits=0, lead=1, scaling=(2.5, 0, 0))
        )
        grid_offset = message.index(b"\0\0\0\x48\3") - 1
        message[grid_offset + 7 : grid_offset + 11] = declared_points.to_bytes(4)
        message[grid_offset + 31 : grid_offset + 39] = struct.pack(">II", 9000, 8000)
        return bytes(message)

    small_message = build_grib_message([[1, 2]])
    # The second file has a synthetic header whose point count does not match its grid dimensions.
    files = {
        "huge": small_message + build_constant_field(72_000_000) + small_message,
        "corrupt": build_constant_field(1),
    }
    messages_df = messages_of(files)
    statuses = collect_sorted_rows(
        grib.get_file_status(messages_df), "file_name", "status", "message_count"
    )
    assert statuses == [("corrupt", "damaged", 0), ("huge", "ok", 3)]
    partition_sizes = (
        grib.split_into_bands(messages_df)
        .groupBy(F.spark_partition_id())
        .sum("size")
        .collect()
    )
    assert (
        len(partition_sizes) == 8
        and max(points for _, points in partition_sizes) < 15_000_000
    )
    decoded_df = grib.decode_messages(messages_df, STANDARD_SPECIES)
    assert decoded_df.agg(F.count("*"), F.sum("constituent_value")).first() == (
        72_000_004,
        180_000_006,
    )


def test_single_byte_corruption_does_not_fail_job(messages_of):
    valid_message = build_grib_message([[1, 2, None], [4, 5, 6]], bits=12)
    files = {
        f"{offset} {octet}": valid_message[:offset]
        + bytes([octet])
        + valid_message[offset + 1 :]
        for offset in range(len(valid_message))
        for octet in (0, 2, 127, 255)
    }
    messages_df = messages_of(files)
    assert grib.get_file_status(messages_df).count() == len(files)
    assert grib.decode_messages(messages_df, STANDARD_SPECIES).toArrow().num_rows > 0


def test_gazetteer_fields_are_parsed_literally(spark, tmp_path):
    rows = [
        place_row(
            2**33,
            name='"Unclosed \\ Ä ',
            admin1_code="007",
            population="+12",
            dem="2147483648",
        ),
        place_row(2, "56,05", "1e1", population=" 5", elevation="1.0", dem="-3"),
        place_row("g3", "NaN", "1d", name=""),
    ]
    lines = [*map(gazetteer_line, rows), "", gazetteer_line(rows[0]) + "\t"]
    (tmp_path / "plain.txt").write_text("\r\n".join(lines))
    columns = "well_formed geonameid name latitude longitude admin1_code population elevation dem"
    expected_first_row = (2**33, '"Unclosed \\ Ä ', 60.06, 20.06, "007", 12, None, None)
    for parsed_df in (
        read_gazetteer(spark, str(tmp_path / "plain.txt")),
        read_zipped_gazetteer(
            spark, write_zip(tmp_path / "a.zip", lines[:2], [], lines[2:])
        ),
    ):
        assert_same_rows(
            parsed_df.select(*columns.split()),
            [
                (True, *expected_first_row),
                (False, *expected_first_row),
                (True, 2, "Kivijarvi", None, 10.0, None, None, None, -3),
                (True, *[None] * 8),
                (False, *[None] * 8),
            ],
        )


def test_clustered_table_supports_data_skipping_for_point_lookups(spark, tmp_path):
    forecast_df = spark.range(600_000).selectExpr(
        "TIMESTAMP_NTZ '2026-03-27' AS start_date",
        "TIMESTAMP_NTZ '2026-03-28' AS load_timestamp",
        "'Betula' AS constituent_type",
        "CAST(id % 300 / 10 + 40.05 AS DECIMAL(9,6)) AS latitude",
        "CAST(id % 7 / 10 + 10.05 AS DECIMAL(9,6)) AS longitude",
        "rand(1) AS constituent_value",
        "0 AS forecast_time",
    )
    write_with_layout(forecast_df, str(tmp_path / "t"), layouts.SERVED_FORECAST)
    files = list(tmp_path.glob("t/*.parquet"))
    latitude_index = layouts.SERVED_FORECAST.columns.index("latitude")
    latitude_stats = [
        pq.read_metadata(path).row_group(0).column(latitude_index).statistics
        for path in files
    ]
    assert (
        sum(stats.min_raw <= 56_050_000 <= stats.max_raw for stats in latitude_stats)
        <= 2
        < len(files)
    )

    lookup_df = filter_point(
        spark.read.parquet(str(tmp_path / "t")), 56.05, 10.050000000000001
    )
    assert "EqualTo(latitude,56.050000)" in get_physical_plan(lookup_df)
    assert (
        collect_sorted_rows(lookup_df)
        == collect_sorted_rows(filter_point(forecast_df, 56.05, 10.05))
        != []
    )

    total_bytes = sum(Path.stat(path).st_size for path in files)
    file_stats_df = get_file_stats(spark, [str(tmp_path / "t")]).drop("folder")
    assert_same_rows(
        file_stats_df,
        [(len(files), total_bytes / 2**20, total_bytes / len(files) / 2**10)],
    )


def test_union_batches_preserves_duplicates(spark):
    batch_df = create_dataframe(spark, "live_forecast", [live_row()])
    reordered_df = batch_df.select(*reversed(batch_df.columns))
    combined_df = union_batches(batch_df, reordered_df, batch_df.filter(F.lit(False)))
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(batch_df) * 2
