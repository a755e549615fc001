"""Test data builders. Rows have defaults, so each test specifies only the relevant columns."""

import io
import struct
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerogrid.functions.species import STANDARD_SPECIES
from aerogrid.sources.tables import TABLES

START = datetime(2026, 3, 27)
NOW = datetime(2026, 3, 28, 12)
SPECIES_CODES = STANDARD_SPECIES.codes


def degrees(value: float | str) -> Decimal:
    return Decimal(f"{float(value):.6f}")


def live_row(
    lat=60.05, lon=20.05, value=5.0, lead=0, code="Betula", start=START
) -> dict:
    return {
        "start_date": start,
        "load_timestamp": NOW,
        "constituent_type": code,
        "latitude": degrees(lat),
        "longitude": degrees(lon),
        "constituent_value": value,
        "forecast_time": lead,
    }


def snapshot_row(
    lat=60.05,
    lon=20.05,
    value=5.0,
    lead=0,
    code="Betula",
    start=START,
    run_id="20260327_100000",
) -> dict:
    return {
        "run_id": run_id,
        "constituent_type": code,
        "lat": lat,
        "lon": lon,
        "constituent_value": value,
        "forecast_time": lead,
        "start_date": start,
    }


def message_row(
    run_id="20260327_100000", code="Betula", run_date=20260327, value=5.0, **overrides
) -> dict:
    return {
        "message_id": 1,
        "run_id": run_id,
        "constituent_type": code,
        "run_date": run_date,
        "run_hour": 0,
        "forecast_time": 0,
        "lats": [[60.15, 60.15], [60.05, 60.05]],
        "lons": [[20.05, 20.15], [20.05, 20.15]],
        "grid_values": [[value, 2.0], [3.0, 4.0]],
    } | overrides


def city_row(
    geoname_id, name="Kivijärvi", at=(60.05, 20.05), stored_at=None, **overrides
) -> dict:
    return {
        "id": geoname_id,
        "geoname_id": geoname_id,
        "name": name,
        "ascii_name": name,
        "country_code": "FI",
        "timezone": "Europe/Helsinki",
        "created_at": START,
        **dict(zip(("latitude", "longitude"), map(degrees, at))),
        **dict(zip(("grid_latitude", "grid_longitude"), map(degrees, stored_at or at))),
    } | overrides


def place_row(geonameid, lat=60.06, lon=20.06, name="Kivijarvi", **overrides) -> dict:
    return {
        "geonameid": geonameid,
        "name": name,
        "asciiname": name,
        "latitude": lat,
        "longitude": lon,
        "country_code": "FI",
    } | overrides


def request_row(request_id, text, endpoint="plots", at=NOW) -> dict:
    return {
        "request_id": request_id,
        "requested_at": at,
        "endpoint": endpoint,
        "query_text": text,
    }


def create_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLES[name]))
    )


def create_dataframe(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(name, rows), StructType.fromDDL(TABLES[name])
    )


def write_table(path: Path, name: str, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(name, rows), path)
    return str(path)


def gazetteer_line(row: dict) -> str:
    fields = (row.get(name) for name in StructType.fromDDL(TABLES["gazetteer"]).names)
    return "\t".join("" if field is None else str(field) for field in fields)


def write_zip(path: Path, *members: Sequence[str]) -> str:
    """Write a ZIP archive with one member per list of lines, and return its parent directory."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for i, lines in enumerate(members):
            archive.writestr(f"part{i}.txt", "".join(f"{line}\n" for line in lines))
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(buffer.getvalue())
    return str(path.parent)


def build_grib_message(
    packed_rows: Sequence[Sequence[int | None]],
    bits=16,
    code=62101,
    lead=0,
    corner=(60.15, 20.05),
    scaling=(0.0, 0, 0),
    run=(2026, 4, 1, 0),
) -> bytes:
    """Encode rows of packed integers as a GRIB message. ``None`` marks a missing value."""

    def encode_signed(value: int, num_bytes: int) -> bytes:
        return (abs(value) | (value < 0) << (8 * num_bytes - 1)).to_bytes(num_bytes)

    def pack_bits(bit_string: str) -> bytes:
        offsets = range(0, len(bit_string), 8)
        return bytes(
            int(bit_string[offset : offset + 8].ljust(8, "0"), 2) for offset in offsets
        )

    def build_section(
        number: int, length: int, fields: dict[int, bytes], payload: bytes = b""
    ) -> bytes:
        body = bytearray(
            (length + len(payload)).to_bytes(4) + bytes([number]) + bytes(length - 5)
        )
        for octet, value in fields.items():
            body[octet - 1 : octet - 1 + len(value)] = value
        return bytes(body) + payload

    cells = [cell for row in packed_rows for cell in row]
    bitmap = (
        pack_bits("".join("01"[cell is not None] for cell in cells))
        if None in cells
        else b""
    )
    values = pack_bits(
        "".join(f"{cell:0{bits}b}" for cell in cells if bits and cell is not None)
    )
    reference_value, binary_scale, decimal_scale = scaling
    lat, lon = (round(value * 1e6) for value in corner)
    grid_fields = {
        31: struct.pack(">II", len(packed_rows[0]), len(packed_rows)),
        47: encode_signed(lat, 4) + encode_signed(lon, 4),
        64: struct.pack(">II", 100_000, 100_000),
    }
    packing = (
        struct.pack(">f", reference_value)
        + encode_signed(binary_scale, 2)
        + encode_signed(decimal_scale, 2)
    )
    body = (
        build_section(1, 21, {13: struct.pack(">HBBB", *run)})
        + build_section(3, 72, grid_fields)
        + build_section(
            4,
            36,
            {
                8: (40).to_bytes(2),
                12: code.to_bytes(2),
                20: b"\1" + encode_signed(lead, 4),
            },
        )
        + build_section(5, 21, {12: packing + bytes([bits])})
        + build_section(6, 6, {6: b"\0" if bitmap else b"\xff"}, bitmap)
        + build_section(7, 5, {}, values)
    )
    return b"GRIB\0\0\0\2" + (len(body) + 20).to_bytes(8) + body + b"7777"
