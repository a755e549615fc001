"""Reader for GRIB2 forecast files: regular, single-constituent grids with simple packing.

Decoding has two steps. A header scan first indexes the byte offsets of each message's values.
Messages are then split into bands of points, and tasks across the cluster read and unpack only the
byte ranges of their bands. No task has to load a whole file or field, so memory does not limit
their size. Octets are numbered from 1 within a section, as in the WMO Manual on Codes.
"""

import struct
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import accumulate, batched, groupby, islice
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aerogrid.functions.geo import MICRO_PER_DEGREE
from aerogrid.functions.species import SpeciesCatalog
from aerogrid.session import get_shuffle_partitions, estimate_task_count
from aerogrid.sources.files import open_file

# Columns that identify a message's field: a species and forecast hour on a grid.
FIELD_COLUMNS = (
    "start_date",
    "grib_code",
    "forecast_time",
    "column_count",
    "point_count",
    "first_lat",
    "first_lon",
    "lon_step",
    "lat_step",
)

# Points per band; a multiple of 8 so that each band's bitmap slice is byte-aligned.
BAND_POINTS = 1 << 18

_MESSAGE_SCHEMA = pa.schema(
    {"path": pa.string(), "file_name": pa.string()}
    | dict.fromkeys(
        ("byte_count", "offset", "message_bytes", "points_before"), pa.int64()
    )
    | {
        "start_date": pa.timestamp("us"),
        "grib_code": pa.int32(),
        "forecast_time": pa.int32(),
    }
    | dict.fromkeys(FIELD_COLUMNS[3:], pa.int64())
    | dict.fromkeys(("base", "unit", "divisor"), pa.float64())
    | dict.fromkeys(("bits", "bitmap_at", "values_at"), pa.int64())
    | {"values_before_band": pa.list_(pa.int64())}
)
_PACKING_FIELDS = ("base", "unit", "divisor", "bits", "bitmap_at", "values_at")

# Number of leading octets to read from each section, keyed by section number in message order.
_SECTION_LENGTHS = {1: 17, 3: 72, 4: 24, 5: 20, 6: 6, 7: 5}
_HEADER_LENGTH = 16
_END_MARK = b"7777"
_NO_BITMAP = 255

_MESSAGES_PER_BATCH = 2048

# Starting a Python task costs more than reading a file's headers, so each task reads several files.
_READERS_PER_CORE = 2

# Consecutive small messages are grouped into one task until they reach this many points.
_POINTS_PER_CHUNK = 50_000


class _Section(NamedTuple):
    """A section's leading octets, plus the offset and length of its remaining bytes."""

    head: bytes
    rest_at: int
    rest: int


def index_messages(files: DataFrame, per_file: int | None = None) -> DataFrame:
    """Return one metadata row per message, optionally only the first ``per_file`` of each file.

    Reading a file stops at its first truncated or unreadable message. Each file also gets one
    row with only file-level columns, so files without messages still appear in the index.
    """
    spark = files.sparkSession
    listing = files.select("path", "file_name", "byte_count")
    reader_count = min(
        get_shuffle_partitions(spark),
        _READERS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return listing.repartition(reader_count, "path").mapInArrow(
        partial(_index_batches, per_file),
        from_arrow_schema(_MESSAGE_SCHEMA, prefer_timestamp_ntz=True),
    )


def get_file_status(messages: DataFrame) -> DataFrame:
    """Return each file's read totals and status: ``empty``, ``damaged`` (unread bytes) or ``ok``."""
    totals = messages.groupBy("path", "file_name", "byte_count").agg(
        F.count("message_bytes").alias("message_count"),
        F.coalesce(F.sum("message_bytes"), F.lit(0)).alias("bytes_read"),
    )
    status = (
        F.when(F.col("byte_count") == 0, "empty")
        .when(F.col("bytes_read") < F.col("byte_count"), "damaged")
        .otherwise("ok")
    )
    return totals.withColumn("status", status)


def split_into_bands(messages: DataFrame) -> DataFrame:
    """Split messages into bands and balance partitions by point count rather than byte size."""
    spark = messages.sparkSession
    total_points = messages.agg(F.sum("point_count")).first()[0] or 0
    max_tasks = min(
        estimate_task_count(spark, total_points), get_shuffle_partitions(spark)
    )
    task_count = min(total_points // _POINTS_PER_CHUNK + 1, max_tasks)
    first_point = F.col("band").cast("bigint") * BAND_POINTS
    chunk_id = F.floor(
        (F.col("points_before") + F.col("first_point")) / _POINTS_PER_CHUNK
    )
    return (
        messages.select(
            "*", F.posexplode("values_before_band").alias("band", "first_value")
        )
        .drop("values_before_band")
        .withColumn("first_point", first_point)
        .withColumn(
            "size", F.least(F.col("point_count") - first_point, F.lit(BAND_POINTS))
        )
        .repartition(task_count, "path", chunk_id)
    )


def decode_messages(messages: DataFrame, species: SpeciesCatalog) -> DataFrame:
    """Decode messages into one row per grid point, with nulls for missing values."""
    sorted_bands = split_into_bands(messages).sortWithinPartitions(
        "path", "offset", "band"
    )
    bands = sorted_bands.select(
        "file_name",
        *FIELD_COLUMNS,
        "first_point",
        species.code_of(F.col("grib_code")).alias("constituent_type"),
        F.struct("path", "first_point", "first_value", "size", *_PACKING_FIELDS).alias(
            "packing"
        ),
    )
    output_template = bands.drop("packing").withColumn(
        "values", F.lit(None).cast("array<double>")
    )
    cells = bands.mapInArrow(_decode_batches, output_template.schema).select(
        "*", F.posexplode("values").alias("place", "constituent_value")
    )
    lat = F.col("first_lat") - F.expr("(first_point + place) div column_count") * F.col(
        "lat_step"
    )
    raw_lon = F.col("first_lon") + F.expr(
        "(first_point + place) % column_count"
    ) * F.col("lon_step")
    max_lon = 180 * MICRO_PER_DEGREE
    lon = F.pmod(raw_lon + max_lon, F.lit(2 * max_lon)) - max_lon
    return cells.select(
        "file_name",
        "constituent_type",
        (lat / MICRO_PER_DEGREE).alias("lat"),
        (lon / MICRO_PER_DEGREE).alias("lon"),
        "constituent_value",
        "forecast_time",
        "start_date",
    )


def _index_batches(
    per_file: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[dict]:
        for file_info in (row for batch in batches for row in batch.to_pylist()):
            yield file_info
            with open_file(file_info["path"]) as file:
                for message in islice(
                    _iter_messages(file, file_info["byte_count"]), per_file
                ):
                    yield file_info | message

    for rows in batched(iter_rows(), _MESSAGES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(rows, _MESSAGE_SCHEMA)


def _iter_messages(file: BinaryIO, size: int) -> Iterator[dict]:
    offset = points_before = 0
    while offset < size:
        try:
            sections, end = _read_sections(file, offset, size)
            message = _parse_message_metadata(file, *sections)
        except (ValueError, OverflowError):
            return
        yield message | {
            "offset": offset,
            "message_bytes": end - offset,
            "points_before": points_before,
        }
        offset = end
        points_before = points_before + message["point_count"]


def _read_sections(
    file: BinaryIO, offset: int, size: int
) -> tuple[list[_Section], int]:
    """Return a message's sections and end offset. Raises ``ValueError`` if it is malformed."""
    header = _read_bytes(file, offset, _HEADER_LENGTH)
    pos = offset + _HEADER_LENGTH
    end = offset + _parse_unsigned(header, 9, 16)
    if header[:4] != b"GRIB" or _parse_unsigned(header, 8) != 2 or end > size:
        raise ValueError("not a whole GRIB edition 2 message")
    sections = []
    for number, min_length in _SECTION_LENGTHS.items():
        head = _read_bytes(file, pos, min_length)
        if number == 3 and _parse_unsigned(head, 5) == 2:
            # Skip optional section 2, which is reserved for local use by the originating centre.
            pos = min(pos + _parse_unsigned(head, 1, 4), end)
            head = _read_bytes(file, pos, min_length)
        length = _parse_unsigned(head, 1, 4)
        if _parse_unsigned(head, 5) != number or not min_length <= length <= end - pos:
            raise ValueError(f"section {number} is missing or cut off")
        sections.append(_Section(head, pos + min_length, length - min_length))
        pos += length
    if (
        pos + len(_END_MARK) != end
        or _read_bytes(file, pos, len(_END_MARK)) != _END_MARK
    ):
        raise ValueError("the message does not end where it says")
    return sections, end


def _parse_message_metadata(file: BinaryIO, *sections: _Section) -> dict:
    """Parse a message's metadata. Raises ``ValueError`` if it is unsupported or inconsistent."""
    identification, grid, product, packing = (section.head for section in sections[:4])
    bitmap_section, data_section = sections[4:]
    templates = (
        _parse_unsigned(grid, 13, 14),
        _parse_unsigned(product, 8, 9),
        _parse_unsigned(packing, 10, 11),
    )
    scanning_mode = _parse_unsigned(grid, 72)
    bits = _parse_unsigned(packing, 20)
    bitmap_indicator = bitmap_section.head[-1]
    if (
        templates != (0, 40, 0)
        or scanning_mode
        or bits > 64
        or bitmap_indicator not in (0, _NO_BITMAP)
    ):
        raise ValueError("unsupported kind of message")
    point_count = _parse_unsigned(grid, 31, 34) * _parse_unsigned(grid, 35, 38)
    has_bitmap = bitmap_indicator != _NO_BITMAP
    # A constant field has no data bytes to validate its size against, so use the declared count.
    is_constant = not has_bitmap and not bits
    if (
        point_count >> 32
        or is_constant
        and _parse_unsigned(grid, 7, 10) not in (0, point_count)
    ):
        raise ValueError("the grid's sides do not give its number of points")
    if has_bitmap and point_count > 8 * bitmap_section.rest:
        raise ValueError("more points than the bitmap has")

    value_counts = [
        min(BAND_POINTS, point_count - start)
        for start in range(0, point_count, BAND_POINTS)
    ]
    if has_bitmap:
        masks = (
            _bits(file, bitmap_section.rest_at, i * BAND_POINTS, n)
            for i, n in enumerate(value_counts)
        )
        value_counts = [int(np.count_nonzero(mask)) for mask in masks]
    if sum(value_counts) * bits > 8 * data_section.rest:
        raise ValueError("fewer values than points")
    return {
        "start_date": datetime(
            _parse_unsigned(identification, 13, 14), *identification[14:17]
        ),
        "grib_code": _parse_unsigned(product, 12, 13),
        "forecast_time": _parse_signed(product, 21, 24),
        "column_count": _parse_unsigned(grid, 31, 34),
        "point_count": point_count,
        "first_lat": _parse_signed(grid, 47, 50),
        "first_lon": _parse_signed(grid, 51, 54),
        "lon_step": _parse_unsigned(grid, 64, 67),
        "lat_step": _parse_unsigned(grid, 68, 71),
        "base": struct.unpack(">f", packing[11:15])[0],
        "unit": 2.0 ** _parse_signed(packing, 16, 17),
        "divisor": 10.0 ** _parse_signed(packing, 18, 19),
        "bits": bits,
        "bitmap_at": bitmap_section.rest_at if has_bitmap else None,
        "values_at": data_section.rest_at,
        "values_before_band": list(accumulate(value_counts, initial=0))[:-1],
    }


def _read_bytes(file: BinaryIO, offset: int, size: int) -> bytes:
    file.seek(offset)
    return file.read(size)


def _parse_unsigned(
    section: bytes, first_octet: int, last_octet: int | None = None
) -> int:
    return int.from_bytes(section[first_octet - 1 : last_octet or first_octet])


def _parse_signed(section: bytes, first_octet: int, last_octet: int) -> int:
    sign_bit, magnitude = divmod(
        _parse_unsigned(section, first_octet, last_octet),
        1 << (8 * (last_octet - first_octet) + 7),
    )
    return -magnitude if sign_bit else magnitude


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_per_slice = (
            4
            * BAND_POINTS
            // max(batch["packing"].field("size").to_pylist(), default=1)
        )
        for start in range(0, batch.num_rows, rows_per_slice):
            batch_slice = batch.slice(start, rows_per_slice)
            bands = []
            for path, packings in groupby(
                batch_slice["packing"].to_pylist(), lambda x: x.pop("path")
            ):
                with open_file(path) as file:
                    bands += [_decode_band(file, **packing) for packing in packings]
            offsets = np.cumsum([0, *map(len, bands)], dtype=np.int32)
            values = pa.array(np.concatenate(bands), from_pandas=True)
            band_values = pa.ListArray.from_arrays(offsets, values)
            yield batch_slice.drop_columns("packing").append_column(
                "values", band_values
            )


def _decode_band(
    file: BinaryIO,
    first_point: int,
    first_value: int,
    size: int,
    base: float,
    unit: float,
    divisor: float,
    bits: int,
    bitmap_at: int | None,
    values_at: int,
) -> np.ndarray:
    """Decode a band of ``size`` points, with NaN for points that the bitmap marks as missing."""
    if bitmap_at is None:
        return (
            base
            + _read_packed_integers(file, values_at, first_value, size, bits) * unit
        ) / divisor
    has_value = _bits(file, bitmap_at, first_point, size).view(bool)
    packed = _read_packed_integers(
        file, values_at, first_value, int(has_value.sum()), bits
    )
    band = np.full(size, np.nan)
    band[has_value] = (base + packed * unit) / divisor
    return band


def _bits(file: BinaryIO, offset: int, first_bit: int, count: int) -> np.ndarray:
    """Read ``count`` bits, MSB first, starting ``first_bit`` bits after byte ``offset``."""
    bit_offset = first_bit % 8
    octets = _read_bytes(file, offset + first_bit // 8, (bit_offset + count + 7) // 8)
    return np.unpackbits(np.frombuffer(octets, np.uint8))[
        bit_offset : bit_offset + count
    ]


def _read_packed_integers(
    file: BinaryIO, offset: int, first_value: int, count: int, bits: int
) -> np.ndarray:
    """Read ``count`` big-endian integers of width ``bits``, bytewise when they are byte-aligned."""
    if bits % 8:
        digits = _bits(file, offset, first_value * bits, count * bits)
        digit_bits = 1
    else:
        octets = _read_bytes(file, offset + first_value * bits // 8, count * bits // 8)
        digits = np.frombuffer(octets, np.uint8)
        digit_bits = 8
    weights = np.uint64(1) << np.arange(0, bits, digit_bits, dtype=np.uint64)[::-1]
    return digits.reshape(count, len(weights)) @ weights
