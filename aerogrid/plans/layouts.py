"""Schema, partitioning and clustering for each stored table, tuned to its access pattern."""

from aerogrid import schemas
from aerogrid.schemas import COORDINATE, GRID_POINT
from aerogrid.sources.parquet import Layout

# Pack latitude, then longitude, into one numeric sort key so Spark avoids full row comparisons.
_POINT_ORDER = (
    "shiftleft(bigint(rint(latitude * 1e6)), 32) + bigint(rint(longitude * 1e6))"
)

# Clustered for lookups by grid point.
SERVED_FORECAST = Layout(schemas.LIVE_FORECAST, cluster_by=(_POINT_ORDER,))

# Clustered for lookups by country and grid point; ID lookups use bloom filters.
CITIES = Layout(
    schemas.CITIES,
    cluster_by=("country_code", *GRID_POINT, "geoname_id"),
    bloom_filters=("id", "geoname_id"),
)

# Searches compare lowercase names, so names are stored and sorted in lowercase.
CITY_NAMES = Layout(
    f"search_text string, {schemas.CITIES}", cluster_by=("search_text", "geoname_id")
)

# The long-format rows arrive grouped by run, so the partitioned write needs no shuffle.
SNAPSHOTS = Layout(schemas.FORECAST_SNAPSHOTS, part_by="run_id", arrive_in_parts=True)

SNAPSHOT_SIZES = Layout(
    "run_id string, row_count bigint, file_count bigint, total_mib double, mean_kib double"
)

# The deduplication shuffle already gives each task a single snapshot.
COMPACT_SNAPSHOTS = Layout(
    f"{schemas.FORECAST_SNAPSHOTS}, copies bigint",
    part_by="run_id",
    arrive_in_parts=True,
)

# A run covers five days, so merging one rewrites five partitions and leaves older ones untouched.
# The merge adds ``valid_day``, which is not stored, and already gives each task a single day.
HISTORY = Layout(
    f"""latitude {COORDINATE}, longitude {COORDINATE}, constituent_type string,
    valid_utc timestamp_ntz, constituent_value double, start_date timestamp_ntz, run_id string""",
    part_by="valid_day",
    arrive_in_parts=True,
)

MESSAGES = Layout(schemas.GRID_MESSAGES)

DECODED_FORECAST = Layout(schemas.DECODED_FORECAST)

PLACES = Layout(schemas.GAZETTEER)

LOCATION_REPORT = Layout(
    """name string, constituent_type string, position int, valid_utc timestamp_ntz,
    constituent_value double"""
)

DAILY_JOURNAL = Layout(
    """run_date int, outcome string, name string, constituent_type string, valid_utc timestamp_ntz,
    constituent_value double""",
    part_by="run_date",
    arrive_in_parts=True,
)

PREFIX_INDEX = Layout(
    "prefix string, match_count bigint, geoname_ids array<bigint>",
    cluster_by=("prefix",),
)

PAGES = Layout(
    """file_name string, kind string, geoname_id bigint, title string, panel_count int,
    point_count bigint, byte_count bigint"""
)

# Quarantine tables for rejected input.
DAMAGED_FILES = Layout(
    "file_name string, status string, byte_count bigint, bytes_read bigint, message_count bigint"
)
REJECTED_MESSAGES = Layout(f"{schemas.GRID_MESSAGES}, reason string", part_by="run_id")
REJECTED_ROWS = Layout(f"{schemas.FORECAST_SNAPSHOTS}, reason string")
REJECTED_LINES = Layout("line string, reason string")
REJECTED_PLACES = Layout(
    """geonameid bigint, name string, asciiname string, country_code string, admin1_code string,
    population bigint, timezone string, latitude double, longitude double, reason string"""
)
