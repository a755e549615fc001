"""Table schemas. Timestamps are timezone-naive and represent UTC."""

# Coordinates are fixed at six decimal places so they can be used as exact join keys.
COORDINATE = "decimal(9,6)"

# Grid point key columns in the forecast and city tables, respectively.
POINT = ["latitude", "longitude"]
GRID_POINT = ["grid_latitude", "grid_longitude"]

# Raw input coordinates, as doubles that may contain floating-point error.
RAW_POINT = ["lat", "lon"]

# Time series key: one species at one grid point.
SERIES = [*POINT, "constituent_type"]

# Maximum string lengths, in characters, accepted by the serving tables.
SPECIES_LENGTH = 50
PLACE_TEXT_LENGTHS = {
    "name": 200,
    "asciiname": 200,
    "country_code": 2,
    "admin1_code": 20,
    "timezone": 40,
}

FORECAST_DOWNLOADS = """
    file_name string, run_date int, area_id bigint, landed_at timestamp_ntz, content binary"""

FORECAST_FILES = "file_name string, landed_at timestamp_ntz, content binary"

GRID_MESSAGES = """
    message_id bigint, run_id string, constituent_type string, run_date int, run_hour int,
    forecast_time int, lats array<array<double>>, lons array<array<double>>,
    grid_values array<array<double>>"""

_LONG_FORECAST = """
    constituent_type string, lat double, lon double, constituent_value double,
    forecast_time int, start_date timestamp_ntz"""
FORECAST_SNAPSHOTS = f"run_id string, {_LONG_FORECAST}"
DECODED_FORECAST = f"file_name string, {_LONG_FORECAST}"

LIVE_FORECAST = f"""
    start_date timestamp_ntz, load_timestamp timestamp_ntz, constituent_type string,
    latitude {COORDINATE}, longitude {COORDINATE}, constituent_value double, forecast_time int"""

GAZETTEER = """
    geonameid bigint, name string, asciiname string, alternatenames string,
    latitude double, longitude double, feature_class string, feature_code string,
    country_code string, cc2 string, admin1_code string, admin2_code string,
    admin3_code string, admin4_code string, population bigint, elevation int, dem int,
    timezone string, modification_date string"""

GAZETTEER_LINES = "line_no bigint, line string"

CITIES = f"""
    id bigint, geoname_id bigint, name string, ascii_name string, country_code string,
    admin1_code string, population bigint, timezone string,
    latitude {COORDINATE}, longitude {COORDINATE},
    grid_latitude {COORDINATE}, grid_longitude {COORDINATE}, created_at timestamp_ntz"""

CITY_REQUESTS = (
    "request_id bigint, requested_at timestamp_ntz, endpoint string, query_text string"
)

NAMED_LOCATIONS = "name string, lat double, lon double"

SPECIES = """
    constituent_type string, grib_code int, display_label string,
    low double, medium double, high double"""

ALLOWED_COUNTRIES = "country_code string"
