"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, Row, SparkSession

from aerogrid import schemas
from aerogrid.functions.species import SpeciesCatalog, Species
from aerogrid.sources.parquet import Layout
from aerogrid.sources.published import PublishedTable

TABLES = {
    "allowed_countries": schemas.ALLOWED_COUNTRIES,
    "cities": schemas.CITIES,
    "city_requests": schemas.CITY_REQUESTS,
    "forecast_downloads": schemas.FORECAST_DOWNLOADS,
    "forecast_files": schemas.FORECAST_FILES,
    "forecast_snapshots": schemas.FORECAST_SNAPSHOTS,
    "gazetteer": schemas.GAZETTEER,
    "gazetteer_lines": schemas.GAZETTEER_LINES,
    "grid_messages": schemas.GRID_MESSAGES,
    "live_forecast": schemas.LIVE_FORECAST,
    "named_locations": schemas.NAMED_LOCATIONS,
    "species": schemas.SPECIES,
}

# Default row limit for the species and country config tables. Exceeding it suggests a wrong path.
MAX_CONFIG_ROWS = 10_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of :data:`TABLES` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows at ``path``, which may be plain Parquet or a table that a job has published."""
    table = PublishedTable(spark, path, Layout(schema))
    return table.read() if table.exists() else spark.read.schema(schema).parquet(path)


def read_species(
    spark: SparkSession, data_dir: str, max_rows: int = MAX_CONFIG_ROWS
) -> SpeciesCatalog:
    """Load the species catalog, raising rather than truncating if it exceeds ``max_rows``."""
    return SpeciesCatalog(
        Species(*row)
        for row in _read_config_table(spark, data_dir, "species", max_rows)
    )


def read_countries(
    spark: SparkSession, data_dir: str, max_rows: int = MAX_CONFIG_ROWS
) -> list[str]:
    """Return the country codes to load places for, raising if there are over ``max_rows``."""
    return [
        code
        for (code,) in _read_config_table(
            spark, data_dir, "allowed_countries", max_rows
        )
    ]


def _read_config_table(
    spark: SparkSession, data_dir: str, name: str, max_rows: int
) -> list[Row]:
    rows = read_table(spark, data_dir, name).take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"{name} is a list of settings but has over {max_rows} rows")
    return rows
