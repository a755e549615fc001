"""Jobs that publish site content: reports, the autocomplete index, documents and pages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerogrid.functions.species import STANDARD_SPECIES, SpeciesCatalog
from aerogrid.operators.autocomplete import build_prefix_index
from aerogrid.operators.pages import render_chart_pages
from aerogrid.operators.responses import DOCUMENT_SCHEMA, build_documents
from aerogrid.operators.search import PANELS
from aerogrid.operators.series import get_location_series
from aerogrid.plans import layouts
from aerogrid.session import unique_folder_path
from aerogrid.sources.files import save_files
from aerogrid.sources.published import PublishedTable


def publish_location_report(
    locations: DataFrame, forecast: DataFrame, target_path: str
) -> PublishedTable:
    """Overwrite the report at ``target_path`` with the raw time series of the named locations."""
    table = PublishedTable(forecast.sparkSession, target_path, layouts.LOCATION_REPORT)
    # Rebalance to avoid small files: the series are computed at the session's full parallelism.
    table.replace(get_location_series(locations, forecast).hint("rebalance"))
    return table


def publish_prefix_index(cities: DataFrame, target_path: str) -> PublishedTable:
    """Overwrite the autocomplete index at ``target_path``, sorted for fast prefix lookups."""
    table = PublishedTable(cities.sparkSession, target_path, layouts.PREFIX_INDEX)
    table.replace(build_prefix_index(cities))
    return table


def write_documents(
    requests: DataFrame,
    cities: DataFrame,
    forecast: DataFrame,
    output_dir: str,
    now: datetime,
    species: SpeciesCatalog = STANDARD_SPECIES,
    endpoint: str = PANELS,
    compression: str | None = None,
) -> None:
    """Write a response for each ``endpoint`` request to a new ``output_dir`` as JSON Lines.

    Responses that share a local time are written consecutively, each with all of its series, so a
    ``compression`` codec such as ``gzip`` greatly reduces the output size for a large request log.
    """
    documents = build_documents(requests, cities, forecast, species, now, endpoint)
    documents.write.text(output_dir, compression=compression)


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read response documents with an explicit schema, failing on any malformed record."""
    return spark.read.schema(DOCUMENT_SCHEMA).json(input_dir, mode="FAILFAST")


def publish_pages(
    cities: DataFrame,
    locations: DataFrame,
    forecast: DataFrame,
    site_dir: str,
    now: datetime,
    species: SpeciesCatalog = STANDARD_SPECIES,
) -> PublishedTable:
    """Write a chart page per city and named location, and return the page index table.

    Executors write the pages to a new folder under ``site_dir``. Once all are written, the index is
    published with that ``folder`` in its ``notes`` metadata, so a web server can find the release.
    """
    page_index = PublishedTable(forecast.sparkSession, site_dir, layouts.PAGES)
    release_dir = unique_folder_path(page_index.path, "pages")
    pages = render_chart_pages(cities, locations, forecast, species, now)
    files = pages.withColumn("content", F.col("html").cast("binary")).drop("html")
    files_with_size = files.withColumn(
        "byte_count", F.octet_length("content").cast("bigint")
    )
    page_index.replace(
        save_files(files_with_size, release_dir), {"folder": release_dir}
    )
    return page_index
