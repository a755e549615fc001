"""City search queries over the full request log."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerogrid.operators import autocomplete, search, spelling
from aerogrid.plans.name_store import NameStore
from aerogrid.plans.publishing import publish_prefix_index
from aerogrid.schemas import GRID_POINT
from aerogrid.session import work_folder
from aerogrid.sources.tables import read_table


def suggest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most populous matching cities for each autocomplete request."""
    return autocomplete.suggest(
        _read_requests(spark, data_dir), _read_cities(spark, data_dir)
    )


def resolve_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each forecast request to a city's grid point, time zone and canonical name."""
    requests = search.deduplicate_requests(
        _read_requests(spark, data_dir), search.FORECAST_ENDPOINTS
    )
    return search.resolve_requests(requests, _read_cities(spark, data_dir)).drop(
        "text", "search_text"
    )


def autocomplete_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the index of the top ten suggestions for each city name prefix."""
    return publish_prefix_index(
        _read_cities(spark, data_dir), work_folder(spark, "prefixes")
    ).read()


def city_name_lookup(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = ("VÄLMÖRSUND", "valmorsund"),
    prefixes: Sequence[str] = ("Ka", "VALM"),
) -> DataFrame:
    """Publish the cities sorted by spelling, then look up each name and prefix individually."""
    store = NameStore(spark, work_folder(spark, "names"))
    store.publish(_read_cities(spark, data_dir))
    lookups = [("name", text, store.named(text)) for text in names]
    lookups += [("prefix", text, store.starting_with(text)) for text in prefixes]
    output_columns = (
        "position",
        "geoname_id",
        "name",
        "ascii_name",
        "country_code",
        "timezone",
        *GRID_POINT,
    )
    results = (
        matches.select(
            F.lit(kind).alias("kind"), F.lit(text).alias("query_text"), *output_columns
        )
        for kind, text, matches in lookups
    )
    return reduce(DataFrame.union, results)


def shadowed_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities whose suggestion resolves to a larger city of the same name, or to none."""
    return search.find_shadowed_cities(_read_cities(spark, data_dir))


def near_miss_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each requested name that was not found to the most likely city."""
    return spelling.find_fuzzy_matches(
        _read_requests(spark, data_dir), _read_cities(spark, data_dir)
    )


def approx_top_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most requested names with approximate counts, to choose responses to cache."""
    return search.find_frequent_searches(_read_requests(spark, data_dir))


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_requests")


def _read_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cities")
