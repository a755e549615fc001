"""Batch lookup of cities by name for a table of requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogrid.functions.text import clean_query, default_if_empty, search_key
from aerogrid.operators.joins import lookup_join
from aerogrid.operators.ranking import first_per_key
from aerogrid.schemas import GRID_POINT

# The request log's endpoints: autocomplete, one panel per species, one combined chart.
AUTOCOMPLETE = "cities"
PANELS = "plots"
CHART = "plot"
FORECAST_ENDPOINTS = (PANELS, CHART)


def population_order() -> list[Column]:
    """Return the sort order for matching cities: largest population first, then lowest id."""
    return [F.desc_nulls_last("population"), F.asc("geoname_id")]


def deduplicate_requests(
    requests: DataFrame, endpoints: Sequence[str], *columns: str
) -> DataFrame:
    """Return distinct requests to ``endpoints`` with cleaned ``text`` and lower-case ``search_text``."""
    text = clean_query(F.col("query_text")).alias("text")
    filtered = requests.filter(F.col("endpoint").isin(*endpoints))
    deduplicated = filtered.select("request_id", *columns, text).distinct()
    return deduplicated.withColumn("search_text", F.lower("text"))


def explode_spellings(cities: DataFrame) -> DataFrame:
    """Explode each city into one row per distinct lower-case spelling, as ``search_text``."""
    spellings = F.array_distinct(F.array(F.lower("name"), F.lower("ascii_name")))
    return cities.withColumn("search_text", F.explode(spellings))


def build_name_index(cities: DataFrame) -> DataFrame:
    """Map each lower-case spelling, as ``search_text``, to the most populous matching city."""
    spellings = explode_spellings(cities).filter(F.col("search_text") != "")
    return first_per_key(spellings, ["search_text"], population_order())


def resolve_requests(requests: DataFrame, cities: DataFrame) -> DataFrame:
    """Match :func:`deduplicate_requests` rows to cities; ``status`` gives the reason if unmatched."""
    city_columns = ("geoname_id", "name", "timezone", *GRID_POINT)
    is_matched = F.isnotnull("geoname_id")
    status = (
        F.when(is_matched, "ok")
        .when(F.isnull("text"), "missing_city")
        .otherwise("not_found")
    )
    return _join_best_match(requests, "request_id", cities, *city_columns).select(
        *requests.columns,
        status.alias("status"),
        "geoname_id",
        F.when(is_matched, default_if_empty(F.col("name"), F.col("text"))).alias(
            "city"
        ),
        F.when(is_matched, default_if_empty(F.col("timezone"), F.lit("UTC"))).alias(
            "timezone"
        ),
        *GRID_POINT,
    )


def find_shadowed_cities(cities: DataFrame) -> DataFrame:
    """Find cities whose autocomplete suggestion resolves to a different city or has no match."""
    point = F.array(*GRID_POINT)
    searches = cities.select(
        "geoname_id",
        point.alias("own_point"),
        search_key(F.col("ascii_name")).alias("search_text"),
    )
    city_columns = F.col("geoname_id").alias("resolved_geoname_id"), point.alias(
        "point"
    )
    resolved = _join_best_match(searches, "geoname_id", cities, *city_columns)
    shadowed = resolved.filter(
        ~F.col("geoname_id").eqNullSafe(F.col("resolved_geoname_id"))
    )
    same_point = (F.col("own_point") == F.col("point")).alias("same_grid_point")
    return shadowed.select("geoname_id", "resolved_geoname_id", same_point)


def _join_best_match(
    searches: DataFrame, id_col: str, cities: DataFrame, *columns: str | Column
) -> DataFrame:
    """Left join ``searches`` to ``columns`` of the best-matching city on ``search_text``."""
    index = build_name_index(cities).select("search_text", *columns)
    candidates = explode_spellings(cities).select("search_text", *columns)
    return lookup_join(searches, index, ["search_text"], id_col, chosen_from=candidates)


def find_frequent_searches(requests: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find search terms that account for about ``min_share`` of the forecast requests or more.

    Counts come from a fixed-size frequent-items sketch, which avoids shuffling the long tail of rare
    terms by text. The error of each count is less than a fifth of ``min_share`` times the total.
    """
    searches = deduplicate_requests(requests, FORECAST_ENDPOINTS).dropna(
        subset="search_text"
    )
    top_k = int(1.5 / min_share)
    max_items_tracked = int(15 / min_share)
    sketch = searches.agg(
        F.expr(f"approx_top_k(search_text, {top_k}, {max_items_tracked})").alias("top"),
        F.count("*").alias("total_requests"),
    )
    counts = sketch.select(
        F.inline("top").alias("search_text", "approx_count"), "total_requests"
    )
    return counts.filter(F.col("approx_count") >= min_share * F.col("total_requests"))
