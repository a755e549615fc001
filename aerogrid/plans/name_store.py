"""City storage optimized for exact-name and prefix lookups."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerogrid.functions.text import WHITESPACE, search_key
from aerogrid.operators.autocomplete import MAX_SUGGESTIONS
from aerogrid.operators.ranking import top_n_rows
from aerogrid.operators.search import population_order, explode_spellings
from aerogrid.plans import layouts
from aerogrid.sources.published import PublishedTable


class NameStore:
    """Lookup table at ``path`` with one row per city and lowercase spelling, sorted by spelling.

    Lookups filter on the sort column, so the scan skips non-matching files and Parquet pages.
    Matching is case-insensitive, but does not trim whitespace or strip accents.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PublishedTable(spark, path, layouts.CITY_NAMES)

    def exists(self) -> bool:
        return self._table.exists()

    def publish(self, cities: DataFrame) -> None:
        """Overwrite the stored cities."""
        self._table.replace(explode_spellings(cities))

    def named(self, name: str, limit: int = 1) -> DataFrame:
        """Return the most populous cities with this name or ASCII name, ranked by ``position``."""
        matches = self._table.read().filter(
            F.col("search_text") == F.lower(F.lit(name))
        )
        return top_n_rows(matches.drop("search_text"), population_order(), limit)

    def starting_with(self, prefix: str, limit: int = MAX_SUGGESTIONS) -> DataFrame:
        """Return the most populous cities with this ASCII name prefix, ranked by ``position``."""
        return top_n_rows(self._all_starting_with(prefix), population_order(), limit)

    def candidates(self, query_text: str, prefix_index: DataFrame) -> DataFrame:
        """Return a small superset of the cities suggested for ``query_text``.

        Candidates come from ``prefix_index``. If the query contains a wildcard, fall back to all
        cities that match the literal prefix before it.
        """
        literal_prefix, *wildcard_segments = re.split(
            "[%_]", query_text.strip(WHITESPACE)
        )
        cities = self._all_starting_with(literal_prefix)
        if wildcard_segments:
            return cities
        index_entry = prefix_index.filter(
            F.col("prefix") == search_key(F.lit(query_text))
        )
        candidate_ids = index_entry.select(F.explode("geoname_ids").alias("geoname_id"))
        return cities.join(candidate_ids, "geoname_id", "left_semi")

    def _all_starting_with(self, prefix: str) -> DataFrame:
        search_text = F.col("search_text")
        is_match = search_text.startswith(F.lower(F.lit(prefix))) & (
            search_text == F.lower("ascii_name")
        )
        return self._table.read().filter(is_match).drop("search_text")
