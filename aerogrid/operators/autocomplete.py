"""City name autocomplete, computed on demand or stored as a prefix index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerogrid.functions.text import prefix_regex, suggestion_label
from aerogrid.operators.joins import (
    Audience,
    hint_by_size,
    bitmap_prefilter,
    repartition_evenly,
)
from aerogrid.operators.ranking import first_per_key, top_n_per_key
from aerogrid.operators.search import (
    AUTOCOMPLETE,
    population_order,
    deduplicate_requests,
)
from aerogrid.session import materialize

MIN_QUERY_LENGTH = 2
MAX_SUGGESTIONS = 10

_JOIN_KEY = ["prefix", "piece"]


def build_prefix_index(cities: DataFrame, limit: int = MAX_SUGGESTIONS) -> DataFrame:
    """Index every ASCII name prefix with its match count and top-ranked city ids."""
    prefixes = _explode_prefixes(_with_spelling(cities), MIN_QUERY_LENGTH)
    counts = prefixes.groupBy("prefix").agg(F.count("*").alias("match_count"))
    ranked = F.sort_array(F.collect_list(F.struct("position", "geoname_id")))
    top_cities = top_n_per_key(prefixes, ["prefix"], population_order(), limit)
    top_ids = top_cities.groupBy("prefix").agg(
        ranked["geoname_id"].alias("geoname_ids")
    )
    return counts.join(top_ids.hint("merge"), "prefix")


def suggest(
    requests: DataFrame, cities: DataFrame, limit: int = MAX_SUGGESTIONS
) -> DataFrame:
    """Return the most populous cities whose ASCII name starts with each request's query.

    ``%`` matches any sequence of characters and ``_`` matches one. Each distinct pattern is
    evaluated once across all requests, and only against names containing its rarest literal part.
    """
    queries = deduplicate_requests(requests, [AUTOCOMPLETE]).filter(
        F.length("text") >= MIN_QUERY_LENGTH
    )
    pattern = F.rtrim(F.regexp_replace("search_text", "%+", "%"), F.lit("%")).alias(
        "pattern"
    )
    audience = Audience(
        materialize(queries.select("request_id", pattern)), ["pattern"], "request_id"
    )

    candidates = find_candidates(audience.keys, cities, limit)
    has_substrings = F.forall(
        "pieces", lambda substring: F.contains("spelling", substring)
    )
    # Unlike rlike, regexp_count recompiles the regex only when it differs from the previous row's.
    matches_regex = F.regexp_count("spelling", F.col("regex")) > 0
    matches = candidates.filter(F.isnull("regex") | has_substrings & matches_regex)
    return audience.join(
        top_n_per_key(matches, ["pattern"], population_order(), limit)
    ).select(
        "request_id",
        "position",
        "geoname_id",
        "name",
        "ascii_name",
        "country_code",
        suggestion_label(F.col("name"), F.col("country_code")).alias("label"),
    )


def find_candidates(
    patterns: DataFrame, cities: DataFrame, limit: int = MAX_SUGGESTIONS
) -> DataFrame:
    """Join each ``pattern`` to candidate cities on its prefix and rarest subsequent substring."""
    city_names = _with_spelling(cities)
    query_keys = materialize(
        _parse_patterns(patterns).withColumn("piece", F.explode("pieces"))
    )
    index = bitmap_prefilter(
        _build_substring_index(city_names, query_keys), query_keys, _JOIN_KEY
    )
    candidates = materialize(
        index.unionByName(_get_wildcard_candidates(city_names, limit))
    )
    audience = Audience(candidates, _JOIN_KEY, "geoname_id")
    key_counts = query_keys.join(audience.counts, _JOIN_KEY, "left")
    rarest_keys = first_per_key(
        key_counts, ["pattern"], [F.asc_nulls_first("count"), "piece"]
    )
    return audience.join_by_fact(rarest_keys.drop("count"))


def _parse_patterns(patterns: DataFrame) -> DataFrame:
    """Add each pattern's ``prefix`` before the first wildcard and the literal ``pieces`` after it.

    A ``regex`` is set only when joining on the prefix and one substring cannot confirm a match.
    """
    pattern = F.col("pattern")
    literals = F.split("pattern", "[%_]")
    tail_literals = F.array_remove(
        F.array_distinct(F.slice(literals, 2, F.size(literals))), ""
    )
    substrings = F.when(F.size(tail_literals) > 0, tail_literals).otherwise(
        F.array(F.lit(""))
    )
    parsed = patterns.withColumns({"prefix": literals[0], "pieces": substrings})
    resolved_by_join = pattern.isin(
        F.col("prefix"), F.concat_ws("%", "prefix", F.col("pieces")[0])
    )
    return parsed.withColumn("regex", F.when(~resolved_by_join, prefix_regex(pattern)))


def _build_substring_index(city_names: DataFrame, patterns: DataFrame) -> DataFrame:
    """Index each city by name ``prefix`` and subsequent substring (``piece``).

    Substrings are generated only for the prefixes and lengths that occur in ``patterns``.
    """
    end = F.col("end")
    size = F.col("size")
    start = F.col("start")
    substring_specs = patterns.select(
        "prefix", F.length("piece").alias("size")
    ).distinct()
    literal_specs = substring_specs.filter((F.col("prefix") != "") | (size > 0))
    last_start = F.when(size > 0, F.length("spelling") - size + 1).otherwise(end + 1)
    is_first_occurrence = (size == 0) | (
        F.position("piece", "spelling", end + 1) == start
    )
    return (
        _explode_prefixes(city_names, 0)
        .join(hint_by_size(literal_specs), "prefix")
        .filter(end < last_start)
        .withColumn("start", F.explode(F.sequence(end + 1, last_start)))
        .withColumn("piece", F.col("spelling").substr(start, size))
        .filter(is_first_occurrence)
        .select(*city_names.columns, *_JOIN_KEY)
    )


def _get_wildcard_candidates(city_names: DataFrame, limit: int) -> DataFrame:
    """Return the top cities per name length, the only results a wildcard-only pattern can have."""
    with_length = city_names.withColumn("size", F.length("spelling"))
    top_n = top_n_per_key(with_length, ["size"], population_order(), limit)
    return top_n.select(
        *city_names.columns, F.lit("").alias("prefix"), F.lit("").alias("piece")
    )


def _with_spelling(cities: DataFrame) -> DataFrame:
    """Add the lowercase ASCII name as ``spelling`` and repartition before prefixes are exploded."""
    columns = ("geoname_id", "population", "name", "ascii_name", "country_code")
    return repartition_evenly(
        cities.select(*columns, F.lower("ascii_name").alias("spelling")), ["geoname_id"]
    )


def _explode_prefixes(city_names: DataFrame, min_length: int) -> DataFrame:
    """Explode each ``spelling`` into one row per ``prefix``, with its ``end`` position."""
    length = F.length("spelling")
    end_positions = F.explode(F.sequence(F.lit(min_length), length))
    exploded = city_names.filter(length >= min_length).withColumn("end", end_positions)
    return exploded.withColumn("prefix", F.left("spelling", F.col("end")))
