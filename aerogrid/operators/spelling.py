"""Fuzzy matching of misspelt search queries to city names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogrid.operators.joins import bitmap_prefilter, repartition_evenly
from aerogrid.operators.ranking import first_per_key
from aerogrid.operators.search import (
    FORECAST_ENDPOINTS,
    population_order,
    deduplicate_requests,
    build_name_index,
)
from aerogrid.session import materialize, get_shuffle_partitions

MAX_EDITS = 2

# Names up to this length use deletion keys, whose number grows quadratically with length.
_SHORT_NAME_LENGTH = 32

# Longer names use three segment keys. Segments shared by more names than this are skipped.
NAMES_PER_SEGMENT = 16


def find_fuzzy_matches(requests: DataFrame, cities: DataFrame) -> DataFrame:
    """Find the best city within two edits, if any, for each query without an exact match.

    Queries and names get blocking keys such that any pair within two edits shares a key.
    Levenshtein distance is computed only for pairs that share a key, so no match is lost.
    """
    names = materialize(
        build_name_index(cities).select("search_text", "geoname_id", "population")
    )
    queries = deduplicate_requests(requests, FORECAST_ENDPOINTS).dropna(
        subset="search_text"
    )
    query_counts = queries.groupBy("search_text").agg(
        F.count("*").alias("request_count")
    )
    unmatched = materialize(
        query_counts.join(names.hint("merge"), "search_text", "left_anti")
    )

    spellings = names.withColumnRenamed("search_text", "spelling")
    candidates = generate_candidates(unmatched.select("search_text"), spellings)
    distance = F.levenshtein("search_text", "spelling", MAX_EDITS)
    matches = candidates.withColumn("edit_distance", distance).filter(
        F.col("edit_distance") >= 0
    )
    best_matches = first_per_key(
        matches, ["search_text"], ["edit_distance", *population_order()]
    )
    suggestions = best_matches.select("search_text", "geoname_id", "edit_distance")
    return unmatched.join(suggestions, "search_text", "left")


def generate_candidates(queries: DataFrame, names: DataFrame) -> DataFrame:
    """Pair each ``search_text`` with a few ``names``, including its best match within two edits.

    Long names are split into three segments, at least one of which survives two edits. Names and
    queries containing a hot segment, such as a common prefix, fall back to deletion keys.
    """
    query_segments, name_segments = _build_long_name_keys(queries, names)
    segment_counts = name_segments.groupBy("key").count()
    hot_keys = materialize(
        segment_counts.filter(F.col("count") > NAMES_PER_SEGMENT).select("key")
    )
    segment_matches = query_segments.join(
        name_segments.join(hot_keys, "key", "left_anti").hint("merge"), "key"
    )

    def select_deletion_inputs(
        df: DataFrame, segments: DataFrame, text_col: str, max_length: int
    ) -> DataFrame:
        hot_rows = (
            segments.join(hot_keys, "key", "left_semi").select(*df.columns).distinct()
        )
        # Each row explodes into roughly 50 keys, which the current data size does not reflect.
        return repartition_evenly(
            df.filter(F.length(text_col) <= max_length).union(hot_rows), [text_col]
        )

    deletion_matches = _match_by_deletions(
        select_deletion_inputs(
            queries, query_segments, "search_text", _SHORT_NAME_LENGTH + MAX_EDITS
        ),
        select_deletion_inputs(names, name_segments, "spelling", _SHORT_NAME_LENGTH),
    )
    return deletion_matches.union(segment_matches.select(*deletion_matches.columns))


def _match_by_deletions(queries: DataFrame, names: DataFrame) -> DataFrame:
    """Pair queries and names that are equal after deleting up to two characters from each.

    Names that differ only at the deleted positions require the same edits, so only the most
    populous is kept. This limits the candidates per query, however many similar names exist.
    """
    query = F.col("search_text")
    name = F.col("spelling")
    first, second = F.col("first"), F.col("second")

    def is_run_start(position: Column) -> Column:
        return (position == 1) | (
            F.substring(query, position, 1) != F.substring(query, position - 1, 1)
        )

    # Deleting any character in a run of identical ones gives the same key, so keep the leftmost.
    is_leftmost = is_run_start(first) & (is_run_start(second) | (second == first + 1))
    query_keys = _build_deletion_keys(queries, query).filter(is_leftmost)
    name_keys = _build_deletion_keys(names.withColumn("size", F.length(name)), name)
    prefiltered = bitmap_prefilter(name_keys, query_keys, ["key"])
    # The deduplication and the join share one shuffle.
    partitioned = prefiltered.repartition(
        get_shuffle_partitions(names.sparkSession), "key"
    )
    most_populous = first_per_key(
        partitioned, ["key", "size", "first", "second"], population_order()
    )
    return query_keys.join(most_populous.hint("merge"), "key").select(
        query, *names.columns
    )


def _build_long_name_keys(
    queries: DataFrame, names: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build join keys that match queries to long names of similar length with a shared segment."""
    query = F.col("search_text")
    name = F.col("spelling")
    offsets = F.explode(F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS)))
    long_queries = (
        queries.withColumn("longer_by", offsets)
        .withColumn("size", F.length(query) + F.col("longer_by"))
        .filter(F.col("size") > _SHORT_NAME_LENGTH)
        .withColumn("shift", offsets)
    )
    sized_names = names.withColumns({"size": F.length(name), "shift": F.lit(0)})
    name_keys = _build_segment_keys(
        sized_names.filter(F.col("size") > _SHORT_NAME_LENGTH), name
    )
    return _build_segment_keys(long_queries, query), name_keys


def _build_deletion_keys(df: DataFrame, text: Column) -> DataFrame:
    """Generate a ``key`` for each variant with positions ``first`` and ``second`` deleted."""
    length = F.length(text)
    first = F.col("first")
    second = F.col("second")
    # A position past the end deletes nothing.
    second_positions = F.sequence(F.least(first + 1, length + 1), length + 1)
    variant = F.concat(
        F.left(text, first - 1),
        text.substr(first + 1, second - first - 1),
        text.substr(second + 1, length),
    )
    return (
        df.withColumn("first", F.explode(F.sequence(F.lit(1), length + 1)))
        .withColumn("second", F.explode(second_positions))
        .withColumn("key", F.xxhash64(variant))
    )


def _build_segment_keys(df: DataFrame, text: Column) -> DataFrame:
    """Generate a ``key`` for each third of a name of ``size`` characters, offset by ``shift``.

    Two edits leave at least one of the three segments intact and shift it by at most two positions.
    """
    segment_index = F.col("third")
    size = F.col("size")
    start, end = (
        (size * boundary / 3).cast("int")
        for boundary in (segment_index, segment_index + 1)
    )
    segment = text.substr(start + F.col("shift") + 1, end - start)
    exploded = df.withColumn("third", F.explode(F.sequence(F.lit(0), F.lit(2))))
    return exploded.withColumn("key", F.xxhash64(size, segment_index, segment))
