"""Detect benchmark contamination with a prefix-filtered set similarity join in native Spark.

Benchmark items are split into sliding windows, and windows and documents into shingles. A passage
that contains enough of a window's shingles must contain one of its few rarest, the prefix. Only
prefix shingles are joined, and each match determines a candidate start position for the window.
(Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008.)
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerogrid.llm.rows import (
    ROW_KEY,
    semi_join_keys,
    join_findings,
    content_hash,
    anti_join_keys,
)
from aerogrid.operators.joins import hint_by_size, bitmap_prefilter
from aerogrid.session import materialize

# Digits, ASCII letters and all non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

_SHINGLE_WORDS = 3


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find spans in each document matching ``window_words`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of digits, ASCII letters and
    non-ASCII characters, with A to Z lowercased. An item shorter than ``window_words`` forms one
    window. A window matches when the fraction of its three-word shingles found at their expected
    offsets is at least ``containment``; 1 requires a word-for-word match.

    Returns one row per row of ``docs``: the id, ``n_words``, ``n_hit`` (the number of words covered
    by a match), ``spans`` (merged matches as zero-based, end-exclusive word ranges) and
    ``item_ids`` (the sorted, distinct ids of the matched items).

    Null or empty texts and items have no words, and long texts are never truncated. Items with a
    null id produce matches but are omitted from ``item_ids``. Duplicate items count once. Each row
    is evaluated on its own text, so ids may be duplicated or null. Other columns are ignored,
    regardless of name. Empty ``docs`` yields no rows, and an empty ``benchmark`` no matches.
    """
    matches = _find_window_matches(
        docs, benchmark, window_words, containment, id_col, text_col
    )
    word_counts = docs.select(
        F.col(id_col).alias("id"),
        content_hash(id_col, text_col).alias("key"),
        F.coalesce(F.regexp_count(text_col, F.lit(_WORD_PATTERN)), F.lit(0)).alias(
            "n_words"
        ),
    )
    return join_findings(word_counts, F.col("key"), _summarize_matches(matches)).select(
        F.col("id").alias(id_col),
        F.col("n_words").cast("bigint"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that overlap the benchmark, as defined by :func:`find_benchmark_overlaps`.

    All other rows, including duplicates, are returned unchanged.
    """
    matches = _find_window_matches(
        docs, benchmark, window_words, containment, id_col, text_col
    )
    return anti_join_keys(
        docs, content_hash(id_col, text_col), matches.select(ROW_KEY).distinct()
    )


def _find_window_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    containment: float,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return the ``row_key``, ``start``, ``size`` and ``item_ids`` of every window match."""
    if window_words < 1 or not 0 < containment <= 1:
        raise ValueError("a window needs a word, and the containment must be in (0, 1]")
    texts = docs.select(
        content_hash(id_col, text_col).alias(ROW_KEY), F.col(text_col).alias("text")
    )
    windows = materialize(
        _build_benchmark_windows(benchmark, window_words, containment)
    )
    shingles = materialize(_explode_window_shingles(windows))
    widths = [row.width for row in windows.select("width").distinct().collect()]
    shingle_keys = materialize(shingles.select("shingle").distinct())
    matches = materialize(
        semi_join_keys(
            _explode_text_shingles(texts, widths or [_SHINGLE_WORDS]), shingle_keys
        )
    )

    start = F.col("position") - F.col("offset")
    candidates = materialize(
        matches.join(
            hint_by_size(materialize(_select_prefix_shingles(shingles, matches))),
            "shingle",
        )
        .filter((start >= 0) & (start + F.col("size") <= F.col("n_words")))
        .groupBy(ROW_KEY)
        .agg(
            F.collect_set(F.struct(start.alias("start"), "size", "window")).alias(
                "places"
            )
        )
    )
    return _verify_candidates(
        bitmap_prefilter(texts, candidates, [ROW_KEY]), candidates, windows
    )


def _words(text: Column) -> Column:
    is_ascii = F.octet_length(text) == F.length(text)
    ascii_lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(
        F.when(is_ascii, F.lower(text)).otherwise(ascii_lowered),
        F.lit(_WORD_PATTERN),
        0,
    )


def _shingle_hash(position: Column, width: int) -> Column:
    """Hash ``width`` consecutive elements of ``words``, starting at ``position``."""
    return F.xxhash64(
        F.lit(width), *(F.get("words", position + i) for i in range(width))
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, containment: float
) -> DataFrame:
    """Return each distinct ``window`` with its ``words`` and ``needed`` shingle match count."""
    items = benchmark.select("item_id", _words(F.col("text")).alias("words"))
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    size = F.size("words")
    width = F.least(size, F.lit(_SHINGLE_WORDS))
    return (
        items.filter(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .groupBy(F.slice("words", F.col("start"), window_words).alias("words"))
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumns(
            {
                "window": content_hash("words"),
                "size": size,
                "width": width,
                "needed": F.ceil(F.round((size - width + 1) * containment, 9)),
            }
        )
    )


def _explode_window_shingles(windows: DataFrame) -> DataFrame:
    """Explode windows into one ``shingle`` per ``offset``; ``spare`` counts allowed mismatches."""
    max_offset = F.col("size") - F.col("width")
    hashes = [
        _shingle_hash(F.col("offset"), width) for width in range(1, _SHINGLE_WORDS + 1)
    ]
    return windows.select(
        "*", F.explode(F.sequence(F.lit(0), max_offset)).alias("offset")
    ).select(
        "window",
        "size",
        "offset",
        (max_offset + 1 - F.col("needed")).alias("spare"),
        F.element_at(F.array(*hashes), F.col("width")).alias("shingle"),
    )


def _explode_text_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Explode texts into one ``shingle`` per ``position`` for each width in ``widths``."""
    tokenized = texts.select(ROW_KEY, _words(F.col("text")).alias("words"))
    # An inner explode would make the optimizer add a non-empty filter, tokenizing each text twice.
    exploded = tokenized.select(
        "*", F.posexplode_outer("words").alias("position", "word")
    )
    hashes = [_shingle_hash(F.col("position"), width) for width in widths]
    shingle = F.explode(F.array(*hashes)) if len(hashes) > 1 else hashes[0]
    return exploded.select(
        ROW_KEY, F.size("words").alias("n_words"), "position", shingle.alias("shingle")
    )


def _select_prefix_shingles(shingles: DataFrame, matches: DataFrame) -> DataFrame:
    """Select each window's ``spare + 1`` rarest shingles, then drop any absent from the corpus."""
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    return (
        shingles.join(matches.groupBy("shingle").count(), "shingle", "left")
        .withColumn("rank", F.row_number().over(rarest_first))
        .filter((F.col("rank") <= F.col("spare") + 1) & F.isnotnull("count"))
        .select("shingle", "window", "size", "offset")
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, windows: DataFrame
) -> DataFrame:
    """Keep candidates that meet the containment threshold, comparing words rather than hashes."""
    passages = (
        texts.dropDuplicates([ROW_KEY])
        .join(candidates, ROW_KEY)
        .select(ROW_KEY, _words(F.col("text")).alias("all_words"), "places")
        .select(ROW_KEY, "all_words", F.inline("places"))
        .select(
            ROW_KEY,
            "start",
            "window",
            F.slice("all_words", F.col("start") + 1, F.col("size")).alias("stretch"),
        )
    )
    width = F.col("width")
    matched_positions = F.filter(
        F.sequence(F.lit(1), F.col("size") - width + 1),
        lambda pos: F.slice("stretch", pos, width) == F.slice("words", pos, width),
    )
    verified = passages.join(windows, "window").filter(
        F.size(matched_positions) >= F.col("needed")
    )
    return verified.select(ROW_KEY, "start", "size", "item_ids")


def _summarize_matches(matches: DataFrame) -> DataFrame:
    """Merge each row's matches into ``spans``, with their total word count and item ids."""
    row_window = Window.partitionBy(ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        row_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    item_ids = F.array_distinct(F.flatten(F.collect_set("item_ids")))
    return (
        matches.withColumn("end", F.col("start") + F.col("size"))
        .withColumn("opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True)))
        .withColumn("span", F.count_if("opens").over(row_window))
        .groupBy(ROW_KEY, "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            item_ids.alias("item_ids"),
        )
        .groupBy(ROW_KEY)
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            F.sort_array(item_ids).alias("item_ids"),
        )
    )
