"""PII detection by bootstrapping from validated matches, using only native Spark functions.

Addresses and numbers that pass validation serve as seeds. Lexical patterns combine the shape of an
identifier-like token with its context words. A pattern's confidence is based on the fraction of
its distinct values that are trusted. That confidence propagates to its other values, which then
support further patterns. (Agichtein and Gravano, "Snowball", 2000.)
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerogrid.llm.rows import ROW_KEY, join_findings, content_hash
from aerogrid.session import materialize

_ANY_IDENTIFIER = (
    r"(?<![\w.%+@/-])(?:"
    r"[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
    r"|[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){5,}+\w*+"
    r"|(?=[A-Za-z_.%+-]*+[0-9@])[\w@][\w.%+@-]{3,}\w)"
)

# Each kind's regex, and a required substring used as a cheap prefilter. Possessive quantifiers and
# lookbehinds keep matching linear and avoid stack overflows on long runs of digits or letters.
_SEARCH_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "."),
    "card": (r"[0-9](?:[ -]?[0-9]){15,}+", ""),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "+"),
    "candidate": (_ANY_IDENTIFIER, ""),
}
PII_KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARS = 48

# Additive smoothing: score each pattern as if it had this many extra untrusted values.
_CONFIDENCE_SMOOTHING = 2


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    iterations: int = 3,
    min_confidence: float = 0.7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Scan the full text of each row of ``docs`` and return its id and PII ``spans``.

    Each span has ``start`` and exclusive ``end`` offsets in code points, a ``kind``, a
    ``confidence`` and a ``base`` flag. Spans are sorted by position. Base spans are the leftmost,
    non-overlapping matches of each kind that pass validation: an ``email``, an ``ip`` with octets
    up to 255, a ``card`` of 16 to 19 digits with a valid Luhn checksum, or a ``phone`` with a plus
    sign and 8 to 15 digits. Other spans never overlap a base span. They match either ``seeds``
    (known identifiers, as ``kind`` and ``value`` columns) or values that reach ``min_confidence``
    within ``iterations`` rounds of bootstrapping.

    Null or empty text has no spans. Patterns count distinct identifiers, so duplicate rows add no
    evidence and get the same spans. Ties between kinds resolve to the alphabetically last one.
    Ids may be duplicated or null. Seeds containing nulls are ignored, as are all other columns,
    regardless of name. Empty input produces empty output.
    """
    texts = docs.select(
        F.col(id_col).alias("id"),
        content_hash(id_col, text_col).alias(ROW_KEY),
        F.col(text_col).alias("text"),
    )
    matches = materialize(_find_matches(texts))
    span_cols = (ROW_KEY, "start", "end")
    validated = matches.filter(_is_valid_identifier()).withColumn(
        "confidence", F.lit(1.0)
    )
    candidates = matches.filter("kind = 'candidate'").drop("kind")

    all_seeds = validated.select("kind", "value")
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select("kind", F.lower("value")).dropna())
    trusted = _bootstrap_trusted_values(
        _build_pattern_edges(candidates), all_seeds, iterations, min_confidence
    )
    findings = (
        validated.select(*span_cols, "kind", "confidence", F.lit(True).alias("base"))
        .union(
            candidates.join(trusted, "value").select(
                *span_cols, "kind", "confidence", F.lit(False)
            )
        )
        .transform(_drop_overlapping_spans)
        .groupBy(ROW_KEY)
        .agg(
            F.collect_list(
                F.struct("start", "end", "kind", "confidence", "base")
            ).alias("spans")
        )
    )
    return join_findings(texts.drop("text"), F.col(ROW_KEY), findings).select(
        F.col("id").alias(id_col),
        F.sort_array(F.coalesce("spans", F.array())).alias("spans"),
    )


def _find_matches(texts: DataFrame) -> DataFrame:
    """Return all regex matches with their offsets and their ``before`` and ``after`` context."""

    def extract_matches(kind: str, regex: str, required_substring: str) -> Column:
        text = F.when(F.col("text").contains(required_substring), F.col("text"))
        values = F.regexp_extract_all(text, F.lit(regex), 0).alias("value")
        return F.struct(
            F.lit(kind).alias("kind"), values, F.split(text, regex).alias("before")
        )

    matches_by_kind = F.array(
        *(extract_matches(kind, *spec) for kind, spec in _SEARCH_PATTERNS.items())
    )
    matches = (
        texts.filter(F.col("text").rlike(r"[0-9@\[(]"))
        .select(ROW_KEY, F.inline_outer(matches_by_kind))
        .withColumn("after", F.slice("before", 2, F.size("value")))
        .select(ROW_KEY, "kind", F.posexplode(F.arrays_zip("value", "before", "after")))
        .filter(F.isnotnull("col.value"))
        .select(
            ROW_KEY,
            "kind",
            "pos",
            F.lower("col.value").alias("value"),
            (F.length("col.before") + F.length("col.value")).alias("advance"),
            F.lower(F.right("col.before", F.lit(_CONTEXT_CHARS))).alias("before"),
            F.lower(F.left("col.after", F.lit(_CONTEXT_CHARS))).alias("after"),
        )
    )
    end = F.sum("advance").over(Window.partitionBy(ROW_KEY, "kind").orderBy("pos"))
    with_end = matches.distinct().withColumn("end", end.cast("int"))
    return with_end.withColumn("start", F.col("end") - F.length("value")).drop(
        "pos", "advance"
    )


def _extract_digits() -> Column:
    return F.regexp_replace("value", "[^0-9]", "")


def _is_ip() -> Column:
    return F.col("value").rlike(
        r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}+$"
    )


def _is_card() -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (position % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    reversed_digits = F.regexp_extract_all(F.reverse("value"), F.lit("[0-9]"), 0)
    checksum = F.aggregate(
        F.transform(reversed_digits, luhn_term), F.lit(0), lambda acc, x: acc + x
    )
    return F.length(_extract_digits()).between(16, 19) & (checksum % 10 == 0)


def _is_valid_identifier() -> Column:
    kind = F.col("kind")
    return (
        F.when(kind == "ip", _is_ip())
        .when(kind == "card", _is_card())
        .when(kind == "phone", F.length(_extract_digits()).between(8, 15))
        .otherwise(kind == "email")
    )


def _build_pattern_edges(candidates: DataFrame) -> DataFrame:
    """Build the bipartite graph linking each ``pattern`` to every distinct ``value`` it matches.

    A value formatted like an IP address or card number that fails validation is marked ``refuted``:
    it lowers the confidence of its patterns and is never trusted.
    """
    value = F.col("value")
    shape = (
        F.when(value.rlike(r"@|[\[(]at[\])]"), "address")
        .when(value.rlike("[a-z]"), "code")
        .when(value.rlike(r"^[0-9]++(?:\.[0-9]++){3}$"), "dotted")
        .when(F.length(_extract_digits()) > 13, "long number")
        .otherwise("number")
    )
    # A context word includes the punctuation between it and the value, as in "tel.:".
    word, separator = r"\p{L}++", r"[^\p{L}\n]{0,4}"
    prev_word = F.regexp_extract("before", rf"(?<!\p{{L}}){word}{separator}\z", 0)
    prev_bigram = F.regexp_extract(
        "before", rf"(?<!\p{{L}}){word}{separator}{word}{separator}\z", 0
    )
    next_word = F.regexp_extract("after", rf"^{separator}{word}", 0)
    next_bigram = F.regexp_extract("after", rf"^{separator}{word}{separator}{word}", 0)
    patterns = F.array(
        F.when(prev_word != "", F.concat(prev_word, F.lit("\n"), "shape")),
        F.when(prev_bigram != "", F.concat(prev_bigram, F.lit("\n"), "shape")),
        F.when(next_bigram != "", F.concat("shape", F.lit("\n"), next_bigram)),
        F.when(
            (prev_word != "") & (next_word != ""),
            F.concat_ws("\n", prev_word, "shape", next_word),
        ),
    )
    is_invalid = F.when(F.col("shape") == "dotted", ~_is_ip()).otherwise(
        value.rlike("^[0-9](?:[ -]?[0-9]){15,18}$") & ~_is_card()
    )
    edges = candidates.withColumn("shape", shape).select(
        F.explode_outer(patterns).alias("pattern"), "value", is_invalid.alias("refuted")
    )
    return edges.dropna().distinct()


def _bootstrap_trusted_values(
    edges: DataFrame, seeds: DataFrame, iterations: int, min_confidence: float
) -> DataFrame:
    """Return each trusted ``value`` with its ``kind`` and ``confidence`` (1 for ``seeds``)."""

    def select_most_confident(predictions: DataFrame) -> DataFrame:
        best = predictions.groupBy("value").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        return materialize(best.select("value", "best.*"))

    edges = materialize(edges)
    degrees = edges.groupBy("pattern").agg(
        (F.count("*") + _CONFIDENCE_SMOOTHING).alias("degree")
    )
    # Prune patterns with too few values to ever reach min_confidence. This removes most of them.
    eligible = degrees.filter(
        (F.col("degree") - _CONFIDENCE_SMOOTHING) / F.col("degree") >= min_confidence
    )
    edges = materialize(edges.join(materialize(eligible), "pattern"))

    trusted = select_most_confident(seeds.withColumn("confidence", F.lit(1.0)))
    trusted_count = trusted.count()
    for _ in range(iterations):
        patterns = materialize(
            edges.join(trusted, "value")
            .groupBy("pattern", "kind")
            .agg(
                F.round(F.sum("confidence") / F.first("degree"), 6).alias("confidence")
            )
            .filter(F.col("confidence") >= min_confidence)
        )
        predictions = edges.filter(~F.col("refuted")).join(patterns, "pattern")
        trusted = select_most_confident(
            trusted.unionByName(predictions.select(*trusted.columns))
        )
        prev_count = trusted_count
        trusted_count = trusted.count()
        if trusted_count == prev_count:
            break
    return trusted


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Drop non-base spans that overlap a ``base`` span."""
    asc_window = Window.partitionBy(ROW_KEY).orderBy("start")
    desc_window = Window.partitionBy(ROW_KEY).orderBy(F.desc("start"))
    prev_end = F.max(F.when(F.col("base"), F.col("end"))).over(asc_window)
    next_start = F.min(F.when(F.col("base"), F.col("start"))).over(desc_window)
    overlaps = (prev_end > F.col("start")) | (next_start < F.col("end"))
    flagged = spans.withColumn("overlaps", F.coalesce(overlaps, F.lit(False)))
    return flagged.filter(F.col("base") | ~F.col("overlaps")).drop("overlaps")
