"""Licence detection by sentence matching, using native Spark functions and no shuffle.

Sentences about licensing are normalised and mapped to known sentence ids. Rules are then matched in
order against the id sequence, which distinguishes licences that differ by a single clause.
(German, Manabe and Inoue, "A sentence-matching method for automatic license identification", 2010.)
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogrid.llm.licence_rules import (
    CATEGORIES,
    KEYWORDS,
    PREAMBLE,
    RULES,
    SENTENCES,
    LicenceRule,
)

UNKNOWN = "unknown"

# A sentence ends at terminal punctuation (except after an abbreviation) or at a line without words.
# A single line break is not a boundary, because notices are hard-wrapped.
_SENTENCE_END = r"[.!?](?<!\bv\.)(?<!\binc\.)\s|\n[ \t\r#*/;-]*+\n"


def scan_licences(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCES,
    rules: Sequence[LicenceRule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Scan each document's full text and return its id and detected licences, one row per input row.

    ``sentence_ids`` lists the matched ``sentence_patterns`` in text order, with ``unknown`` for any
    other sentence that mentions a licence. ``licences`` holds the sorted, distinct names that
    ``rules`` match in that sequence. ``licence`` is the most restrictive of them, with ties going
    to the name that sorts last, and ``category`` is its category.

    Texts that are null, empty or have no notice produce empty arrays and nulls. Rows are processed
    independently, so duplicate rows and duplicate or null ids are allowed. Other columns are
    ignored regardless of name. Empty input returns an empty DataFrame.
    """
    text = F.col("text")
    texts = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"))
    candidates = F.when(
        _has_keyword(text), F.filter(F.split(text, _SENTENCE_END), _has_keyword)
    )
    sentence_ids = F.transform(
        F.transform(candidates, _normalise),
        lambda s: _match_sentence_ids(s, sentence_patterns),
    )
    tagged = texts.select(
        "id", F.coalesce(F.flatten(sentence_ids), F.array()).alias("ids")
    )
    matched_rules = F.when(
        F.size("ids") > 0, _apply_rules(F.col("ids"), rules)
    ).otherwise(F.array())
    return tagged.withColumn("matched", matched_rules).select(
        F.col("id").alias(id_col),
        F.array_max("matched")["licence"].alias("licence"),
        F.array_max("matched")["category"].alias("category"),
        F.sort_array(F.array_distinct(F.col("matched")["licence"])).alias("licences"),
        F.col("ids").alias("sentence_ids"),
    )


def _has_keyword(text: Column) -> Column:
    return reduce(or_, map(text.contains, KEYWORDS))


def _normalise(sentence: Column) -> Column:
    cleaned = F.regexp_replace(sentence, r"(?<![0-9])\.|\.(?![0-9])", " ")
    words = F.trim(F.regexp_replace(cleaned, r"[^\p{L}0-9.]+", " "))
    return F.replace(words, F.lit("licence"), F.lit("license"))


def _match_sentence_ids(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return matching pattern ids by position. An unpunctuated clause list may match several."""
    positions = F.array(
        *(
            F.struct(
                F.regexp_instr(sentence, F.lit(rf"\b(?:{regex})(?![^ ])")).alias(
                    "place"
                ),
                F.lit(name).alias("name"),
            )
            for name, regex in sentence_patterns.items()
        )
    )
    matched_ids = F.sort_array(F.filter(positions, lambda entry: entry["place"] > 0))[
        "name"
    ]
    fallback = F.when(sentence.contains("license"), F.array(F.lit(UNKNOWN))).otherwise(
        F.array()
    )
    return F.when(F.size(matched_ids) > 0, matched_ids).otherwise(fallback)


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenceRule]) -> Column:
    """Return the matching rules, applying each to the ids that earlier rules did not consume."""
    rule_table = F.array(
        *(
            F.struct(
                F.lit(CATEGORIES.index(rule.category)).alias("strictness"),
                F.lit(rule.licence).alias("licence"),
                F.lit(rule.category).alias("category"),
                F.lit(f"(?:{_as_regex(PREAMBLE)})?{_as_regex(rule.sentences)}").alias(
                    "regex"
                ),
            )
            for rule in rules
        )
    )

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = F.regexp_replace(state["rest"], rule["regex"], F.lit("<>")).alias(
            "rest"
        )
        next_state = F.struct(
            remaining, F.concat(state["matched"], F.array(rule)).alias("matched")
        )
        return F.when(
            F.regexp_like(state["rest"], rule["regex"]), next_state
        ).otherwise(state)

    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">")).alias(
        "rest"
    )
    initial_state = F.struct(sequence, F.slice(rule_table, 1, 0).alias("matched"))
    return F.aggregate(
        rule_table, initial_state, apply_rule, lambda state: state["matched"]
    )


def _as_regex(sentences: str) -> str:
    return "".join(
        f"(?:<{name[:-1]}>)?" if name.endswith("?") else f"<{name}>"
        for name in sentences.split()
    )
