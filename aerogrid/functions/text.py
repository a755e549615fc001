"""Expressions for text search and display labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property, in code point order.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def clean_query(text: Column) -> Column:
    """Trim leading and trailing whitespace from a query; null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(WHITESPACE)), F.lit(""))


def search_key(text: Column) -> Column:
    """Trim and lowercase a query for matching, preserving accents."""
    return F.lower(clean_query(text))


def prefix_regex(pattern: Column) -> Column:
    """Build a prefix-matching regex from ``pattern``, with ``%`` and ``_`` as the only wildcards.

    Each segment between ``%`` signs becomes an atomic group that matches its first occurrence.
    This matches the same strings as ``LIKE`` without catastrophic backtracking on many wildcards.
    """
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^%_]]", r"\\$0")
    segments = F.regexp_replace(F.translate(escaped, "_", "."), "%+", ")(?>.*?")
    return F.concat(F.lit(r"(?s)\A(?>"), segments, F.lit(")"))


def default_if_empty(text: Column, fallback: Column) -> Column:
    """Return ``text``, or ``fallback`` if it is null or empty."""
    return F.when(text != "", text).otherwise(fallback)


def suggestion_label(name: Column, country_code: Column) -> Column:
    """Format an autocomplete suggestion, such as ``Oulu, FI``."""
    return F.concat(name, F.lit(", "), country_code)


def axis_label(city: Column, offset_label: Column) -> Column:
    """The title of a time axis, such as ``Oulu Local Time (UTC+2)``."""
    return F.concat(city, F.lit(" Local Time ("), offset_label, F.lit(")"))


def escape_html(text: Column) -> Column:
    """Escape ``text`` for use in an HTML element or a double-quoted attribute."""
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ('"', "&quot;"),
    ):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text
