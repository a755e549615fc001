"""Synthetic corpus generators and shared test helpers."""

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerogrid.session import create_local_dataframe

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "id row_key ROW_KEY_ key keys owner node size count group component component_id n_links "
    "n_words spans secrets plan path rank verdict kept score rejected doc value start end"
).split()

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def create_dataframe(
    spark: SparkSession, rows: list, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return create_local_dataframe(spark, rows, schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, "a.b")}
    )


def generate_words(seed: int, num_words: int, vocab_size: int = 5000) -> list[str]:
    rng = Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of ``words`` with random insertions, deletions and replacements."""
    rng, words = Random(seed), list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [
            f"e{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return words


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold_case(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def find_connected_components(ids: list, is_linked) -> list[tuple]:
    """Return (minimum ID in component, link count) for each row by comparing all pairs."""
    nodes = range(len(ids))
    neighbors = [{b for b in nodes if a != b and is_linked(a, b)} for a in nodes]
    results = []
    for node in nodes:
        visited, frontier = set(), {node}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[other] for other in frontier)) - visited
        min_id = min(
            (ids[other] for other in visited if ids[other] is not None), default=None
        )
        results.append((min_id, len(neighbors[node])))
    return results
