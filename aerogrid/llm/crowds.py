"""Link near-duplicates in skewed groups without an all-pairs comparison.

Each member of a skewed group is compared with one pivot. Members close to the pivot form a core
whose pairs are all known to be linked, so only members outside it need comparing with the rest.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerogrid.llm.linkage import Comparison, compare_in_tiles
from aerogrid.operators.joins import hint_by_size
from aerogrid.session import materialize

# For groups of up to this many chunks, the pivot pass costs more than it saves.
_SKEW_THRESHOLD_CHUNKS = 2


def compare_around_pivots(
    members: DataFrame,
    fetch_contents: Callable[[DataFrame], DataFrame],
    compare_to_pivot: Comparison,
    compare: Comparison,
    chunk_weight: int,
) -> DataFrame:
    """Compute the same result as :func:`.compare_in_tiles` at a cost linear in the core size.

    ``members`` has ``node``, ``group``, ``weight`` and ``copies`` columns. ``fetch_contents`` takes
    a subset of the members and returns the contents of at least those nodes. ``compare_to_pivot``
    yields the links between a tile's first row and the rows that belong in its core. All members
    of a core are counted as linked to each other.
    """
    pivots = materialize(_select_pivots(members, chunk_weight))
    if pivots.isEmpty():
        all_members = members.withColumn("visitor", F.lit(False))
        return compare_in_tiles(
            all_members, fetch_contents(members), compare, chunk_weight
        )

    skewed = members.join(hint_by_size(pivots), "group")
    pivot_input = skewed.withColumn("visitor", F.col("node") != F.col("pivot"))
    links = compare_in_tiles(
        pivot_input, fetch_contents(skewed), compare_to_pivot, chunk_weight
    )
    node_cores = links.groupBy("node").agg(F.min("root").alias("core"))
    skewed = materialize(
        skewed.select("node", "group", "copies").join(node_cores, "node", "left")
    )
    cores = materialize(skewed.select("node", "core", "copies").dropna().distinct())

    unresolved = materialize(_get_unresolved_members(members, skewed, cores))
    contents = fetch_contents(unresolved).join(cores.drop("copies"), "node", "left")
    contents = contents.withColumn("core", F.coalesce("core", "node"))
    cross_core_links = compare_in_tiles(
        unresolved, contents, partial(_compare_across_cores, compare), chunk_weight
    )
    return cross_core_links.unionByName(_link_within_cores(cores))


def _select_pivots(members: DataFrame, chunk_weight: int) -> DataFrame:
    """Select each skewed group's most duplicated member, often the original, as its ``pivot``."""
    groups = members.groupBy("group").agg(
        F.sum(F.least("weight", F.lit(chunk_weight))).alias("weight"),
        F.max(F.struct("copies", "node"))["node"].alias("pivot"),
    )
    return groups.filter(F.col("weight") > _SKEW_THRESHOLD_CHUNKS * chunk_weight).drop(
        "weight"
    )


def _get_unresolved_members(
    members: DataFrame, skewed: DataFrame, cores: DataFrame
) -> DataFrame:
    """Return the members of groups that are not covered by a single core.

    Members of a skewed group's largest core are flagged as ``visitor``, so they are not compared
    with each other.
    """
    sizes = skewed.groupBy("group", "core").count()
    largest_core = F.max(F.when(F.isnotnull("core"), F.struct("count", "core")))["core"]
    groups = sizes.groupBy("group").agg(
        largest_core.alias("largest"), F.count("*").alias("parts")
    )
    return (
        members.join(cores.drop("copies"), "node", "left")
        .join(hint_by_size(materialize(groups)), "group", "left")
        .withColumn("visitor", (F.col("core") == F.col("largest")).eqNullSafe(True))
        .filter("NOT visitor OR parts > 1")
        .select("node", "group", "weight", "visitor")
    )


def _link_within_cores(cores: DataFrame) -> DataFrame:
    totals = materialize(cores.groupBy("core").agg(F.sum("copies").alias("total")))
    return cores.join(hint_by_size(totals), "core").select(
        "node",
        F.col("core").alias("root"),
        (F.col("total") - F.col("copies")).alias("links"),
    )


def _compare_across_cores(
    compare: Comparison, tile: pa.Table, first: range, second: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    core_ids = tile["core"].combine_chunks().dictionary_encode().indices.to_numpy()
    for a, b in compare(tile, first, second):
        is_cross_core = core_ids[a] != core_ids[b]
        yield a[is_cross_core], b[is_cross_core]
