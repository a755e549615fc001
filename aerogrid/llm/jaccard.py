"""Exact Jaccard similarity self-join on word shingles, using pigeonhole filtering of parity sketches.

Matching sets differ in so few shingles that most of their sketch cells are equal. Texts that share
too few cells with the rest of the corpus are pruned early. The rest are prefix filtered: each keeps
just enough of its rarest cells for every matching pair to share one, and is compared with the texts
that have the same cells.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerogrid.llm import linkage
from aerogrid.llm.batching import with_memory_release
from aerogrid.llm.crowds import compare_around_pivots
from aerogrid.llm.parity_sketch import PROFILE_SCHEMA, Sketcher
from aerogrid.llm.rows import (
    ROW_KEY,
    semi_join_keys,
    content_hash,
    unique_column_name,
    anti_join_keys,
)
from aerogrid.llm.shared_keys import find_shared_keys
from aerogrid.llm.words import encode_utf8
from aerogrid.operators.joins import bitmap_prefilter
from aerogrid.session import materialize

# Approximate shingle and text limits per chunk. Each task compares two chunks of a group.
CHUNK_SHINGLES, CHUNK_TEXTS = 1 << 19, 1024

# Radius of a pivot's core, as a multiple of the maximum Jaccard distance of a match. Within 1/2,
# all texts match each other by the triangle inequality. Within 1, they belong to the same cluster.
_ALL_LINKED = Fraction(1, 2)
_CONNECTED = Fraction(1)

_SET_KEY = ["owner", "checksum"]


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on whitespace and ASCII letters are lowercased. Returns one row per input row:
    the id, ``n_shingles``, ``component_id`` (the minimum id in the connected component) and
    ``n_links`` (the number of other rows it matches directly). There are no false negatives.

    A text shorter than a shingle counts as one shingle. Null or blank texts have no shingles and
    no matches, and long texts are never truncated. Rows are compared by text only, so duplicate
    rows match each other, and ids may be duplicated or null. A cluster with only null ids has a
    null ``component_id``. Other columns are ignored regardless of name. Empty input returns an
    empty DataFrame.
    """
    clustered = _assign_clusters(
        docs, Sketcher(shingle_words, threshold), id_col, text_col, _ALL_LINKED
    )
    return clustered.select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per :func:`cluster_by_jaccard` cluster, with all columns unchanged.

    Keeps the row with the minimum id, ordering nulls last and breaking ties by content hash.
    Rows with the same id and text are deduplicated. Rows without words belong to no cluster and
    are all kept.
    """
    clustered = _assign_clusters(
        docs, Sketcher(shingle_words, threshold), id_col, text_col, _CONNECTED
    )
    linked = materialize(
        clustered.filter("n_links > 0").groupBy("component", "id", ROW_KEY).count()
    )
    sort_key = F.struct(F.isnull("id"), "id", ROW_KEY, "count")
    canonical = (
        linked.groupBy("component")
        .agg(F.min(sort_key).alias("first"))
        .select("first.*")
    )
    to_drop = linked.join(canonical.filter("count = 1"), ROW_KEY, "left_anti")
    row_key = content_hash(id_col, text_col)
    retained = anti_join_keys(docs, row_key, to_drop)

    duplicate_keys = materialize(canonical.filter("count > 1").select(ROW_KEY))
    if duplicate_keys.isEmpty():
        return retained
    key_col = unique_column_name(docs, ROW_KEY)
    deduplicated = semi_join_keys(
        docs.withColumn(key_col, row_key), duplicate_keys.toDF(key_col)
    ).dropDuplicates([key_col])
    return retained.union(deduplicated.drop(key_col))


def _assign_clusters(
    docs: DataFrame,
    sketcher: Sketcher,
    id_col: str,
    text_col: str,
    core_radius: Fraction,
) -> DataFrame:
    """Assign each row to a cluster.

    If ``core_radius`` exceeds :data:`_ALL_LINKED`, ``n_links`` only indicates whether a row has
    any matches and is not an exact count.
    """
    texts = docs.select(
        F.col(id_col).alias("id"),
        content_hash(id_col, text_col).alias(ROW_KEY),
        encode_utf8(text_col).alias("text"),
    )
    schema = StructType(
        [*texts.drop("text").schema, *StructType.fromDDL(PROFILE_SCHEMA)]
    )
    profiles = materialize(
        texts.mapInArrow(with_memory_release(sketcher.profiles), schema)
    )
    # Collapse rows with identical shingle sets into one node, identified by their minimum row key.
    shingle_sets = materialize(
        profiles.filter("size > 0")
        .groupBy(*_SET_KEY, "size", "needed")
        .agg(
            F.min(ROW_KEY).alias("node"),
            F.min("id").alias("least_id"),
            F.count("*").alias("copies"),
        )
    )
    cell_count = profiles.agg(F.sum("cells")).first()[0] or 0
    cells = find_shared_keys(texts.select("text"), sketcher.cells, cell_count)
    candidates = materialize(_merge_groups(_build_prefix_groups(cells, shingle_sets)))

    matches = _verify_candidates(candidates, texts, sketcher, core_radius)
    clusters = linkage.assign_clusters(shingle_sets.drop("size", "needed"), matches)
    return profiles.join(clusters, _SET_KEY, "left").select(
        "id",
        ROW_KEY,
        "size",
        "component",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, sketcher: Sketcher, core_radius: Fraction
) -> DataFrame:
    """Verify the ``candidates`` in each group by comparing their full texts."""
    node_texts = texts.select(F.col(ROW_KEY).alias("node"), "text")

    def load_contents(nodes: DataFrame) -> DataFrame:
        filtered_texts = bitmap_prefilter(node_texts, nodes, ["node"]).dropDuplicates(
            ["node"]
        )
        return candidates.drop("size").join(filtered_texts, "node")

    members = candidates.select(
        "node",
        "copies",
        F.explode("groups").alias("group"),
        F.greatest("size", F.lit(CHUNK_SHINGLES // CHUNK_TEXTS)).alias("weight"),
    )
    near_pivot = partial(sketcher.near_pivot, core_radius)
    return compare_around_pivots(
        members, load_contents, near_pivot, sketcher.compare, CHUNK_SHINGLES
    )


def _build_prefix_groups(cells: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Prefix filter each sketch and return the candidate ``group`` of each remaining cell.

    Matching sketches share at least ``needed`` cells, so each can drop ``needed - 1`` as long as
    all use the same global order. High-frequency (``crowded``) cells are dropped first, then the
    rest by ascending minimum owner: owners are hashes, so more frequent cells tend to have a lower
    minimum. Cells with the same minimum owner form one group, and each high-frequency cell forms
    its own.
    """
    is_frequent = F.col("crowded")
    group_counts = cells.groupBy(
        "owner",
        F.col("key").bitwiseAND(1).cast("int").alias("parity"),
        "crowded",
        F.when(is_frequent, F.col("key")).otherwise(F.col("least")).alias("group"),
    ).count()
    prefix_window = Window.partitionBy("owner", "parity").orderBy(
        is_frequent.desc(), "group"
    )
    running_count = F.sum(F.when(is_frequent, 1).otherwise(F.col("count"))).over(
        prefix_window
    )
    return (
        group_counts.repartition("owner")
        .withColumn("so_far", running_count)
        .join(shingle_sets, "owner")
        .filter(F.col("so_far") >= F.col("needed")[F.col("parity")])
        .select("node", "size", "copies", "group")
    )


def _merge_groups(members: DataFrame) -> DataFrame:
    """Drop singleton groups, merge overlapping ones and return the ``groups`` of each node.

    Near duplicates share many groups, and a text is shuffled to each of its groups. Relabelling
    each group with the minimum group id across its members preserves every candidate pair while
    leaving few groups per text.
    """
    by_node = members.groupBy("node", "size", "copies").agg(
        F.collect_set("group").alias("groups")
    )
    members = materialize(by_node).select(
        "node",
        "size",
        "copies",
        F.array_min("groups").alias("lowest"),
        F.explode("groups").alias("group"),
    )
    labels = members.groupBy("group").agg(
        F.min("lowest").alias("name"), F.count("*").alias("held")
    )
    relabelled = members.join(materialize(labels.filter("held > 1")), "group")
    groups = F.sort_array(F.collect_set("name")).alias("groups")
    return relabelled.groupBy("node", "size", "copies").agg(groups)
