"""Cluster near duplicates from candidate groups without materializing pairs.

Groups of any size are split into chunks that fit in memory. Each pair of chunks forms a tile that
is compared by one task. A tile emits one row per matched member, regardless of match density.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerogrid.llm.batching import with_memory_release
from aerogrid.operators.components import connected_components, merge_labels
from aerogrid.operators.joins import hint_by_size
from aerogrid.session import materialize, get_shuffle_partitions

# Takes a tile and the row ranges of its two chunks, which may be the same. Yields batches of
# matching index pairs, each pairing a row of the first chunk with a later row of the second.
Comparison = Callable[[pa.Table, range, range], Iterator[tuple[np.ndarray, np.ndarray]]]

_TILE_KEY = ("group", "first_chunk", "second_chunk")
_TILES_PER_BATCH = 64


def compare_in_tiles(
    members: DataFrame, contents: DataFrame, compare: Comparison, chunk_weight: int
) -> DataFrame:
    """Compare the ``members`` of each ``group``, returning ``node``, ``root`` and ``links``.

    Each member has a binary ``node`` id and a ``weight``. Weights total about ``chunk_weight`` per
    chunk. Members flagged ``visitor`` are probe-only: they are compared with the group's other
    members, but not with each other. ``contents`` has one row per node, with its ``copies`` count
    and the columns that ``compare`` reads.

    Returns one row per node for each tile where it has matches. Nodes sharing a root are connected.
    """
    weight = F.least("weight", F.lit(chunk_weight)) / chunk_weight
    chunk_counts = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(~F.col("visitor"), weight))).alias("homes"),
        F.ceil(F.sum(F.when(F.col("visitor"), weight).otherwise(0))).alias("visits"),
        F.count("*").alias("size"),
    )
    chunk_counts = materialize(
        chunk_counts.filter("homes > 0 AND size > 1").drop("size")
    )
    n_build_chunks = F.col("homes")
    n_probe_chunks = F.col("visits")
    member_hash = F.xxhash64("node", "group")
    chunk_id = F.when(
        F.col("visitor"), n_build_chunks + F.pmod(member_hash, n_probe_chunks)
    ).otherwise(F.pmod(member_hash, n_build_chunks))
    n_tiles = F.when(F.col("visitor"), n_build_chunks).otherwise(
        n_build_chunks + n_probe_chunks
    )
    replicated = members.join(hint_by_size(chunk_counts), "group").select(
        "node",
        "group",
        chunk_id.alias("chunk"),
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("partner"),
    )
    tiles = (
        replicated.withColumn("first_chunk", F.least("chunk", "partner"))
        .withColumn("second_chunk", F.greatest("chunk", "partner"))
        .drop("partner")
        .join(contents.hint("merge"), "node")
        .repartition(get_shuffle_partitions(members.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "chunk", "node")
    )
    link_partition = with_memory_release(partial(_link_tiles, compare))
    return tiles.mapInArrow(link_partition, "node binary, root binary, links bigint")


def assign_clusters(nodes: DataFrame, matches: DataFrame) -> DataFrame:
    """Assign ``nodes`` to connected components using the output of :func:`compare_in_tiles`.

    Each node needs its row count (``copies``) and minimum row id (``least_id``). Adds
    ``component``, ``component_id`` (the minimum id in the component) and ``n_links`` (the number
    of other rows that each of the node's rows matches directly).
    """
    matches = materialize(matches)
    edges = matches.select(F.col("node").alias("a"), F.col("root").alias("b"))
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = materialize(
        nodes.join(link_counts, "node", "left")
        .join(connected_components(edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
    )
    by_component = labelled.filter(F.isnotnull("links")).groupBy("component")
    component_ids = materialize(
        by_component.agg(F.min("least_id").alias("component_id"))
    )
    return (
        labelled.join(hint_by_size(component_ids), "component", "left")
        .withColumn("component_id", F.coalesce("component_id", "least_id"))
        .drop("links")
    )


def _link_tiles(
    compare: Comparison, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiles = (
        pa.Table.from_batches([batch for _, batch in keyed_batches])
        for _, keyed_batches in groupby(
            _split_by_tile(batches), key=lambda pair: pair[0]
        )
    )
    for results in batched(
        (_link_tile(compare, tile) for tile in tiles), _TILES_PER_BATCH
    ):
        yield pa.concat_batches(results)


def _split_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches at tile boundaries, yielding each slice with its tile key."""
    for batch in filter(len, batches):
        tile_keys = np.column_stack(
            [batch[key_col].to_numpy() for key_col in _TILE_KEY]
        )
        boundaries = np.flatnonzero((tile_keys[1:] != tile_keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield tuple(tile_keys[start]), batch.slice(start, end - start)


def _link_tile(compare: Comparison, tile: pa.Table) -> pa.RecordBatch:
    chunk_ids = tile["chunk"].to_numpy()
    copies = tile["copies"].to_numpy()
    left_rows = range(
        np.searchsorted(chunk_ids, tile["first_chunk"][0].as_py(), side="right")
    )
    right_rows = range(
        np.searchsorted(chunk_ids, tile["second_chunk"][0].as_py()), len(tile)
    )
    roots = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    for a, b in (
        compare(tile, left_rows, right_rows) if left_rows and right_rows else ()
    ):
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        roots = merge_labels(roots, a, b)
    linked = np.flatnonzero(link_counts)
    nodes = tile["node"].combine_chunks()
    return pa.record_batch(
        {
            "node": nodes.take(linked),
            "root": nodes.take(roots[linked]),
            "links": link_counts[linked],
        }
    )
