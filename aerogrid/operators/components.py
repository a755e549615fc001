"""Connected components of a graph of any size and diameter."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerogrid.session import materialize

# A task contracts this many Arrow batches of edges at a time, which bounds its memory usage.
_BATCHES_PER_CHUNK = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with its ``component``, ignoring self-loops.

    The label is one of the component's nodes. In each iteration, every task contracts its local
    edges into stars centred on the minimum-hash nodes. A node that belongs to several stars links
    their centres, and those links become the next iteration's edges. Hash ordering shrinks the
    graph by a constant factor regardless of topology. Iteration stops when no edges remain.
    """
    edges = edges.select("a", "b").filter(F.col("a") != F.col("b"))
    leader_mappings = []
    while True:
        nodes = materialize(_aggregate_star_centres(edges))
        leader_mappings.append(nodes.select("node", "leader"))
        next_edges = nodes.select(
            F.col("leader").alias("a"), F.explode("others").alias("b")
        )
        if next_edges.isEmpty():
            break
        edges = next_edges.distinct()

    labels = leader_mappings.pop().withColumnRenamed("leader", "component")
    for mapping in reversed(leader_mappings):
        joined = mapping.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def label_locally(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the lowest node id in their component, in memory."""
    return merge_labels(np.arange(num_nodes), src, dst)


def merge_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the :func:`label_locally` labels after adding more edges. Mutates ``labels``."""
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
    return labels


def _aggregate_star_centres(edges: DataFrame) -> DataFrame:
    """Collect the star centres of each ``node``: the minimum-hash ``leader`` and the ``others``."""
    hashed = edges.select(
        "*", F.xxhash64("a").alias("a_hash"), F.xxhash64("b").alias("b_hash")
    )
    # Sort for determinism, so a retried task produces the same stars as its first attempt.
    sorted_edges = hashed.sortWithinPartitions("a_hash", "b_hash")
    stars = sorted_edges.mapInArrow(
        _contract_to_stars, edges.toDF("node", "centre").schema
    )
    hashed_centres = F.collect_set(
        F.struct(F.xxhash64("centre").alias("hash"), "centre")
    )
    centres = stars.groupBy("node").agg(
        F.sort_array(hashed_centres)["centre"].alias("centres")
    )
    others = F.slice("centres", 2, F.size("centres"))
    return centres.select(
        "node", F.col("centres")[0].alias("leader"), others.alias("others")
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints = pa.concat_arrays([batch[col] for col in "ab" for batch in chunk])
        hashes = pa.concat_arrays(
            [batch[f"{col}_hash"] for col in "ab" for batch in chunk]
        )
        # Dictionary encoding assigns ids by first appearance, so sorting gives ids in hash order.
        order = np.argsort(hashes.to_numpy())
        encoded = endpoints.take(order).dictionary_encode()
        node_ids = np.empty(len(order), np.int64)
        node_ids[order] = encoded.indices.to_numpy()
        labels = label_locally(len(encoded.dictionary), *np.split(node_ids, 2))
        yield pa.record_batch(
            {"node": encoded.dictionary, "centre": encoded.dictionary.take(labels)}
        )
