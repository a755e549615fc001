"""Exact near-duplicate detection for embeddings, using a pigeonhole join over subspaces."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogrid.llm import linkage
from aerogrid.llm.rows import content_hash
from aerogrid.llm.subspaces import SubspaceGrid
from aerogrid.session import materialize

# Approximate maximum number of vector components per chunk. A task compares two chunks of a cell.
CHUNK_VALUES = 1 << 20

# Target cell size as a fraction of a chunk, so that few cells overflow into a second chunk.
_CELL_FILL = 0.85


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    block_width: int = 16,
    sample_rows: int = 2048,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster vectors by linking all pairs with double-precision cosine similarity >= ``threshold``.

    Vectors are rotated and split into blocks of ``block_width``. Each block is range-joined on a
    grid using its share of the squared distance, and all candidates are verified exactly, so no
    link is missed. The grid is fitted on at most ``sample_rows`` vectors, but all are joined.

    Returns one row per row of ``vectors``: the id, ``n_links`` (the number of other rows directly
    linked to it), ``component_id`` (the minimum id in its connected component) and ``kept``
    (whether that id is its own).

    Vectors that are null, empty, zero or contain a null or non-finite value are never linked, nor
    are vectors of different dimensions. Duplicate rows are linked to each other and get the same
    result. Ids may be null; a cluster with only null ids has a null ``component_id`` and is kept.
    Other columns are ignored, regardless of name. Empty input yields no rows.
    """
    if not -1 <= threshold <= 1 or block_width < 1:
        raise ValueError(
            "the threshold must be a cosine, and a block needs a coordinate"
        )
    vector = F.col(vector_col)
    rows = vectors.select(
        F.col(id_col).alias("id"),
        content_hash(vector).alias("node"),
        vector.alias("vector"),
    ).withColumn("node", F.when(_is_finite_nonzero(F.col("vector")), F.col("node")))
    nodes = materialize(
        rows.filter(F.isnotnull("node"))
        .groupBy("node")
        .agg(
            F.first("vector").alias("vector"),
            F.min("id").alias("least_id"),
            F.count("*").alias("copies"),
        )
    )
    grid = _fit_grid(nodes, threshold, block_width, sample_rows)
    members = nodes.select("node", "vector").mapInArrow(
        grid.members, "node binary, group bigint, weight bigint, visitor boolean"
    )
    links = linkage.compare_in_tiles(
        materialize(members), nodes.drop("least_id"), grid.compare, CHUNK_VALUES
    )
    clusters = linkage.assign_clusters(nodes.drop("vector"), links)
    component_id = F.coalesce("component_id", "id")
    return rows.join(materialize(clusters), "node", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _fit_grid(
    nodes: DataFrame, threshold: float, block_width: int, sample_rows: int
) -> SubspaceGrid:
    """Fit a grid to a sample of the vectors with the most common dimension."""
    dim_counts = nodes.groupBy(F.size("vector").alias("length")).count()
    dim, count = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    sample_nodes = (
        nodes.filter(F.size("vector") == dim).orderBy("node").limit(sample_rows)
    )
    values = (
        sample_nodes.select("vector")
        .toArrow()["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )
    sample = values.astype(np.float64).reshape(-1, dim) if count else np.ones((1, 1))
    target_cells = count * dim / (CHUNK_VALUES * _CELL_FILL)
    return SubspaceGrid(sample, threshold, block_width, target_cells)
