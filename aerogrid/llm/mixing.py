"""Mixing a corpus to target weights over a tree of domains, languages and sources, natively.

Only token counts are shuffled. Each leaf of the tree ends up with a number of whole epochs and a
cut-off in the seeded order of its last one, and those are applied to the documents where they lie.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerogrid.llm.rows import ROW_KEY, join_findings, content_hash, unique_column_name
from aerogrid.operators.joins import hint_by_size
from aerogrid.session import materialize


class MixLevel(NamedTuple):
    """A level of the tree: the ``column`` that names its nodes, and their weights among siblings.

    A node that ``weights`` does not list, such as that of null, has the ``default`` weight.
    """

    column: str
    weights: Mapping[str, float] = {}
    default: float = 1.0


def word_count(text: Column | str) -> Column:
    """The words between white space, a measure of tokens that needs no tokenizer."""
    return F.regexp_count(text, F.lit(r"\S+"))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[MixLevel],
    budget: int | None = None,
    max_epochs: int = 4,
    seed: int = 0,
    tokens: Column | None = None,
    id_col: str = "doc_id",
) -> DataFrame:
    """``docs``, once for each ``epoch`` that takes them, in a mix of ``budget`` tokens.

    The budget, by default the size of the corpus, is divided by weight at each of the ``levels``.
    No leaf is read more than ``max_epochs`` times. What a node cannot supply goes to its siblings,
    and only if they are all exhausted to the siblings of its ancestors. A leaf then takes the
    beginning of its stream of epochs, each shuffled by ``seed``, up to and including the document
    that reaches its share. Adds ``epoch``, from 0, ``n_tokens``, counted by ``tokens`` or else as
    the words of ``text``, and ``leaf_budget``; these replace columns of the same names.

    Null is a node like any other. A document without tokens, such as a null or empty text, is never
    taken, and a long one is never cut. Rows of a leaf that have the same id, null included, and
    the same length are taken together. Other columns are left as they are. No rows give no rows.
    """
    if not levels or max_epochs < 1 or (budget or 0) < 0:
        raise ValueError(
            "a mix needs a level, an epoch and a budget that is not negative"
        )
    if any(
        weight < 0
        for level in levels
        for weight in (level.default, *level.weights.values())
    ):
        raise ValueError("weights must not be negative")
    n_tokens = (word_count("text") if tokens is None else tokens).cast("bigint")
    path = F.array(*(F.col(level.column).cast("string") for level in levels))
    sizes = materialize(
        docs.select(
            path.alias("path"),
            F.xxhash64(id_col).alias("id"),
            n_tokens.alias("n_tokens"),
        )
    ).filter("n_tokens > 0")
    leaves = materialize(
        sizes.groupBy("path").agg(
            F.sum("n_tokens").alias("supply"), F.count("*").alias("docs")
        )
    )
    corpus_tokens, most_docs = leaves.agg(F.sum("supply"), F.max("docs")).first()
    total = (corpus_tokens or 0) if budget is None else budget
    budgets = materialize(allocate_leaf_budgets(leaves, levels, total, max_epochs))
    plans = _plan_leaf_epochs(sizes, budgets, seed, most_docs or 1)

    plan = unique_column_name(docs, "plan")
    size = unique_column_name(docs, "size")
    found = plans.select(ROW_KEY, F.struct("budget", "epochs", "cut_off").alias(plan))
    planned = join_findings(docs.withColumn(size, n_tokens), _leaf_key(path), found)
    epochs = F.col(plan)["epochs"]
    in_last = (
        _sampling_rank(seed, epochs, F.xxhash64(id_col), F.col(size))
        <= F.col(plan)["cut_off"]
    )
    last = F.when(in_last, epochs).otherwise(epochs - 1).cast("int")
    taken = F.when((F.col(size) > 0) & (last >= 0), F.sequence(F.lit(0), last))
    return (
        planned.withColumn("epoch", F.explode(taken))
        .withColumns({"n_tokens": F.col(size), "leaf_budget": F.col(plan)["budget"]})
        .drop(plan, size)
    )


def allocate_leaf_budgets(
    leaves: DataFrame, levels: Sequence[MixLevel], budget: int, max_epochs: int
) -> DataFrame:
    """``leaves``, each a ``path`` with its ``supply`` of tokens, with their share of ``budget``.

    Shares are whole tokens, and add up to the budget or to all that the weighted leaves can give.
    """
    is_weighted = F.least(
        F.lit(True), *(_weight(levels, at) > 0 for at in range(len(levels)))
    )
    capacity = F.sum(F.col("supply") * max_epochs).alias("capacity")
    parents = None
    for depth in range(len(levels)):
        nodes = (
            leaves.filter(is_weighted)
            .groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg(capacity, F.sum("supply").alias("supply"))
            .withColumns(
                {"parent": F.slice("path", 1, depth), "weight": _weight(levels, depth)}
            )
        )
        if parents is None:
            nodes = nodes.withColumn("to_share", F.lit(budget))
        else:
            shares = parents.select("path", "budget").toDF("parent", "to_share")
            nodes = nodes.join(shares, "parent")
        parents = _allocate_sibling_budgets(nodes)
    return parents


def _weight(levels: Sequence[MixLevel], depth: int) -> Column:
    level = levels[depth]
    pairs = (
        F.lit(x)
        for name, weight in level.weights.items()
        for x in (name, float(weight))
    )
    listed = F.create_map(*pairs).cast("map<string, double>")
    return F.coalesce(
        F.try_element_at(listed, F.col("path")[depth]), F.lit(float(level.default))
    )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Give siblings the same tokens per weight, as far as each one's ``capacity`` goes.

    Suppose that the siblings which fill up first, up to any one of them, are full, and spread the
    rest over the others. The highest rate that this gives is the true one.
    """
    capacity = F.col("capacity")
    weight = F.col("weight")
    siblings = Window.partitionBy("parent")
    so_far = siblings.orderBy(capacity / weight, "path").rowsBetween(
        Window.unboundedPreceding, 0
    )
    tokens_left = F.col("to_share") - F.sum(capacity).over(so_far) + capacity
    weight_left = F.sum(weight).over(siblings) - F.sum(weight).over(so_far) + weight
    share = F.least(capacity, F.max("rate").over(siblings) * weight)
    # Rounding the running total keeps the sum of the whole-token shares exact.
    total = F.sum("share").over(so_far)
    return (
        nodes.withColumn("rate", tokens_left / F.greatest(weight_left, weight))
        .withColumn("share", share.cast("decimal(27, 9)"))
        .withColumn(
            "budget", (F.round(total) - F.round(total - F.col("share"))).cast("bigint")
        )
        .select("path", "supply", "budget")
    )


def _plan_leaf_epochs(
    sizes: DataFrame, budgets: DataFrame, seed: int, most_docs: int
) -> DataFrame:
    """Each leaf's whole ``epochs``, and the rank at which its last, partial epoch is ``cut_off``.

    The running total of tokens is first taken over ranges of ranks, and then over the one range
    in which it crosses the budget. So a task sees about the square root of a leaf's documents.
    """
    plans = budgets.select(
        _leaf_key(F.col("path")).alias(ROW_KEY),
        "budget",
        F.expr("budget div supply").alias("epochs"),
        (F.col("budget") % F.col("supply")).alias("wanted"),
    )
    ranked = (
        sizes.withColumn(ROW_KEY, _leaf_key(F.col("path")))
        .join(hint_by_size(plans), ROW_KEY)
        .withColumn(
            "rank",
            _sampling_rank(seed, F.col("epochs"), F.col("id"), F.col("n_tokens")),
        )
        .withColumn(
            "range", F.shiftright("rank", 63 - math.ceil(math.log2(most_docs) / 2))
        )
    )
    ranges = materialize(_find_cutoff(ranked, "range"))
    in_range = ranked.drop("wanted").join(hint_by_size(ranges), [ROW_KEY, "range"])
    cut_offs = _find_cutoff(in_range, "rank").select(
        ROW_KEY, F.col("rank").alias("cut_off")
    )
    return plans.join(cut_offs, ROW_KEY, "left")


def _find_cutoff(ranked: DataFrame, order: str) -> DataFrame:
    """Per leaf, the ``order`` at which the tokens reach ``wanted``, and what is wanted of it."""
    totals = ranked.groupBy(ROW_KEY, "wanted", order).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    before = F.sum("n_tokens").over(Window.partitionBy(ROW_KEY).orderBy(order)) - F.col(
        "n_tokens"
    )
    still = totals.withColumn("wanted", F.col("wanted") - before)
    return still.filter("wanted BETWEEN 1 AND n_tokens").select(
        ROW_KEY, order, "wanted"
    )


def _leaf_key(path: Column) -> Column:
    """A hash skips nulls, so the path is hashed as JSON, in which they keep their places."""
    return content_hash(F.to_json(path))


def _sampling_rank(
    seed: int, epoch: Column, id_hash: Column, n_tokens: Column
) -> Column:
    return F.xxhash64(F.lit(seed), epoch, id_hash, n_tokens)
