"""Skew-resistant joins for hot keys, such as a capital's grid point, that hold many of the rows.

Adaptive execution splits a join partition only when its input is large and neither side was
just aggregated by the same key. Here one side usually is such an aggregate, or the input is
modest and the output hundreds of times larger, so skewed keys are salted explicitly.

Every broadcast hint in the library is set in this module. A table gets one only if it is bounded
by construction, or was measured and found to fit ``spark.sql.autoBroadcastJoinThreshold``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from aerogrid.session import (
    get_broadcast_threshold,
    materialize,
    get_shuffle_partitions,
)

# Fixed size of each value in a broadcast, excluding variable-length string or array content.
_SLOT_BYTES = 8

# Up to this many keys are inlined in an IN filter, which lets a scan skip files and pages.
LISTED_KEYS = 64

# A key with fewer rows than this is never salted.
MIN_SLICE_ROWS = 2_000

_SLICES_PER_PARTITION = 4


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the broadcast size of each row in bytes from its actual values."""
    return _estimate_value_bytes(F.struct("*"), rows.schema) - _SLOT_BYTES


def fits_broadcast(rows: DataFrame, row_count: int = 0) -> bool:
    """Return whether ``rows`` fits within the broadcast threshold.

    A known ``row_count`` is enough if all columns are fixed-width, or if the rows exceed the
    threshold even without their variable-length content. Otherwise a Spark job measures the size.
    """
    threshold = get_broadcast_threshold(rows.sparkSession)
    if row_count * len(rows.columns) * _SLOT_BYTES > threshold:
        return False
    if row_count and all(_is_fixed_width(field.dataType) for field in rows.schema):
        return True
    return (rows.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0) <= threshold


def hint_by_size(rows: DataFrame, row_count: int = 0) -> DataFrame:
    """Add a broadcast hint if :func:`fits_broadcast`, otherwise a sort-merge join hint."""
    return F.broadcast(rows) if fits_broadcast(rows, row_count) else rows.hint("merge")


def bitmap_prefilter(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str], inverse: bool = False
) -> DataFrame:
    """Drop most of the ``rows`` whose join key is not in ``keys_df``, without shuffling them.

    The keys are hashed into a bitmap that always fits the broadcast threshold. There are no false
    negatives; more keys only let more false positives through to the downstream join. With
    ``inverse``, return only the rows that would be dropped.
    """
    max_words = get_broadcast_threshold(rows.sparkSession) // (2 * _SLOT_BYTES)
    if max_words < 1:
        return rows.limit(0) if inverse else rows
    key_hash = F.xxhash64(
        *(F.col(name).cast(rows.schema[name].dataType) for name in on)
    )
    word = F.shiftright(key_hash, 6).bitwiseAND(2 ** (max_words.bit_length() - 1) - 1)
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    is_set = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0)
    # The optimizer would push a later semi or anti join below an inner join, shuffling all rows.
    return rows.join(
        F.broadcast(bitmap), is_set, "left_anti" if inverse else "left_semi"
    )


class Audience:
    """Skew-aware helper for joining rows, such as cities or requests, to facts on the key ``on``.

    Per-key statistics are computed once, on construction. They determine whether the keys or rows
    can be broadcast, and which keys are skewed. Rows of a skewed key are salted by the hash of
    ``id_col``, and the key's facts are replicated for each salt value.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str], id_col: str):
        self.rows = rows
        self.on = list(on)
        self.identity = id_col
        self._width = get_shuffle_partitions(rows.sparkSession)
        sizes = F.count("*").alias("count"), F.sum(estimate_row_bytes(rows)).alias(
            "bytes"
        )
        self._census = materialize(rows.groupBy(*on).agg(*sizes))
        self.keys, self.counts = self._census.select(*on), self._census.select(
            *on, "count"
        )
        key_bytes = _estimate_value_bytes(F.struct(*on), self.keys.schema) - _SLOT_BYTES
        totals = self._census.agg(
            F.count("*"),
            F.sum("count"),
            F.max("count"),
            F.sum("bytes"),
            F.sum(key_bytes),
        ).first()
        self.key_count, self._row_count, self._largest, *sizes = (
            total or 0 for total in totals
        )
        threshold = get_broadcast_threshold(rows.sparkSession)
        self.is_small, self._has_few_keys = (size <= threshold for size in sizes)

    def wanted(self, facts: DataFrame) -> DataFrame:
        """Filter ``facts`` to the audience's join keys without a shuffle.

        If the keys are too large to broadcast, some unmatched facts remain for the later join.
        """
        if not self._has_few_keys:
            return bitmap_prefilter(facts, self.keys, self._shared_with(facts))
        return self._match(facts, "left_semi")

    def per_key(self, facts: DataFrame) -> DataFrame:
        """Inner join ``facts`` to the distinct keys on the subset of key columns they share."""
        return self._match(facts, "inner")

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join the rows to ``facts``, which has a few, possibly large, rows per key.

        The output dominates the cost, so the join uses the session's full shuffle partition count
        instead of one derived from the input size.
        """
        rows, facts, on = self._side_by_side(facts)
        return rows.join(facts.hint("merge"), on, how).drop("_salt")

    def join_by_fact(self, facts: DataFrame) -> DataFrame:
        """Run an inner :meth:`join` where a task emits all matches for one fact before the next."""
        rows, facts, on = self._side_by_side(facts)
        return facts.join(rows.hint("merge"), on).drop("_salt")

    def cogroup(self, facts: DataFrame) -> PandasCogroupedOps:
        """Cogroup the rows with ``facts`` by join key, splitting skewed keys by salt."""
        rows, facts, on = self._side_by_side(facts)
        return rows.groupBy(*on).cogroup(facts.groupBy(*on))

    def multiply(self, facts: DataFrame) -> DataFrame:
        """Run an inner :meth:`join` for keys with hundreds of ``facts`` spread across partitions.

        A small enough audience is broadcast, which avoids shuffling the facts.
        """
        if self.is_small:
            return facts.join(F.broadcast(self.rows), self.on)
        return self.join(facts)

    def in_lanes(self, facts: DataFrame) -> tuple["Audience", DataFrame]:
        """Return this audience and ``facts``, salted to handle skew on the fact side as well.

        Facts of a skewed key are salted with a ``_lane`` column, the key's rows are replicated for
        each salt value, and the salt joins the key. A broadcastable audience needs no salting.
        """
        if self.is_small:
            return self, facts
        with_ids = facts.withColumn(
            "_fact", F.xxhash64(F.spark_partition_id(), *facts.columns)
        )
        fact_audience = Audience(with_ids, self._shared_with(facts), "_fact")
        salted_facts, replicated_rows, on = fact_audience._salted(self.rows, "_lane")
        if "_lane" not in on:
            return self, facts
        audience = Audience(replicated_rows, [*self.on, "_lane"], self.identity)
        return audience, salted_facts.drop("_fact")

    def _side_by_side(self, facts: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
        rows, facts, on = self._salted(facts, "_salt")
        return (
            rows.repartition(self._width, *on),
            facts.repartition(self._width, *on),
            on,
        )

    def _shared_with(self, facts: DataFrame) -> list[str]:
        return [name for name in self.on if name in facts.columns]

    def _match(self, facts: DataFrame, how: str) -> DataFrame:
        on = self._shared_with(facts)
        if self.key_count <= LISTED_KEYS:
            # Collect as strings so that decimals and timestamps round-trip exactly.
            keys = self.keys.select(
                *(F.col(name).cast("string") for name in on)
            ).collect()
            for name in on:
                dtype, values = facts.schema[name].dataType, {
                    key[name] for key in keys
                } - {None}
                facts = facts.where(
                    F.col(name).isin([F.lit(v).cast(dtype) for v in values])
                )
        if self._has_few_keys:
            return facts.join(F.broadcast(self.keys), on, how)
        return bitmap_prefilter(facts, self.keys, on).join(
            self.keys.hint("merge"), on, how
        )

    def _salted(
        self, facts: DataFrame, salt_col: str
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return the rows, facts and join key, with ``salt_col`` added if any key is skewed."""
        bucket_size = max(
            MIN_SLICE_ROWS, self._row_count / (_SLICES_PER_PARTITION * self._width)
        )
        if self._largest <= bucket_size:
            return self.rows, facts, self.on

        # Match keys by hash, which also handles null keys. Fewer than row_count / bucket_size
        # keys can exceed the bucket size, which bounds the broadcast.
        key_hash = F.xxhash64(*self.on)
        hot_keys = (
            self._census.where(F.col("count") > bucket_size)
            .groupBy(key_hash.alias("_key"))
            .agg(F.ceil(F.sum("count") / bucket_size).alias("_slices"))
        )
        num_salts = F.coalesce("_slices", F.lit(1))

        def add_salt(df: DataFrame, value: Column) -> DataFrame:
            joined = df.withColumn("_key", key_hash).join(
                F.broadcast(hot_keys), "_key", "left"
            )
            return joined.withColumn(salt_col, value).drop("_key", "_slices")

        key_casts = {
            name: F.col(name).cast(self.rows.schema[name].dataType) for name in self.on
        }
        return (
            add_salt(self.rows, F.pmod(F.xxhash64(self.identity), num_salts)),
            add_salt(
                facts.withColumns(key_casts),
                F.explode(F.sequence(F.lit(0), num_salts - 1)),
            ),
            [*self.on, salt_col],
        )


def lookup_join(
    rows: DataFrame,
    index: DataFrame,
    on: Sequence[str],
    id_col: str,
    index_rows: int = 0,
    chosen_from: DataFrame | None = None,
) -> DataFrame:
    """Left join ``rows`` to ``index``, a lookup table with one row per key.

    ``index_rows`` is an upper bound on its row count, if known. If the index is expensive to
    compute, pass its source DataFrame as ``chosen_from`` to measure the size of that instead.
    """
    if fits_broadcast(index if chosen_from is None else chosen_from, index_rows):
        return rows.join(F.broadcast(index), list(on), "left")
    return Audience(rows, on, id_col).join(index, "left")


def repartition_evenly(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Spread ``rows`` over all shuffle partitions before work that is expensive for their size.

    Rows with equal ``by`` values are salted with their source partition ID, which unlike a random
    salt is stable across task retries.
    """
    salted = rows.withColumn("_origin", F.spark_partition_id())
    return salted.repartition(
        get_shuffle_partitions(rows.sparkSession), *by, "_origin"
    ).drop("_origin")


def _is_fixed_width(kind: DataType) -> bool:
    return not isinstance(kind, (StringType, BinaryType, ArrayType, StructType))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if _is_fixed_width(kind):
        return F.lit(_SLOT_BYTES)
    if isinstance(kind, StructType):
        data_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        data_bytes = F.aggregate(
            value,
            F.lit(0).cast("bigint"),
            lambda acc, element: acc + _estimate_value_bytes(element, kind.elementType),
        )
    else:
        data_bytes = F.octet_length(value).cast("bigint")
    return F.coalesce(data_bytes, F.lit(0)) + _SLOT_BYTES
