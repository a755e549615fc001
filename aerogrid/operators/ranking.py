"""Ranks, row numbers and medians that avoid moving a whole table or a skewed key into one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerogrid.operators.joins import hint_by_size, repartition_evenly
from aerogrid.session import create_local_dataframe, materialize

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33

# Adjacent bins of the histogram used for medians differ by about 3 percent.
_BINS_PER_LOG_UNIT = 32


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so a skewed key costs no more than others.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key."""
    return top_n_per_key(df, keys, order_by, 1).drop("position")


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows, with a 1-based ``position`` as the first column."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def assign_ids(df: DataFrame, order_by: str, start: int = 1) -> DataFrame:
    """Add a consecutive ``id`` beginning at ``start``, ordered by a unique column.

    Each task numbers its own range partition; only the partition sizes are collected to the driver.
    The partitions are materialized first, so the ids stay the same if an executor is lost.
    """
    partitioned = df.repartitionByRange(order_by).sortWithinPartitions(order_by)
    local_index = F.monotonically_increasing_id() % _ROWS_PER_PARTITION
    partitioned = materialize(
        partitioned.withColumns({"_range": F.spark_partition_id(), "id": local_index})
    )
    partition_sizes = dict(sorted(partitioned.groupBy("_range").count().collect()))
    first_ids = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=start)
    )
    offsets = create_local_dataframe(
        df.sparkSession, first_ids, "_range int, _first_id bigint"
    )
    with_offsets = partitioned.join(
        hint_by_size(offsets, len(partition_sizes)), "_range"
    )
    return with_offsets.withColumn("id", F.col("_first_id") + F.col("id")).drop(
        "_range", "_first_id"
    )


def add_position_per_key(
    df: DataFrame, keys: Sequence[str], primary_sort: str, secondary_sort: str
) -> DataFrame:
    """Add a 1-based ``position`` within each key, ordered by ``primary_sort``, then ``secondary_sort``.

    Other input columns are dropped. Rows for each ``primary_sort`` value are numbered separately,
    then offset by the row count of the preceding values. Duplicates within an input partition are
    pre-aggregated into one row with a count for the shuffle, and exploded again at the end.
    """
    group_keys = [*keys, primary_sort]
    with_partition_id = df.withColumn("origin", F.spark_partition_id())
    counts = materialize(
        with_partition_id.groupBy(*group_keys, secondary_sort, "origin").agg(
            F.count("*").alias("copies")
        )
    )

    def count_preceding_rows(partition_by: Sequence[str], *order_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.sum("copies").over(window) - F.col("copies")

    group_sizes = counts.groupBy(*group_keys).agg(F.sum("copies").alias("copies"))
    offsets = group_sizes.select(
        *group_keys, count_preceding_rows(keys, primary_sort).alias("offset")
    )
    with_offsets = counts.join(offsets.hint("merge"), group_keys).withColumn(
        "offset",
        F.col("offset") + count_preceding_rows(group_keys, secondary_sort, "origin"),
    )
    positions = F.sequence(F.col("offset") + 1, F.col("offset") + F.col("copies"))
    position = F.explode(positions.cast("array<int>")).alias("position")
    return repartition_evenly(with_offsets, [*keys, "offset"]).select(
        *group_keys, secondary_sort, position
    )


def compute_weighted_summary(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute count, mean, exact median and peak per key, with ``weight_col`` as frequency weights.

    Values are first counted in narrow logarithmic bins. Only the one or two bins that contain the
    median are then sorted, never a key's whole distribution.
    """
    signed_log = F.signum(value_col) * F.log1p(F.abs(value_col))
    value_counts = materialize(
        df.groupBy(*keys, value_col)
        .agg(F.sum(weight_col).alias("samples"))
        .withColumn("bin", F.floor(signed_log * _BINS_PER_LOG_UNIT))
    )
    bins = value_counts.groupBy(*keys, "bin").agg(
        F.sum("samples").alias("in_bin"),
        F.sum(F.col(value_col) * F.col("samples")).alias("total"),
        F.max(value_col).alias("peak"),
    )
    key_window = Window.partitionBy(*keys)
    bins = bins.withColumns(
        {
            "sample_count": F.sum("in_bin").over(key_window),
            "total": F.sum("total").over(key_window),
            "peak": F.max("peak").over(key_window),
            "below": F.sum("in_bin").over(key_window.orderBy("bin")) - F.col("in_bin"),
        }
    )

    def contains_median(count_col: str) -> Column:
        """Check whether the ``count_col`` samples after the first ``below`` include a middle sample."""
        cumulative_count = F.col("below") + F.col(count_col)
        return F.col("sample_count").between(2 * F.col("below"), 2 * cumulative_count)

    bin_window = Window.partitionBy(*keys, "bin").orderBy(value_col)
    median_rows = (
        value_counts.join(bins.filter(contains_median("in_bin")), [*keys, "bin"])
        .withColumn(
            "below",
            F.col("below") + F.sum("samples").over(bin_window) - F.col("samples"),
        )
        .filter(contains_median("samples"))
    )
    return median_rows.groupBy(*keys).agg(
        F.max("sample_count").alias("sample_count"),
        F.max(F.col("total") / F.col("sample_count")).alias("mean_value"),
        F.avg(value_col).alias("median_value"),
        F.max("peak").alias("peak"),
    )
