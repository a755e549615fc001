"""Co-locate rows by key and by output partition in a single shuffle.

Most archive keys occur only once per input partition, so map-side aggregation would hold nearly
every row in memory for little benefit. Instead, rows are counted first and then distributed
across as many tasks as they need.
"""

import math
from collections.abc import Callable, Collection, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerogrid.operators.joins import hint_by_size
from aerogrid.session import ROWS_PER_TASK, create_local_dataframe

# A task sorts this many forecast rows in about 70 MB of memory, and writes them to one file.
ROWS_PER_WRITER = 500_000

# A window over the repartitioned rows needs no extra shuffle if its keys include this column.
TASK_COL = "_task"

# Rows are counted per hash bucket, which keeps the aggregation small at any key cardinality.
_BUCKETS_PER_PART = 1024


def repartition_by_part(
    rows: DataFrame,
    part: Column,
    keys: Sequence[str],
    combiner: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Shuffle ``rows`` so each :data:`TASK_COL` holds complete key groups of a single ``part``.

    ``keys`` must determine the output partition ``part``. Rows that differ only in the last key
    are co-located, since adjacent rows compress well. Rows in skewed buckets, which would cause
    stragglers, are first pre-aggregated by ``combiner`` and then distributed by the full key.
    ``combiner`` must leave few rows per key.
    """
    key_hash = F.xxhash64(*keys[:-1])
    bucket = F.xxhash64(part, F.pmod(key_hash, F.lit(_BUCKETS_PER_PART)))
    sizes, skewed_buckets = _census(rows, F.xxhash64(part), bucket)
    if skewed_buckets:
        is_skewed = bucket.isin(skewed_buckets)
        rows = rows.filter(~is_skewed).unionByName(combiner(rows.filter(is_skewed)))
        key_hash = F.when(is_skewed, F.xxhash64(*keys)).otherwise(key_hash)

    task_counts = _allocate_tasks(rows.sparkSession, sizes.values())
    task_ranges = zip(sizes, accumulate(task_counts, initial=0), task_counts)
    tasks = create_local_dataframe(
        rows.sparkSession, task_ranges, "_part bigint, _first int, _count int"
    )
    # Join on the hash of the partition value so that a null partition also matches.
    joined = rows.join(
        hint_by_size(tasks, len(task_counts)),
        F.xxhash64(part) == tasks["_part"],
        "left",
    )
    task_id = F.col("_first") + F.pmod(key_hash, "_count").cast("int")
    return joined.select(*rows.columns, task_id.alias(TASK_COL)).repartitionById(
        sum(task_counts) or 1, TASK_COL
    )


def _census(
    rows: DataFrame, part: Column, bucket: Column
) -> tuple[dict[int, int], list[int]]:
    """Return the row count of each output partition and the list of skewed buckets."""
    bucket_counts = rows.groupBy(part.alias("part"), bucket.alias("bucket")).count()
    avg_bucket_size = (
        F.sum("count").over(Window.partitionBy("part")) / _BUCKETS_PER_PART
    )
    is_skewed = F.col("count") > 2 * avg_bucket_size + ROWS_PER_WRITER / 4
    stats = (
        bucket_counts.withColumn("crowded", F.when(is_skewed, F.col("bucket")))
        .groupBy("part")
        .agg(F.sum("count").alias("size"), F.collect_list("crowded").alias("crowded"))
        .collect()
    )
    return {row.part: row.size for row in stats}, [
        key for row in stats for key in row.crowded
    ]


def _allocate_tasks(spark: SparkSession, sizes: Collection[int]) -> list[int]:
    """Return the number of tasks for each output partition, given the row counts in ``sizes``.

    Up to the bypass merge threshold, Spark streams rows to shuffle files. Above it, each map task
    buffers all its rows and may spill. Task size therefore grows up to ``ROWS_PER_TASK`` before
    the task count is allowed to exceed the threshold.
    """
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    required_task_size = sum(sizes) / max(bypass_threshold - len(sizes), 1)
    task_size = min(max(required_task_size, ROWS_PER_WRITER), ROWS_PER_TASK)
    return [math.ceil(size / task_size) for size in sizes]
