"""Write Parquet optimized for data skipping and report file statistics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerogrid.session import create_local_dataframe

FILE_STATS_SCHEMA = (
    "folder string, file_count bigint, total_mib double, mean_kib double"
)

# Partition column used in the folder names of partitioned tables.
PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class Layout:
    """A table's schema and physical layout, which speeds up lookups in place of indexes.

    Rows are partitioned into folders by the SQL expression ``part_by``. They are shuffled on it
    first, unless ``arrive_in_parts`` marks the input as already partitioned. Sorting by the
    ``cluster_by`` expressions gives each file and page a narrow min/max range, and
    ``bloom_filters`` let equality lookups on other columns skip row groups.
    """

    schema: str
    part_by: str | None = None
    arrive_in_parts: bool = False
    cluster_by: tuple[str, ...] = ()
    bloom_filters: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


def sort_with_salt(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sort ``df`` globally in ascending order, salting to spread skewed keys across partitions.

    The salt is the source partition ID, which unlike a random number stays the same when a task
    is retried.
    """
    salted = df.withColumn("_origin", F.spark_partition_id())
    return (
        salted.repartitionByRange(*keys, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*keys)
    )


def write_with_layout(df: DataFrame, path: str, layout: Layout) -> None:
    """Write ``df`` to a new Parquet folder using the columns and settings in ``layout``."""
    partition_cols = (
        {PARTITION_COLUMN: F.expr(layout.part_by)} if layout.part_by else {}
    )
    df = df.withColumns(partition_cols).select(*layout.columns, *partition_cols)
    if layout.cluster_by:
        df = sort_with_salt(df, [*partition_cols, *map(F.expr, layout.cluster_by)])
    elif partition_cols and not layout.arrive_in_parts:
        # Rebalance to split large partitions across tasks and avoid many tiny files in small ones.
        df = df.hint("rebalance", PARTITION_COLUMN)
    writer = df.write.partitionBy(*partition_cols).option("compression", "zstd")
    for column in layout.bloom_filters:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", True)
    writer.option("parquet.bloom.filter.adaptive.enabled", True).parquet(path)


def get_file_stats(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Return the count and size of the Parquet files per folder without reading their contents."""
    if not folders:
        return create_local_dataframe(spark, [], FILE_STATS_SCHEMA)
    files = spark.read.format("binaryFile").load(
        list(folders), pathGlobFilter="*.parquet"
    )
    return files.groupBy(F.regexp_replace("path", "/[^/]*$", "").alias("folder")).agg(
        F.count("*").alias("file_count"),
        (F.sum("length") / 2**20).alias("total_mib"),
        (F.avg("length") / 2**10).alias("mean_kib"),
    )
