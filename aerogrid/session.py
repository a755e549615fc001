"""Helpers for the Spark session and the shared folder that stores intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A task sorts this many forecast rows in about 250 MB of memory.
ROWS_PER_TASK = 2_000_000

# Performance and cleanup settings only; they never affect results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Forecast rows compress to about three bytes, so even a small file or shuffle is worth
    # splitting across cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Without this cap, listing a batch of input files launches one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for these jobs, or return the one already running."""
    builder = SparkSession.builder.appName("aerogrid")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**SESSION_SETTINGS, **(config_overrides or {})}
    ).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode (tasks run in the driver JVM), as in tests."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="aerogrid-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_folder_path(parent: str, label: str) -> str:
    """Return a path under ``parent`` that is unique across previous and concurrent runs."""
    return f"{parent}/{label}-{uuid.uuid4().hex}"


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for a job with no explicit output folder."""
    return unique_folder_path(get_shared_folder(spark), label)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, with a minimum of one per core."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the smallest multiple of the core count averaging under :data:`ROWS_PER_TASK` rows."""
    cores = spark.sparkContext.defaultParallelism
    return cores * (row_count // (cores * ROWS_PER_TASK) + 1)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the automatic broadcast join threshold in bytes; negative means disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of control data whose size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
