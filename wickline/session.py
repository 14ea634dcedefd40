"""Spark session setup and accessors for the library's configuration."""

import math
import tempfile

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF = "spark.checkpoint.dir"
GROUP_ROWS_CONF = "spark.wickline.groupRows"
BROADCAST_BYTES_CONF = "spark.wickline.broadcastBytes"
SYMBOL_BUCKETS_CONF = "spark.wickline.symbolBuckets"

# Chunks overlap by a few thousand bars, so much smaller chunks would mostly do redundant work.
_MIN_CHUNK_ROWS = 32_768
_MIN_TASK_ROWS = 8_000
_TARGET_TASK_ROWS = 400_000
_MAX_TASKS = 200_000


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for the jobs. They also run on any other session, regardless of time zone or ANSI mode."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Unlike the default encoding, this one has statistics, which let readers skip files outside a time range.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Each window frame generates a few classes. Classes evicted from this cache need JIT warm-up again.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every column costs several calls to the JVM.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("wickline").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a task may hold. Larger groups are split."""
    return int(spark.conf.get(GROUP_ROWS_CONF, str(128 * 1024)))


def compute_chunk_size(spark: SparkSession, row_count: int) -> int:
    """Return the bars per chunk, excluding overlap: ``get_max_group_rows``, or fewer if that would leave cores idle."""
    rows_per_task = row_count // (2 * spark.sparkContext.defaultParallelism)
    return min(get_max_group_rows(spark), max(_MIN_CHUNK_ROWS, rows_per_task))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes for broadcasting a lookup table. Larger tables are shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(64 * 1024 * 1024)))


def get_symbol_bucket_count(spark: SparkSession) -> int:
    """Return the number of symbol hash buckets for a new table that supports upserts."""
    return int(spark.conf.get(SYMBOL_BUCKETS_CONF, "8"))


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for a sort: enough to use all cores and sort in memory, but fewer for small inputs."""
    tasks_to_fill_cores = min(
        4 * spark.sparkContext.defaultParallelism, row_count // _MIN_TASK_ROWS
    )
    return min(
        max(1, tasks_to_fill_cores, math.ceil(row_count / _TARGET_TASK_ROWS)),
        _MAX_TASKS,
    )


def ensure_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition input that is expensive to parse if its files are too few or too small to use all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *partition_cols)
        if df.rdd.getNumPartitions() < cores
        else df
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may fall back to a temporary directory."""
    context = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF, None) or context.getCheckpointDir()
    if not shared_dir:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_DIR_CONF} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="wickline-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")
