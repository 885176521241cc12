"""Size-based partitioning and broadcast heuristics. None of them triggers a Spark job."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Spark pads part file numbers to five digits; beyond that, names no longer sort in order.
MAX_PART_FILES = 100_000
# A compressed size, like the plan estimates; in memory this is close to Spark's own 1 MB target.
SMALLEST_TASK_BYTES = 128 * 1024
MAX_TASK_BYTES = 256 * 1024 * 1024
# Using more tasks than cores only helps if each task is this many times the minimum size.
_WAITING_TASK_FACTOR = 64
# Spark's minimum split size for file scans.
_MIN_SCAN_BYTES = 4 * 1024 * 1024
# The optimizer's default estimate for a source without size statistics.
_UNKNOWN_BYTES = 2**63 - 1


def get_plan_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which ignores reduction by filters or aggregation."""
    return _estimate_plan_bytes(_get_optimized_plan(df))


def estimate_size_bytes(df: DataFrame) -> int | None:
    """Return the optimizer's size estimate, capped at the total input size.

    The cap is needed because Spark estimates a join as the product of its input sizes. Returns
    ``None`` for streaming DataFrames and sources without size statistics.
    """
    if df.isStreaming:
        return None
    plan = _get_optimized_plan(df)
    leaves = plan.collectLeaves()
    input_bytes = sum(
        _estimate_plan_bytes(leaves.apply(i)) for i in range(leaves.size())
    )
    return (
        min(input_bytes, _estimate_plan_bytes(plan))
        if input_bytes < _UNKNOWN_BYTES
        else None
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return get_plan_size_bytes(df) <= threshold


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_task_count_for_size(spark: SparkSession, size_bytes: int) -> int:
    """Return the shuffle partition count, adjusted to avoid undersized or oversized tasks."""
    cores = spark.sparkContext.defaultParallelism
    min_size_tasks = 1 + size_bytes // SMALLEST_TASK_BYTES
    max_tasks = max(min(min_size_tasks, cores), min_size_tasks // _WAITING_TASK_FACTOR)
    min_tasks = 1 + size_bytes // MAX_TASK_BYTES
    return min(max(get_shuffle_partitions(spark), min_tasks), max_tasks)


def choose_task_count(df: DataFrame) -> int:
    """Apply :func:`choose_task_count_for_size` to the estimated size of ``df``.

    Falls back to the session's shuffle partition count if the size is unknown.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    return (
        get_shuffle_partitions(spark)
        if size_bytes is None
        else choose_task_count_for_size(spark, size_bytes)
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the scan would leave most cores idle.

    This applies to inputs made of a few small files or of Parquet files with few row groups.
    Other inputs already scan in parallel and are returned unchanged.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    target_tasks = min(spark.sparkContext.defaultParallelism, choose_task_count(df))
    if not 0 < 2 * len(files) <= target_tasks:
        return df
    scan_tasks = sum(_get_max_scan_tasks(spark, uri) for uri in files)
    return df if 2 * scan_tasks > target_tasks else df.repartition(target_tasks)


def _get_max_scan_tasks(spark: SparkSession, uri: str) -> int:
    """Return the maximum number of tasks that can read a file in parallel."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    file = parquet.util.HadoopInputFile.fromPath(path, spark._jsc.hadoopConfiguration())
    num_splits = 1 + file.getLength() // _MIN_SCAN_BYTES
    if num_splits == 1 or not uri.endswith(".parquet"):
        return num_splits
    with closing(parquet.ParquetFileReader.open(file)) as reader:
        return min(num_splits, reader.getRowGroups().size())


def _get_optimized_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().optimizedPlan()


def _estimate_plan_bytes(plan: JavaObject) -> int:
    return int(plan.stats().sizeInBytes())
