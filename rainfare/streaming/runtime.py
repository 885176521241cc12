"""Stream readers and utilities for starting and resuming streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rainfare.session import defaulted, overridden
from rainfare.sizing import (
    MAX_TASK_BYTES,
    get_shuffle_partitions,
    spread,
    choose_task_count,
)
from rainfare.sources import filesystem
from rainfare.sources.text_files import line_columns

REPLAY_BATCHES = 3
MAX_BATCH_BYTES_KEY = "spark.rainfare.maxBatchBytes"
"""Config key for the maximum input bytes per batch. Defaults to four full-size tasks per core."""

_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# State never expires, so store it on disk with RocksDB rather than on the executor heap.
_ROCKSDB_STATE_CONF = {
    f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted filesystem, the default checkpoint manager spawns several shell commands per file.
_MOUNTED_CHECKPOINT_CONF = {
    f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}
# By default, Spark ignores files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that stores its checkpoint and output under ``folder``.

    Rebuilding the same job with the same folder resumes from the checkpoint. Jobs with few state
    keys regardless of input size can set ``state_partitions`` to cap their partition count.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    state_partitions: int | None = None

    def viewed_as(self, transform: Callable[[DataFrame], DataFrame]) -> StreamJob:
        """Return a copy of this job that applies ``transform`` when reading its result."""
        return replace(self, result=lambda: transform(self.result()))

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        is_mounted = filesystem.to_uri(self.spark, self.folder).startswith("file:")
        shuffle_conf = {}
        if self.state_partitions and self.state_partitions < get_shuffle_partitions(
            self.spark
        ):
            shuffle_conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        storage_conf = _ROCKSDB_STATE_CONF | (
            _MOUNTED_CHECKPOINT_CONF if is_mounted else {}
        )
        with defaulted(self.spark, storage_conf), overridden(self.spark, shuffle_conf):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run, and return the result."""
        self.start().awaitTermination()
        return self.result()


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories."""
    return (
        _create_stream_reader(spark, files_per_batch).schema(schema).parquet(input_dir)
    )


def read_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files recursively from ``input_dir`` as ``file_name`` and ``line_text``."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .text(input_dir)
        .select(*line_columns())
    )


def replay_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream a Parquet table in place in about ``num_batches`` batches, or more if it is large."""
    target_bytes = filesystem.size_in_bytes(spark, folder) / (num_batches - 0.5)
    batch_bytes = max(1, min(int(target_bytes), _get_max_batch_bytes(spark)))
    options = {"maxFileAge": _MAX_FILE_AGE, "maxBytesPerTrigger": batch_bytes}
    return spark.readStream.options(**options).schema(schema).parquet(folder)


def replay(
    df: DataFrame, staging_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Write ``df`` to a new ``staging_dir`` and stream it back in about ``num_batches`` batches."""
    records_per_file = max(
        1, math.ceil(df.count() / (num_batches * choose_task_count(df)))
    )
    spread(df).write.option("maxRecordsPerFile", records_per_file).parquet(staging_dir)
    return replay_folder(df.sparkSession, staging_dir, df.schema, num_batches)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", _get_max_batch_bytes(spark))


def _get_max_batch_bytes(spark: SparkSession) -> int:
    default = 4 * MAX_TASK_BYTES * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(MAX_BATCH_BYTES_KEY, str(default)))
