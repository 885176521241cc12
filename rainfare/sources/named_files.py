"""Write files of any size with explicit file names and a guaranteed row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.sizing import choose_task_count
from rainfare.sources import filesystem
from rainfare.sources.task_io import StagedFileWriter


def extract_part_number(file_name: Column) -> Column:
    """Extract the numeric suffix from a part file name."""
    return F.substring_index(file_name, "-", -1).cast("int")


def write_named_files(df: DataFrame, output_dir: str) -> None:
    """Write each row's single binary value to its ``file_name`` in a new ``output_dir``.

    A file's rows must be contiguous and sorted within each partition; across partitions they are
    written in partition order. Without ``file_name``, each partition becomes a numbered part file.

    Each task stages at most one fragment per file. A single fragment is moved to its final path;
    multiple fragments are concatenated first. No task sorts or buffers more than its own
    partition, and only fragments from successful task attempts are committed.
    """
    spark = df.sparkSession
    filesystem.require_path_absent(spark, output_dir)
    with filesystem.ManagedFolder(spark, output_dir, "_pieces") as staging_dir:
        uris = (filesystem.to_uri(spark, path) for path in (staging_dir, output_dir))
        writer = StagedFileWriter(*uris)
        manifest_df = (
            df.mapInArrow(
                writer.write_pieces, "file_name string, task long, piece string"
            )
            .repartition(choose_task_count(df), "file_name")
            .groupBy("file_name")
            .agg(
                F.sort_array(F.collect_list(F.struct("task", "piece")))["piece"].alias(
                    "pieces"
                )
            )
        )
        manifest_df.mapInArrow(writer.finish_files, "file_name string").collect()
    filesystem.touch(spark, f"{output_dir}/_SUCCESS")


def sort_globally(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Sort by ``keys``, which must be unique, into evenly sized range partitions."""
    return df.repartitionByRange(
        num_partitions or choose_task_count(df), *keys
    ).sortWithinPartitions(*keys)
