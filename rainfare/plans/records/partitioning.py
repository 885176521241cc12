"""Range partitioning of records into buckets, and detection of duplicate keys that cause skew."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.text import to_hex
from rainfare.operators.ranges import Split, even_splits, sample_splits, with_range_id
from rainfare.operators.rows import create_local_table
from rainfare.sources.fixed_width import DEFAULT_LAYOUT

KEY_SAMPLE_SIZE = 100_000


def with_bucket(records: DataFrame, splits: Sequence[Split]) -> DataFrame:
    """Add ``bucket``, the number of split keys less than or equal to the record's key."""
    return with_range_id(records, ["rec_key"], splits, "bucket")


def write_split_list(spark: SparkSession, splits: Sequence[Split], folder: str) -> None:
    """Write the split keys to a single text file, one hex-encoded key per line."""
    lines = pa.array([key.hex() for key, in splits], pa.string())
    create_local_table(spark, "value string", value=lines).coalesce(1).write.text(
        folder
    )


def read_split_list(spark: SparkSession, path: str) -> list[bytes]:
    """Read the keys of a split list, raising ``ValueError`` unless they are non-decreasing."""
    keys = [bytes.fromhex(line) for line, in spark.read.text(path).collect()]
    if keys != sorted(keys):
        raise ValueError(f"the split keys in {path} are not in order")
    return keys


def write_even_buckets(records: DataFrame, n_buckets: int, folder: str) -> DataFrame:
    """Write records partitioned by equal-width bucket; return each bucket's count and key range."""
    spark = records.sparkSession
    bucketed = with_bucket(records, even_splits(n_buckets, DEFAULT_LAYOUT.key_length))
    bucketed.write.partitionBy("bucket").parquet(folder)
    bucket_stats = (
        spark.read.schema(bucketed.schema)
        .parquet(folder)
        .groupBy("bucket")
        .agg(
            F.count("*").alias("n_records"),
            to_hex(F.min("rec_key")).alias("min_key_hex"),
            to_hex(F.max("rec_key")).alias("max_key_hex"),
        )
    )
    all_buckets = create_local_table(spark, "bucket int", bucket=range(n_buckets))
    return all_buckets.join(bucket_stats, "bucket", "left").fillna(0, "n_records")


def write_sampled_splits(records: DataFrame, n_buckets: int, folder: str) -> DataFrame:
    """Write sampled split keys that balance the buckets to a single file, one hex key per line.

    Returns each bucket's lower bound and exact record count, or no rows if the input is empty.
    """
    splits = sample_splits(records, ["rec_key"], n_buckets, sample_rows=KEY_SAMPLE_SIZE)
    lower_bounds = (
        [None, *(key.hex() for key, in splits)]
        if splits or not records.isEmpty()
        else []
    )
    bucket_bounds = create_local_table(
        records.sparkSession,
        "bucket int, lower_key_hex string",
        bucket=range(len(lower_bounds)),
        lower_key_hex=lower_bounds,
    )
    write_split_list(records.sparkSession, splits, folder)
    bucket_counts = (
        with_bucket(records, splits)
        .groupBy("bucket")
        .agg(F.count("*").alias("n_records"))
    )
    return bucket_bounds.join(bucket_counts, "bucket", "left").fillna(0, "n_records")


def find_duplicate_keys(records: DataFrame) -> DataFrame:
    """Return each duplicate key with its record count and distinct value count."""
    return (
        records.groupBy("rec_key")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("rec_value").alias("n_values"),
        )
        .filter(F.col("n_records") > 1)
        .select(to_hex("rec_key").alias("key_hex"), "n_records", "n_values")
    )
