"""Record processing jobs over the archived tables.

File-based jobs first export the archived records to files, then read back and return their output.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession

from rainfare.functions.text import to_hex
from rainfare.operators.rows import create_local_table, tagged_union
from rainfare.plans.records import generation, partitioning, sorting, validation
from rainfare.sizing import choose_task_count
from rainfare.sources.fixed_width import (
    read_records,
    restore_record_files,
    write_records,
)
from rainfare.sources.scratch import temporary_folder, create_work_folder
from rainfare.sources.tables import load_table

BUCKETS = 32
_MIN_FILES = 4


def _hex_columns() -> list[Column]:
    return [to_hex("rec_key").alias("key_hex"), to_hex("rec_value").alias("value_hex")]


def _choose_file_count(records: DataFrame) -> int:
    return max(_MIN_FILES, choose_task_count(records))


def _export_records(records: DataFrame, parent_dir: str) -> str:
    write_records(records, f"{parent_dir}/records")
    return f"{parent_dir}/records"


def generate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and write as many synthetic records as there are in the archive."""
    archived = load_table(spark, data_dir, "sort_records")
    generated = generation.generate(
        spark, archived.count(), _choose_file_count(archived)
    )
    written = read_records(
        spark, _export_records(generated, create_work_folder(spark)), "row_no"
    )
    return written.select((written.row_no - 1).alias("row_id"), *_hex_columns())


def fixed_width_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records as fixed-length files and read them back."""
    folder = _export_records(
        load_table(spark, data_dir, "sort_records"), create_work_folder(spark)
    )
    return read_records(spark, folder).select(*_hex_columns())


def records_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and order-independent checksum of the record files."""
    folder = _export_records(
        load_table(spark, data_dir, "sort_records"), create_work_folder(spark)
    )
    return validation.checksum(read_records(spark, folder))


def total_order_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the record files so that the concatenated output files are in key order."""
    records = load_table(spark, data_dir, "sort_records")
    target = f"{create_work_folder(spark)}/sorted"
    with temporary_folder(spark) as temp_dir:
        sorting.sort_folder(
            spark,
            _export_records(records, temp_dir),
            target,
            _choose_file_count(records),
        )
    written = read_records(spark, target, "row_no", "file_no")
    return written.select("row_no", *_hex_columns(), "file_no")


def sort_by_split_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the record files using stored split lists, one evenly spaced and one sampled."""
    records = load_table(spark, data_dir, "sort_records")
    work_dir = create_work_folder(spark)
    stats_by_method = {}
    with temporary_folder(spark) as temp_dir:
        source = _export_records(records, temp_dir)
        for method in sorting.SPLIT_METHODS:
            split_list, target = f"{work_dir}/{method}-splits", f"{work_dir}/{method}"
            splits = sorting.choose_splits(spark, source, BUCKETS, method)
            partitioning.write_split_list(spark, splits, split_list)
            sorting.sort_by_splits(spark, source, target, split_list)
            stats_by_method[method] = sorting.describe_split_files(
                spark, target, split_list
            )
    file_stats = tagged_union(stats_by_method, "method")
    return file_stats.limit(0) if records.isEmpty() else file_stats


def sort_and_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the record files and verify that the written output is ordered and complete."""
    records = load_table(spark, data_dir, "sort_records")
    with temporary_folder(spark) as temp_dir:
        source = _export_records(records, temp_dir)
        target = f"{temp_dir}/sorted"
        report = sorting.sort_with_verification(
            spark, source, target, _choose_file_count(records)
        )
    schema = (
        "n_input bigint, n_output bigint, input_checksum decimal(38,0), "
        "output_checksum decimal(38,0), first_key_hex string, last_key_hex string, "
        "order_errors bigint, seconds double"
    )
    columns = {name: [value] for name, value in asdict(report).items()}
    return create_local_table(spark, schema, **columns).drop("seconds")


def validate_sorted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the ``sorted_shards`` table to files and report every sort order violation."""
    with temporary_folder(spark) as temp_dir:
        shards_dir = f"{temp_dir}/shards"
        restore_record_files(load_table(spark, data_dir, "sorted_shards"), shards_dir)
        _, violations = validation.write_validation_report(
            spark, shards_dir, create_work_folder(spark)
        )
    return violations


def sorted_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file's record count, key range, checksum and order errors to locate corruption."""
    return validation.build_file_manifest(load_table(spark, data_dir, "sorted_shards"))


def range_partition_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records into equal-width key ranges and report the record count of each."""
    records = load_table(spark, data_dir, "sort_records")
    return partitioning.write_even_buckets(
        records, BUCKETS, f"{create_work_folder(spark)}/buckets"
    )


def range_splits_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose split keys from a sample to balance the range partitions despite key skew."""
    records = load_table(spark, data_dir, "sort_records")
    return partitioning.write_sampled_splits(
        records, BUCKETS, f"{create_work_folder(spark)}/splits"
    )


def duplicate_sort_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate sort key with its record count and distinct value count."""
    return partitioning.find_duplicate_keys(load_table(spark, data_dir, "sort_records"))
