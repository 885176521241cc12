"""Total-order sorting of record files."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.text import to_hex
from rainfare.operators.ranges import Sampler, Split, even_splits, sample_splits
from rainfare.operators.rows import create_local_table
from rainfare.operators.sorting import sort_at_cuts, sort_into_files
from rainfare.plans.records.partitioning import KEY_SAMPLE_SIZE, read_split_list
from rainfare.plans.records.validation import checksum, summarize_folder
from rainfare.sizing import choose_task_count_for_size
from rainfare.sources import filesystem
from rainfare.sources.fixed_width import (
    DEFAULT_LAYOUT,
    RecordLayout,
    read_records,
    write_records,
)
from rainfare.sources.task_io import part_name

SPLIT_METHODS = ("even", "sampled")

_log = logging.getLogger(__name__)


class SortVerificationError(RuntimeError):
    """Raised when sort output is out of order or its count or checksum differs from the input."""


@dataclass(frozen=True)
class SortReport:
    """Metrics of a verified sort. ``seconds`` covers sampling, sorting and writing."""

    n_input: int
    n_output: int
    input_checksum: Decimal
    output_checksum: Decimal
    first_key_hex: str | None
    last_key_hex: str | None
    order_errors: int
    seconds: float


def sort_folder(
    spark: SparkSession,
    source: str,
    target: str,
    files: int,
    layout: RecordLayout = DEFAULT_LAYOUT,
) -> None:
    """Sort by key and value into at most ``files`` globally ordered files.

    Records with equal keys go to the same file. ``target`` must not exist, so the input can never
    be overwritten.
    """
    _sort(spark, source, target, partial(sort_into_files, files=files), layout)


def choose_splits(
    spark: SparkSession,
    source: str,
    files: int,
    method: str,
    layout: RecordLayout = DEFAULT_LAYOUT,
) -> list[Split]:
    """Choose split keys for ``files`` output files.

    ``method`` is either ``even``, which reads no records, or ``sampled``.
    """
    if method == "even":
        return even_splits(files, layout.key_length)
    records, sampler = _read_records_with_sampler(spark, source, layout)
    return sample_splits(
        records, ["rec_key"], files, sample_rows=KEY_SAMPLE_SIZE, draw=sampler
    )


def sort_by_splits(
    spark: SparkSession,
    source: str,
    target: str,
    split_list: str,
    layout: RecordLayout = DEFAULT_LAYOUT,
) -> None:
    """Sort into one file per key range of a stored split list, including empty ranges.

    Folders sorted with the same list are co-partitioned and can be merged or joined file by file.
    """
    split_keys = read_split_list(spark, split_list)
    _sort(spark, source, target, partial(sort_at_cuts, cuts=split_keys), layout)
    expected_names = set(map(part_name, range(len(split_keys) + 1)))
    for name in expected_names.difference(filesystem.list_child_names(spark, target)):
        filesystem.touch(spark, f"{target}/{name}")


def describe_split_files(
    spark: SparkSession, folder: str, split_list: str
) -> DataFrame:
    """Summarize each file written by :func:`sort_by_splits`, with an order-dependent checksum."""
    lower_bounds = [None, *(key.hex() for key in read_split_list(spark, split_list))]
    columns = {"file_no": range(len(lower_bounds)), "lower_key_hex": lower_bounds}
    weighted_crc = F.col("record_no").cast("decimal(19,0)") * F.crc32(
        F.concat("rec_key", "rec_value")
    )
    file_stats = (
        read_records(spark, folder, "file_no", "record_no")
        .groupBy("file_no")
        .agg(
            F.count("*").alias("n_records"),
            to_hex(F.min_by("rec_key", "record_no")).alias("first_key_hex"),
            to_hex(F.max_by("rec_key", "record_no")).alias("last_key_hex"),
            F.sum(weighted_crc).alias("order_checksum"),
        )
    )
    all_files = create_local_table(
        spark, "file_no int, lower_key_hex string", **columns
    )
    return all_files.join(file_stats, "file_no", "left").fillna(
        0, ["n_records", "order_checksum"]
    )


def _read_records_with_sampler(
    spark: SparkSession, source: str, layout: RecordLayout
) -> tuple[DataFrame, Sampler]:
    """Return a folder's records with their ``row_no``, and a seek-based sampler for them."""
    n_records = filesystem.size_in_bytes(spark, source) // layout.width
    read = partial(read_records, spark, source, "row_no", layout=layout)
    return read(), lambda sample_size: read(
        share=sample_size / max(sample_size, n_records)
    )


def _sort(
    spark: SparkSession,
    source: str,
    target: str,
    arrange: Callable[..., DataFrame],
    layout: RecordLayout,
) -> None:
    filesystem.require_path_absent(spark, target)
    records, sampler = _read_records_with_sampler(spark, source, layout)
    n_tasks = choose_task_count_for_size(spark, filesystem.size_in_bytes(spark, source))
    # Use the input row number as a tiebreaker so heavily duplicated records can span partitions.
    sorted_records = arrange(
        records, "rec_key", ["rec_value", "row_no"], tasks=n_tasks, draw=sampler
    )
    write_records(sorted_records, target, layout)


def sort_with_verification(
    spark: SparkSession,
    source: str,
    target: str,
    files: int,
    layout: RecordLayout = DEFAULT_LAYOUT,
) -> SortReport:
    """Sort the records, then read the output back to verify it.

    Raises ``SortVerificationError`` if the output is out of order or its record count or checksum
    differs from the input.
    """
    input_stats = checksum(read_records(spark, source, layout=layout)).first()
    start_time = time.monotonic()
    sort_folder(spark, source, target, files, layout)
    elapsed_secs = time.monotonic() - start_time
    output_stats = summarize_folder(spark, target, layout).first()
    report = SortReport(
        input_stats.n_records,
        output_stats.n_records,
        input_stats.checksum,
        output_stats.checksum,
        output_stats.first_key_hex,
        output_stats.last_key_hex,
        output_stats.order_errors,
        elapsed_secs,
    )
    if output_stats.order_errors or (
        output_stats.n_records,
        output_stats.checksum,
    ) != tuple(input_stats):
        raise SortVerificationError(f"{target} is not {source} in order: {report}")
    _log.info("sorted %d records in %.1f s", report.n_output, elapsed_secs)
    return report
