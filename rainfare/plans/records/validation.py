"""Checksums and sort order validation.

A folder is sorted if keys are non-decreasing within each file and each file's first key is
strictly greater than the previous file's last key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.text import to_hex
from rainfare.operators.ordered import OrderedRows
from rainfare.sources.fixed_width import DEFAULT_LAYOUT, RecordLayout, read_records
from rainfare.sources.scratch import materialize, write_and_reread

_EXACT_SUM_TYPE = "decimal(38,0)"


def _record_crc32() -> Column:
    return F.crc32(F.concat("rec_key", "rec_value"))


def _totals(crc: Column) -> list[Column]:
    crc_sum = F.coalesce(
        F.sum(crc.cast(_EXACT_SUM_TYPE)), F.lit(0).cast(_EXACT_SUM_TYPE)
    )
    return [F.count("*").alias("n_records"), crc_sum.alias("checksum")]


def _is_out_of_order() -> Column:
    key = F.col("rec_key")
    prev_key = F.col("previous_key")
    return F.when(F.col("record_no") == 1, key <= prev_key).otherwise(key < prev_key)


def checksum(records: DataFrame) -> DataFrame:
    """Return one row with ``n_records`` and an order-independent checksum (exact CRC-32 sum)."""
    return records.agg(*_totals(_record_crc32()))


def summarize_folder(
    spark: SparkSession, folder: str, layout: RecordLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Compute the count, checksum, first and last key, and ``order_errors`` in a single scan."""
    records = read_records(
        spark, folder, "previous_key", "record_no", "row_no", layout=layout
    )
    return records.agg(
        *_totals(_record_crc32()),
        to_hex(F.min_by("rec_key", "row_no")).alias("first_key_hex"),
        to_hex(F.max_by("rec_key", "row_no")).alias("last_key_hex"),
        F.count_if(_is_out_of_order()).alias("order_errors"),
    )


def find_order_violations(
    spark: SparkSession, folder: str, layout: RecordLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Find out-of-order keys ``within`` a file or at a file ``boundary``, without a shuffle."""
    records = read_records(
        spark, folder, "previous_key", "record_no", "file_name", layout=layout
    )
    return records.filter(_is_out_of_order()).select(
        "file_name",
        "record_no",
        F.when(F.col("record_no") == 1, "boundary").otherwise("within").alias("kind"),
        to_hex("previous_key").alias("previous_key_hex"),
        to_hex("rec_key").alias("key_hex"),
    )


def write_validation_report(
    spark: SparkSession,
    folder: str,
    report_dir: str,
    layout: RecordLayout = DEFAULT_LAYOUT,
) -> tuple[DataFrame, DataFrame]:
    """Write a folder's ``summary`` and ``violations`` under ``report_dir``, and return both."""
    summary = write_and_reread(
        summarize_folder(spark, folder, layout), f"{report_dir}/summary"
    )
    violations = find_order_violations(spark, folder, layout)
    if not summary.first().order_errors:
        violations = violations.limit(0)
    return summary, write_and_reread(violations, f"{report_dir}/violations")


def build_file_manifest(shards: DataFrame) -> DataFrame:
    """Build a per-file manifest from the archived records.

    Each row has the file's record count, starting row number, key range, order errors and checksum.
    """
    keys_with_crc = shards.select(
        "file_name", "record_id", "rec_key", _record_crc32().alias("crc")
    )
    with_prev_key = OrderedRows.by_sampling(
        keys_with_crc, "file_name", ["record_id"]
    ).with_neighbours(before={"previous_key": F.col("rec_key")})
    file_stats = with_prev_key.groupBy("file_name").agg(
        *_totals(F.col("crc")),
        to_hex(F.min_by("rec_key", "record_id")).alias("first_key_hex"),
        to_hex(F.max_by("rec_key", "record_id")).alias("last_key_hex"),
        F.count_if(F.col("rec_key") < F.col("previous_key")).alias("order_errors"),
    )
    with_running_count = OrderedRows.by_sampling(
        materialize(file_stats), None, ["file_name"]
    ).with_running_sums({"last_row_no": F.col("n_records")})
    return with_running_count.select(
        "file_name",
        "n_records",
        (F.col("last_row_no") - F.col("n_records") + 1).alias("first_row_no"),
        "first_key_hex",
        "last_key_hex",
        "order_errors",
        "checksum",
    )
