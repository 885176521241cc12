"""Read and write text files with one row per line."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rainfare.operators.rows import create_local_table
from rainfare.session import snapshot_session
from rainfare.sizing import MAX_PART_FILES, choose_task_count
from rainfare.sources import filesystem
from rainfare.sources.named_files import sort_globally, write_named_files
from rainfare.sources.scratch import materialize_for_size_estimate
from rainfare.sources.task_io import lost_marks, starts_with_mark

INPUT_ORDER_COLUMNS = ("file_path", "block_start", "line_seq")
"""The columns of :func:`scan_lines` that sort lines by file, then by position in the file."""

# monotonically_increasing_id() stores the partition ID starting at this bit.
_PARTITION_ID_SHIFT = 33
# Up to this many files, checking them on the driver is faster than launching tasks.
_SMALL_FILE_COUNT = 32


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless text as ``file_name``, ``line_text`` and ``INPUT_ORDER_COLUMNS``.

    Reads recursively and preserves lines verbatim, including blank ones. The ordering columns are
    only comparable within one evaluation of the plan, as their values depend on the file splits;
    see :func:`scan_numbered_lines`.
    """
    lines = read_text(spark, path)
    return lines.select(
        *line_columns(_has_byte_order_marks(lines)),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("line_seq"),
    )


def get_input_order_columns(lines: DataFrame) -> tuple[str, ...]:
    """Return the columns that sort archived or scanned lines in input order."""
    return ("line_id",) if "line_id" in lines.columns else INPUT_ORDER_COLUMNS


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` recursively with Spark's built-in text reader."""
    return spark.read.text(path, recursiveFileLookup=True)


def line_columns(restore_bom: bool = True) -> list[Column]:
    """Build the ``file_name`` and ``line_text`` columns for a batch or streaming text source.

    Spark strips a file's leading byte order mark (BOM, U+FEFF). To restore it, tasks check the
    first bytes of their files; the line contents are never serialized to Python.
    """
    text = F.col("value")
    if restore_bom:
        first_block_path = F.when(
            F.col("_metadata.file_block_start") == 0, F.col("_metadata.file_path")
        )
        bom_stripped = F.arrow_udf(lost_marks, "boolean").asNondeterministic()(
            first_block_path
        )
        text = F.when(bom_stripped, F.concat(F.lit("\ufeff"), text)).otherwise(text)
    return [_decode_file_name(F.col("_metadata.file_name")), text.alias("line_text")]


def _has_byte_order_marks(lines: DataFrame) -> bool:
    spark = lines.sparkSession
    files = lines.inputFiles()
    if len(files) <= _SMALL_FILE_COUNT:
        return any(map(starts_with_mark, files))
    files_df = create_local_table(spark, "uri string", uri=files).repartition(
        len(files) // _SMALL_FILE_COUNT
    )
    return files_df.select(
        F.bool_or(F.arrow_udf(lost_marks, "boolean")("uri"))
    ).first()[0]


def escape_file_name(name: Column | str) -> Column:
    """Percent-encode a file name so readers do not treat it as hidden, compressed or incomplete."""
    unsafe_dots = r"^\.|\.(?!(?:csv|log|txt)$)"
    encoded = F.regexp_replace(F.url_encode(name), unsafe_dots, "%2E")
    encoded = F.regexp_replace(F.regexp_replace(encoded, "^_", "%5F"), r"\*", "%2A")
    return F.coalesce(F.nullif(encoded, F.lit("")), F.lit("%"))


def unescape_file_name(name: str) -> Column:
    """Decode a file name encoded by :func:`escape_file_name`."""
    return F.when(F.col(name) != "%", F.url_decode(name)).otherwise("")


def _decode_file_name(encoded: Column) -> Column:
    # Spark percent-encodes the name but leaves plus signs, which url_decode treats as spaces.
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded).alias("file_name")


def scan_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text as ``file_name``, ``line_no``, ``line_text`` and ``row_no``.

    ``file_name`` includes any subdirectories. ``line_no`` is the 1-based position in the file, and
    ``row_no`` the position across all files in name order.

    Lines are numbered within each file block, then offset by the line counts of earlier blocks.
    A first pass computes those counts, so the window functions process one row per block and the
    lines are neither sorted nor copied. The files must remain available while the result is in use.
    """
    authority_pattern = r"^[^:]+:(?://[^/]*)?"
    base_path = re.split(r"[^/]*[*?\[{]", path)[0]
    depth = (
        re.sub(authority_pattern, "", filesystem.to_uri(spark, base_path or "."))
        .rstrip("/")
        .count("/")
    )
    relative_path = F.regexp_replace(
        "file_path", f"{authority_pattern}/(?:[^/]+/){{0,{depth}}}", ""
    )
    lines = _scan_lines_deterministically(spark, path).drop("file_name")
    block_keys = ["file_path", "block_start"]

    def compute_offset(window: WindowSpec) -> Column:
        return F.sum("n").over(window) - F.col("n") - F.col("first_seq") + 1

    block_offsets = (
        lines.groupBy(*block_keys)
        .agg(F.count("*").alias("n"), F.min("line_seq").alias("first_seq"))
        .select(
            "n",
            "first_seq",
            _decode_file_name(relative_path),
            compute_offset(
                Window.partitionBy("file_path").orderBy("block_start")
            ).alias("in_file"),
            compute_offset(Window.orderBy(*block_keys)).alias("overall"),
        )
    )
    seq = F.col("line_seq")
    first_seq = F.col("first_seq")
    same_partition = F.shiftright(seq, _PARTITION_ID_SHIFT) == F.shiftright(
        first_seq, _PARTITION_ID_SHIFT
    )
    in_block = same_partition & seq.between(first_seq, first_seq + F.col("n") - 1)
    return lines.join(materialize_for_size_estimate(block_offsets), in_block).select(
        "file_name",
        (seq + F.col("in_file")).alias("line_no"),
        "line_text",
        (seq + F.col("overall")).alias("row_no"),
    )


def _scan_lines_deterministically(spark: SparkSession, path: str) -> DataFrame:
    """Run :func:`scan_lines` with the same block-to-partition assignment on every evaluation.

    Spark splits files using the config of the session that opened them. Unless that sets a
    partition count, the splits also depend on the cluster's current core count.
    """
    cores = str(spark.sparkContext.defaultParallelism)
    min_partitions = spark.conf.get("spark.sql.leafNodeDefaultParallelism", cores)
    lines = scan_lines(
        snapshot_session(spark, {"spark.sql.files.minPartitionNum": min_partitions}),
        path,
    )
    # The union only rebinds the result to ``spark``; the optimizer prunes the empty side.
    return (
        spark.range(0).limit(0).drop("id").unionByName(lines, allowMissingColumns=True)
    )


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write each ``line_text`` to its ``file_name`` in a new directory, preserving row order."""
    content = F.concat("line_text", F.lit("\n")).cast("binary").alias("content")
    write_named_files(lines.select("file_name", content), folder)


def write_line_files(lines: DataFrame, folder: str, escape: bool = False) -> None:
    """Write archived lines to their ``file_name``, optionally escaped, in ``line_id`` order."""
    if escape:
        lines = lines.withColumn("file_name", escape_file_name("file_name"))
    write_lines(sort_globally(lines, ["file_name", "line_id"]), folder)


def export_lines(lines: DataFrame, folder: str) -> None:
    """Write archived lines as evenly sized part files, globally sorted by ``line_id``."""
    num_partitions = min(choose_task_count(lines), MAX_PART_FILES)
    sort_globally(lines, ["line_id"], num_partitions).select("line_text").write.text(
        folder
    )
