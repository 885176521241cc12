"""Read and write fixed-width binary records: a key, then a value, with no header or delimiter."""

from __future__ import annotations

from dataclasses import dataclass
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.sources import filesystem
from rainfare.sources.named_files import sort_globally, write_named_files
from rainfare.sources.task_io import FixedWidthSource

_COLUMN_TYPES = {
    "rec_key": "binary",
    "rec_value": "binary",
    "previous_key": "binary",
    "file_name": "string",
    "file_no": "int",
    "record_no": "bigint",
    "row_no": "bigint",
}
_MIN_SPLIT_BYTES = 1024 * 1024
_MAX_SPLIT_BYTES = 256 * 1024 * 1024

_registered_sessions: WeakSet[SparkSession] = WeakSet()


@dataclass(frozen=True)
class RecordLayout:
    """The key and value lengths of a record, in bytes."""

    key_length: int = 10
    value_length: int = 90

    @property
    def width(self) -> int:
        """The total record length in bytes."""
        return self.key_length + self.value_length


DEFAULT_LAYOUT = RecordLayout()


def read_records(
    spark: SparkSession,
    path: str,
    *extra_columns: str,
    layout: RecordLayout = DEFAULT_LAYOUT,
    split_bytes: int | None = None,
    share: float = 1.0,
) -> DataFrame:
    """Read ``rec_key`` and ``rec_value`` from a file, or from a directory in file name order.

    Large files are split across tasks. These optional columns are derived from byte offsets, so
    they require no shuffle:

    * ``file_name`` and ``file_no``: the file's name and 0-based index;
    * ``record_no`` and ``row_no``: the record's 1-based position in its file and across all files;
    * ``previous_key``: the preceding record's key across all files, null for the first record.

    ``share`` is the sampling fraction. Below 1, only a random sample of the records is read.
    """
    if share < 1 and "previous_key" in extra_columns:
        raise ValueError("the records of a sample have no previous_key")
    if spark not in _registered_sessions:
        spark.dataSource.register(FixedWidthSource)
        _registered_sessions.add(spark)
    if split_bytes is None:
        bytes_per_core = (
            filesystem.size_in_bytes(spark, path)
            // spark.sparkContext.defaultParallelism
        )
        split_bytes = min(
            bytes_per_core + _MIN_SPLIT_BYTES, int(_MAX_SPLIT_BYTES / share)
        )
    columns = ("rec_key", "rec_value", *extra_columns)
    return (
        spark.read.format(FixedWidthSource.name())
        .schema(", ".join(f"{name} {_COLUMN_TYPES[name]}" for name in columns))
        .option("keyLength", layout.key_length)
        .option("valueLength", layout.value_length)
        .option("splitBytes", split_bytes)
        .option("share", share)
        .load(filesystem.to_uri(spark, path))
    )


def write_records(
    records: DataFrame, output_dir: str, layout: RecordLayout = DEFAULT_LAYOUT
) -> None:
    """Write ``rec_key`` and ``rec_value`` to a new directory, preserving row order.

    Writes one file per ``file_name`` if that column is present, otherwise one per partition.
    """
    name_columns = ["file_name"] if "file_name" in records.columns else []
    write_named_files(records.select(*name_columns, _encode_record(layout)), output_dir)


def restore_record_files(
    shards: DataFrame, output_dir: str, layout: RecordLayout = DEFAULT_LAYOUT
) -> None:
    """Write archived records back to their ``file_name``, in ``record_id`` order."""
    write_records(sort_globally(shards, ["file_name", "record_id"]), output_dir, layout)


def _encode_record(layout: RecordLayout) -> Column:
    matches_layout = (F.octet_length("rec_key") == layout.key_length) & (
        F.octet_length("rec_value") == layout.value_length
    )
    layout_error = F.raise_error(f"a record does not match {layout}")
    return (
        F.when(matches_layout, F.concat("rec_key", "rec_value"))
        .otherwise(layout_error)
        .alias("record")
    )
