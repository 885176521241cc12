r"""Trip files clustered by cab, for consumers that process one cab at a time.

Each line holds the trip table's columns followed by the trip's row number within its cab, separated
by commas. Strings are percent-encoded and nulls are written as ``\N``. Unlike Parquet, this format
can be encoded in parallel and concatenated bytewise, which is needed for heavily skewed medallions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.operators.sorting import sort_into_files
from rainfare.sources.named_files import extract_part_number
from rainfare.sources.tables import SCHEMAS
from rainfare.sources.text_files import write_lines

_POSITION_COLUMN = "place_in_group"
_FIELD_TYPES = dict(map(str.split, SCHEMAS["trips"].split(", "))) | {
    _POSITION_COLUMN: "bigint"
}
_NULL_MARKER = r"\N"


def write_trips_by_cab(trips: DataFrame, folder: str, files: int) -> None:
    """Write files in which each cab's trips are contiguous, sorted by pickup time and numbered.

    Trips with a null medallion form one group. Null pickup times sort first within each group.
    """
    sort_cols = ["pickup_datetime", "trip_id"]
    sorted_trips = sort_into_files(
        trips, "medallion", sort_cols, files, place=_POSITION_COLUMN
    )
    line = F.concat_ws(
        ",",
        *(
            _encode_field(F.col(name), data_type)
            for name, data_type in _FIELD_TYPES.items()
        ),
    )
    write_lines(sorted_trips.withColumn("line_text", line), folder)


def read_trips_by_cab(spark: SparkSession, folder: str) -> DataFrame:
    """Read the trips back with their 1-based ``place_in_group`` and 0-based ``file_no``."""
    lines = spark.read.text(folder).select(
        F.split("value", ",").alias("fields"),
        extract_part_number(F.col("_metadata.file_name")).alias("file_no"),
    )
    columns = (
        _decode_field(F.col("fields")[index], data_type).alias(name)
        for index, (name, data_type) in enumerate(_FIELD_TYPES.items())
    )
    return lines.select(*columns, "file_no")


def _encode_field(value: Column, data_type: str) -> Column:
    text = F.url_encode(value) if data_type == "string" else value.cast("string")
    return F.coalesce(text, F.lit(_NULL_MARKER))


def _decode_field(text: Column, data_type: str) -> Column:
    return F.when(
        text != _NULL_MARKER,
        F.url_decode(text) if data_type == "string" else text.cast(data_type),
    )
