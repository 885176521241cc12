"""Parse trip lines: 14 comma-separated fields, with quotes treated as literal characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.functions.text import parse_decimal, parse_integer, parse_timestamp, trim
from rainfare.operators.rejects import with_reject_reason
from rainfare.operators.rows import with_columns_evaluated_once
from rainfare.sources.tables import TRIP_FIELDS

_FIELDS_BEFORE_PICKUP = list(TRIP_FIELDS).index("pickup_datetime")
_PARSERS = {
    "string": lambda text: F.nullif(text, F.lit("")),
    "int": parse_integer,
    "double": parse_decimal,
    "timestamp_ntz": parse_timestamp,
}


def check_trip_lines(lines: DataFrame) -> DataFrame:
    """Add ``trip_line`` (``line_text`` trimmed), ``pickup_datetime`` and the reject ``reason``.

    Validity depends only on the pickup timestamp, so the other fields are not parsed.
    """
    line, prefix = F.col("trip_line"), F.col("_head")
    has_pickup_field = F.substring_index(line, ",", _FIELDS_BEFORE_PICKUP) != line
    # Most lines have fields after the pickup, so the OR short-circuits without rescanning commas.
    pickup_text = F.when(
        (prefix != line) | has_pickup_field, F.substring_index(prefix, ",", -1)
    )
    extracted = (
        lines.withColumn("trip_line", trim(F.col("line_text")))
        .withColumn("_head", F.substring_index(line, ",", _FIELDS_BEFORE_PICKUP + 1))
        .withColumn("_pickup", pickup_text)
    )
    parsed = with_columns_evaluated_once(
        extracted, pickup_datetime=parse_timestamp(F.col("_pickup"))
    )
    is_invalid = F.col("pickup_datetime").isNull()
    return with_reject_reason(
        parsed.drop("_head", "_pickup"),
        too_few_fields=is_invalid & ~has_pickup_field,
        bad_time=is_invalid,
    )


def parse_trip_fields(lines: DataFrame) -> DataFrame:
    """Add all trip fields and the reject ``reason``. Empty and malformed fields are null."""
    split_lines = check_trip_lines(lines).withColumn(
        "_fields", F.split("trip_line", ",", len(TRIP_FIELDS) + 1)
    )
    fields = {
        name: _PARSERS[data_type](F.get("_fields", index))
        for index, (name, data_type) in enumerate(TRIP_FIELDS.items())
        if name != "pickup_datetime"
    }
    return split_lines.withColumns(fields).select(
        *lines.columns, *TRIP_FIELDS, "reason"
    )


def extract_pickup_datetime(line_col: str) -> Column:
    """Extract the pickup timestamp from a trimmed trip line that has already passed validation."""
    prefix = F.substring_index(line_col, ",", _FIELDS_BEFORE_PICKUP + 1)
    return F.substring_index(prefix, ",", -1).cast("timestamp_ntz")
