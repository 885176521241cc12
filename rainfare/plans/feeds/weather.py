"""Parse gauge lines like ``2-27-2024 9:35 GMT,"0,04"``: a zoned timestamp and optional amount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.functions.text import parse_decimal
from rainfare.operators.rejects import with_reject_reason
from rainfare.operators.rows import with_columns_evaluated_once

MONTH_FIRST = "mdy"
DAY_FIRST = "dmy"
DATE_ORDERS = (MONTH_FIRST, DAY_FIRST)

# Supported time zone abbreviations and their offsets in hours behind UTC.
_HOURS_BEHIND_UTC = {"GMT": 0, "UTC": 0, "EST": 5, "EDT": 4}
_TIME_PATTERN = (
    rf"\A\d\d?-\d\d?-(?!0000)\d{{4}} \d\d?:\d\d (?:{'|'.join(_HOURS_BEHIND_UTC)})\z"
)
_TRAILING_COMMAS_PATTERN = r"(?<!,),++\z"


def check_weather_lines(lines: DataFrame, date_order: str = MONTH_FIRST) -> DataFrame:
    """Add ``observed_at`` in UTC, ``rain``, ``n_fields`` and the reject ``reason``.

    A decimal comma splits the amount in two, so a three-field line holds its integer and fractional
    parts. With one field, or more than three, the amount defaults to 0.
    """
    n_fields = F.size("_fields")
    integer_part = F.get("_fields", 1)
    fractional_part = F.get("_fields", 2)
    amount = (
        F.when(n_fields == 2, integer_part)
        .when(n_fields == 3, F.concat_ws(".", integer_part, fractional_part))
        .otherwise("0")
    )
    parsed = with_columns_evaluated_once(
        _split_fields(lines),
        observed_at=_parse_utc_time(date_order),
        n_fields=n_fields,
        rain=parse_decimal(amount),
    )
    return with_reject_reason(
        parsed.drop("_fields", "_time"),
        bad_time=F.col("observed_at").isNull(),
        bad_amount=F.col("rain").isNull(),
    )


def audit_date_order(lines: DataFrame) -> DataFrame:
    """Parse each timestamp as ``month_first`` and ``day_first``, and compare them in ``verdict``.

    Using the wrong date order rejects some lines and silently misdates the ambiguous ones.
    """
    month_first = F.col("month_first")
    day_first = F.col("day_first")
    verdict = (
        F.when(month_first == day_first, "same")
        .when(month_first != day_first, "ambiguous")
        .when(month_first.isNotNull(), "month_first_only")
        .when(day_first.isNotNull(), "day_first_only")
        .otherwise("neither")
    )
    timestamps = {
        "month_first": _parse_utc_time(MONTH_FIRST),
        "day_first": _parse_utc_time(DAY_FIRST),
    }
    return (
        _split_fields(lines)
        .withColumns(timestamps)
        .withColumn("verdict", verdict)
        .drop("_fields", "_time")
    )


def _split_fields(lines: DataFrame) -> DataFrame:
    """Split lines into ``_fields``, and the first field into ``_time`` if it fits the pattern."""
    unquoted = F.replace("line_text", F.lit('"'))
    split_lines = lines.withColumn(
        "_fields",
        F.split(F.regexp_replace(unquoted, _TRAILING_COMMAS_PATTERN, ""), ","),
    )
    time_text = F.get("_fields", 0)
    return split_lines.withColumn(
        "_time", F.when(time_text.rlike(_TIME_PATTERN), F.split(time_text, "[- :]"))
    )


def _parse_utc_time(date_order: str) -> Column:
    if date_order not in DATE_ORDERS:
        raise ValueError(f"date_order must be one of {DATE_ORDERS}, not {date_order!r}")
    *date_parts, hour, minute = (
        F.get("_time", index).cast("int") for index in range(5)
    )
    year, month, day = (date_parts[date_order.index(letter)] for letter in "ymd")
    local_time = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    zone = F.get("_time", 5)
    offset_hours = F.coalesce(
        *(F.when(zone == name, hours) for name, hours in _HOURS_BEHIND_UTC.items())
    )
    return local_time + offset_hours.cast("interval hour")
