"""Identify invalid feed lines and the source files they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.operators.rows import tagged_union
from rainfare.plans.feeds.trips import check_trip_lines
from rainfare.plans.feeds.weather import MONTH_FIRST, check_weather_lines

# Source tags that distinguish trip rows from weather rows in a union.
TRIP_TAG = "T"
WEATHER_TAG = "W"


def check_both_feeds(
    trip_lines: DataFrame, weather_lines: DataFrame, date_order: str = MONTH_FIRST
) -> DataFrame:
    """Union the raw lines of both feeds, adding a ``source`` tag and reject ``reason``."""
    trips = check_trip_lines(trip_lines).select(*trip_lines.columns, "reason")
    weather = check_weather_lines(weather_lines, date_order)
    return tagged_union(
        {TRIP_TAG: trips, WEATHER_TAG: weather.select(*weather_lines.columns, "reason")}
    )


def summarize_trip_files(trip_lines: DataFrame) -> DataFrame:
    """Return the line count, reject counts by reason and pickup time range per ``file_name``."""
    reason = F.col("reason")
    return (
        check_trip_lines(trip_lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(reason == "too_few_fields").alias("too_few_fields"),
            F.count_if(reason == "bad_time").alias("bad_time"),
            (F.count(reason) / F.count("*")).alias("reject_rate"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )
