"""Join trips to rain readings on the pickup minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.functions.times import UTC
from rainfare.operators.joins import join_on_minute, last_per_minute
from rainfare.operators.rejects import accepted
from rainfare.sources.text_files import get_input_order_columns

# Enriched trips report the rain amount multiplied by ten, or zero if it is missing.
RAIN_FACTOR = 10
NO_RAIN = 0.0


def rain_x10(rain_col: str = "rain") -> Column:
    """Multiply the rain amount by ten without rounding, defaulting nulls to zero."""
    return F.coalesce(F.col(rain_col) * RAIN_FACTOR, F.lit(NO_RAIN)).alias("rain_x10")


def get_latest_rain_per_minute(
    validated_df: DataFrame, time_zone: str = UTC
) -> DataFrame:
    """Return the ``rain`` of the last valid gauge line for each ``minute`` in ``time_zone``."""
    latest_df = last_per_minute(
        accepted(validated_df),
        "observed_at",
        get_input_order_columns(validated_df),
        time_zone,
    )
    return latest_df.select("minute", "rain")


def get_latest_reading_per_minute(readings: DataFrame) -> DataFrame:
    """Deduplicate typed readings to the highest ``reading_id`` per ``minute``; ``rain`` may be null."""
    projected_df = readings.select("reading_id", "observed_at", "rain")
    return last_per_minute(projected_df, "observed_at", ["reading_id"])


def with_rain_x10(trips: DataFrame, rain_per_minute: DataFrame) -> DataFrame:
    """Add each trip's pickup ``minute`` and ``rain_x10``. No trip is dropped or duplicated."""
    joined_df = join_on_minute(trips, "pickup_datetime", rain_per_minute)
    return joined_df.select("*", rain_x10()).drop("rain")
