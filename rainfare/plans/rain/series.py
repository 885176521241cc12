"""Per-minute and hourly rain time series shared by all rain analyses.

Readings are deduplicated to the last one delivered per minute, and null rainfall is treated as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.functions.times import epoch_hour
from rainfare.operators.joins import lookup_join
from rainfare.plans.enrichment.matching import get_latest_reading_per_minute

# Inclusive upper bound of each hourly rainfall band.
RAIN_BANDS = {"dry": 0.0, "light": 0.25, "moderate": 0.75, "heavy": float("inf")}


def build_rain_series(readings: DataFrame) -> DataFrame:
    """Return ``reading_id``, ``rain`` and ``minute`` for the deduplicated readings."""
    return get_latest_reading_per_minute(readings).withColumn(
        "rain", F.coalesce("rain", F.lit(0.0))
    )


def aggregate_hourly_rain(readings: DataFrame) -> DataFrame:
    """Return ``n_readings`` and the maximum ``rain`` for each ``hour`` that has readings."""
    by_hour = build_rain_series(readings).groupBy(
        F.floor(F.col("minute") / 60).alias("hour")
    )
    return by_hour.agg(F.count("*").alias("n_readings"), F.max("rain").alias("rain"))


def classify_rain_band(rain: Column) -> Column:
    """Return the band name for a rainfall amount, or ``unknown`` if it is null."""
    band_cases = [
        F.when(rain <= upper_bound, name) for name, upper_bound in RAIN_BANDS.items()
    ]
    return F.coalesce(*band_cases, F.lit("unknown"))


def with_hourly_rain(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the ``rain`` of each trip's pickup hour, null if the hour has no readings."""
    trips_with_hour = trips.withColumn("hour", epoch_hour("pickup_datetime"))
    return lookup_join(
        trips_with_hour,
        aggregate_hourly_rain(readings).select("hour", "rain"),
        ["hour"],
    ).drop("hour")


def with_wet_flag(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``wet``: whether any rain was recorded in the trip's pickup hour."""
    is_wet = F.coalesce(F.col("rain") > 0, F.lit(False))
    return with_hourly_rain(trips, readings).withColumn("wet", is_wet).drop("rain")
