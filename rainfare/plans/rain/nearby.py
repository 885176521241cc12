"""Match rain readings to trips by as-of join, interpolation or interval aggregation.

Many trips have no reading in their exact pickup minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.functions.times import (
    MINUTE,
    epoch_minute,
    epoch_seconds,
    from_epoch_minute,
)
from rainfare.operators.series import join_as_of, join_surrounding, aggregate_over_spans
from rainfare.plans.enrichment.matching import rain_x10
from rainfare.plans.rain.series import build_rain_series


def with_latest_reading(
    trips: DataFrame, readings: DataFrame, max_age: int = 60
) -> DataFrame:
    """Add the pickup ``minute`` and the ``latest`` reading at most ``max_age`` minutes before."""
    trips_with_minute = trips.withColumn("minute", epoch_minute("pickup_datetime"))
    return join_as_of(trips_with_minute, build_rain_series(readings), max_age)


def join_rain_as_of(
    trips: DataFrame, readings: DataFrame, max_age: int = 60
) -> DataFrame:
    """Return the latest reading as of each pickup, with its age and its rainfall scaled by 10.

    Readings after the pickup minute are never used.
    """
    return with_latest_reading(trips, readings, max_age).select(
        "trip_id",
        "latest.reading_id",
        (F.col("minute") - F.col("latest.minute")).cast("int").alias("age_minutes"),
        rain_x10("latest.rain"),
    )


def interpolate_rain(
    trips: DataFrame, readings: DataFrame, max_gap: int = 120
) -> DataFrame:
    """Linearly interpolate the rainfall at each pickup from the previous and next readings.

    The estimate is null if either reading is missing or they are over ``max_gap`` minutes apart.
    """
    pickups = trips.select(
        "trip_id",
        epoch_seconds("pickup_datetime").alias("second"),
        epoch_minute("pickup_datetime").alias("minute"),
    )
    before, after = F.col("latest"), F.col("after")
    elapsed_secs = F.col("second") - before["minute"] * MINUTE
    gap = after["minute"] - before["minute"]
    interpolated = before["rain"] + (after["rain"] - before["rain"]) * elapsed_secs / (
        gap * MINUTE
    )
    return (
        join_surrounding(pickups, build_rain_series(readings).select("minute", "rain"))
        .withColumn(
            "after", F.when(elapsed_secs == 0, before).otherwise(F.col("upcoming"))
        )
        .select(
            "trip_id",
            from_epoch_minute(before["minute"]).alias("before_at"),
            from_epoch_minute(after["minute"]).alias("after_at"),
            F.when(gap == 0, before["rain"])
            .when(gap <= max_gap, interpolated)
            .alias("rain"),
        )
    )


def summarize_rain_during_trips(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Summarize the readings from each trip's pickup minute through its drop-off minute."""
    trip_intervals = trips.filter(
        F.col("dropoff_datetime") >= F.col("pickup_datetime")
    ).select(
        "trip_id",
        epoch_minute("pickup_datetime").alias("start"),
        (epoch_minute("dropoff_datetime") + 1).alias("end"),
    )
    rain = F.col("rain")
    series = build_rain_series(readings).select(
        "minute",
        F.lit(1).alias("n_readings"),
        (rain > 0).cast("int").alias("n_wet"),
        rain.alias("max_rain"),
        rain.alias("total_rain"),
    )
    aggregations = {
        "n_readings": F.sum,
        "n_wet": F.sum,
        "max_rain": F.max,
        "total_rain": F.sum,
    }
    return (
        aggregate_over_spans(trip_intervals, "trip_id", series, aggregations)
        .withColumn("mean_rain", F.col("total_rain") / F.col("n_readings"))
        .fillna(0, ["n_readings", "n_wet"])
        .drop("total_rain")
    )
