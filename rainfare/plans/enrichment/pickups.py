"""Pickup counts per calendar period. Output size is bounded by the time range, not trip volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainfare.functions.times import epoch_hour, epoch_minute
from rainfare.operators.joins import lookup_join

_MINUTES_PER_DAY = 24 * 60


def count_trips_per_minute(trips: DataFrame) -> DataFrame:
    """Return ``n_trips`` for each ``minute`` with at least one pickup."""
    return count_pickups(trips, epoch_minute("pickup_datetime").alias("minute"))


def flag_hot_minutes(trips: DataFrame, skew_factor: float = 10) -> DataFrame:
    """Return each ``minute`` with ``n_trips``, a ``usual_trips`` baseline and an ``is_crowded`` flag.

    The baseline is the mean of the day's other minutes, including empty ones, with a minimum of 1.
    Minutes above ``skew_factor`` times the baseline are flagged, e.g. when meter clocks are reset.
    """
    n_trips = F.col("n_trips")
    day_window = Window.partitionBy(F.floor(F.col("minute") / _MINUTES_PER_DAY))
    baseline = F.greatest(
        (F.sum(n_trips).over(day_window) - n_trips) / (_MINUTES_PER_DAY - 1), F.lit(1.0)
    )
    minute_counts = count_trips_per_minute(trips).withColumn("usual_trips", baseline)
    return minute_counts.withColumn(
        "is_crowded", n_trips > skew_factor * F.col("usual_trips")
    )


def with_clock_reset_flag(trips: DataFrame) -> DataFrame:
    """Add a ``reset_clock`` flag for pickups that fall in a hot minute at midnight."""
    hot_midnights = flag_hot_minutes(trips).filter(
        f"is_crowded AND minute % {_MINUTES_PER_DAY} = 0"
    )
    keyed_df = trips.withColumn("minute", epoch_minute("pickup_datetime"))
    joined_df = lookup_join(
        keyed_df, hot_midnights.select("minute", "is_crowded"), ["minute"]
    )
    return joined_df.withColumn("reset_clock", F.isnotnull("is_crowded")).drop(
        "minute", "is_crowded"
    )


def count_trips_per_hour(trips: DataFrame) -> DataFrame:
    """Return ``n_trips`` for each ``hour`` with at least one pickup."""
    return count_pickups(trips, epoch_hour("pickup_datetime").alias("hour"))


def count_pickups(trips: DataFrame, *period_cols: Column | str) -> DataFrame:
    """Return ``n_trips`` grouped by ``period_cols``, excluding trips with a null pickup time."""
    pickups = trips.dropna(subset="pickup_datetime")
    return pickups.groupBy(*period_cols).agg(F.count("*").alias("n_trips"))
