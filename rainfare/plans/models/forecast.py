"""Hourly pickup forecasting from calendar features and rainfall."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainfare.functions.times import epoch_hour, from_epoch_hour
from rainfare.plans.enrichment.pickups import count_pickups, with_clock_reset_flag
from rainfare.plans.rain.series import aggregate_hourly_rain, classify_rain_band

# Shrink each factor towards 1 with this many pseudo-hours where observed equals expected demand.
_PRIOR_HOURS = 20


def forecast_demand(
    trips: DataFrame,
    readings: DataFrame,
    train_start: datetime.date,
    forecast_start: datetime.date,
    forecast_end: datetime.date,
) -> DataFrame:
    """Forecast hourly pickups in ``[forecast_start, forecast_end)`` from the preceding hours.

    A prediction is the mean demand multiplied by factors for hour of day, rain band, weekday and
    hour of week. Factors are fitted sequentially as the ratio of observed to expected demand in
    the matching training hours. Trips are aggregated first, so the fit runs on one row per hour
    in the date range. Pickups from reset clocks are excluded from training because their true
    hours are unknown, but real demand peaks are not capped.
    """
    start, split, end = map(_to_epoch_hour, (train_start, forecast_start, forecast_end))
    calendar = trips.sparkSession.range(start, end).toDF("hour")
    hour = epoch_hour("pickup_datetime").alias("hour")
    has_valid_clock = ~F.col("reset_clock")
    counts = (
        count_pickups(with_clock_reset_flag(trips), hour, "reset_clock")
        .groupBy("hour")
        .agg(F.sum("n_trips"), F.sum(F.when(has_valid_clock, F.col("n_trips"))))
        .toDF("hour", "n_trips", "n_timed")
    )
    hourly = (
        calendar.join(counts, "hour", "left")
        .join(aggregate_hourly_rain(readings), "hour", "left")
        .fillna(0, ["n_trips", "n_timed", "rain"])
        .withColumn("hour_start", from_epoch_hour("hour"))
    )

    def mask_holdout(value: Column) -> Column:
        return F.when(F.col("hour") < split, value)

    demand = F.col("n_trips")
    global_window = Window.partitionBy()
    hourly = hourly.withColumn("seen", mask_holdout(F.col("n_timed")))
    mean_demand = F.coalesce(F.avg("seen").over(global_window), F.lit(0.0))
    hourly = hourly.withColumns(
        {"expected": mean_demand, "prior": mean_demand * _PRIOR_HOURS}
    )

    hour_of_day = F.hour("hour_start")
    weekday = F.weekday("hour_start")
    for keys in (
        [hour_of_day],
        [classify_rain_band(F.col("rain"))],
        [weekday],
        [weekday, hour_of_day],
    ):
        observed, expected = (
            F.sum(F.coalesce(mask_holdout(F.col(name)), F.lit(0.0))).over(
                Window.partitionBy(keys)
            )
            + F.col("prior")
            for name in ("seen", "expected")
        )
        factor = F.coalesce(F.try_divide(observed, expected), F.lit(1.0))
        hourly = hourly.withColumn("expected", F.col("expected") * factor)

    return hourly.filter(F.col("hour") >= split).select(
        "hour_start",
        "rain",
        demand.alias("actual_trips"),
        F.col("expected").alias("predicted_trips"),
    )


def _to_epoch_hour(day: datetime.date) -> int:
    return 24 * (day - datetime.date(1970, 1, 1)).days
