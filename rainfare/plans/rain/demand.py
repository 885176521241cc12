"""Trip demand and trip statistics in relation to hourly rainfall."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.functions.times import HOUR, epoch_hour, from_epoch_hour
from rainfare.functions.trips import is_usable
from rainfare.operators.intervals import expand_intervals
from rainfare.operators.statistics import exact_median, pearson
from rainfare.plans.enrichment.pickups import count_trips_per_hour
from rainfare.plans.rain.series import (
    aggregate_hourly_rain,
    classify_rain_band,
    with_hourly_rain,
)
from rainfare.sources.scratch import materialize


def build_hourly_series(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Return hourly trip totals and rain, gap-filled from the first to the last hour with data."""
    demand = (
        trips.dropna(subset="pickup_datetime")
        .groupBy(epoch_hour("pickup_datetime").alias("hour"))
        .agg(
            F.count("*").alias("n_trips"),
            F.count_distinct("medallion").alias("n_cabs"),
            F.sum("passenger_count").alias("passengers"),
            F.sum("trip_distance").alias("distance"),
        )
    )
    hourly = materialize(demand.join(aggregate_hourly_rain(readings), "hour", "full"))
    hour_range = hourly.agg(
        F.min("hour").alias("start"), (F.max("hour") + 1).alias("end")
    )
    metric_cols = ["n_trips", "n_cabs", "passengers", "distance", "n_readings"]
    gap_filled = (
        expand_intervals(hour_range, "hour")
        .join(hourly, "hour", "left")
        .fillna(0, metric_cols)
    )
    return gap_filled.select(
        from_epoch_hour("hour").alias("hour_start"),
        *metric_cols,
        F.col("rain").alias("max_rain"),
    )


def compute_stats_by_rain_band(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Aggregate distance, duration and speed of usable trips by the pickup hour's rain band."""
    trips_with_band = with_hourly_rain(trips.filter(is_usable()), readings).select(
        classify_rain_band(F.col("rain")).alias("band"),
        F.col("trip_distance").alias("miles"),
        F.col("trip_time_in_secs").alias("secs"),
    )
    return exact_median(
        trips_with_band, ["band"], "secs", sums=["miles", "secs"]
    ).select(
        "band",
        F.col("n").alias("n_trips"),
        (F.col("sum_miles") / F.col("n")).alias("mean_distance"),
        F.col("median").alias("median_secs"),
        (HOUR * F.col("sum_miles") / F.col("sum_secs")).alias("speed_mph"),
    )


def _count_trips_per_observed_hour(
    trips: DataFrame, hourly_rain: DataFrame
) -> DataFrame:
    return hourly_rain.join(count_trips_per_hour(trips), "hour", "left").fillna(
        0, "n_trips"
    )


def compute_lift_by_hour_of_week(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the ratio of mean pickups in wet hours to dry hours for each hour of the week."""
    hour_start = from_epoch_hour("hour")
    is_wet = F.col("rain") > 0
    n_trips = F.col("n_trips")
    return (
        _count_trips_per_observed_hour(trips, aggregate_hourly_rain(readings))
        .groupBy(
            (F.weekday(hour_start) + 1).alias("weekday"),
            F.hour(hour_start).alias("hour_of_day"),
        )
        .agg(
            F.count_if(is_wet).alias("wet_hours"),
            F.count_if(~is_wet).alias("dry_hours"),
            F.avg(F.when(is_wet, n_trips)).alias("wet_mean"),
            F.avg(F.when(~is_wet, n_trips)).alias("dry_mean"),
        )
        .withColumn("lift", F.try_divide("wet_mean", "dry_mean"))
    )


def compute_lag_correlation(
    trips: DataFrame, readings: DataFrame, max_lag: int = 6
) -> DataFrame:
    """Correlate each hour's rain with the demand up to ``max_lag`` hours earlier and later."""
    lag = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag_hours")
    hourly_rain = aggregate_hourly_rain(readings)
    lagged_rain = hourly_rain.select("hour", "rain", lag).withColumn(
        "hour", F.expr("hour + lag_hours")
    )
    correlations = (
        lagged_rain.join(
            _count_trips_per_observed_hour(trips, hourly_rain.select("hour")), "hour"
        )
        .groupBy("lag_hours")
        .agg(
            F.count("*").alias("n_pairs"),
            pearson("rain", "n_trips").alias("correlation"),
        )
    )
    all_lags = trips.sparkSession.range(1, numPartitions=1).select(lag)
    return all_lags.join(correlations, "lag_hours", "left").fillna(0, "n_pairs")
