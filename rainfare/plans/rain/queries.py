"""Rain analysis queries over the archived trips and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainfare.plans.rain import demand, nearby, spells
from rainfare.sources.tables import load_trips_and_readings


def enrich_trips_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to the latest rain reading in the hour before its pickup."""
    return nearby.join_rain_as_of(*load_trips_and_readings(spark, data_dir))


def enrich_trips_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the rainfall at each pickup from the previous and next readings."""
    return nearby.interpolate_rain(*load_trips_and_readings(spark, data_dir))


def rain_during_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, maximum and mean of the readings taken during each trip."""
    return nearby.summarize_rain_during_trips(*load_trips_and_readings(spark, data_dir))


def weather_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over an hour in the rain series and count the pickups in each."""
    return spells.find_outages(*load_trips_and_readings(spark, data_dir))


def rain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous wet spell with its peak rainfall and pickup count."""
    return spells.summarize_wet_spells(*load_trips_and_readings(spark, data_dir))


def rain_onset_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pickup lift in 15-minute intervals around the onset of wet spells."""
    return spells.compute_onset_response(*load_trips_and_readings(spark, data_dir))


def hourly_demand_and_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly time series of trips and rain, including hours with no data."""
    return demand.build_hourly_series(*load_trips_and_readings(spark, data_dir))


def trip_stats_by_rain_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip distance, duration and speed by rain intensity band."""
    return demand.compute_stats_by_rain_band(*load_trips_and_readings(spark, data_dir))


def rain_demand_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pickup lift in wet versus dry hours for each hour of the week."""
    return demand.compute_lift_by_hour_of_week(
        *load_trips_and_readings(spark, data_dir)
    )


def rain_demand_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged correlations to show whether demand leads, coincides with or lags rain."""
    return demand.compute_lag_correlation(*load_trips_and_readings(spark, data_dir))
