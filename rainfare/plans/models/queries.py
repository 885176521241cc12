"""Sampling and modelling queries over the trip archive. The last month is the holdout set."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.trips import is_usable
from rainfare.operators.sampling import stratified_sample
from rainfare.plans.models import anomalies, durations, forecast
from rainfare.plans.rain.series import with_wet_flag
from rainfare.sources.tables import load_trips_and_readings

TRAIN_START = datetime.date(2023, 10, 1)
HOLDOUT_START = datetime.date(2024, 3, 1)
HOLDOUT_END = datetime.date(2024, 4, 1)
SAMPLE_SIZE = 200
SAMPLE_SEED = 42


def approx_trip_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip duration quantiles by hour of day, in wet and dry weather."""
    return durations.estimate_duration_quantiles(
        *load_trips_and_readings(spark, data_dir)
    )


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted stratified sample with equal numbers of wet and dry trips per month."""
    trips, readings = load_trips_and_readings(spark, data_dir)
    month = F.trunc(F.col("pickup_datetime").cast("date"), "month").alias(
        "pickup_month"
    )
    trips_with_weather = with_wet_flag(trips.dropna(subset="pickup_datetime"), readings)
    sample = stratified_sample(
        trips_with_weather.select("trip_id", month, "wet"),
        strata=["pickup_month", "wet"],
        identity="trip_id",
        size=SAMPLE_SIZE,
        seed=SAMPLE_SEED,
    )
    return sample.withColumnRenamed("stratum_rows", "stratum_trips")


def rain_effect_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many seconds rain adds per trip and per mile."""
    return durations.estimate_rain_effect(*load_trips_and_readings(spark, data_dir))


def trip_time_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the duration model on the earlier months and predict the holdout month."""
    trips, readings = load_trips_and_readings(spark, data_dir)
    is_holdout = F.col("pickup_datetime") >= F.lit(HOLDOUT_START).cast("timestamp_ntz")
    model = durations.fit_duration_model(trips.filter(~is_holdout), readings)
    predicted = durations.predict_durations(
        model, trips.filter(is_holdout & is_usable()), readings
    )
    return predicted.select(
        "trip_id", F.col("trip_time_in_secs").alias("actual_secs"), "predicted_secs"
    )


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout month's hourly pickups from calendar features and observed rainfall."""
    trips, readings = load_trips_and_readings(spark, data_dir)
    return forecast.forecast_demand(
        trips, readings, TRAIN_START, HOLDOUT_START, HOLDOUT_END
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip for duration, distance and route anomalies given its hour and weather."""
    return anomalies.score_trips(*load_trips_and_readings(spark, data_dir))
