"""Trip duration quantiles, rain effect regression and duration prediction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.functions.trips import MAX_SECONDS, is_usable
from rainfare.operators.regression import LinearFit, fit_least_squares
from rainfare.operators.rows import create_local_table
from rainfare.plans.rain.nearby import with_latest_reading
from rainfare.plans.rain.series import with_hourly_rain, with_wet_flag

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

_AIRPORT_RATE_CODE = 2
# Just large enough to keep the solution unique when a feature is constant, as in a dry season.
_RIDGE_PENALTY = 1e-4


def estimate_duration_quantiles(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Estimate duration quantiles by hour of day and weather, using fixed-size sketches."""
    valid_trips = trips.dropna(subset="pickup_datetime").filter(
        F.col("trip_time_in_secs") > 0
    )
    estimate = F.percentile_approx(
        "trip_time_in_secs", [*QUANTILES.values()], _QUANTILE_ACCURACY
    )
    return (
        with_wet_flag(valid_trips, readings)
        .groupBy(F.hour("pickup_datetime").alias("hour_of_day"), "wet")
        .agg(F.count("*").alias("n_trips"), estimate.alias("estimate"))
        .withColumns({name: F.col("estimate")[i] for i, name in enumerate(QUANTILES)})
        .drop("estimate")
    )


def estimate_rain_effect(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Regress duration on distance, rainfall in the pickup hour and their interaction.

    The last two coefficients are the seconds that a unit of rain adds per trip and per mile. All
    coefficients are null if the design matrix is rank-deficient.
    """
    distance = F.col("trip_distance")
    rain = F.coalesce("rain", F.lit(0.0))
    terms = {"distance": distance, "rain": rain, "distance_x_rain": distance * rain}
    training_data = with_hourly_rain(trips.filter(is_usable()), readings).withColumns(
        terms
    )
    fit = fit_least_squares(training_data, "trip_time_in_secs", list(terms))
    term_names = ["intercept", *terms]
    return create_local_table(
        trips.sparkSession,
        "term string, coefficient double, n_trips bigint",
        term=term_names,
        coefficient=[fit.intercept, *map(fit.slopes.get, terms)],
        n_trips=[fit.n_rows] * len(term_names),
    )


def fit_duration_model(trips: DataFrame, readings: DataFrame) -> LinearFit:
    """Fit a log-duration regression on usable trips, with hour-of-day fixed effects.

    The log transform makes effects multiplicative and predicts the median rather than the mean,
    which keeps the absolute error low.
    """
    features = _with_features(trips.filter(is_usable()), readings)
    labelled = features.withColumn("log_secs", F.log("trip_time_in_secs"))
    return fit_least_squares(
        labelled, "log_secs", list(_build_features()), "hour_of_day", _RIDGE_PENALTY
    )


def predict_durations(
    model: LinearFit, trips: DataFrame, readings: DataFrame
) -> DataFrame:
    """Add ``predicted_secs`` to trips that have a pickup time and a positive distance.

    For such trips, the prediction is null only if the training set was empty.
    """
    raw = F.col("raw_secs")
    clamped = F.when(raw < 1, 1.0).when(raw > MAX_SECONDS, MAX_SECONDS).otherwise(raw)
    scored = _with_features(trips, readings).withColumn(
        "raw_secs", F.exp(model.prediction())
    )
    return scored.select(*trips.columns, clamped.alias("predicted_secs"))


def _build_features() -> dict[str, Column]:
    """Build feature expressions from the trip distance and data available at pickup time."""
    miles = F.col("trip_distance")
    rain = F.greatest("latest.rain", F.lit(0.0))
    return {
        "log_miles": F.log(miles),
        "log_miles_plus_one": F.log1p(miles),
        "log_rain_plus_one": F.log1p(rain),
        "is_wet": (rain > 0).cast("double"),
        "is_weekend": (F.weekday("pickup_datetime") >= 5).cast("double"),
        "is_airport_fare": F.col("rate_code")
        .eqNullSafe(_AIRPORT_RATE_CODE)
        .cast("double"),
    }


def _with_features(trips: DataFrame, readings: DataFrame) -> DataFrame:
    columns = _build_features() | {"hour_of_day": F.hour("pickup_datetime")}
    return with_latest_reading(trips, readings).withColumns(columns)
