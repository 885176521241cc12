"""Tests for approximation error bounds and model accuracy on held-out trips."""

import datetime
from bisect import bisect_left, bisect_right
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rainfare.plans.fleet.queries import approx_active_fleet
from rainfare.plans.fleet.sql import EXACT_ACTIVE_FLEET
from rainfare.plans.models import anomalies, durations, forecast, queries, sql
from rainfare.plans.rain.sql import USABLE_TRIPS
from rainfare.sources.tables import load_trips_and_readings
from tests.support import (
    archive_path,
    assert_matches_sql,
    assert_same_rows,
    at,
    collect_sorted_rows,
    run_sql,
    table,
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, awkward_archive, empty_archive):
    paths = {
        "sample": archive_path("sf0.01"),
        "awkward": awkward_archive,
        "empty": empty_archive,
    }
    return paths[request.param]


def test_approx_fleet_sizes_are_within_five_percent(spark, data_dir):
    estimates = collect_sorted_rows(approx_active_fleet(spark, data_dir))
    exact = sorted(run_sql(EXACT_ACTIVE_FLEET, data_dir)[1])
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    for estimate, expected in zip(estimates, exact):
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    estimates = collect_sorted_rows(queries.approx_trip_time_quantiles(spark, data_dir))
    groups = sorted(run_sql(sql.DURATIONS_BY_HOUR_AND_WEATHER, data_dir)[1])
    assert [row[:3] for row in estimates] == [
        (*key, len(values)) for *key, values in groups
    ]
    for (_, _, n, *quantiles), (*_, values) in zip(estimates, groups):
        values.sort()
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values
            assert bisect_left(values, value) <= (probability + 0.005) * n + 1
            assert bisect_right(values, value) >= (probability - 0.005) * n - 1


def test_each_stratum_is_sampled_uniformly(spark, data_dir):
    trips = {row[0]: row for row in run_sql(sql.TRIP_STRATA, data_dir)[1]}
    ranks_by_stratum = defaultdict(list)
    for *actual, weight in queries.stratified_trip_sample(spark, data_dir).collect():
        *expected, rank = trips[actual[0]]
        assert actual == expected and weight == expected[3] / min(expected[3], 200)
        ranks_by_stratum[tuple(expected[1:])].append(rank)
    assert set(ranks_by_stratum) == {row[1:4] for row in trips.values()}
    for (*_, n), actual in ranks_by_stratum.items():
        assert len(actual) == len(set(actual)) == min(n, 200)
        assert abs(np.mean(actual) - (n + 1) / 2) <= 0.1 * n


def test_rain_effect_matches_numpy_least_squares(spark, data_dir):
    columns = "trip_distance, coalesce(rain, 0), trip_time_in_secs"
    _, rows = run_sql(f"SELECT {columns} FROM ({USABLE_TRIPS})", data_dir)
    design_matrix = [(1, miles, rain, miles * rain) for miles, rain, _ in rows]
    solution = (
        np.linalg.lstsq(design_matrix, [row[2] for row in rows])[0]
        if rows
        else [None] * 4
    )
    terms = ("intercept", "distance", "rain", "distance_x_rain")
    expected = [(term, value, len(rows)) for term, value in zip(terms, solution)]
    assert_same_rows(
        collect_sorted_rows(queries.rain_effect_regression(spark, data_dir)), expected
    )


def test_rain_effect_coefficients_are_null_without_rain(spark):
    trips, readings = load_trips_and_readings(spark, archive_path("sf0.001"))
    assert (
        collect_sorted_rows(
            durations.estimate_rain_effect(trips, readings.limit(0)), "coefficient"
        )
        == [(None,)] * 4
    )


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_duration_model_outperforms_median_baseline(spark, name):
    predictions = queries.trip_time_prediction(spark, archive_path(name))
    assert_matches_sql(predictions, sql.HELD_OUT_TRIPS, archive_path(name))
    train_sql = f"FROM ({USABLE_TRIPS}) WHERE pickup_datetime < TIMESTAMP '2024-03-01'"
    _, [(median,)] = run_sql(
        f"SELECT median(trip_time_in_secs) {train_sql}", archive_path(name)
    )
    _, actual, predicted = np.array(predictions.collect()).T
    assert np.abs(actual - predicted).mean() <= 0.6 * np.abs(actual - median).mean()


def test_duration_model_learns_rush_hour_and_rain_despite_invalid_rows(spark):
    rng = Random(9)
    trips = []
    readings = [(-1, None, 5.0)]
    for i in range(1440):
        time = at("2024-01-01") + datetime.timedelta(hours=i)
        is_raining = rng.random() < 0.3
        miles = rng.uniform(1, 9)
        secs = int(
            200 * miles * (2 if time.hour == 17 else 1) * (1.5 if is_raining else 1)
        )
        readings.append((i, time, 0.5 if is_raining else None))
        trips.append(
            {"pickup_datetime": time, "trip_distance": miles, "trip_time_in_secs": secs}
        )
    edge_cases = [
        {},
        trips[0] | {"trip_distance": 0.0},
        trips[1] | {"trip_time_in_secs": -7},
        trips[2],
    ]
    rain_df = table(spark, "rain_readings", readings)
    model = durations.fit_duration_model(
        table(spark, "trips", trips[:1200] + edge_cases), rain_df
    )
    predictions = durations.predict_durations(
        model, table(spark, "trips", trips[1200:]), rain_df
    )
    actual, predicted = zip(
        *collect_sorted_rows(predictions, "trip_time_in_secs", "predicted_secs")
    )
    assert len(actual) == 240 and predicted == pytest.approx(actual, rel=0.02)


@pytest.mark.parametrize("examples", [0, 1, 3, 1000])
def test_unlabeled_trips_get_positive_predictions_given_any_training_data(
    spark, examples
):
    trips, readings = load_trips_and_readings(spark, archive_path("sf0.001"))
    usable_df = trips.filter(durations.is_usable())
    model = durations.fit_duration_model(usable_df.limit(examples), readings)
    unlabeled_df = usable_df.drop("trip_time_in_secs", "dropoff_datetime")
    predictions = collect_sorted_rows(
        durations.predict_durations(model, unlabeled_df, readings), "predicted_secs"
    )
    assert len(predictions) == usable_df.count()
    assert all(
        1 <= value <= 86_400 if examples else value is None for value, in predictions
    )


@pytest.mark.parametrize(
    ("name", "limit"), [("sf0.001", 1.15), ("sf0.01", 1.15), ("sf0.1", 0.9)]
)
def test_forecast_error_is_bounded_relative_to_mean_baseline(spark, name, limit):
    hourly_demand = sorted(run_sql(sql.HOURLY_DEMAND, archive_path(name))[1])
    rows = collect_sorted_rows(
        queries.hourly_demand_forecast(spark, archive_path(name))
    )
    assert [row[:3] for row in rows] == hourly_demand[-744:]
    actual, predicted = np.array([row[2:] for row in rows]).T
    mean = np.mean([row[2] for row in hourly_demand[:-744]])
    assert predicted.min() >= 0
    assert np.linalg.norm(actual - predicted) <= limit * np.linalg.norm(actual - mean)


def test_forecast_captures_daily_seasonality_despite_clock_reset(spark):
    days = [at("2023-10-01") + datetime.timedelta(days=i) for i in range(183)]
    pickups = [day.replace(hour=hour) for day in days for hour in [8] * 10 + [17] * 20]
    pickups += [None, *[at("2024-01-01")] * 3000]
    trips = table(spark, "trips", [{"pickup_datetime": time} for time in pickups])
    dates = (queries.TRAIN_START, queries.HOLDOUT_START, queries.HOLDOUT_END)
    forecast_df = forecast.forecast_demand(
        trips, table(spark, "rain_readings", []), *dates
    )
    actual, predicted = zip(
        *collect_sorted_rows(forecast_df, "actual_trips", "predicted_trips")
    )
    assert sum(actual) == 31 * 30 and predicted == pytest.approx(actual, abs=0.5)


def test_forecast_has_no_holdout_leakage(spark):
    trips, readings = load_trips_and_readings(spark, archive_path("sf0.001"))
    dates = (queries.TRAIN_START, queries.HOLDOUT_START, queries.HOLDOUT_END)
    with_holdout, without_holdout = (
        collect_sorted_rows(
            forecast.forecast_demand(input_df, readings, *dates),
            "hour_start",
            "predicted_trips",
        )
        for input_df in (trips, trips.filter(F.month("pickup_datetime") != 3))
    )
    assert_same_rows(with_holdout, without_holdout)


def test_forecast_is_zero_without_history(spark, empty_archive):
    forecast_df = queries.hourly_demand_forecast(spark, empty_archive)
    assert (
        collect_sorted_rows(forecast_df, "rain", "actual_trips", "predicted_trips")
        == [(0.0, 0, 0.0)] * 744
    )


def test_every_trip_has_finite_anomaly_score(spark, data_dir):
    scores = queries.trip_anomaly_scores(spark, data_dir)
    assert_matches_sql(scores, "SELECT trip_id FROM trips", data_dir)
    assert all(0 <= score < np.inf for score, in collect_sorted_rows(scores, "score"))


def test_flags_injected_anomalies_but_not_rush_hour_trips(spark):
    rng = Random(8)

    def make_trip(trip_id, hour, secs_per_mile, detour=1.3, clock_error=0):
        straight_line_miles = rng.uniform(1, 3)
        miles = straight_line_miles * detour * rng.uniform(0.95, 1.05)
        secs = int(miles * secs_per_mile * rng.uniform(0.8, 1.2))
        pickup = at(f"2024-01-08 {hour:02d}:10")
        times = (pickup, pickup + datetime.timedelta(seconds=secs + clock_error))
        coordinates = (-74.0, 40.7, -74.0, 40.7 + straight_line_miles / 69)
        return trip_id, "M", "H", "V", 1, "N", *times, 1, secs, miles, *coordinates

    normal_trips = [make_trip(n, 3, 150) for n in range(100)] + [
        make_trip(n, 17, 600) for n in range(100, 200)
    ]
    anomalous_trips = {
        "too_slow": make_trip(-1, 3, 600),
        "too_fast": make_trip(-2, 17, 150),
        "detour": make_trip(-3, 3, 150, detour=3),
        "shorter_than_route": make_trip(-4, 3, 150, detour=0.6),
        "faulty_meter": make_trip(-5, 3, 0),
        "faulty_clock": make_trip(-6, 3, 150, clock_error=3600),
    }
    trips = table(spark, "trips", [*normal_trips, *anomalous_trips.values()])
    scores = anomalies.score_trips(trips, table(spark, "rain_readings", []))
    flagged = scores.filter(F.col("score") >= anomalies.ANOMALY_THRESHOLD)
    expected = sorted((reason, row[0]) for reason, row in anomalous_trips.items())
    assert collect_sorted_rows(flagged, "reason", "trip_id") == expected
