"""Edge-case tests for trip and rain queries on synthetic rows with hand-computed results."""

import datetime

from pytest import approx

from tests.cases import MONDAY, after, readings, trip, trips
from tests.support import at

DAY, WEEK = 24 * 60, 7 * 24 * 60


def test_as_of_join_looks_back_sixty_minutes_and_ignores_future_readings(run):
    trip_rows = trips(
        *map(trip, [after(0, -1), after(0), after(60, 59), after(61), after(201), None])
    )
    rain_rows = readings((0, 9.0), (0, 0.5), (199, 1.0), (200, None))
    assert run("enrich_trips_as_of", trips=trip_rows, rain_readings=rain_rows) == [
        (0, None, None, 0.0),
        (1, 1, 0, 5.0),
        (2, 1, 60, 5.0),
        (3, None, None, 0.0),
        (4, 3, 1, 0.0),
        (5, None, None, 0.0),
    ]


def test_rain_interpolation_has_second_precision_and_two_hour_max_gap(run):
    trip_rows = trips(
        *map(trip, [after(-1), after(7, 30), after(120), after(120, 1), None])
    )
    rain_rows = readings((0, None), (120, 16.0), (241, 1.0))
    assert run(
        "enrich_trips_interpolated", trips=trip_rows, rain_readings=rain_rows
    ) == [
        (0, None, after(0), None),
        (1, after(0), after(120), approx(1.0)),
        (2, after(120), after(120), 16.0),
        (3, after(120), after(241), None),
        (4, None, None, None),
    ]


def test_rain_during_trip_includes_pickup_and_dropoff_minutes(run):
    intervals = [
        (after(0, 59), 541),
        (after(1), 539),
        (after(0), 18_000),
        (after(10), 0),
    ]
    trip_rows = trips(*(trip(*interval) for interval in intervals), trip(after(), -1))
    rain_rows = readings((0, 1.0), (10, None), (11, 5.0), (300, 2.0), (301, 9.0))
    assert run("rain_during_trip", trips=trip_rows, rain_readings=rain_rows) == [
        (0, 2, 1, 1.0, 0.5),
        (1, 0, 0, None, None),
        (2, 4, 3, 5.0, 2.0),
        (3, 1, 0, 0.0, 0.0),
    ]


def test_hourly_series_includes_empty_hours(run):
    null_fields = {"medallion": None, "passenger_count": None, "trip_distance": None}
    trip_rows = trips(
        trip(after()), trip(after()), trip(after(59, 59), **null_fields), trip(None)
    )
    assert run(
        "hourly_demand_and_rain", trips=trip_rows, rain_readings=readings((120, None))
    ) == [
        (after(0), 3, 1, 2, 3.0, 0, None),
        (after(60), 0, 0, 0, 0.0, 0, None),
        (after(120), 0, 0, 0, 0.0, 1, 0.0),
    ]


def test_rain_band_upper_bounds_are_inclusive(run):
    hourly_trips = [trip(after(60 * hour)) for hour in range(5)]
    invalid_trips = [
        trip(after(), 86_401),
        trip(after(), 0),
        trip(after(), trip_distance=100.5),
    ]
    trip_rows = trips(
        *hourly_trips, trip(after(60), 1_200, trip_distance=100.0), *invalid_trips
    )
    rain_rows = readings((0, 0.0), (60, 0.25), (120, 0.75), (180, 0.76))
    assert run("trip_stats_by_rain_band", trips=trip_rows, rain_readings=rain_rows) == [
        ("dry", 1, 1.5, 600.0, 9.0),
        ("heavy", 1, 1.5, 600.0, 9.0),
        ("light", 2, 50.75, 900.0, 203.0),
        ("moderate", 1, 1.5, 600.0, 9.0),
        ("unknown", 1, 1.5, 600.0, 9.0),
    ]


def test_demand_lift_includes_hours_with_readings_but_no_trips(run):
    trip_rows = trips(
        *(trip(after(minute)) for minute in (0, 1, 59, WEEK, 3 * WEEK, 60))
    )
    rain_rows = readings(
        (0, 0.1), (WEEK, 0.0), (2 * WEEK, None), (60, 1.0), (WEEK + 60, 0.0)
    )
    assert run("rain_demand_lift", trips=trip_rows, rain_readings=rain_rows) == [
        (1, 0, 1, 2, 3.0, 0.5, 6.0),
        (1, 1, 1, 1, 1.0, 0.0, None),
    ]


def test_idle_time_can_be_negative_and_ties_are_broken_by_trip_id(run):
    no_dropoff = trip(after(60), dropoff_datetime=None)
    no_medallion = trip(after(), medallion=None)
    trip_rows = trips(
        trip(after()), trip(after()), no_dropoff, trip(after(WEEK)), no_medallion
    )
    assert run("cab_idle_time", trips=trip_rows, rain_readings=readings((59, 0.1))) == [
        (0, None, None, True),
        (1, 0, -600, True),
        (2, 1, 3_000, False),
        (3, 2, None, False),
    ]


def test_duplicate_trips_overlap_but_adjacent_trips_do_not(run):
    intervals = [
        (after(), 600),
        (after(), 600),
        (after(10), 600),
        (after(19, 59), 5),
        (after(5), 0),
    ]
    trip_rows = trips(
        *(trip(*interval) for interval in intervals), trip(after(), medallion="m")
    )
    assert run("overlapping_trips", trips=trip_rows) == [
        (trip_id, "M", 1) for trip_id in range(4)
    ]


def test_active_trip_interval_includes_pickup_and_excludes_dropoff(run):
    excluded_trips = [trip(after(5, 1), 59), trip(after(), 86_401)]
    trip_rows = trips(
        trip(after(), 120),
        trip(after(0, 1), 120, passenger_count=None),
        *excluded_trips,
    )
    assert run("trips_under_way_per_minute", trips=trip_rows) == [
        (after(0), 1, 1),
        (after(1), 2, 1),
        (after(2), 1, 0),
    ]


def test_cabs_are_grouped_transitively_by_shared_license_not_by_id_collision(run):
    edges = [
        ("c", "1"),
        ("b", "1"),
        ("b", "2"),
        ("B", "2"),
        ("B", "2"),
        ("1", "c"),
        ("x", None),
    ]
    trip_rows = trips(
        *(trip(after(), medallion=cab, hack_license=driver) for cab, driver in edges)
    )
    assert run("cab_driver_groups", trips=trip_rows) == [
        ("1", "1", 1, 1),
        *((cab, "B", 3, 2) for cab in "Bbc"),
    ]


def test_match_coverage_distinguishes_dry_null_and_missing_readings(run):
    trip_rows = trips(*(trip(after(minute, 59)) for minute in range(4)), trip(None))
    rain_rows = readings((0, 3.0), (0, None), (1, -99.0), (2, 0.01))
    coverage = run("match_coverage_by_day", trips=trip_rows, rain_readings=rain_rows)
    assert coverage == [(MONDAY.date(), 4, 1, 1, 1, 1, 0.75)]


def test_text_keys_collide_only_between_different_minutes(run):
    first = at("2024-01-02 13:27")
    last = at("2024-01-21 03:27")
    trip_rows = trips(
        *map(trip, [first, first.replace(second=59), last, after(), after(0, 1)])
    )
    assert run("text_key_collisions", trips=trip_rows) == [
        ("2024021327", 2, first, last, 3)
    ]


def test_dst_gap_and_overlap_use_pre_transition_offset(run):
    trip_rows = trips(
        trip(at("2024-03-10 02:30:59")), trip(at("2023-11-05 01:30")), trip(None)
    )
    assert run("trip_minute_keys", trips=trip_rows) == [
        (0, at("2024-03-10 02:30"), "2024210230", 1_710_037_800_000, 1_710_055_800_000),
        (1, at("2023-11-05 01:30"), "2023105130", 1_699_147_800_000, 1_699_162_200_000),
        (2, None, None, None, None),
    ]


def test_upsert_keeps_highest_trip_id_regardless_of_load_order(run):
    early_trip = trip(
        after(), passenger_count=None, loaded_on=datetime.date(2023, 12, 31)
    )
    trip_rows = trips(trip(after(), 60), early_trip, trip(after(), hack_license=None))
    actual = run("upsert_resent_trips", trips=trip_rows)
    assert actual == [("M", "H", after(), 1, 0, after(10), None, 1.5)]


def test_late_reading_updates_trip_only_if_reading_id_is_higher(run):
    on_time_date = after(DAY).date()
    late_date = after(2 * DAY).date()
    arrivals = [
        (0, 1.0, on_time_date),
        (0, None, late_date),
        (1, 7.0, late_date),
        (1, 2.0, on_time_date),
    ]
    rain_rows = [
        (reading_id, after(minute), *rest)
        for reading_id, (minute, *rest) in enumerate(arrivals)
    ]
    trip_rows = trips(*(trip(after(minute)) for minute in range(3)))
    assert run("late_readings_merge", trips=trip_rows, rain_readings=rain_rows) == [
        (0, 10.0, 0.0, True),
        (1, 20.0, 20.0, False),
        (2, 0.0, 0.0, False),
    ]


def test_wet_dry_comparisons_use_inclusive_bounding_box(run):
    wet_trips = [
        trip(after(), 800),
        trip(after(), 1_000),
        trip(after(), pickup_longitude=-75.01),
    ]
    trip_rows = trips(
        *wet_trips, trip(after(60)), trip(after(60), pickup_longitude=-75.0)
    )
    tables = {"trips": trip_rows, "rain_readings": readings((30, 0.1))}
    route = (-7400, 4075, -7400, 4076)
    assert run("route_slowdown_in_rain", **tables) == [
        (*route, 2, 1, 900.0, 600.0, 1.5)
    ]
    assert run("pickup_cells_wet_dry", **tables) == [
        (-7500, 4075, 0, 1, 0.0),
        (-7400, 4075, 2, 1, 2.0),
    ]


def test_sliding_window_end_is_exclusive(run):
    trip_rows = trips(
        trip(after(14, 59)), trip(after(15), passenger_count=None), trip(None)
    )
    assert run(
        "stream_sliding_demand", trips=trip_rows, rain_readings=readings((60, 0.5))
    ) == [
        (after(-45), 1, 1, None),
        *((after(minute), 2, 1, None) for minute in (-30, -15, 0)),
        (after(15), 1, 0, 0.5),
    ]


def test_day_month_order_is_inferred_from_date_validity(run):
    valid_timestamps = [
        "1-1-2024 0:00 GMT",
        "1-2-2024 19:00 EST",
        "2-29-2024 0:00 UTC",
        "13-1-2024 0:00 EDT",
    ]
    timestamps = [*valid_timestamps, "2-30-2024 0:00 GMT"]
    lines = [
        (line_id, "gauge", f"{timestamp},0")
        for line_id, timestamp in enumerate(timestamps)
    ]
    assert run("weather_date_order_audit", weather_lines=lines) == [
        (0, at("2024-01-01"), at("2024-01-01"), "same"),
        (1, at("2024-01-03"), at("2024-02-02"), "ambiguous"),
        (2, at("2024-02-29"), None, "month_first_only"),
        (3, None, at("2024-01-13 04:00"), "day_first_only"),
        (4, None, None, "neither"),
    ]
