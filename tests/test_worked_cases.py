"""Edge-case tests for named queries, using synthetic rows with hand-computed expected results."""

import zlib
from random import Random

from rainfare.catalog import get_named_queries
from rainfare.plans.fleet import sql as fleet_sql
from tests.awkward import write_archive
from tests.cases import ROUTE, after, make_attempt_lines, log, readings, trip, trips
from tests.support import assert_matches_sql, at, collect_sorted_rows

REDUCE_HEADER = "Name reduce-output-bytes shuffle-finish reduce-finish"


def test_gap_of_exactly_four_hours_does_not_split_shift(run):
    trip_rows = trips(
        trip(after()), trip(after(240), medallion="N"), trip(after(480, 1)), trip(None)
    )
    assert run("driver_shifts", trips=trip_rows, rain_readings=readings((59, 0.1))) == [
        ("H", after(), after(240), 2, 1, 2, 3.0),
        ("H", after(480, 1), after(480, 1), 1, 0, 1, 1.5),
    ]


def test_fare_searches_of_any_duration_are_tracked_per_driver_in_shared_cab(run):
    trip_rows = trips(
        trip(after()),
        trip(after(70), hack_license="other"),
        trip(after(90), hack_license="other", pickup_latitude=0.0),
        trip(after(95), hack_license="other"),
        trip(after(100)),
        trip(after(341)),
    )
    assert run("fare_search_by_hour", trips=trip_rows) == [
        (1, False, 2, 1, 1, 3000.0, 69 / 64)
    ]


def test_rain_episodes_and_outages_use_sixty_minute_gap_threshold(run):
    rain_rows = readings((0, 0.1), (60, 0.3), (121, 0.2), (130, 0.5), (130, None))
    trip_rows = trips(trip(after(60, 59)), trip(after(61)), trip(after(121)))
    columns = ("first_minute", "last_minute", "peak_rain", "n_trips")
    assert run("rain_episodes", *columns, trips=trip_rows, rain_readings=rain_rows) == [
        (after(), after(60), 0.3, 1),
        (after(121), after(121), 0.2, 1),
    ]
    assert run(
        "weather_outages", "n_trips", trips=trip_rows, rain_readings=rain_rows
    ) == [(1,)]


def test_rain_onsets_after_dry_hour_are_grouped_separately(run):
    rain_rows = readings((120, 0.1), (130, 0.0), (180, 0.1), (190, 0.0), (241, 0.1))
    columns = ("offset_minutes", "after_dry_hour", "n_spells", "n_trips")
    trip_rows = trips(trip(after(181)))
    actual = run(
        "rain_onset_response", *columns, trips=trip_rows, rain_readings=rain_rows
    )
    assert [row[1:] for row in actual if row[0] == 0] == [(False, 1, 1), (True, 2, 0)]


def test_isolated_clock_reset_spike_is_flagged_and_anomalies_have_reasons(run):
    reset_time = at("2000-01-01")
    invalid_trips = [
        trip(after(), pickup_longitude=0.0),
        trip(None, secs=None, trip_distance=None),
    ]
    trip_rows = trips(*[trip(reset_time)] * 11, *[trip(after(5))] * 10, *invalid_trips)
    assert run("crowded_pickup_minutes", trips=trip_rows) == [(reset_time, 11, 1.0)]
    assert run("trip_anomaly_scores", "reason", "score", trips=trip_rows)[10:] == [
        (reason, 10.0)
        for reason in ["faulty_position", "missing_fields", *["reset_clock"] * 11]
    ]


def test_delivery_delays_classify_resends_and_clock_faults_separately(run):
    late_date = after(7 * 24 * 60).date()
    original = trip(after(5))
    future_dated = trip(after(24 * 60 + 5))
    trip_rows = trips(
        original,
        original | {"loaded_on": late_date},
        trip(after(9), loaded_on=late_date),
        future_dated,
    )
    assert run("trip_delivery_delays", trips=trip_rows) == [
        ("V", "clock_fault", -1, 1, 1.0),
        ("V", "first", 0, 1, 0.5),
        ("V", "first", 7, 1, 1.0),
        ("V", "resent", 7, 1, 1.0),
    ]


def test_quality_report_counts_violations_and_duplicates(run):
    duration_cases = [trip(after(), trip_time_in_secs=secs) for secs in (660, 661, 661)]
    trip_rows = trips(
        *duration_cases,
        trip(None, passenger_count=0),
        trip(after(), secs=-1, trip_distance=None),
    )
    assert run("trip_quality_report", trips=trip_rows) == [
        ("V", 5, 1, 1, 2, 1, 1, 0, 1)
    ]


def test_invalid_values_are_repaired_from_other_columns(run):
    trip_rows = trips(
        trip(after(), trip_distance=1.0),
        trip(after(), pickup_longitude=40.75, pickup_latitude=-74.0, trip_distance=2.0),
        trip(after(), dropoff_datetime=after(24 * 60, 1), trip_distance=100.5),
        trip(after(), pickup_datetime=None, trip_distance=0.0),
        trip(after(), dropoff_latitude=0.0),
    )
    columns = (
        "trip_id",
        "pickup_datetime",
        "dropoff_datetime",
        "trip_distance",
        "status",
    )
    assert run(
        "repair_trip_archive", *columns, "dropoff_longitude", trips=trip_rows
    ) == [
        (0, after(), after(10), 1.0, "unchanged", -74.0),
        (1, after(), after(10), 2.0, "repaired", -74.0),
        (2, after(), after(10), 1.5, "repaired", -74.0),
        (3, after(), after(10), 1.5, "repaired", -74.0),
        (4, after(), after(10), 1.5, "rejected", None),
    ]


def test_pooling_selects_partner_by_nearest_time_then_lowest_id(run):
    offsets = {"a": 0, "b": 300, "c": 600, "d": 901}
    trip_rows = trips(
        *(trip(after(0, secs), hack_license=driver) for driver, secs in offsets.items())
    )
    trip_rows += [trip(after(0, 902), hack_license="d", trip_id=4)]
    actual = run(
        "poolable_trips", "trip_id", "partner_trip_id", "gap_secs", trips=trip_rows
    )
    assert actual == [
        (0, 1, 300),
        (1, 0, 300),
        (2, 1, 300),
        (3, None, None),
        (4, None, None),
    ]


def test_pooling_matches_all_pairs_sql_on_dense_input(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rainfare.plans.fleet.pooling._LEADERS", 4)
    rng = Random(3)

    def make_random_trip():
        coordinates = {
            name: value + rng.randrange(-8, 8) / 1000 for name, value in ROUTE.items()
        }
        offset_secs = rng.choice([0, 0, 1, rng.randrange(900)])
        return trip(
            after(0, offset_secs), hack_license=rng.choice("abc"), **coordinates
        )

    archive_dir = write_archive(
        tmp_path, {"trips": trips(*(make_random_trip() for _ in range(600)))}
    )
    result_df = get_named_queries()["poolable_trips"](spark, archive_dir)
    assert_matches_sql(result_df, fleet_sql.POOLABLE_TRIPS, archive_dir)


def test_speculative_attempt_must_finish_one_second_earlier_to_win(run):
    lines = log(
        *make_attempt_lines("t1", "a", 10, 50, "KILLED"),
        *make_attempt_lines("t1", "b", 20, 40),
        *make_attempt_lines("t2", "c", 10, 30),
        *make_attempt_lines("t2", "d", 10, 30),
        *make_attempt_lines("t2", "retry", 30, 35),
        *make_attempt_lines("t3", "e", 10),
        *make_attempt_lines("t3", "f", 90, 97, "FAILED"),
    )
    assert run("backup_attempt_outcomes", backup_log=lines) == [
        (1, 7, 3, 1, 1, 1 / 3, 112, 47, 27)
    ]


def test_waste_timeline_and_cluster_load_exclude_finish_second(run):
    lines = log(
        *make_attempt_lines("t", "a", 3598, 3600, "FAILED"),
        *make_attempt_lines("u", "b", 3599, 3601),
    )
    timeline = run("waste_timeline", "epoch_s", "running", "waste", task_log=lines)
    assert timeline == [(3598, 1, 1), (3599, 2, 1), (3600, 1, 0)]
    expected_load = [(at("1970-01-01"), 3, 2, 1), (at("1970-01-01 01:00"), 1, 1, 1)]
    assert run("cluster_load_by_hour", task_log=lines) == expected_load


def test_out_of_range_timestamp_is_clamped_and_every_report_has_both_headers(run):
    lines = log(
        'ReduceAttempt TASKID="r" START_TIME="1000"',
        'ReduceAttempt TASKID="r" FINISH_TIME="5000" SHUFFLE_FINISHED="999999999999999999"',
    )
    assert run("phase_timeline", task_log=lines) == [
        (1, time, 0, 1, 0, 0) for time in range(4)
    ]
    headers = [REDUCE_HEADER, "", "time maps shuffle merge reduce"]
    reports = {1: [*headers, *(f"{time} 0 1 0 0" for time in range(4))], 2: headers}
    assert run("job_history_report", task_log=lines + log("junk", job=2)) == [
        (job_id, *line)
        for job_id, report in reports.items()
        for line in enumerate(report, 1)
    ]


def test_sort_partitions_files_at_split_points(run, many_tasks):
    rng = Random(4)
    keys = [b"\x08" + bytes(9)] * 300 + [rng.randbytes(10) for _ in range(60)]
    records = sorted((key, rng.randbytes(90)) for key in keys)
    actual = run("sort_by_split_list", sort_records=rng.sample(records, len(records)))
    even_splits = [bytes([8 * i]) + bytes(9) for i in range(1, 32)]
    sampled_splits = [records[i * len(records) // 32][0] for i in range(1, 32)]
    expected = []
    for method, splits in (("even", even_splits), ("sampled", sampled_splits)):
        for bucket, lower_bound in enumerate([None, *splits]):
            bucket_rows = [
                row
                for row in records
                if sum(split <= row[0] for split in splits) == bucket
            ]
            key_range = (
                bucket_rows[i][0].hex() if bucket_rows else None for i in (0, -1)
            )
            checksum = sum(
                position * zlib.crc32(b"".join(row))
                for position, row in enumerate(bucket_rows, 1)
            )
            expected.append(
                (
                    method,
                    bucket,
                    lower_bound and lower_bound.hex(),
                    len(bucket_rows),
                    *key_range,
                    checksum,
                )
            )
    assert actual == expected


def test_special_file_names_and_leading_bom_are_preserved(run):
    names = [
        "_late.csv",
        "trips 10:00.csv",
        "a.csv.gz",
        "a.csv._COPYING_",
        "x/*%+",
        ".",
        "",
    ]
    line = "\ufeffM,H,V,1,N,2024-01-08 00:00:00"
    lines = [(line_id, name, line) for line_id, name in enumerate(names * 2)]
    expected = sorted(
        (name, line_number, line) for name in names for line_number in (1, 2)
    )
    assert run("scan_text_lines", trip_lines=lines) == expected
    enriched = run("incremental_enrichment", "file_name", "trip_line", trip_lines=lines)
    assert enriched == [(name, line) for name, _, line in expected]


def test_lines_with_bom_are_preserved_across_input_splits(run, many_tasks):
    line = "\ufeffM,H,V,1,N,2024-01-08 00:00:00"
    tables = {
        "trip_lines": [(line_id, "trips.csv", line) for line_id in range(40)],
        "weather_lines": [(1, "rain.csv", "\ufeff1-8-2024 0:00 GMT,2")],
    }
    assert (
        run("enrich_trips_by_instant", "trip_line", "rain_x10", **tables)
        == [(line, 0.0)] * 40
    )


def test_empty_input_produces_no_files_for_either_split_method(run):
    assert run("sort_by_split_list") == []


def test_minute_join_uses_latest_view_even_if_value_is_null(run):
    views = [
        (1, after(0, 50), 1.0),
        (2, after(), 2.0),
        (3, after(1), 3.0),
        (4, after(1), None),
    ]
    clicks = [(5, after(0, 59.9)), (6, after(1, 30)), (7, after(2))]
    events = [
        (event_id, event_time, "view", value) for event_id, event_time, value in views
    ]
    events += [(event_id, event_time, "click", None) for event_id, event_time in clicks]
    actual = run("join_events_on_minute", events=events)
    assert [(row[0], row[-1]) for row in actual] == [(5, 20.0), (6, 0.0), (7, 0.0)]
