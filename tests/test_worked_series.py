"""Streaming, time series and range partition tests on synthetic rows with hand-computed results."""

from tests.cases import after, readings, trip, trips
from tests.support import assert_same_rows, at


def test_lag_correlation_uses_time_offsets_and_skips_hours_without_readings(run):
    rain_rows = readings(
        (0, 5.0), (0, None), (60, 1.0), (119, 0.5), (120, 2.0), (240, 1.0)
    )
    trip_rows = trips(
        *(trip(after(minute)) for minute in (60, 120, 179, 180, 180, 239, 240))
    )
    expected_by_abs_lag = [
        (4, 1.0),
        (2, 1.0),
        (2, -1.0),
        (1, None),
        (1, None),
        (0, None),
        (0, None),
    ]
    assert_same_rows(
        run("rain_demand_lag_correlation", trips=trip_rows, rain_readings=rain_rows),
        [(lag, *expected_by_abs_lag[abs(lag)]) for lag in range(-6, 7)],
    )


def test_null_correction_overwrites_earlier_reading(run):
    rain_rows = readings((0, 0.4), (0, 0.4), (0, None), (1, None), (1, 0.2))
    columns = ("observed_at", "rain", "n_readings")
    assert run("last_reading_per_minute", *columns, rain_readings=rain_rows) == [
        (after(), None, 3),
        (after(1), 0.2, 2),
    ]


def test_latest_reading_uses_highest_valid_line_id_regardless_of_timezone_or_arrival(
    run,
):
    lines = [
        (9, "gauge", '1-5-2024 7:00 EST,"0,25"'),
        (2, "gauge", "1-5-2024 12:00 GMT,3"),
        (10, "gauge", "1-5-2024 12:00 UTC,n/a"),
        (4, "gauge", "1-5-2024 8:01 EDT,"),
    ]
    assert run("stream_latest_reading", weather_lines=lines) == [
        (at("2024-01-05 12:00"), 9, 0.25),
        (at("2024-01-05 12:01"), 4, 0.0),
    ]


def test_retry_after_last_finish_marks_task_as_running(run):
    lines = [
        (5, 1, 'MapAttempt TASKID="a" START_TIME="9000"'),
        (1, 1, 'MapAttempt TASKID="a" START_TIME="1000"'),
        (2, 1, 'MapAttempt TASKID="a" FINISH_TIME="4000"'),
        (3, 1, 'MapAttempt TASKID="b" START_TIME="1999"'),
        (4, 1, 'MapAttempt TASKID="b" FINISH_TIME="3000"'),
        (6, 1, 'ReduceAttempt TASKID="a" FINISH_TIME="7000"'),
        (7, 2, 'MapAttempt TASKID="a" START_TIME="soon" FINISH_TIME="7000"'),
    ]
    assert run("stream_job_progress", task_log=lines) == [
        (1, "map", 2, 1, 1, 2),
        (1, "reduce", 0, 0, 0, 0),
    ]


def test_late_and_duplicate_hits_are_counted_by_event_date(run):
    midnight = at("2024-03-10 00:00")
    before_midnight = at("2024-03-09 23:59:59")
    hits = [
        ("/", None, midnight),
        ("/", None, before_midnight),
        ("/", None, before_midnight),
        ("", "-", midnight),
    ]
    hits += [
        (None, None, midnight),
        ("/", None, None),
        ("/", None, at("2024-03-09 01:00")),
    ]
    assert run("stream_page_views", page_hits=hits) == [
        (before_midnight.date(), "/", 3, before_midnight),
        (midnight.date(), "", 1, midnight),
        (midnight.date(), "/", 1, midnight),
    ]


def test_word_count_groups_by_language_and_exact_token(run):
    texts = [
        ("en", "a\fA a"),
        ("en", "a\fA a"),
        (None, "a\va"),
        ("de", None),
        ("de", " "),
    ]
    documents = [{"lang": lang, "text": text} for lang, text in texts]
    assert run("stream_word_count", documents=documents) == [
        (None, "a\va", 1),
        ("en", "A", 2),
        ("en", "a", 4),
    ]


def test_key_equal_to_split_point_goes_to_upper_partition(run):
    below_split = b"\x07" + b"\xff" * 9
    split_key = b"\x08" + bytes(9)
    max_key = b"\xff" * 10
    records = [(key, bytes(90)) for key in (below_split, split_key, split_key, max_key)]
    assert run("range_partition_even", sort_records=records) == [
        (0, 1, below_split.hex(), below_split.hex()),
        (1, 2, split_key.hex(), split_key.hex()),
        *((bucket, 0, None, None) for bucket in range(2, 31)),
        (31, 1, max_key.hex(), max_key.hex()),
    ]
