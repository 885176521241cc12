"""Row builders for small test cases with hand-computed expected results."""

import datetime

from tests.support import at

MONDAY = at("2024-01-08")
ROUTE = {
    "pickup_longitude": -74.0,
    "pickup_latitude": 40.75,
    "dropoff_longitude": -74.0,
    "dropoff_latitude": 40.765625,
}


def after(minutes=0, seconds=0):
    return MONDAY + datetime.timedelta(minutes=minutes, seconds=seconds)


def trip(pickup, secs=600, **fields):
    defaults = {
        "medallion": "M",
        "hack_license": "H",
        "vendor_id": "V",
        "passenger_count": 1,
    }
    dropoff = pickup and pickup + datetime.timedelta(seconds=secs)
    time_fields = {
        "pickup_datetime": pickup,
        "dropoff_datetime": dropoff,
        "trip_time_in_secs": secs,
    }
    return (
        defaults
        | ROUTE
        | time_fields
        | {"trip_distance": 1.5, "loaded_on": MONDAY.date()}
        | fields
    )


def trips(*rows):
    return [{"trip_id": trip_id} | row for trip_id, row in enumerate(rows)]


def readings(*observations):
    return [
        (reading_id, after(minute), rain)
        for reading_id, (minute, rain) in enumerate(observations)
    ]


def log(*lines, job=1):
    return [(1000 * job + index, job, line) for index, line in enumerate(lines)]


def make_attempt_lines(task_id, attempt_id, start, finish=None, status="SUCCESS"):
    prefix = f'MapAttempt TASKID="{task_id}" TASK_ATTEMPT_ID="{attempt_id}"'
    finish_lines = (
        [f'{prefix} FINISH_TIME="{finish}999" TASK_STATUS="{status}"'] if finish else []
    )
    return [f'{prefix} START_TIME="{start}000"', *finish_lines]
