"""Generators for a small test archive in which nearly every row is an edge case.

All data is synthetic, and much of the text is intentionally malformed.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from rainfare.sources.tables import SCHEMAS
from tests.support import arrow_table

_FILE_NAMES = ["a.csv", "b c.csv", "b+c.csv", "100%.csv", "Z"]
_PICKUPS = [
    *(f"2023-11-05 0{hour}:30:{second}" for hour in "156" for second in ("00", "59")),
    *("2024-03-10 02:30:10", "2024-03-10 07:30:10", "2024-02-29 23:59:59"),
    *("2024-01-02 13:27:01", "2024-01-21 03:27:02"),
    *(
        "0001-01-01 00:00:30",
        "1582-10-10 12:00:00",
        "1969-12-31 23:59:30",
        "9999-12-31 23:59:59",
    ),
]
_INVALID_PICKUPS = [
    *(
        "0000-01-01 00:00:00",
        "2023-02-29 10:00:00",
        "2023-11-05 24:00:00",
        "2023-11-05 01:30:60",
    ),
    *(
        "2023-11-05T01:30:00",
        "2023-11-05 01:30:00.5",
        " 2023-11-05 01:30:00",
        "2023-11-5 1:30:00",
    ),
    *(
        "２０２３-11-05 01:30:00",
        "2023-11-05 01:30:00\u2028",
        "2023-13-01 00:00:00",
        "",
    ),
]
_NUMBERS = [
    *(
        "1",
        "-0",
        "+7",
        "007",
        " 12\t",
        ".70",
        "5.",
        "-73.98",
        "2147483647",
        "2147483648",
    ),
    *("", " ", ".", "-", "NaN", "1e3", "1.2.3", "0x10", "1d", "٣", "1\xa0", "\x001"),
]
_GAUGE_TIMES = [
    *(
        "11-5-2023 5:30 GMT",
        "11-05-2023 06:30 UTC",
        "11-5-2023 1:30 EDT",
        "11-5-2023 1:30 EST",
    ),
    *(
        "11-5-2023 1:30 GMT",
        "3-10-2024 2:30 GMT",
        "3-10-2024 2:30 EST",
        "2-29-2024 23:59 GMT",
    ),
    *(
        "1-2-2024 13:27 GMT",
        "1-2-2024 18:27 GMT",
        "12-31-1969 23:59 GMT",
        "10-10-1582 12:00 UTC",
    ),
    *(
        "21-1-2024 3:27 GMT",
        "2-30-2024 0:00 GMT",
        "1-1-0000 0:00 GMT",
        "1-1-2024 24:00 GMT",
    ),
    *(
        "1-1-2024 0:60 GMT",
        "1-1-2024 0:5 GMT",
        "1-1-2024 0:05 gmt",
        "1-1-2024 0:05",
        "",
    ),
    *(" 1-1-2024 0:05 GMT", '"1-1-2024" 0:05 GMT', "0-1-2024 0:05 GMT"),
]
_RAIN_AMOUNTS = [
    *(
        ',"0,03"',
        ',"0,36"',
        ",1,5",
        ",2",
        ",-99",
        ", 0.25\t",
        ',"0,07",,',
        ",,5",
        ",12345678",
    ),
    *("", ",", ",,,", ',"1,234,5"', ",T", ", ", ",0.5,1", ",1e3"),
]


def tables(seed: int, start: datetime.datetime | None = None) -> dict[str, list[tuple]]:
    """Generate all tables. Timestamps span two days from ``start`` (by default, a DST change)."""
    rng = Random(seed)
    start = start or datetime.datetime(2024, 3, 9, 12)
    return {
        "trip_lines": _assign_row_ids(
            rng, [_generate_trip_line(rng) for _ in range(300)]
        ),
        "weather_lines": _assign_row_ids(
            rng, [_generate_weather_line(rng) for _ in range(200)]
        ),
        "trips": _assign_row_ids(
            rng, _add_duplicates(rng, [_generate_trip(rng, start) for _ in range(400)])
        ),
        "rain_readings": _assign_row_ids(
            rng, [_generate_reading(rng, start) for _ in range(120)]
        ),
        "task_log": _assign_row_ids(rng, [_generate_log_line(rng) for _ in range(600)]),
        "sort_records": _add_duplicates(
            rng, [_generate_record(rng) for _ in range(150)]
        ),
        "sorted_shards": _assign_row_ids(
            rng, [(rng.choice(_FILE_NAMES), *_generate_record(rng)) for _ in range(60)]
        ),
        "page_hits": _add_duplicates(
            rng, [_generate_page_hit(rng, start) for _ in range(400)]
        ),
        "documents": _assign_row_ids(rng, [_generate_document(rng) for _ in range(40)]),
        "events": [_generate_event(rng) for _ in range(150)],
        "backup_log": _assign_row_ids(
            rng, [_generate_log_line(rng) for _ in range(900)]
        ),
    }


def write_archive(folder: Path, rows_by_table: Mapping[str, list[tuple]]) -> str:
    """Write every archive table as Parquet. Tables missing from ``rows_by_table`` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _assign_row_ids(rng: Random, rows: list[tuple]) -> list[tuple]:
    ids = rng.sample(range(-len(rows), 5 * len(rows)), len(rows))
    return [(row_id, *row) for row_id, row in zip(ids, rows)]


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 3)


def _maybe_null(rng: Random, value: object) -> object:
    return None if rng.random() < 0.08 else value


def _generate_trip_line(rng: Random) -> tuple:
    text_fields = rng.choices(["A", "a", "", " ", 'x"y', "é~", "t\t"], k=4)
    pickup = rng.choice(_PICKUPS * 3 + _INVALID_PICKUPS)
    dropoff = rng.choice(_PICKUPS + _INVALID_PICKUPS)
    fields = [*text_fields[:3], rng.choice(_NUMBERS), text_fields[3], pickup, dropoff]
    fields = (fields + rng.choices(_NUMBERS, k=9))[
        : rng.choice([0, 5, 6, 7, 14, 14, 16])
    ]
    if rng.random() < 0.2:
        fields = ["M", "H", "V", "1", "N", _PICKUPS[0]]
    prefix, suffix = rng.choices(["", "", "", " ", "\t\x00", "\xa0", "\t,0.5"], k=2)
    return rng.choice(_FILE_NAMES), prefix + ",".join(fields) + suffix


def _generate_weather_line(rng: Random) -> tuple:
    return rng.choice(_FILE_NAMES), rng.choice(_GAUGE_TIMES) + rng.choice(_RAIN_AMOUNTS)


def _generate_boundary_timestamp(
    rng: Random, start: datetime.datetime, offsets: list[float]
) -> datetime.datetime:
    """Return a timestamp at or near a half-hour boundary, so gaps often equal a threshold."""
    return start + datetime.timedelta(
        seconds=1800 * rng.randrange(96) + rng.choice(offsets)
    )


def _generate_trip(rng: Random, start: datetime.datetime) -> tuple:
    pickup = _generate_boundary_timestamp(rng, start, [0, 0, 0, 1, -1, 59, 60, 61, 700])
    duration_secs = rng.choice(
        [-60, 0, 1, 59, 60, 600, 1800, 1801, 7200, 86_400, 86_401, 90_000_000]
    )
    longitudes = [-75.0, -73.0, -73.99, -73.985, -73.99, 0.0]
    latitudes = [40.0, 42.0, 40.75, 40.755]
    fields = [
        rng.choice(["HOT"] * 6 + ["hot", "", "D1", *"ABCDEFG"]),
        rng.choice(["D1"] * 9 + [f"D{driver_id}" for driver_id in range(20)]),
        rng.choice(["V", "v", "V "]),
        rng.choice([1, 2, 0]),
        rng.choice("YN"),
        pickup,
        pickup + datetime.timedelta(seconds=duration_secs),
        rng.choice([0, 1, 9, 10, -3, 2**31 - 1, -(2**31)]),
        rng.choice(
            [duration_secs, duration_secs + 60, duration_secs - 61, 2**31 - 1, -(2**31)]
        ),
        rng.choice([0.0, -0.0, -1.0, 0.25, 2.5, 100.0, 100.5]),
        *(rng.choice(coordinates) for coordinates in (longitudes, latitudes) * 2),
    ]
    loaded_on = rng.choice([datetime.date(2023, 12, 31), datetime.date(2024, 1, 1)])
    return (*(_maybe_null(rng, field) for field in fields), loaded_on)


def _generate_reading(rng: Random, start: datetime.datetime) -> tuple:
    observed_at = _generate_boundary_timestamp(
        rng, start + datetime.timedelta(hours=2), [0, 0, 0, 60]
    )
    rain = rng.choice([None, 0.0, -0.0, -1.0, 0.25, 0.26, 0.75, 0.76, 0.03, 0.36])
    delay = datetime.timedelta(days=rng.choice([-1, 0, 1, 2, 30]))
    return _maybe_null(rng, observed_at), rain, observed_at.date() + delay


def _generate_log_line(rng: Random) -> tuple:
    def fuzz_integer(value: int) -> str:
        return rng.choice([str(value)] * 8 + ["", "-5", "12.5", " 7", "9" * 19, "٣"])

    def generate_timestamp() -> str:
        clock_skew_ms = rng.choice([0] * 9 + [7_300_000])
        return fuzz_integer(1_700_002_790_000 + rng.randrange(20_000) + clock_skew_ms)

    counter_names = ["File Systems.HDFS bytes written"] * 3 + [
        "Records",
        "records",
        " Records",
        "a,b",
        "",
    ]
    counter_values = rng.choices([0, 5, 10**18 - 1], k=3)
    counters = [
        f"{rng.choice(counter_names)}:{fuzz_integer(count)}" for count in counter_values
    ]
    attributes = [
        (
            0.95,
            "TASKID",
            rng.choice(["t1", "t2", "t10", "T1", "", "é", "x y=z", "t3", "t4"]),
        ),
        (0.05, "TASKID", "t2"),
        (0.9, "TASK_TYPE", rng.choice(["REDUCE", "REDUCE", "MAP", "reduce"])),
        (0.9, "TASK_ATTEMPT_ID", f"a{rng.randrange(12)}"),
        (0.4, "START_TIME", generate_timestamp()),
        *(
            (0.8, name, generate_timestamp())
            for name in ("SHUFFLE_FINISHED", "SORT_FINISHED", "FINISH_TIME")
        ),
        (0.3, "SUBMIT_TIME", generate_timestamp()),
        (0.8, "TASK_STATUS", rng.choice(["SUCCESS", "FAILED", "KILLED", "failed"])),
        (0.8, "HOSTNAME", rng.choice(["h1", "H1", "h2", ""])),
        (0.7, "COUNTERS", ",".join(counters)),
        (0.1, "ERROR", rng.choice([" TASKID=", 'said "no"', "a=b"])),
    ]
    sampled_attributes = [
        f'{name}="{value}"'
        for probability, name, value in attributes
        if rng.random() < probability
    ]
    rng.shuffle(sampled_attributes)
    event_type = rng.choice(
        ["MapAttempt", "ReduceAttempt", "Task"] * 4 + ["Job", "task", ""]
    )
    line = rng.choice([" "] * 12 + ["  ", "\t", " ="]).join(
        [event_type, *sampled_attributes]
    )
    return (
        rng.choice([1, 1, 1, 2, 3, -4]),
        line[: rng.choice([None] * 12 + [0, 4, 40, -1])],
    )


def _generate_record(rng: Random) -> tuple[bytes, bytes]:
    key_prefix = bytes([rng.choice([0x00, 0x08, 0x0A, 0x7F, 0x80, 0xFF])]) + bytes(8)
    fill_byte = rng.choice([b"\x00", b"\n", b"\r", b" ", b"\xff"])
    return key_prefix + rng.choice([b"\x00", b"\x00", b"\x7f", b"\x80"]), fill_byte * 90


def _generate_page_hit(rng: Random, start: datetime.datetime) -> tuple:
    urls = [
        "/",
        "/",
        "/",
        "",
        "/ ",
        "/A",
        "/a",
        "/é",
        "/e\u0301",
        "/\U0001f695",
        "/\uff5e",
        "/'",
    ]
    url = rng.choice([*urls, "/" + "long" * 10_000, f"/{rng.randrange(60)}"])
    hit_at = _generate_boundary_timestamp(rng, start, [0, -0.000001])
    return _maybe_null(rng, url), rng.choice([None, "", "-"]), _maybe_null(rng, hit_at)


def _generate_document(rng: Random) -> tuple:
    fragments = [
        "rain",
        "Rain",
        "é",
        "e\u0301",
        "\U0001f695",
        ".",
        *" \t\n\r\f\v\xa0\u2028",
    ]
    text = "".join(rng.choices(fragments, k=rng.randrange(30)))
    return _maybe_null(rng, text), rng.choice(["en", "EN", "", None])


def _generate_event(rng: Random) -> tuple:
    seconds = 60 * rng.randrange(-8, 8) + rng.choice([0, -0.5, 30, 59.999999])
    event_time = datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=seconds)
    event_type = rng.choice(["view", "view", "View", "click", None])
    value = rng.choice([None, float("nan"), float("inf"), -1.0, 0.36, 2.0])
    return rng.randrange(4), _maybe_null(rng, event_time), event_type, value
