"""Test the tables written by archive repair, using synthetic trips, many deliberately invalid."""

import math

import pytest

from rainfare.plans.fleet import queries
from rainfare.plans.fleet.repairs import repair_archive
from rainfare.session import overridden
from rainfare.sources.tables import load_table
from tests.awkward import write_archive
from tests.cases import after, trip, trips
from tests.support import assert_same_rows, collect_sorted_rows, count_rows_read, table

USABLE_TRIPS = [
    trip(after(), trip_distance=1.0),
    trip(after(), pickup_longitude=40.75, pickup_latitude=-74.0, trip_distance=2.0),
    trip(after(), medallion=None, trip_distance=math.nan),
]
UNREPAIRABLE_TRIPS = [
    trip(None, trip_distance=4.0),
    trip(None, dropoff_longitude=40.765625, dropoff_latitude=-74.0, trip_distance=0.0),
    trip(after(), dropoff_latitude=41.5, trip_distance=-1.0),
    trip(after(), pickup_longitude=None, trip_distance=9.0),
    trip(after(), pickup_longitude=math.nan, trip_distance=None),
    {},
]
EXPECTED_OUTCOMES = [
    (0, 1.0, -74.0, -74.0, "unchanged"),
    (1, 2.0, -74.0, -74.0, "repaired"),
    (2, 2.0, -74.0, -74.0, "repaired"),
    (3, 4.0, -74.0, -74.0, "rejected"),
    (4, 2.0, -74.0, -74.0, "rejected"),
    (5, None, -74.0, -74.0, "rejected"),
    (6, 9.0, None, -74.0, "rejected"),
    (7, None, None, -74.0, "rejected"),
    (8, None, None, None, "rejected"),
]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_writes_repaired_trips_and_raw_rejects_preserving_duplicates(
    spark, tmp_path, threshold
):
    data_dir = write_archive(
        tmp_path, {"trips": 2 * trips(*USABLE_TRIPS, *UNREPAIRABLE_TRIPS)}
    )
    raw_df = load_table(spark, data_dir, "trips")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        result_df = repair_archive(raw_df, f"{tmp_path}/out")
    columns = (
        "trip_id",
        "trip_distance",
        "pickup_longitude",
        "dropoff_longitude",
        "status",
    )
    assert_same_rows(collect_sorted_rows(result_df, *columns), 2 * EXPECTED_OUTCOMES)

    usable_df = spark.read.parquet(f"{tmp_path}/out/trips")
    assert usable_df.dtypes == [*raw_df.dtypes, ("status", "string")]
    expected = [
        (0, "M", 1.0, "unchanged"),
        (1, "M", 2.0, "repaired"),
        (2, None, 2.0, "repaired"),
    ]
    actual = collect_sorted_rows(
        usable_df, "trip_id", "medallion", "trip_distance", "status"
    )
    assert actual == sorted(2 * expected)

    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected")
    assert rejected_df.dtypes == raw_df.dtypes
    assert_same_rows(
        collect_sorted_rows(rejected_df),
        collect_sorted_rows(raw_df.filter(f"trip_id >= {len(USABLE_TRIPS)}")),
    )


def test_empty_archive_writes_two_empty_tables(spark, tmp_path):
    assert repair_archive(table(spark, "trips", []), str(tmp_path)).isEmpty()
    assert all(
        spark.read.parquet(f"{tmp_path}/{name}").isEmpty()
        for name in ("trips", "rejected")
    )


def test_scans_input_three_times_and_output_once(spark, tmp_path):
    rows = trips(
        *USABLE_TRIPS,
        *UNREPAIRABLE_TRIPS,
        *(trip(after(minute)) for minute in range(200)),
    )
    data_dir = write_archive(tmp_path, {"trips": rows})
    rows_read = count_rows_read(
        spark, lambda: queries.repair_trip_archive(spark, data_dir).collect()
    )
    assert rows_read // len(rows) == 4
