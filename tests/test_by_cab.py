"""Tests for sorting and partitioning trips into files by cab, using synthetic data."""

import datetime
import math
from collections import Counter

import pytest

from rainfare.operators.sorting import sort_into_files
from rainfare.plans.fleet.by_cab import read_trips_by_cab, write_trips_by_cab
from tests.cases import after
from tests.support import (
    assert_same_rows,
    at,
    physical_plan,
    collect_sorted_rows,
    count_rows_read,
    table,
)


def test_row_numbers_continue_across_partitions_with_one_shuffle(spark):
    regular_cabs = [f"{letter}{i % 40}" for letter in "az" for i in range(99)]
    cabs = [None] * 300 + ["hot"] * 400 + regular_cabs
    df = table(spark, "trip_id bigint, cab string", enumerate(cabs))
    sorted_df = sort_into_files(df, "cab", ["trip_id"], 12, tasks=12, place="place")
    plan = physical_plan(sorted_df)
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)

    row_counts, cab_partitions = Counter(), set()
    for row in sorted_df.selectExpr("*", "spark_partition_id() AS task").collect():
        row_counts[row.cab] += 1
        cab_partitions.add((row.cab, row.task))
        assert (
            row.place == row_counts[row.cab] == cabs[: row.trip_id + 1].count(row.cab)
        )
    assert row_counts == Counter(cabs)
    partition_counts = Counter(cab for cab, _ in cab_partitions)
    assert {cab for cab, count in partition_counts.items() if count > 1} == {
        None,
        "hot",
    }


def test_row_numbering_adds_no_scan_when_no_group_spans_partitions(spark, tmp_path):
    spark.range(2000).selectExpr("id", "string(id % 500) AS cab").write.parquet(
        f"{tmp_path}/in"
    )
    df = spark.read.parquet(f"{tmp_path}/in")

    def run_sort(row_number_col):
        return sort_into_files(
            df, "cab", ["id"], 4, tasks=4, place=row_number_col
        ).collect()

    assert (
        count_rows_read(spark, lambda: run_sort("place"))
        == count_rows_read(spark, lambda: run_sort(None))
        > 0
    )


def test_precomputes_counts_only_for_groups_spanning_partitions(
    spark, tmp_path, monkeypatch
):
    cab_expr = "if(id % 4 = 0, 'hot', string(id)) AS cab"
    spark.range(2000).selectExpr("id", cab_expr).write.parquet(f"{tmp_path}/in")
    df = spark.read.parquet(f"{tmp_path}/in")
    plans = []
    monkeypatch.setattr(
        type(df), "collect", lambda self: plans.append(physical_plan(self)) or []
    )
    sort_into_files(df, "cab", ["id"], 12, tasks=12, place="place")
    assert len(plans) == 1 and "EqualTo(cab,hot)" in plans[0]


@pytest.mark.parametrize("busy", [[], [None], [""], [None, "", "hot"]])
def test_row_numbers_are_consecutive_with_duplicates_and_null_keys(spark, busy):
    cabs = [None, "", *map(str, range(200)), *busy * 150]
    input_rows = 2 * [
        (n, cab, after(-n) if n % 2 else None) for n, cab in enumerate(cabs)
    ]
    df = table(spark, "id bigint, cab string, pickup timestamp_ntz", input_rows)
    output_rows = sort_into_files(
        df, "cab", ["pickup", "id"], 12, tasks=12, place="place"
    ).collect()
    assert [row[:3] for row in output_rows] == df.sort("cab", "pickup", "id").collect()
    row_counts = Counter()
    for row in output_rows:
        row_counts[row.cab] += 1
        assert row.place == row_counts[row.cab]
    assert len({(row.cab, row.file_name) for row in output_rows}) == len(row_counts)


def test_round_trip_preserves_values_and_reads_without_shuffle(spark, tmp_path):
    medallions = [None, "", r"\N", "a,b\r\nc", "%2C +", "\ufeff東京 🚕"]
    distances = [None, math.nan, math.inf, -0.0, 0.1 + 0.2, 5e-324]
    times = [
        None,
        datetime.datetime.min,
        datetime.datetime.max,
        at("2024-03-10 02:30:00.000001"),
    ]
    rows = [
        {
            "trip_id": n,
            "medallion": medallion,
            "trip_distance": miles,
            "pickup_datetime": times[n % 4],
        }
        for n, (medallion, miles) in enumerate(zip(medallions, distances))
    ]
    trips = table(spark, "trips", rows)
    write_trips_by_cab(trips, f"{tmp_path}/out", 2)
    output_df = read_trips_by_cab(spark, f"{tmp_path}/out")
    assert "Exchange" not in physical_plan(output_df)
    assert output_df.dtypes == [
        *trips.dtypes,
        ("place_in_group", "bigint"),
        ("file_no", "int"),
    ]
    assert_same_rows(
        collect_sorted_rows(output_df, *trips.columns), collect_sorted_rows(trips)
    )
