"""Tests for upsert idempotency, recovery from failed commits and compaction."""

from dataclasses import replace
from pathlib import Path
from random import Random

import pytest

from rainfare.operators.upsert import KeyedTable
from rainfare.plans.enrichment.revisions import EnrichedTrips
from rainfare.plans.fleet.quality import TRIP_KEY_COLUMNS, CurrentTrips
from rainfare.session import overridden
from rainfare.sources.tables import load_table
from tests.support import (
    assert_same_rows,
    at,
    physical_plan,
    collect_sorted_rows,
    stopping_at_commit,
    table,
)

SCHEMA = "key bigint, value bigint"


@pytest.fixture
def stored(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_folders=3)


def test_upsert_overwrites_matching_keys_and_preserves_snapshots(spark, stored):
    assert collect_sorted_rows(stored.read()) == []
    stored.upsert(table(spark, SCHEMA, [(1, 10), (2, 20), (None, 30)]), "a")
    snapshot_df = stored.read()
    stored.upsert(table(spark, SCHEMA, [(2, None), (None, 31), (3, 32)]), "b")
    assert collect_sorted_rows(stored.read()) == [
        (None, 31),
        (1, 10),
        (2, None),
        (3, 32),
    ]
    assert collect_sorted_rows(stored.read(lambda df: df.filter("key = 2"))) == [
        (2, None)
    ]
    assert collect_sorted_rows(snapshot_df) == [(None, 30), (1, 10), (2, 20)]


def test_replayed_batch_does_not_overwrite_later_upserts(spark, stored):
    for batch_id, value in (("a", 1), ("b", 2), ("a", 1)):
        stored.upsert(table(spark, SCHEMA, [(1, value)]), batch_id)
    assert collect_sorted_rows(stored.read()) == [(1, 2)]


def test_uncommitted_upsert_is_not_visible_and_can_be_retried(spark, stored):
    stored.upsert(table(spark, SCHEMA, [(1, 1)]), "a")
    with stopping_at_commit(1):
        stored.upsert(table(spark, SCHEMA, [(1, 2)]), "b")
    assert collect_sorted_rows(stored.read()) == [(1, 1)]
    stored.upsert(table(spark, SCHEMA, [(1, 2)]), "b")
    assert collect_sorted_rows(stored.read()) == [(1, 2)]
    assert len(stored.obsolete_folders()) == 1


def test_auto_compaction_preserves_table_contents(spark, stored):
    rng, expected = Random(5), {}
    for i in range(9):
        updates = dict.fromkeys(rng.sample(range(30), 5), i)
        expected |= updates
        stored.upsert(table(spark, SCHEMA, updates.items()), f"change-{i}")
        assert dict(stored.read().collect()) == expected
    assert len(list(Path(stored.path).iterdir())) - len(stored.obsolete_folders()) <= 3


@pytest.mark.parametrize(("order", "seventh"), [(None, -7), ("value", 7)])
def test_small_upsert_does_not_shuffle_large_table(spark, stored, order, seventh):
    stored = replace(stored, order=order)
    stored.upsert(
        spark.range(20_000).selectExpr("nullif(id, 0) AS key", "id AS value"), "large"
    )
    stored.compact()
    stored.upsert(
        table(spark, SCHEMA, [(None, 1), (7, -7), (-2, -2)]).coalesce(1), "small"
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        current_df = stored.read()
    assert "LeftAnti, BuildRight" in physical_plan(current_df)
    expected = {key: key for key in range(1, 20_000)} | {None: 1, 7: seventh, -2: -2}
    assert_same_rows(collect_sorted_rows(current_df), list(expected.items()))


def test_compaction_writes_latest_rows_to_single_parquet_directory(spark, stored):
    stored = replace(stored, order="value")
    stored.upsert(table(spark, SCHEMA, [(1, 5), (1, 9), (2, 3), (1, 7)]), "a")
    assert collect_sorted_rows(stored.read()) == [(1, 9), (2, 3)]
    with stopping_at_commit(1):
        stored.compact()
    stored.compact()
    assert "Exchange" not in physical_plan(stored.read())
    (compacted_dir,) = set(map(str, Path(stored.path).iterdir())) - set(
        stored.obsolete_folders()
    )
    assert collect_sorted_rows(spark.read.parquet(compacted_dir), "key", "value") == [
        (1, 9),
        (2, 3),
    ]


def test_upsert_rejects_path_traversal_in_batch_id(spark, stored):
    with pytest.raises(ValueError):
        stored.upsert(table(spark, SCHEMA, []), "../elsewhere")


def test_trip_loads_tolerate_reordering_replays_and_failed_commits(
    spark, awkward_archive, tmp_path
):
    trips_df = load_table(spark, awkward_archive, "trips")
    early_df = trips_df.filter("year(loaded_on) = 2023")
    late_df = trips_df.filter("year(loaded_on) = 2024")
    baseline, incremental = (
        CurrentTrips(spark, f"{tmp_path}/{name}") for name in ("plain", "troubled")
    )
    baseline.load(trips_df, "all")
    incremental.load(late_df, "late")
    with stopping_at_commit(2):
        incremental.load(early_df, "early")
    incremental.load(early_df, "early")
    incremental.load(late_df, "late-again")
    assert collect_sorted_rows(incremental.current.read()) == collect_sorted_rows(
        baseline.current.read()
    )
    null_key_df = trips_df.exceptAll(trips_df.dropna(subset=TRIP_KEY_COLUMNS))
    assert collect_sorted_rows(incremental.set_aside.read()) == collect_sorted_rows(
        null_key_df
    )


def test_only_higher_reading_id_updates_trip(spark, tmp_path):
    minutes = [at(f"2024-01-01 10:0{minute}") for minute in range(4)]
    trips_df = table(
        spark, "trip_id bigint, pickup_datetime timestamp_ntz", enumerate(minutes)
    )
    on_time_df = table(
        spark, "rain_readings", [(5, minutes[0], 0.5), (6, minutes[1], 0.5)]
    )
    late_rows = [(1, minutes[0], 0.1), (7, minutes[1], None), (2, minutes[2], 0.2)]
    late_df = table(spark, "rain_readings", late_rows)

    def read_written_trip_ids(batch_id):
        return collect_sorted_rows(
            spark.read.parquet(str(next(tmp_path.glob(f"trips/*-{batch_id}")))),
            "trip_id",
        )

    enriched_trips = EnrichedTrips(spark, str(tmp_path))
    enriched_trips.load("first", trips_df, on_time_df)
    enriched_trips.load("late", readings=late_df)
    enriched_trips.load("again", readings=late_df)
    assert (read_written_trip_ids("late"), read_written_trip_ids("again")) == (
        [(1,), (2,)],
        [],
    )
    actual = collect_sorted_rows(
        enriched_trips.read(), "trip_id", "first_rain_x10", "rain_x10"
    )
    assert actual == [(0, 5.0, 5.0), (1, 5.0, 0.0), (2, 0.0, 2.0), (3, 0.0, 0.0)]


def test_anti_join_does_not_broadcast_stored_trip_ids(spark, tmp_path, monkeypatch):
    trips_df = table(
        spark, "trip_id bigint, pickup_datetime timestamp_ntz", [(1, at("2024-01-01"))]
    )
    enriched_trips = EnrichedTrips(spark, str(tmp_path))
    plans = []
    enriched_trips.load("first", trips_df)
    monkeypatch.setattr(
        KeyedTable, "upsert", lambda _, df, __: plans.append(physical_plan(df))
    )
    enriched_trips.load("second", trips_df)
    (anti_join,) = (line for line in plans[0].splitlines() if "LeftAnti" in line)
    assert "SortMergeJoin" in anti_join
