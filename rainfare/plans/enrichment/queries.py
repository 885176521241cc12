"""Queries that run the minute join and its audits on the archive tables.

File-based jobs export the archived lines as text, process them, and read their output back.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.times import (
    MINUTE_MS,
    epoch_minute,
    from_epoch_minute,
    minute_ms,
    text_key,
)
from rainfare.operators.joins import join_on_minute, last_per_minute
from rainfare.operators.rows import last_per_key
from rainfare.plans.enrichment import audits, runs
from rainfare.plans.enrichment.matching import rain_x10
from rainfare.plans.enrichment.revisions import EnrichedTrips
from rainfare.session import run_concurrently
from rainfare.sources.scratch import temporary_folder, create_work_folder
from rainfare.sources.tables import load_table, load_trips_and_readings
from rainfare.sources.text_files import export_lines

LOCAL_ZONE = "America/New_York"
ON_TIME_DAYS = 1


@contextmanager
def _open_archived_feeds(spark: SparkSession, data_dir: str) -> Iterator[runs.Feeds]:
    with temporary_folder(spark) as folder:
        paths = {name: f"{folder}/{name}" for name in ("trip_lines", "weather_lines")}
        tables = {
            path: load_table(spark, data_dir, name) for name, path in paths.items()
        }
        run_concurrently(
            spark,
            *(partial(export_lines, lines, path) for path, lines in tables.items()),
        )
        yield runs.Feeds.scan(spark, *paths.values())


def enrich_trips_by_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trip line with ``rain_x10`` for its UTC pickup minute, sorted by minute."""
    with _open_archived_feeds(spark, data_dir) as feeds:
        run = runs.enrich_by_instant(feeds, create_work_folder(spark))
    return runs.read_run(spark, run).select(
        "row_no",
        "trip_line",
        minute_ms("pickup_datetime").alias("minute_ms"),
        "rain_x10",
    )


def enrich_trips_by_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trip line with rain for its local wall-clock minute, sorted by text key."""
    with _open_archived_feeds(spark, data_dir) as feeds:
        run = runs.enrich_by_wall_clock(feeds, create_work_folder(spark), LOCAL_ZONE)
    return runs.read_run(spark, run).select(
        "row_no",
        "trip_line",
        from_epoch_minute(epoch_minute("pickup_datetime")).alias("local_minute"),
        text_key("pickup_datetime").alias("text_key"),
        "rain_x10",
    )


def enrich_last_trip_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each minute's last trip line to that minute's last rain reading."""
    with _open_archived_feeds(spark, data_dir) as feeds:
        run = runs.enrich_last_per_minute(feeds, create_work_folder(spark))
    return runs.read_run(spark, run, numbered=False).select(
        minute_ms("pickup_datetime").alias("minute_ms"), "trip_line", "rain_x10"
    )


def compare_enrichment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment in UTC and in local time, and count the trips that differ per day."""
    output_root = create_work_folder(spark)
    with _open_archived_feeds(spark, data_dir) as feeds, runs.sharing_one_sort(
        feeds
    ) as shared_feeds:
        utc_run = runs.enrich_by_wall_clock(shared_feeds, output_root, run_id="utc")
        local_run = runs.enrich_by_wall_clock(
            shared_feeds, output_root, LOCAL_ZONE, run_id="local"
        )
    comparison = runs.compare_runs(spark, utc_run, local_run)
    return comparison.withColumnsRenamed(
        {"wet_first": "wet_utc", "wet_second": "wet_local"}
    )


def late_readings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store trips enriched with on-time readings, then merge in the late-arriving readings."""
    trips, readings = load_trips_and_readings(spark, data_dir)
    is_late = F.datediff("loaded_on", F.col("observed_at").cast("date")) > ON_TIME_DAYS
    table = EnrichedTrips(spark, create_work_folder(spark))
    table.load("on-time", trips, readings.filter(~is_late))
    table.load("late", readings=readings.filter(is_late))
    is_revised = (F.col("first_rain_x10") != F.col("rain_x10")).alias("revised")
    return table.read().select("trip_id", "first_rain_x10", "rain_x10", is_revised)


def join_events_on_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the minute join on two large inputs: view events as readings, other events as facts."""
    events = load_table(spark, data_dir, "events").dropna(subset="ts")
    is_reading = F.col("event_type").eqNullSafe("view")
    readings = events.filter(is_reading).select(
        F.col("event_id").alias("view_id"), "ts", "value"
    )
    latest_readings = last_per_minute(readings, "ts", ["view_id", "value"])
    facts = events.filter(~is_reading).select("event_id", "ts")
    return join_on_minute(facts, "ts", latest_readings).select(
        "event_id",
        (F.col("minute") * MINUTE_MS).alias("minute_ms"),
        F.col("view_id").isNotNull().alias("matched"),
        rain_x10("value"),
    )


def last_reading_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings to one per minute, keeping the most recently delivered."""
    readings = load_table(spark, data_dir, "rain_readings").dropna(subset="observed_at")
    latest_readings = last_per_key(
        readings, ["observed_at"], ["reading_id"], n_readings=F.count("*")
    )
    return latest_readings.select(
        "observed_at", "reading_id", "rain", "loaded_on", "n_readings"
    )


def trip_minute_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's minute join keys: wall-clock, text, UTC and local time zone."""
    return audits.build_minute_keys(load_table(spark, data_dir, "trips"), LOCAL_ZONE)


def tagged_union_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union trips and readings into one feed with a common minute key."""
    return audits.union_feeds(*load_trips_and_readings(spark, data_dir))


def text_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unpadded text keys shared by more than one pickup minute."""
    return audits.find_text_key_collisions(load_table(spark, data_dir, "trips"))


def match_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily join coverage, splitting zero-rain trips into unmatched, null and dry."""
    return audits.compute_match_coverage(*load_trips_and_readings(spark, data_dir))


def crowded_pickup_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes with pickups far above the day's baseline, e.g. from meter clock resets."""
    return audits.find_hot_minutes(load_table(spark, data_dir, "trips"))
