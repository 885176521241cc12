"""Fleet report queries over the trip archive."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.plans.fleet import activity, by_cab, pooling, quality, repairs, size
from rainfare.sizing import choose_task_count
from rainfare.sources.scratch import create_work_folder, write_and_reread
from rainfare.sources.tables import load_table, load_trips_and_readings

SECOND_LOAD_START = datetime.date(2024, 1, 1)


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vendor's invalid and duplicate trips, which enrichment does not filter out."""
    return quality.count_faults_by_vendor(load_table(spark, data_dir, "trips"))


def trip_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vendor's ingestion delays in days and the cumulative share of trips received."""
    return quality.count_delays_by_vendor(load_table(spark, data_dir, "trips"))


def repair_trip_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair swapped coordinates, invalid times and missing distances; reject unfixable trips."""
    return repairs.repair_archive(
        load_table(spark, data_dir, "trips"), create_work_folder(spark)
    )


def upsert_resent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the trips in two batches and return the latest version of each trip."""
    trips = load_table(spark, data_dir, "trips")
    table = quality.CurrentTrips(spark, create_work_folder(spark))
    table.load(trips.filter(F.col("loaded_on") < SECOND_LOAD_START), "first")
    table.load(trips.filter(F.col("loaded_on") >= SECOND_LOAD_START), "second")
    details = ("dropoff_datetime", "passenger_count", "trip_distance")
    return table.current.read().select(
        *quality.TRIP_KEY_COLUMNS, "trip_id", "first_trip_id", *details
    )


def secondary_sort_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips clustered by cab and sorted by pickup time; return each row's file and rank."""
    trips = load_table(spark, data_dir, "trips")
    path = f"{create_work_folder(spark)}/by_cab"
    by_cab.write_trips_by_cab(trips, path, choose_task_count(trips))
    written = by_cab.read_trips_by_cab(spark, path)
    return written.select(
        "trip_id", "medallion", "pickup_datetime", "place_in_group", "file_no"
    )


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each driver's trips into shifts, with activity totals and wet trip counts."""
    return activity.sessionize_shifts(*load_trips_and_readings(spark, data_dir))


def cab_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cab's idle time before each trip and flag whether the hour was wet."""
    return activity.compute_idle_times(*load_trips_and_readings(spark, data_dir))


def fare_search_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the idle time and distance between fares by hour of day and weather."""
    return activity.summarize_fare_searches(*load_trips_and_readings(spark, data_dir))


def poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trip to the one closest in time on a similar route, and flag wet trips."""
    return pooling.find_pooling_partners(*load_trips_and_readings(spark, data_dir))


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cab's overlapping trips, a sign of duplicates, bad clocks or shared medallions."""
    return activity.find_overlapping_trips(load_table(spark, data_dir, "trips"))


def trips_under_way_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active trips and their passengers at each minute."""
    return activity.count_active_trips_per_minute(load_table(spark, data_dir, "trips"))


def approx_active_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cabs and drivers per day, month and overall from stored daily sketches."""
    sketches = size.build_daily_sketches(load_table(spark, data_dir, "trips"))
    return size.estimate_active_fleet(
        write_and_reread(sketches, f"{create_work_folder(spark)}/daily")
    )


def cab_driver_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of cabs, such as garages, that are connected by shared drivers."""
    return size.find_connected_cabs(load_table(spark, data_dir, "trips"))
