"""Feed parsing queries over the archived raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainfare.functions.times import minute_ms
from rainfare.operators.rejects import write_by_status
from rainfare.plans.feeds.quarantine import check_both_feeds, summarize_trip_files
from rainfare.plans.feeds.trips import parse_trip_fields
from rainfare.plans.feeds.weather import audit_date_order, check_weather_lines
from rainfare.sizing import spread
from rainfare.sources.scratch import create_work_folder
from rainfare.sources.tables import TRIP_FIELDS, load_table
from rainfare.sources.text_files import (
    scan_numbered_lines,
    unescape_file_name,
    write_line_files,
)


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the raw trip files and read each line with its file name and line number."""
    folder = f"{create_work_folder(spark)}/trips"
    write_line_files(load_table(spark, data_dir, "trip_lines"), folder, escape=True)
    lines = scan_numbered_lines(spark, folder).drop("row_no")
    return lines.withColumn("file_name", unescape_file_name("file_name"))


def parse_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid trip lines to a typed table and quarantine the invalid ones."""
    parsed = parse_trip_fields(spread(load_table(spark, data_dir, "trip_lines")))
    trips, _ = write_by_status(parsed, f"{create_work_folder(spark)}/trips")
    return trips.select("line_id", *TRIP_FIELDS, "line_text")


def parse_weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid gauge lines as typed readings and quarantine the invalid ones."""
    checked = check_weather_lines(load_table(spark, data_dir, "weather_lines"))
    keyed = checked.withColumn("minute_ms", minute_ms("observed_at"))
    readings, _ = write_by_status(keyed, f"{create_work_folder(spark)}/readings")
    return readings.select("line_id", "observed_at", "minute_ms", "n_fields", "rain")


def weather_date_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse gauge timestamps as month-first and day-first to show which order the feed uses."""
    audit = audit_date_order(load_table(spark, data_dir, "weather_lines"))
    return audit.select("line_id", "month_first", "day_first", "verdict")


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both feeds' valid and rejected lines separately. Return the rejects with reasons."""
    checked = check_both_feeds(
        load_table(spark, data_dir, "trip_lines"),
        load_table(spark, data_dir, "weather_lines"),
    )
    _, rejects = write_by_status(checked, f"{create_work_folder(spark)}/lines")
    return rejects


def trip_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trip file's line count, rejects and time range to help detect bad files."""
    return summarize_trip_files(load_table(spark, data_dir, "trip_lines"))
