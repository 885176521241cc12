"""Schemas and readers for the archive's Parquet tables, stored as ``<data_dir>/<name>.parquet``.

A table's ``*_id`` column records input order: later rows have higher IDs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Trip fields, in the order written by the taxi meters.
TRIP_FIELDS = {
    "medallion": "string",
    "hack_license": "string",
    "vendor_id": "string",
    "rate_code": "int",
    "store_and_fwd_flag": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_time_in_secs": "int",
    "trip_distance": "double",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
}

_TRIP_COLUMNS_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in TRIP_FIELDS.items()
)

SCHEMAS = {
    "trip_lines": "line_id bigint, file_name string, line_text string",
    "weather_lines": "line_id bigint, file_name string, line_text string",
    "trips": f"trip_id bigint, {_TRIP_COLUMNS_DDL}, loaded_on date",
    "rain_readings": "reading_id bigint, observed_at timestamp_ntz, rain double, loaded_on date",
    "task_log": "line_id bigint, job_id bigint, line_text string",
    "backup_log": "line_id bigint, job_id bigint, line_text string",
    "sort_records": "rec_key binary, rec_value binary",
    "sorted_shards": "record_id bigint, file_name string, rec_key binary, rec_value binary",
    "page_hits": "url string, referrer string, hit_at timestamp_ntz",
    "documents": "doc_id bigint, text string, lang string",
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an archive table, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files using the schema of the archive table ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an archive table with its declared schema."""
    return read_table(spark, table_path(data_dir, table_name), table_name)


def load_trips_and_readings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the typed ``trips`` and ``rain_readings`` tables."""
    return load_table(spark, data_dir, "trips"), load_table(
        spark, data_dir, "rain_readings"
    )
