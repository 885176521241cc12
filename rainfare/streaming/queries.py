"""Queries that replay the archive through a streaming job and return its final stored result."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.session import overridden
from rainfare.sizing import choose_task_count
from rainfare.sources.scratch import temporary_folder, create_work_folder
from rainfare.sources.tables import SCHEMAS, load_table, table_path
from rainfare.sources.text_files import unescape_file_name, write_line_files
from rainfare.streaming import counts, feeds, trips
from rainfare.streaming.runtime import (
    REPLAY_BATCHES,
    read_line_stream,
    replay,
    replay_folder,
)


@contextmanager
def _open_table_stream(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> Iterator[DataFrame]:
    """Yield an archive table as a stream, optionally selecting only ``columns``.

    The table is staged in a temporary folder only if it has too few files for several batches.
    """
    table_df = load_table(spark, data_dir, name).select(*columns or "*")
    if len(table_df.inputFiles()) >= 2 * REPLAY_BATCHES:
        stream_df = replay_folder(spark, table_path(data_dir, name), SCHEMAS[name])
        yield stream_df.select(table_df.columns)
    else:
        with temporary_folder(spark) as folder:
            yield replay(table_df, f"{folder}/inbox")


@contextmanager
def _open_stream_with_sized_shuffles(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> Iterator[DataFrame]:
    """Yield a job's only input stream, sizing all shuffles in the context for that table."""
    num_partitions = choose_task_count(
        load_table(spark, data_dir, name).select(*columns or "*")
    )
    # Each state partition writes files in every batch, so use fewer partitions for small inputs.
    with (
        overridden(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}),
        _open_table_stream(spark, data_dir, name, *columns) as stream_df,
    ):
        yield stream_df


def incremental_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trip files in two loads, enriching only the new files after each load."""
    lines_df = load_table(spark, data_dir, "trip_lines")
    output_dir = create_work_folder(spark)
    weather_df = load_table(spark, data_dir, "weather_lines")
    latest_file = F.lit(lines_df.agg(F.max("file_name")).first()[0])
    load_filters = {
        "backlog": F.col("file_name") < latest_file,
        "newest": F.col("file_name") == latest_file,
    }
    with temporary_folder(spark) as input_dir:
        for load_name, predicate in load_filters.items():
            write_line_files(
                lines_df.filter(predicate), f"{input_dir}/{load_name}", escape=True
            )
            job = feeds.enrich_lines(
                read_line_stream(spark, input_dir), weather_df, output_dir, by_date=True
            )
            enriched_df = job.catch_up()
    file_name = unescape_file_name("file_name").alias("file_name")
    return enriched_df.select(file_name, "trip_line", "pickup_date", "rain_x10")


def stream_enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming trip lines with static weather data."""
    weather_df = load_table(spark, data_dir, "weather_lines")
    with _open_stream_with_sized_shuffles(spark, data_dir, "trip_lines") as lines_df:
        enriched_df = feeds.enrich_lines(
            lines_df, weather_df, create_work_folder(spark)
        ).catch_up()
    return enriched_df.select("line_id", "trip_line", "minute_ms", "rain_x10")


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trip lines, including duplicates that arrive days later."""
    with _open_stream_with_sized_shuffles(
        spark, data_dir, "trip_lines", "line_text"
    ) as lines_df:
        return feeds.distinct_lines(lines_df, create_work_folder(spark)).catch_up()


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest rain amount per minute from gauge lines that include corrections."""
    with _open_stream_with_sized_shuffles(spark, data_dir, "weather_lines") as lines_df:
        return feeds.latest_readings(lines_df, create_work_folder(spark)).catch_up()


def stream_join_trips_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trips to readings by minute, updating trips whose reading is late or corrected."""
    with (
        _open_table_stream(spark, data_dir, "rain_readings") as readings_df,
        _open_table_stream(
            spark, data_dir, "trips", "trip_id", "pickup_datetime"
        ) as pickups_df,
    ):
        return trips.join_with_readings(
            pickups_df, readings_df, create_work_folder(spark)
        ).catch_up()


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickups and peak rain over one-hour windows that slide every 15 minutes."""
    readings_df = load_table(spark, data_dir, "rain_readings")
    with _open_stream_with_sized_shuffles(
        spark, data_dir, "trips", "pickup_datetime", "passenger_count"
    ) as pickups_df:
        return trips.sliding_demand(
            pickups_df, readings_df, create_work_folder(spark)
        ).catch_up()


def stream_cab_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each cab's trips, merging two sessions when a late trip bridges their gap."""
    with _open_stream_with_sized_shuffles(
        spark, data_dir, "trips", "medallion", "pickup_datetime"
    ) as pickups_df:
        return trips.cab_sessions(pickups_df, create_work_folder(spark)).catch_up()


def stream_job_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the progress of running jobs from their history log lines."""
    with _open_stream_with_sized_shuffles(spark, data_dir, "task_log") as log_df:
        return counts.job_progress(log_df, create_work_folder(spark)).catch_up()


def stream_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily view counts per URL."""
    with _open_stream_with_sized_shuffles(
        spark, data_dir, "page_hits", "url", "hit_at"
    ) as hits_df:
        return counts.page_views(hits_df, create_work_folder(spark)).catch_up()


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running word counts per language."""
    with _open_stream_with_sized_shuffles(
        spark, data_dir, "documents", "lang", "text"
    ) as documents_df:
        return counts.word_counts(documents_df, create_work_folder(spark)).catch_up()
