"""Streaming jobs for raw trip and rain gauge lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.functions.text import trim
from rainfare.functions.times import minute_ms
from rainfare.operators.rejects import (
    STATUS,
    accepted,
    rejected,
    split_by_status,
    with_status,
)
from rainfare.operators.rows import last_per_key
from rainfare.operators.upsert import KeyedTable
from rainfare.plans.enrichment.matching import get_latest_rain_per_minute, with_rain_x10
from rainfare.plans.feeds.trips import check_trip_lines
from rainfare.plans.feeds.weather import check_weather_lines
from rainfare.sources.scratch import materialize
from rainfare.sources.tables import SCHEMAS
from rainfare.streaming.runtime import StreamJob
from rainfare.streaming.sinks import append_to_folder, apply_batches, upsert_to_table


def enrich_lines(
    trip_lines: DataFrame, weather_lines: DataFrame, folder: str, by_date: bool = False
) -> StreamJob:
    """Enrich incoming trip lines with rainfall from the static ``weather_lines`` and append them.

    Malformed lines go to ``rows/status=rejected`` in the same commit. With ``by_date``, valid
    lines are partitioned by ``pickup_date``, and a late trip adds a file to its date partition.
    """
    rain_by_minute = materialize(
        get_latest_rain_per_minute(check_weather_lines(weather_lines))
    )
    is_valid = F.isnull("reason")
    enriched_df = with_rain_x10(check_trip_lines(trip_lines), rain_by_minute).select(
        *trip_lines.drop("line_text").columns,
        F.when(is_valid, F.col("trip_line"))
        .otherwise(F.col("line_text"))
        .alias("trip_line"),
        minute_ms("pickup_datetime").alias("minute_ms"),
        F.col("pickup_datetime").cast("date").alias("pickup_date"),
        F.when(is_valid, F.col("rain_x10")).alias("rain_x10"),
        "reason",
    )
    enriched_df = with_status(enriched_df)
    partition_columns = [STATUS]
    if by_date:
        partition_columns.append("pickup_date")
        # Rebalance to coalesce a date's late rows into one file and let Spark split skewed dates.
        enriched_df = enriched_df.hint("rebalance", *partition_columns)
    return append_to_folder(enriched_df, folder, *partition_columns).viewed_as(
        lambda df: split_by_status(df)[0]
    )


def distinct_lines(trip_lines: DataFrame, folder: str) -> StreamJob:
    """Deduplicate valid trip lines by trimmed text, appending only the first occurrence.

    Streaming ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas
    an aggregation combines them map-side first. A line is new while its first and last batch
    timestamps are equal.
    """
    trimmed_df = trip_lines.select(trim(F.col("line_text")).alias("line_text"))
    valid_df = accepted(check_trip_lines(trimmed_df)).withColumn(
        "batch", F.current_timestamp()
    )
    deduplicated_df = valid_df.groupBy("trip_line", "pickup_datetime").agg(
        (F.min("batch") == F.max("batch")).alias("is_new")
    )
    new_lines = deduplicated_df.filter("is_new").drop("is_new")
    return upsert_to_table(new_lines, folder, ["trip_line"], each_key_once=True)


def latest_readings(weather_lines: DataFrame, folder: str) -> StreamJob:
    """Upsert the latest rain reading for each minute; malformed lines go to ``rejects``."""
    spark = weather_lines.sparkSession
    schema = "observed_at timestamp_ntz, line_id bigint, rain double"
    readings_table = KeyedTable(
        spark, f"{folder}/table", schema, ["observed_at"], order="line_id"
    )
    rejects_schema = f"{SCHEMAS['weather_lines']}, reason string"
    rejects_table = KeyedTable(spark, f"{folder}/rejects", rejects_schema, ["line_id"])

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        rejects_table.upsert(rejected(batch_df), batch_name)
        readings_table.upsert(
            last_per_key(accepted(batch_df), ["observed_at"], ["line_id"]), batch_name
        )

    return apply_batches(
        check_weather_lines(weather_lines), folder, upsert_batch, readings_table.read
    )
