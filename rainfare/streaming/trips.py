"""Streaming jobs for typed trip records."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.functions.times import (
    DAY,
    HOUR,
    epoch_seconds,
    from_epoch_minute,
    from_epoch_seconds,
)
from rainfare.operators.joins import lookup_join
from rainfare.operators.pruning import build_proximity_filter
from rainfare.operators.rows import tagged_union
from rainfare.operators.sessions import slot, with_session_start
from rainfare.operators.upsert import KeyedTable
from rainfare.plans.enrichment.revisions import EnrichedTrips
from rainfare.plans.feeds.quarantine import TRIP_TAG, WEATHER_TAG
from rainfare.plans.rain.series import build_rain_series
from rainfare.streaming.runtime import StreamJob
from rainfare.streaming.sinks import apply_batches, upsert_to_table

# State stays small: about 35,000 windows per year, regardless of trip volume.
_WINDOW_STATE_PARTITIONS = 4


def join_with_readings(trips: DataFrame, readings: DataFrame, folder: str) -> StreamJob:
    """Join each trip to the best reading for its pickup minute, regardless of arrival order.

    Spark's stream-stream outer join requires a watermark and cannot update emitted rows, so both
    sides are stored as tables: new trips look up readings, and new readings update affected trips.
    """
    table = EnrichedTrips(trips.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        is_trip = F.col("source") == TRIP_TAG
        table.load(batch_name, batch_df.filter(is_trip), batch_df.filter(~is_trip))

    def read_result() -> DataFrame:
        pickup_minute = from_epoch_minute("minute").alias("pickup_minute")
        return table.read().select("trip_id", pickup_minute, "reading_id", "rain_x10")

    combined_df = tagged_union(
        {
            TRIP_TAG: trips.select("trip_id", "pickup_datetime"),
            WEATHER_TAG: readings.select("reading_id", "observed_at", "rain"),
        }
    )
    return apply_batches(combined_df, folder, process_batch, read_result)


def sliding_demand(
    trips: DataFrame,
    readings: DataFrame,
    folder: str,
    length: str = "60 minutes",
    step: str = "15 minutes",
) -> StreamJob:
    """Count pickups and passengers per sliding window and join peak rain from static readings."""

    def aggregate_by_window(
        df: DataFrame, event_time: Column, *agg_exprs: Column
    ) -> DataFrame:
        windowed_df = df.groupBy(F.window(event_time, length, step)).agg(*agg_exprs)
        return windowed_df.select(
            F.col("window.start").alias("window_start"), "*"
        ).drop("window")

    demand_df = aggregate_by_window(
        trips,
        F.col("pickup_datetime"),
        F.count("*").alias("n_trips"),
        F.sum(F.coalesce("passenger_count", F.lit(0))).alias("passengers"),
    )
    max_rain = F.max("rain").alias("max_rain")
    rain_df = aggregate_by_window(
        build_rain_series(readings), from_epoch_minute("minute"), max_rain
    )
    job = upsert_to_table(demand_df, folder, ["window_start"])
    job = replace(job, state_partitions=_WINDOW_STATE_PARTITIONS)
    return job.viewed_as(
        lambda stored_df: lookup_join(stored_df, rain_df, ["window_start"])
    )


def cab_sessions(trips: DataFrame, folder: str, gap: int = HOUR) -> StreamJob:
    """Sessionize each cab's trips, grouping consecutive pickups at most ``gap`` seconds apart.

    Each batch is aggregated to one span per cab and time slot, then merged with the stored sessions
    for those cabs and days. A session merged into another is replaced by a zero-trip tombstone.
    """
    schema = "medallion string, first bigint, last bigint, n_trips bigint"
    table = KeyedTable(
        trips.sparkSession, f"{folder}/table", schema, ["medallion", "first"]
    )
    has_trips = F.col("n_trips") > 0

    def filter_candidate_sessions(
        pickups_df: DataFrame, sessions_df: DataFrame
    ) -> DataFrame:
        # Sessions only grow, so if one version passes this filter, all later versions do too.
        nearby_df = sessions_df.filter(
            build_proximity_filter(
                pickups_df.select("second"), DAY, "first", "last", gap
            )
        )
        pickup_days = F.collect_set(F.floor(F.col("second") / DAY)).alias("days")
        first_day = F.floor((F.col("first") - gap) / DAY)
        last_day = F.floor((F.col("last") + gap) / DAY)
        overlaps_pickup_day = F.exists(
            "days", lambda day: day.between(first_day, last_day)
        )
        cab_days_df = pickups_df.groupBy("medallion").agg(pickup_days)
        return lookup_join(
            nearby_df,
            cab_days_df,
            ["medallion"],
            "left_semi",
            where=overlaps_pickup_day,
        )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        spans_df = batch_df.groupBy(
            "medallion", slot(F.col("second"), gap).alias("slot")
        ).agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            F.count("*").alias("n_trips"),
        )
        stored_df = table.read(partial(filter_candidate_sessions, batch_df)).filter(
            has_trips
        )
        candidates_df = tagged_union(
            {"new": spans_df.drop("slot"), "stored": stored_df}
        )
        table.upsert(
            _compute_session_updates(
                with_session_start(candidates_df, "medallion", gap)
            ),
            batch_name,
        )

    def read_result() -> DataFrame:
        time_columns = [
            from_epoch_seconds(bound).alias(f"{bound}_pickup")
            for bound in ("first", "last")
        ]
        return (
            table.read().filter(has_trips).select("medallion", *time_columns, "n_trips")
        )

    pickups_df = trips.select(
        "medallion", epoch_seconds("pickup_datetime").alias("second")
    ).dropna()
    return apply_batches(pickups_df, folder, process_batch, read_result)


def _compute_session_updates(spans_df: DataFrame) -> DataFrame:
    """Return sessions with new spans, plus tombstones for stored sessions whose start changed."""
    is_new = F.col("source") == "new"
    is_session_key = F.col("key") == F.col("session_start")
    is_superseded = ~is_new & (F.col("first") != F.col("session_start"))
    keys = F.when(is_superseded, F.array("session_start", "first")).otherwise(
        F.array("session_start")
    )
    return (
        spans_df.withColumn("key", F.explode(keys))
        .groupBy("medallion", "key")
        .agg(
            F.max("last").alias("last"),
            F.sum(F.when(is_session_key, F.col("n_trips")).otherwise(0)).alias(
                "n_trips"
            ),
            F.bool_or(is_new | is_superseded).alias("changed"),
        )
        .filter("changed")
        .withColumnRenamed("key", "first")
    )
