"""Audit reports on the minute join's keys, match coverage and skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.functions.times import (
    epoch_minute,
    from_epoch_minute,
    minute_ms,
    text_key,
)
from rainfare.operators.joins import join_on_minute
from rainfare.operators.rows import tagged_union
from rainfare.plans.enrichment.matching import get_latest_reading_per_minute
from rainfare.plans.enrichment.pickups import flag_hot_minutes, count_trips_per_minute
from rainfare.plans.feeds.quarantine import TRIP_TAG, WEATHER_TAG


def build_minute_keys(trips: DataFrame, time_zone: str) -> DataFrame:
    """Return each pickup minute as wall-clock time, text, and epoch ms in UTC and ``time_zone``."""
    return trips.select(
        "trip_id",
        from_epoch_minute(epoch_minute("pickup_datetime")).alias("local_minute"),
        text_key("pickup_datetime").alias("text_key"),
        minute_ms("pickup_datetime").alias("utc_minute_ms"),
        minute_ms("pickup_datetime", time_zone).alias("zoned_minute_ms"),
    )


def union_feeds(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Union trips and readings with a common minute key, tagging each row with its ``source``."""

    def select_with_minute_key(
        df: DataFrame, id_col: str, time_col: str, *extra_cols: str
    ) -> DataFrame:
        minute_key = minute_ms(time_col).alias("minute_ms")
        return df.select(F.col(id_col).alias("source_id"), minute_key, *extra_cols)

    return tagged_union(
        {
            TRIP_TAG: select_with_minute_key(
                trips, "trip_id", "pickup_datetime", "medallion", "trip_distance"
            ),
            WEATHER_TAG: select_with_minute_key(
                readings, "reading_id", "observed_at", "rain"
            ),
        }
    )


def find_text_key_collisions(trips: DataFrame) -> DataFrame:
    """Find text keys shared by multiple pickup minutes, whose trips mix in text-keyed output."""
    return (
        count_trips_per_minute(trips)
        .withColumn("minute", from_epoch_minute("minute"))
        .groupBy(text_key("minute").alias("text_key"))
        .agg(
            F.count("*").alias("n_minutes"),
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
            F.sum("n_trips").alias("n_trips"),
        )
        .filter(F.col("n_minutes") > 1)
    )


def compute_match_coverage(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Count trips per day by join outcome: unmatched, or matched to a null, dry or wet reading."""
    pickups = trips.select("pickup_datetime").dropna()
    is_matched = F.col("reading_id").isNotNull()
    rain = F.col("rain")
    return (
        join_on_minute(
            pickups, "pickup_datetime", get_latest_reading_per_minute(readings)
        )
        .groupBy(F.col("pickup_datetime").cast("date").alias("pickup_date"))
        .agg(
            F.count("*").alias("n_trips"),
            F.count_if(~is_matched).alias("n_unmatched"),
            F.count_if(is_matched & rain.isNull()).alias("n_empty"),
            F.count_if(rain <= 0).alias("n_dry"),
            F.count_if(rain > 0).alias("n_wet"),
            (F.count_if(is_matched) / F.count("*")).alias("match_rate"),
        )
    )


def find_hot_minutes(trips: DataFrame, skew_factor: float = 10) -> DataFrame:
    """Find minutes with over ``skew_factor`` times the mean pickups of the day's other minutes.

    These are the join's hot keys, and most of their trips are matched to rain from the wrong time.
    """
    hot_minutes = flag_hot_minutes(trips, skew_factor).filter("is_crowded")
    return hot_minutes.select(
        from_epoch_minute("minute").alias("minute_at"), "n_trips", "usual_trips"
    )
