"""Cab and driver activity over time.

A placeholder medallion shared by many cabs skews the data, so no job here requires all of a
medallion's trips to be in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.functions.geo import straight_line_miles
from rainfare.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    epoch_seconds,
    from_epoch_minute,
    from_epoch_seconds,
)
from rainfare.functions.trips import MAX_SECONDS, elapsed_seconds
from rainfare.operators.intervals import count_active, count_overlaps, expand_intervals
from rainfare.operators.ordered import OrderedRows
from rainfare.operators.sessions import slot, with_session_start
from rainfare.plans.rain.series import with_wet_flag
from rainfare.sources.scratch import materialize

SHIFT_GAP = 4 * HOUR


def sessionize_shifts(
    trips: DataFrame, readings: DataFrame, gap: int = SHIFT_GAP
) -> DataFrame:
    """Group each driver's trips into shifts, which end when no pickup follows for ``gap`` seconds.

    Trips are pre-aggregated by driver, time slot and cab before sessionization.
    """
    pickup_secs = epoch_seconds("pickup_datetime")
    cab_slot_stats = materialize(
        with_wet_flag(
            trips.dropna(subset=["hack_license", "pickup_datetime"]), readings
        )
        .groupBy("hack_license", slot(pickup_secs, gap).alias("slot"), "medallion")
        .agg(
            F.min(pickup_secs).alias("first"),
            F.max(pickup_secs).alias("last"),
            F.count("*").alias("n_trips"),
            F.count_if("wet").alias("wet_trips"),
            F.sum("trip_distance").alias("distance"),
        )
    )
    keys = ["hack_license", "slot"]
    slots = cab_slot_stats.groupBy(*keys).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    slot_to_shift = with_session_start(slots, "hack_license", gap).select(
        *keys, "session_start"
    )
    return (
        cab_slot_stats.join(slot_to_shift, keys)
        .groupBy(
            "hack_license", from_epoch_seconds("session_start").alias("first_pickup")
        )
        .agg(
            from_epoch_seconds(F.max("last")).alias("last_pickup"),
            F.sum("n_trips").alias("n_trips"),
            F.sum("wet_trips").alias("wet_trips"),
            F.count_distinct("medallion").alias("n_cabs"),
            F.coalesce(F.sum("distance"), F.lit(0.0)).alias("distance"),
        )
    )


def compute_idle_times(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each trip with its cab's previous trip id and the idle seconds since that drop-off."""
    paired = with_wet_flag(_with_previous_trip(trips, "medallion", "trip_id"), readings)
    previous_id = F.col("previous.trip_id").alias("previous_trip_id")
    return paired.select("trip_id", previous_id, "idle_secs", "wet")


def summarize_fare_searches(
    trips: DataFrame, readings: DataFrame, gap: int = SHIFT_GAP
) -> DataFrame:
    """Summarize the time and distance cabs travel empty between fares, by hour of day and weather.

    A search is the interval between consecutive trips with the same driver, cab and shift (pickups
    at most ``gap`` seconds apart). It is ``untimed`` if the earlier trip's drop-off is missing or
    after the next pickup. Distances are straight-line miles, where both positions are known.
    """
    dropoff_cols = ("dropoff_longitude", "dropoff_latitude")
    idle_secs = F.col("idle_secs")
    cab_driver_key = F.concat(
        F.length("medallion"), F.lit(":"), "medallion", "hack_license"
    )
    keyed = trips.withColumn("seat", cab_driver_key)
    paired = _with_previous_trip(keyed, "seat", "pickup_datetime", *dropoff_cols)
    pickup_gap_secs = epoch_seconds("pickup_datetime") - epoch_seconds(
        "previous.pickup_datetime"
    )
    searches = (
        paired.filter(pickup_gap_secs <= gap)
        .withColumns({name: F.col(f"previous.{name}") for name in dropoff_cols})
        .select(
            "pickup_datetime",
            F.when(idle_secs >= 0, idle_secs),
            F.when(idle_secs >= 0, straight_line_miles()),
        )
        .toDF("pickup_datetime", "idle_secs", "miles")
    )
    return (
        with_wet_flag(searches, readings)
        .groupBy(F.hour("pickup_datetime").alias("hour_of_day"), "wet")
        .agg(
            F.count(idle_secs).alias("n_searches"),
            F.count_if(idle_secs > HOUR).alias("n_over_an_hour"),
            F.count_if(idle_secs.isNull()).alias("n_untimed"),
            F.avg(idle_secs).alias("mean_secs"),
            F.avg("miles").alias("mean_miles"),
        )
    )


def _with_previous_trip(trips: DataFrame, group_col: str, *fields: str) -> DataFrame:
    """Add ``fields`` of the group's ``previous`` trip and the ``idle_secs`` since its drop-off."""
    valid_trips = trips.dropna(subset=[group_col, "pickup_datetime"])
    ordered = OrderedRows.by_sampling(
        valid_trips, group_col, ["pickup_datetime", "trip_id"]
    )
    paired = ordered.with_neighbours(
        before={"previous": F.struct("dropoff_datetime", *fields)}
    )
    idle_secs = epoch_seconds("pickup_datetime") - epoch_seconds(
        "previous.dropoff_datetime"
    )
    return paired.withColumn("idle_secs", idle_secs)


def find_overlapping_trips(trips: DataFrame) -> DataFrame:
    """Return trips that overlap other trips of the same cab, with their overlap counts."""
    intervals = trips.dropna(subset="medallion").select(
        "trip_id",
        "medallion",
        epoch_seconds("pickup_datetime").alias("start"),
        epoch_seconds("dropoff_datetime").alias("end"),
    )
    return count_overlaps(intervals, "medallion", "trip_id").filter(
        F.col("n_overlaps") > 0
    )


def count_active_trips_per_minute(trips: DataFrame) -> DataFrame:
    """Count active trips and passengers at the start of each minute, omitting empty minutes."""
    intervals = trips.filter(elapsed_seconds() <= MAX_SECONDS).select(
        F.ceil(epoch_seconds("pickup_datetime") / MINUTE).alias("start"),
        F.ceil(epoch_seconds("dropoff_datetime") / MINUTE).alias("end"),
        F.coalesce("passenger_count", F.lit(0)).cast("long").alias("passengers"),
    )
    active_counts = count_active(
        intervals, [], ["passengers"], block_width=DAY // MINUTE
    )
    return expand_intervals(active_counts, "minute").select(
        from_epoch_minute("minute").alias("minute_at"),
        F.col("active").alias("n_trips"),
        "passengers",
    )
