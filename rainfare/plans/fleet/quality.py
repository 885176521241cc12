"""Data quality reports for invalid, late and duplicate trips, and a deduplicated trip table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainfare.functions.geo import in_service_area
from rainfare.functions.times import DAY, epoch_seconds
from rainfare.functions.trips import (
    has_duration_mismatch,
    has_plausible_distance,
    has_plausible_passengers,
)
from rainfare.operators.upsert import DailyTable, KeyedTable
from rainfare.plans.enrichment.pickups import with_clock_reset_flag
from rainfare.session import run_concurrently
from rainfare.sources.tables import SCHEMAS, TRIP_FIELDS

TRIP_KEY_COLUMNS = ("medallion", "hack_license", "pickup_datetime")
"""Natural key of a trip, which stays the same when the trip is resent."""


def count_faults_by_vendor(trips: DataFrame) -> DataFrame:
    """Count the trips that fail each quality check, per vendor. A trip may fail several."""
    pickup = F.col("pickup_datetime")
    dropoff = F.col("dropoff_datetime")
    faults = {
        "missing_time": pickup.isNull() | dropoff.isNull(),
        "backward": dropoff < pickup,
        "time_mismatch": has_duration_mismatch(),
        "bad_distance": _fails_check(has_plausible_distance()),
        "bad_passengers": _fails_check(has_plausible_passengers()),
        "bad_position": _fails_check(
            in_service_area("pickup") & in_service_area("dropoff")
        ),
    }
    copies = F.col("copies")
    deduplicated = trips.groupBy(*TRIP_FIELDS).agg(F.count("*").alias("copies"))
    return deduplicated.groupBy("vendor_id").agg(
        F.sum(copies).alias("n_trips"),
        *(
            F.sum(F.when(fault, copies).otherwise(0)).alias(name)
            for name, fault in faults.items()
        ),
        F.sum(copies - 1).alias("repeats"),
    )


def _fails_check(check: Column) -> Column:
    return ~check.eqNullSafe(True)


def count_delays_by_vendor(trips: DataFrame) -> DataFrame:
    """Count each vendor's trips by the delay in days from pickup to ingestion.

    ``delivery`` is ``resent`` if a lower ``trip_id`` has the same natural key, ``clock_fault`` if
    the pickup is after the load date or comes from a reset clock, and ``first`` otherwise.
    ``share_delivered`` is the cumulative share received within the delay, per vendor and delivery
    type. For first deliveries, it shows how long late-arriving data keeps changing a day's totals.
    """
    delay = F.datediff("loaded_on", F.col("pickup_datetime").cast("date")).alias(
        "delay_days"
    )
    # Pre-aggregate duplicates so each window partition has one row per vendor and load date.
    delivery_counts = (
        with_clock_reset_flag(trips.dropna(subset="pickup_datetime"))
        .groupBy(*TRIP_KEY_COLUMNS, "vendor_id", delay, "reset_clock")
        .agg(F.count("*").alias("n"), F.min("trip_id").alias("lowest"))
    )
    is_first = F.col("lowest") == F.min("lowest").over(
        Window.partitionBy(*TRIP_KEY_COLUMNS)
    )
    has_null_key = F.isnull("medallion") | F.isnull("hack_license")
    first_count = F.when(has_null_key, F.col("n")).otherwise(is_first.cast("long"))
    has_clock_fault = F.col("reset_clock") | (F.col("delay_days") < 0)
    label = F.when(has_clock_fault, "clock_fault").otherwise("first")
    counts = F.create_map(
        label, F.col("firsts"), F.lit("resent"), F.col("n") - F.col("firsts")
    )
    window = Window.partitionBy("vendor_id", "delivery")
    share = F.sum("n_trips").over(window.orderBy("delay_days")) / F.sum("n_trips").over(
        window
    )
    return (
        delivery_counts.withColumn("firsts", first_count)
        .select("vendor_id", "delay_days", F.explode(counts).alias("delivery", "n"))
        .filter("n > 0")
        .groupBy("vendor_id", "delivery", "delay_days")
        .agg(F.sum("n").alias("n_trips"))
        .withColumn("share_delivered", share)
    )


class CurrentTrips:
    """A persistent table that holds the latest version of each trip, maintained by upserts.

    The row with the highest ``trip_id`` is kept regardless of its batch, so loads are idempotent
    and order-independent. Rows with a null key column are quarantined in ``set_aside``. A load
    rewrites only the affected pickup days.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.current = DailyTable(
            spark,
            f"{path}/current",
            f"{SCHEMAS['trips']}, first_trip_id bigint, day bigint",
            # Put the timestamp first so sorting stays fast when the data is skewed to one cab.
            keys=TRIP_KEY_COLUMNS[::-1],
            order="trip_id",
            totals={"first_trip_id": F.min("first_trip_id")},
        )
        self.set_aside = KeyedTable(
            spark, f"{path}/set_aside", SCHEMAS["trips"], keys=["trip_id"]
        )

    def load(self, trips: DataFrame, batch_id: str) -> None:
        """Upsert a batch of trips. If interrupted, retry with the same arguments."""
        has_null_key = F.array_contains(F.array(*map(F.isnull, TRIP_KEY_COLUMNS)), True)
        day = F.floor(epoch_seconds("pickup_datetime") / DAY)
        derived_columns = {"first_trip_id": F.col("trip_id"), "day": day}
        keyed_trips = trips.dropna(subset=TRIP_KEY_COLUMNS).withColumns(derived_columns)
        run_concurrently(
            trips.sparkSession,
            partial(self.current.upsert, keyed_trips, batch_id),
            partial(self.set_aside.upsert, trips.filter(has_null_key), batch_id),
        )
