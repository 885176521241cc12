"""Plausibility checks for trip records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rainfare.functions.times import DAY, epoch_seconds

MAX_MILES = 100
MAX_SECONDS = DAY
MAX_PASSENGERS = 9
CLOCK_TOLERANCE_SECONDS = 60


def elapsed_seconds() -> Column:
    """Return the seconds from pickup to drop-off."""
    return epoch_seconds("dropoff_datetime") - epoch_seconds("pickup_datetime")


def has_duration_mismatch() -> Column:
    """Check whether metered and elapsed time differ beyond tolerance; null if any input is null."""
    return (
        F.abs(elapsed_seconds() - F.col("trip_time_in_secs")) > CLOCK_TOLERANCE_SECONDS
    )


def has_plausible_distance() -> Column:
    """Check whether the distance is in the valid range; null if it is missing."""
    return (F.col("trip_distance") > 0) & (F.col("trip_distance") <= MAX_MILES)


def has_plausible_duration() -> Column:
    """Check whether the duration is in the valid range; null if it is missing."""
    return F.col("trip_time_in_secs").between(1, MAX_SECONDS)


def has_plausible_passengers() -> Column:
    """Check whether the passenger count is in the valid range; null if it is missing."""
    return F.col("passenger_count").between(1, MAX_PASSENGERS)


def is_usable() -> Column:
    """Check whether a trip is valid for distance and duration statistics."""
    has_pickup_time = F.col("pickup_datetime").isNotNull()
    return has_pickup_time & has_plausible_distance() & has_plausible_duration()
