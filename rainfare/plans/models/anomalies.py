"""Trip anomaly scoring to detect detours and faulty meters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.functions.geo import in_service_area, straight_line_miles
from rainfare.functions.trips import (
    has_duration_mismatch,
    has_plausible_distance,
    has_plausible_duration,
)
from rainfare.operators.joins import lookup_join
from rainfare.plans.enrichment.pickups import with_clock_reset_flag
from rainfare.plans.rain.series import with_wet_flag
from rainfare.sources.scratch import materialize

ANOMALY_THRESHOLD = 3.5
"""Minimum score at which a trip is flagged with a reason."""
FAULT_SCORE = 10.0
"""Minimum score assigned to an incomplete or invalid trip record."""

# Reason codes for the (low, high) outliers of each measure.
_REASONS = {
    "duration": ("too_fast", "too_slow"),
    "distance": ("very_short", "very_long"),
    "route": ("shorter_than_route", "detour"),
}
_PEER_GROUP_COLUMNS = ["hour_of_day", "wet"]
# Pseudo-count that shrinks each peer group's baseline towards the global baseline.
_PRIOR_PEER_COUNT = 5
# Bin width for log values (1% steps), which keeps the histograms small.
_STEP = 0.01
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_MIN_SPREAD = 0.05
# Added to both distances in the route ratio so rounding on short trips is not flagged as a detour.
_SLACK_MILES = 0.25


def score_trips(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute three robust z-scores, an anomaly ``score`` and a nullable ``reason`` per trip.

    Trips are compared with peers that share their hour of day and weather. Smaller peer groups
    are shrunk more towards the global baseline. ``duration_z`` measures seconds per mile,
    ``distance_z`` miles, and ``route_z`` the ratio of driven to straight-line distance. The
    z-scores are on a log scale, with centre and spread estimated from quartiles so that outliers
    cannot mask each other. They are null if their inputs are missing.
    """
    miles = F.col("trip_distance")
    secs = F.col("trip_time_in_secs")
    is_implausible = ~has_plausible_distance() | ~has_plausible_duration()
    required_columns = [
        miles,
        secs,
        straight_line_miles(),
        "pickup_datetime",
        "dropoff_datetime",
    ]
    fault = (
        F.when(is_implausible, "faulty_meter")
        .when(F.col("reset_clock"), "reset_clock")
        .when(has_duration_mismatch(), "faulty_clock")
        .when(
            ~in_service_area("pickup") | ~in_service_area("dropoff"), "faulty_position"
        )
        .when(
            F.array_contains(F.array(*map(F.isnull, required_columns)), True),
            "missing_fields",
        )
    )
    features = with_wet_flag(with_clock_reset_flag(trips), readings).select(
        "trip_id",
        F.coalesce(F.hour("pickup_datetime"), F.lit(-1)).alias("hour_of_day"),
        "wet",
        (F.log(secs) - F.log(miles)).alias("duration"),
        F.log(miles).alias("distance"),
        (
            F.log(miles + _SLACK_MILES) - F.log(straight_line_miles() + _SLACK_MILES)
        ).alias("route"),
        fault.alias("fault"),
    )
    z_scores = {
        f"{name}_z": (F.col(name) - F.col(f"{name}_centre")) / F.col(f"{name}_spread")
        for name in _REASONS
    }
    scored = lookup_join(
        features, _compute_peer_baselines(features), _PEER_GROUP_COLUMNS
    ).withColumns(z_scores)
    scored = scored.withColumn("worst", F.greatest(*map(F.abs, z_scores)))
    min_score = F.when(F.isnotnull("fault"), FAULT_SCORE).otherwise(0.0)
    reason = F.when(
        F.col("worst") >= ANOMALY_THRESHOLD,
        F.coalesce(*map(_reason_if_worst, _REASONS)),
    )
    return scored.select(
        "trip_id",
        *z_scores,
        F.greatest("worst", min_score).alias("score"),
        F.coalesce("fault", reason).alias("reason"),
    )


def _reason_if_worst(measure: str) -> Column:
    z_score, (low, high) = F.col(f"{measure}_z"), _REASONS[measure]
    return F.when(z_score == F.col("worst"), high).when(-z_score == F.col("worst"), low)


def _compute_peer_baselines(features: DataFrame) -> DataFrame:
    """Compute each measure's centre and spread per peer group, excluding faulty trips."""
    binned_value = F.when(F.isnull("fault"), F.rint(F.col("value") / _STEP) * _STEP)
    histogram = materialize(
        features.unpivot(
            [*_PEER_GROUP_COLUMNS, "fault"], list(_REASONS), "measure", "value"
        )
        .groupBy(*_PEER_GROUP_COLUMNS, "measure", binned_value.alias("value"))
        .agg(F.count("*").alias("n"))
    )
    quartiles = F.percentile("value", [0.25, 0.5, 0.75], F.col("n"))
    n_peers = F.sum(F.when(F.isnotnull("value"), F.col("n")).otherwise(0))
    peer_stats = histogram.groupBy(*_PEER_GROUP_COLUMNS, "measure").agg(
        quartiles.alias("own"), n_peers.alias("peers")
    )
    global_stats = histogram.groupBy("measure").agg(quartiles.alias("overall"))
    peer_weight = F.col("peers") / (F.col("peers") + _PRIOR_PEER_COUNT)
    q1, median, q3 = (
        peer_weight * F.coalesce("own", "overall")[i]
        + (1 - peer_weight) * F.col("overall")[i]
        for i in range(3)
    )
    spread = F.greatest((q3 - q1) / _NORMAL_IQR, F.lit(_MIN_SPREAD))
    return (
        peer_stats.join(global_stats, "measure")
        .groupBy(*_PEER_GROUP_COLUMNS)
        .pivot("measure", list(_REASONS))
        .agg(F.max(median).alias("centre"), F.max(spread).alias("spread"))
    )
