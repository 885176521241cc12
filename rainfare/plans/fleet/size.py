"""Fleet size estimates and groups of cabs connected by shared drivers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.operators.components import connected_components
from rainfare.operators.joins import lookup_join
from rainfare.sources.scratch import materialize

# 2 ** 14 registers take about 8 KB and give a standard error of 0.8%.
_SKETCH_LG_K = 14


def build_daily_sketches(trips: DataFrame) -> DataFrame:
    """Compute ``n_trips`` and mergeable HLL sketches of ``cabs`` and ``drivers`` per pickup day."""

    def build_sketch(column: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_LG_K
        )

    return (
        trips.dropna(subset="pickup_datetime")
        .groupBy(F.col("pickup_datetime").cast("date").alias("pickup_date"))
        .agg(
            F.count("*").alias("n_trips"),
            build_sketch("medallion").alias("cabs"),
            build_sketch("hack_license").alias("drivers"),
        )
    )


def estimate_active_fleet(daily_sketches: DataFrame) -> DataFrame:
    """Estimate active cabs and drivers per day, month and overall by merging daily sketches."""
    periods = F.expr(
        "stack(3, 'day', pickup_date, 'month', trunc(pickup_date, 'month'), 'all', NULL)"
    ).alias("grain", "period")
    return (
        daily_sketches.select("*", periods)
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("pickup_date")).alias("period_start"),
            F.sum("n_trips").alias("n_trips"),
            F.hll_sketch_estimate(F.hll_union_agg("cabs")).alias("n_cabs"),
            F.hll_sketch_estimate(F.hll_union_agg("drivers")).alias("n_drivers"),
        )
        .drop("period")
    )


def find_connected_cabs(trips: DataFrame) -> DataFrame:
    """Find connected components of cabs that share drivers, labelled by their lowest medallion.

    Each driver's cabs are linked to that driver's lowest medallion (``home``). This star graph
    connects them with one edge per cab instead of one per pair.
    """
    cab_drivers = materialize(
        trips.select("medallion", "hack_license").dropna().distinct()
    )
    hub_cabs = cab_drivers.groupBy("hack_license").agg(F.min("medallion").alias("home"))
    edges = materialize(
        lookup_join(cab_drivers, hub_cabs, ["hack_license"], "inner")
        .groupBy("medallion", "home")
        .agg(F.count_if(F.col("medallion") == F.col("home")).alias("drivers"))
    )
    components = connected_components(
        edges.select("medallion", "home").toDF("source", "target")
    )
    cabs = materialize(
        edges.groupBy("medallion")
        .agg(F.sum("drivers").alias("drivers"))
        .join(components.withColumnRenamed("node", "medallion"), "medallion", "left")
        .withColumn("component", F.coalesce("component", "medallion"))
    )
    groups = cabs.groupBy("component").agg(
        F.min("medallion").alias("group_id"),
        F.count("*").alias("n_cabs"),
        F.sum("drivers").alias("n_drivers"),
    )
    return lookup_join(cabs, groups, ["component"], "inner").drop(
        "component", "drivers"
    )
