"""Reports on grid cells and the routes between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainfare.functions.geo import (
    LONGITUDE_SCALE,
    cell_coordinates,
    cell_id,
    in_service_area,
    position,
)
from rainfare.operators.clustering import k_means
from rainfare.operators.statistics import exact_median
from rainfare.operators.walks import compute_pagerank
from rainfare.plans.rain.series import with_wet_flag


def with_route(trips: DataFrame) -> DataFrame:
    """Filter trips to the service area and add their ``source`` and ``target`` cell IDs."""
    in_area_trips = trips.filter(in_service_area("pickup") & in_service_area("dropoff"))
    return in_area_trips.withColumns(
        {"source": cell_id("pickup"), "target": cell_id("dropoff")}
    )


def compare_wet_and_dry_pickups(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute each cell's pickup counts and the ratio of its wet share to its dry share."""
    valid_trips = trips.dropna(subset="pickup_datetime").filter(
        in_service_area("pickup")
    )
    cell_counts = (
        with_wet_flag(valid_trips, readings)
        .groupBy(cell_id("pickup").alias("cell"))
        .agg(
            F.count_if("wet").alias("wet_trips"),
            F.count_if(~F.col("wet")).alias("dry_trips"),
        )
    )
    count_columns = ("wet_trips", "dry_trips")
    # The unpartitioned window is safe: it holds one row per cell, so at most 40,401 rows.
    shares = [
        F.try_divide(name, F.sum(name).over(Window.partitionBy()))
        for name in count_columns
    ]
    return cell_counts.select(
        *cell_coordinates("cell", "cell"),
        *count_columns,
        F.try_divide(*shares).alias("wet_index"),
    )


def compute_route_slowdowns(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the wet-to-dry median duration ratio for routes with both wet and dry trips."""
    valid_trips = trips.dropna(subset="pickup_datetime").filter(
        F.col("trip_time_in_secs") > 0
    )
    route_trips = with_wet_flag(with_route(valid_trips), readings)
    weather_filters = {"wet": F.col("wet"), "dry": ~F.col("wet")}
    aggregates = {
        f"{weather}_{label}": F.max(F.when(condition, F.col(column)))
        for label, column in (("trips", "n"), ("median", "median"))
        for weather, condition in weather_filters.items()
    }
    routes = (
        exact_median(route_trips, ["source", "target", "wet"], "trip_time_in_secs")
        .groupBy("source", "target")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    return routes.dropna(subset=["wet_trips", "dry_trips"]).select(
        *cell_coordinates("source", "from"),
        *cell_coordinates("target", "to"),
        *aggregates,
        (F.col("wet_median") / F.col("dry_median")).alias("slowdown"),
    )


def find_pickup_hotspots(
    trips: DataFrame, k: int = 8, iterations: int = 10
) -> DataFrame:
    """Cluster pickups with k-means, initialized from the centroids of the ``k`` busiest cells."""
    in_area_trips = trips.filter(in_service_area("pickup"))
    points = in_area_trips.select(cell_id("pickup"), *position("pickup")).toDF(
        "cell", "x", "y"
    )
    busiest = (
        points.groupBy("cell")
        .agg(F.count("*").alias("n"), F.avg("x").alias("x"), F.avg("y").alias("y"))
        .orderBy(F.desc("n"), "cell")
        .take(k)
    )
    clusters = k_means(
        points, [(cell.x, cell.y) for cell in busiest], iterations, LONGITUDE_SCALE
    )
    return clusters.withColumnsRenamed({"x": "longitude", "y": "latitude"})


def rank_cells_by_flow(trips: DataFrame) -> DataFrame:
    """Rank cells by PageRank on the origin-destination graph, weighted by trip count."""
    edges = with_route(trips).select("source", "target", F.lit(1).alias("weight"))
    return compute_pagerank(edges).select(
        *cell_coordinates("node", "cell"),
        F.col("weight_out").alias("trips_out"),
        F.col("weight_in").alias("trips_in"),
        "score",
    )
