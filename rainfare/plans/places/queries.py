"""Spatial report queries over the trip archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainfare.plans.places import cells
from rainfare.sources.tables import load_table, load_trips_and_readings


def pickup_cells_wet_dry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each grid cell's share of pickups in wet and dry weather."""
    return cells.compare_wet_and_dry_pickups(*load_trips_and_readings(spark, data_dir))


def route_slowdown_in_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare wet and dry median trip durations for each route between two cells."""
    return cells.compute_route_slowdowns(*load_trips_and_readings(spark, data_dir))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find eight pickup cluster centroids as candidate locations for cab stands."""
    return cells.find_pickup_hotspots(load_table(spark, data_dir, "trips"))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cells by PageRank over the observed trips to show where cabs tend to end up."""
    return cells.rank_cells_by_flow(load_table(spark, data_dir, "trips"))
