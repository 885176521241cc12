"""Cleaning and imputation for the unvalidated trip archive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.functions.geo import (
    EAST,
    NORTH,
    SOUTH,
    WEST,
    cell_id,
    in_service_area,
    position,
)
from rainfare.functions.times import epoch_seconds, from_epoch_seconds
from rainfare.functions.trips import MAX_SECONDS, has_plausible_distance
from rainfare.operators.joins import lookup_join
from rainfare.operators.rows import with_columns_evaluated_once
from rainfare.operators.statistics import exact_median
from rainfare.session import run_concurrently
from rainfare.sources.scratch import materialize, write_and_reread

_ENDPOINTS = ("pickup", "dropoff")
REPAIRABLE_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "trip_time_in_secs",
    "trip_distance",
    *(
        f"{endpoint}_{axis}"
        for endpoint in _ENDPOINTS
        for axis in ("longitude", "latitude")
    ),
)
_ROUTE_COLUMNS = ["origin", "destination"]


def repair_archive(trips: DataFrame, path: str) -> DataFrame:
    """Write usable trips to ``<path>/trips`` and the rest, unmodified, to ``<path>/rejected``.

    Swapped coordinates are corrected and invalid values are set to null. If only one of pickup
    time, dropoff time and duration is missing, it is derived from the other two. A missing
    distance is imputed with the median for its route (origin and destination grid cells).
    Returns every trip's values after repair, with a ``status``: ``rejected`` if any is still null,
    otherwise ``repaired`` or ``unchanged``.
    """
    reference_trips = trips.filter(has_plausible_distance() & _has_route())
    routes = exact_median(
        _repair_coordinates(reference_trips), _ROUTE_COLUMNS, "trip_distance"
    )
    route_medians = materialize(routes.select(*_ROUTE_COLUMNS, "median"))

    # Join the medians only to trips that would otherwise be rejected, once for all three outputs.
    cleaned = _with_repair_status(_apply_row_repairs(trips))
    is_rejected = F.col("status") == "rejected"
    complete = cleaned.filter(~is_rejected)
    incomplete = cleaned.filter(is_rejected).drop("status")
    imputed = materialize(
        _with_repair_status(_impute_distance(incomplete, route_medians))
    )
    recovered = imputed.filter(~is_rejected)
    rejected = imputed.filter(is_rejected)

    table_columns = [*trips.columns, "status"]
    tables = {
        "trips": complete.select(table_columns).union(recovered.select(table_columns)),
        "rejected": rejected.select("delivered.*"),
    }
    writes = [
        partial(write_and_reread, df, f"{path}/{name}") for name, df in tables.items()
    ]
    usable, _ = run_concurrently(trips.sparkSession, *writes)
    result_columns = ["trip_id", *REPAIRABLE_COLUMNS, "status"]
    return usable.select(result_columns).union(rejected.select(result_columns))


def _is_swapped(endpoint: str) -> Column:
    longitude, latitude = position(endpoint)
    return latitude.between(WEST, EAST) & longitude.between(SOUTH, NORTH)


def _has_route() -> Column:
    """Check that each endpoint is in the service area, as recorded or with coordinates swapped."""
    pickup, dropoff = (
        in_service_area(endpoint) | _is_swapped(endpoint) for endpoint in _ENDPOINTS
    )
    return pickup & dropoff


def _repair_coordinates(trips: DataFrame) -> DataFrame:
    """Repair the pickup and dropoff coordinates and add the origin and destination cell IDs."""
    updates = {}
    for endpoint in _ENDPOINTS:
        longitude, latitude = position(endpoint)
        is_valid = in_service_area(endpoint)
        is_swapped = _is_swapped(endpoint)
        updates[f"{endpoint}_longitude"] = F.when(is_valid, longitude).when(
            is_swapped, latitude
        )
        updates[f"{endpoint}_latitude"] = F.when(is_valid, latitude).when(
            is_swapped, longitude
        )
    return trips.withColumns(updates).withColumns(
        dict(zip(_ROUTE_COLUMNS, map(cell_id, _ENDPOINTS)))
    )


def _apply_row_repairs(trips: DataFrame) -> DataFrame:
    """Apply row-level repairs, preserving the original record in the ``delivered`` struct."""
    start, end = (epoch_seconds(f"{endpoint}_datetime") for endpoint in _ENDPOINTS)
    secs = F.when(
        F.col("trip_time_in_secs").between(1, MAX_SECONDS), F.col("trip_time_in_secs")
    )
    end = F.when(start.isNull() | (end - start).between(1, MAX_SECONDS), end)
    validated = with_columns_evaluated_once(trips, start=start, end=end)
    start, end = F.col("start"), F.col("end")
    updates = {
        "delivered": F.struct(*trips.columns),
        "pickup_datetime": from_epoch_seconds(F.coalesce(start, end - secs)),
        "dropoff_datetime": from_epoch_seconds(F.coalesce(end, start + secs)),
        "trip_time_in_secs": F.coalesce(secs, (end - start).cast("int")),
        "trip_distance": F.when(has_plausible_distance(), F.col("trip_distance")),
    }
    return _repair_coordinates(validated.withColumns(updates).drop("start", "end"))


def _impute_distance(trips: DataFrame, medians: DataFrame) -> DataFrame:
    """Fill null distances with the route's median distance, where available."""
    joined = lookup_join(trips, medians, _ROUTE_COLUMNS)
    distance = F.coalesce("trip_distance", "median")
    return joined.withColumn("trip_distance", distance).drop(*_ROUTE_COLUMNS, "median")


def _with_repair_status(trips: DataFrame) -> DataFrame:
    """Add the ``status`` column after repairs have been applied."""
    is_unchanged = F.struct(*REPAIRABLE_COLUMNS) == F.struct(
        *(f"delivered.{name}" for name in REPAIRABLE_COLUMNS)
    )
    is_incomplete = F.array_contains(F.array(*map(F.isnull, REPAIRABLE_COLUMNS)), True)
    status = (
        F.when(is_incomplete, "rejected")
        .when(is_unchanged, "unchanged")
        .otherwise("repaired")
    )
    return with_columns_evaluated_once(trips, status=status)
