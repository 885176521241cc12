"""Geospatial expressions for the service area and its grid cells.

``end`` is the trip endpoint, ``"pickup"`` or ``"dropoff"``, and selects the columns
``<end>_longitude`` and ``<end>_latitude``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounding box of the service area in degrees (inclusive).
WEST, EAST = -75, -73
SOUTH, NORTH = 40, 42
CELLS_PER_DEGREE = 100
# Local length ratio of a longitude degree to a latitude degree, and miles per latitude degree.
LONGITUDE_SCALE = 0.76
MILES_PER_DEGREE = 69.0

_GRID_ROWS = (NORTH - SOUTH) * CELLS_PER_DEGREE + 1


def position(end: str) -> tuple[Column, Column]:
    """Return the longitude and latitude columns of a trip endpoint."""
    return F.col(f"{end}_longitude"), F.col(f"{end}_latitude")


def in_service_area(end: str) -> Column:
    """Check whether the position is in the service area; never true if a coordinate is null."""
    longitude, latitude = position(end)
    return longitude.between(WEST, EAST) & latitude.between(SOUTH, NORTH)


def cell_id(end: str) -> Column:
    """Return the position's grid cell id (0 to 40,400), or null outside the service area."""
    longitude, latitude = position(end)
    grid_col = F.floor(longitude * CELLS_PER_DEGREE) - WEST * CELLS_PER_DEGREE
    grid_row = F.floor(latitude * CELLS_PER_DEGREE) - SOUTH * CELLS_PER_DEGREE
    return F.when(in_service_area(end), (grid_col * _GRID_ROWS + grid_row).cast("int"))


def cell_coordinates(cell_col: str, prefix: str) -> tuple[Column, Column]:
    """Return a cell's south-west corner in 0.01-degree units as ``<prefix>_x``, ``<prefix>_y``."""
    x = F.floor(F.col(cell_col) / _GRID_ROWS) + WEST * CELLS_PER_DEGREE
    y = F.col(cell_col) % _GRID_ROWS + SOUTH * CELLS_PER_DEGREE
    return x.cast("int").alias(f"{prefix}_x"), y.cast("int").alias(f"{prefix}_y")


def straight_line_miles() -> Column:
    """Return straight-line miles from pickup to drop-off; null unless both are in the area."""
    (x1, y1), (x2, y2) = position("pickup"), position("dropoff")
    miles = MILES_PER_DEGREE * F.hypot((x2 - x1) * LONGITUDE_SCALE, y2 - y1)
    return F.when(in_service_area("pickup") & in_service_area("dropoff"), miles)
