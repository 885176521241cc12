"""DuckDB reference SQL for the geospatial queries."""

from rainfare.plans.rain.sql import TRIPS_WITH_RAIN

PICKUP_CELLS_WET_DRY = f"""
SELECT *, (wet_trips / nullif(sum(wet_trips) OVER (), 0))
          / (nullif(dry_trips, 0) / sum(dry_trips) OVER ()) AS wet_index
FROM (SELECT floor(pickup_longitude * 100)::INT AS cell_x,
             floor(pickup_latitude * 100)::INT AS cell_y,
             count(*) FILTER (wet) AS wet_trips, count(*) FILTER (NOT wet) AS dry_trips
      FROM ({TRIPS_WITH_RAIN})
      WHERE pickup_longitude BETWEEN -75 AND -73 AND pickup_latitude BETWEEN 40 AND 42
      GROUP BY 1, 2)
"""

ROUTE_SLOWDOWN_IN_RAIN = f"""
SELECT floor(pickup_longitude * 100)::INT AS from_x, floor(pickup_latitude * 100)::INT AS from_y,
       floor(dropoff_longitude * 100)::INT AS to_x, floor(dropoff_latitude * 100)::INT AS to_y,
       count(*) FILTER (wet) AS wet_trips, count(*) FILTER (NOT wet) AS dry_trips,
       median(trip_time_in_secs::DOUBLE) FILTER (wet) AS wet_median,
       median(trip_time_in_secs::DOUBLE) FILTER (NOT wet) AS dry_median,
       wet_median / dry_median AS slowdown
FROM ({TRIPS_WITH_RAIN})
WHERE trip_time_in_secs > 0
  AND pickup_longitude BETWEEN -75 AND -73 AND pickup_latitude BETWEEN 40 AND 42
  AND dropoff_longitude BETWEEN -75 AND -73 AND dropoff_latitude BETWEEN 40 AND 42
GROUP BY 1, 2, 3, 4 HAVING wet_trips > 0 AND dry_trips > 0
"""
