"""DuckDB reference SQL for the fleet queries."""

from rainfare.plans.enrichment.sql import CROWDED_PICKUP_MINUTES
from rainfare.plans.rain.sql import TRIPS_WITH_RAIN
from rainfare.sources.tables import TRIP_FIELDS


def _in_area(longitude: str, latitude: str) -> str:
    return f"{longitude} BETWEEN -75 AND -73 AND {latitude} BETWEEN 40 AND 42"


def _repair_position(endpoint: str) -> str:
    x = f"{endpoint}_longitude"
    y = f"{endpoint}_latitude"
    return f"CASE WHEN {_in_area(x, y)} THEN [{x}, {y}] WHEN {_in_area(y, x)} THEN [{y}, {x}] END"


_PICKUP_IN_AREA = _in_area("pickup_longitude", "pickup_latitude")

TRIP_QUALITY_REPORT = f"""
SELECT vendor_id, count(*) AS n_trips,
       count(*) FILTER (pickup_datetime IS NULL OR dropoff_datetime IS NULL) AS missing_time,
       count(*) FILTER (dropoff_datetime < pickup_datetime) AS backward,
       count(*) FILTER (abs(date_diff('second', pickup_datetime, dropoff_datetime)
                            - trip_time_in_secs) > 60) AS time_mismatch,
       count(*) FILTER ((trip_distance > 0 AND trip_distance <= 100) IS NOT TRUE) AS bad_distance,
       count(*) FILTER ((passenger_count BETWEEN 1 AND 9) IS NOT TRUE) AS bad_passengers,
       count(*) FILTER ((pickup_longitude BETWEEN -75 AND -73
                         AND pickup_latitude BETWEEN 40 AND 42
                         AND dropoff_longitude BETWEEN -75 AND -73
                         AND dropoff_latitude BETWEEN 40 AND 42) IS NOT TRUE) AS bad_position,
       count(*) FILTER (copy_no > 1) AS repeats
FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(TRIP_FIELDS)}) AS copy_no FROM trips)
GROUP BY 1
"""

TRIP_DELIVERY_DELAYS = f"""
WITH deliveries AS (
    SELECT vendor_id, (loaded_on - pickup_datetime::DATE)::INT AS delay_days, CASE
        WHEN medallion IS NOT NULL AND hack_license IS NOT NULL AND row_number() OVER (
            PARTITION BY medallion, hack_license, pickup_datetime ORDER BY trip_id) > 1
        THEN 'resent'
        WHEN delay_days < 0 OR date_trunc('minute', pickup_datetime) IN (
            SELECT minute_at FROM ({CROWDED_PICKUP_MINUTES}) WHERE minute_at::TIME = '00:00')
        THEN 'clock_fault' ELSE 'first' END AS delivery
    FROM trips WHERE pickup_datetime IS NOT NULL)
SELECT vendor_id, delivery, delay_days, count(*) AS n_trips, max(share) AS share_delivered
FROM (SELECT *, cume_dist() OVER (PARTITION BY vendor_id, delivery ORDER BY delay_days) AS share
      FROM deliveries)
GROUP BY 1, 2, 3
"""

UPSERT_RESENT_TRIPS = """
SELECT medallion, hack_license, pickup_datetime, trip_id,
       min(trip_id) OVER same_trip AS first_trip_id,
       dropoff_datetime, passenger_count, trip_distance
FROM trips
WHERE medallion IS NOT NULL AND hack_license IS NOT NULL AND pickup_datetime IS NOT NULL
WINDOW same_trip AS (PARTITION BY medallion, hack_license, pickup_datetime)
QUALIFY trip_id = max(trip_id) OVER same_trip
"""

DRIVER_SHIFTS = f"""
WITH marked AS (
    SELECT *, pickup_datetime > lag(pickup_datetime)
              OVER (PARTITION BY hack_license ORDER BY pickup_datetime) + INTERVAL 4 HOUR AS opens
    FROM ({TRIPS_WITH_RAIN}) WHERE hack_license IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens)
              OVER (PARTITION BY hack_license ORDER BY pickup_datetime) AS shift
    FROM marked)
SELECT hack_license, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
       count(*) AS n_trips, count(*) FILTER (wet) AS wet_trips,
       count(DISTINCT medallion) AS n_cabs, coalesce(sum(trip_distance), 0.0) AS distance
FROM numbered GROUP BY hack_license, shift
"""

CAB_IDLE_TIME = f"""
SELECT trip_id, lag(trip_id) OVER cab AS previous_trip_id,
       date_diff('second', lag(dropoff_datetime) OVER cab, pickup_datetime) AS idle_secs, wet
FROM ({TRIPS_WITH_RAIN}) WHERE medallion IS NOT NULL
WINDOW cab AS (PARTITION BY medallion ORDER BY pickup_datetime, trip_id)
"""

FARE_SEARCH_BY_HOUR = f"""
WITH pairs AS (
    SELECT *, date_diff('second', lag(dropoff_datetime) OVER seat, pickup_datetime) AS idle,
           lag(dropoff_longitude) OVER seat AS x, lag(dropoff_latitude) OVER seat AS y
    FROM ({TRIPS_WITH_RAIN}) WHERE medallion IS NOT NULL AND hack_license IS NOT NULL
    WINDOW seat AS (PARTITION BY medallion, hack_license ORDER BY pickup_datetime, trip_id)
    QUALIFY pickup_datetime <= lag(pickup_datetime) OVER seat + INTERVAL 4 HOUR)
SELECT hour(pickup_datetime)::INT AS hour_of_day, wet, count(*) FILTER (idle >= 0) AS n_searches,
       count(*) FILTER (idle > 3600) AS n_over_an_hour, count(*) - n_searches AS n_untimed,
       avg(idle) FILTER (idle >= 0) AS mean_secs,
       avg(CASE WHEN idle >= 0 AND {_in_area("x", "y")} AND {_PICKUP_IN_AREA} THEN
           69 * sqrt((0.76 * (pickup_longitude - x)) ** 2 + (pickup_latitude - y) ** 2) END
       ) AS mean_miles
FROM pairs GROUP BY 1, 2
"""

POOLABLE_TRIPS = f"""
WITH used AS (
    SELECT *, epoch(pickup_datetime)::BIGINT AS moment FROM ({TRIPS_WITH_RAIN})
    WHERE hack_license IS NOT NULL AND {_PICKUP_IN_AREA}
      AND {_in_area("dropoff_longitude", "dropoff_latitude")}),
best AS (
    SELECT a.trip_id, b.trip_id AS partner_trip_id, abs(a.moment - b.moment)::INT AS gap_secs
    FROM used a JOIN used b ON b.moment BETWEEN a.moment - 300 AND a.moment + 300
    WHERE a.hack_license != b.hack_license AND 0.005::DOUBLE >= greatest(
        abs(a.pickup_longitude - b.pickup_longitude), abs(a.pickup_latitude - b.pickup_latitude),
        abs(a.dropoff_longitude - b.dropoff_longitude),
        abs(a.dropoff_latitude - b.dropoff_latitude))
    QUALIFY row_number() OVER (PARTITION BY a.trip_id ORDER BY gap_secs, b.trip_id) = 1)
SELECT trip_id, wet, partner_trip_id, gap_secs FROM used LEFT JOIN best USING (trip_id)
"""

REPAIR_TRIP_ARCHIVE = f"""
WITH checked AS (
    SELECT *, {_repair_position("pickup")} AS origin, {_repair_position("dropoff")} AS goal,
           if(trip_time_in_secs BETWEEN 1 AND 86400, trip_time_in_secs, NULL) AS secs,
           if(coalesce(date_diff('second', pickup_datetime, dropoff_datetime), 1)
              BETWEEN 1 AND 86400, dropoff_datetime, NULL) AS ended,
           if(trip_distance > 0 AND trip_distance <= 100, trip_distance, NULL) AS miles,
           list_transform(list_concat(origin, goal), lambda x: floor(x * 100)) AS route
    FROM trips),
mended AS (
    SELECT trip_id, coalesce(pickup_datetime, ended - to_seconds(secs)) AS pickup_datetime,
           coalesce(ended, checked.pickup_datetime + to_seconds(secs)) AS dropoff_datetime,
           coalesce(secs, date_diff('second', checked.pickup_datetime, ended))::INT
               AS trip_time_in_secs,
           coalesce(miles, if(len(route) = 4, median(miles) OVER (PARTITION BY route), NULL))
               AS trip_distance,
           origin[1] AS pickup_longitude, origin[2] AS pickup_latitude,
           goal[1] AS dropoff_longitude, goal[2] AS dropoff_latitude
    FROM checked)
SELECT *, CASE
    WHEN trip_id NOT IN (SELECT trip_id FROM mended WHERE COLUMNS(*) IS NOT NULL) THEN 'rejected'
    WHEN trip_id IN (SELECT trip_id FROM mended NATURAL JOIN trips) THEN 'unchanged'
    ELSE 'repaired' END AS status
FROM mended
"""

OVERLAPPING_TRIPS = """
WITH rides AS (SELECT * FROM trips WHERE dropoff_datetime > pickup_datetime)
SELECT a.trip_id, a.medallion, count(*) AS n_overlaps
FROM rides a JOIN rides b
  ON a.medallion = b.medallion AND a.trip_id <> b.trip_id
 AND a.pickup_datetime < b.dropoff_datetime AND b.pickup_datetime < a.dropoff_datetime
GROUP BY ALL
"""

TRIPS_UNDER_WAY_PER_MINUTE = """
SELECT minute_at, count(*) AS n_trips, sum(coalesce(passenger_count, 0))::BIGINT AS passengers
FROM (SELECT *, unnest(range(date_trunc('minute', pickup_datetime), dropoff_datetime,
                             INTERVAL 1 MINUTE)) AS minute_at
      FROM trips WHERE date_diff('second', pickup_datetime, dropoff_datetime) BETWEEN 1 AND 86400)
WHERE minute_at >= pickup_datetime GROUP BY 1
"""

EXACT_ACTIVE_FLEET = """
WITH timed AS (SELECT *, pickup_datetime::DATE AS pickup_date
               FROM trips WHERE pickup_datetime IS NOT NULL)
SELECT grain, period_start, count(*) AS n_trips,
       count(DISTINCT medallion) AS n_cabs, count(DISTINCT hack_license) AS n_drivers
FROM (SELECT 'day' AS grain, pickup_date AS period_start, * FROM timed
      UNION ALL SELECT 'month', date_trunc('month', pickup_date)::DATE, * FROM timed
      UNION ALL SELECT 'all', min(pickup_date) OVER (), * FROM timed)
GROUP BY 1, 2
"""

CAB_DRIVER_GROUPS = """
WITH RECURSIVE
links AS (SELECT DISTINCT medallion, hack_license FROM trips
          WHERE medallion IS NOT NULL AND hack_license IS NOT NULL),
pairs AS (SELECT DISTINCT a.medallion AS here, b.medallion AS there
          FROM links a JOIN links b USING (hack_license)),
reach(medallion, other) AS (
    SELECT here, there FROM pairs
    UNION SELECT medallion, there FROM reach JOIN pairs ON other = here),
cabs AS (SELECT medallion, min(other) AS group_id FROM reach GROUP BY 1),
sizes AS (SELECT group_id, count(DISTINCT medallion) AS n_cabs,
                 count(DISTINCT hack_license) AS n_drivers
          FROM cabs JOIN links USING (medallion) GROUP BY 1)
SELECT medallion, group_id, n_cabs, n_drivers FROM cabs JOIN sizes USING (group_id)
"""

# file_no is omitted because the assignment of rows to files is unspecified.
SECONDARY_SORT_TRIPS = """
SELECT trip_id, medallion, pickup_datetime,
       row_number() OVER (PARTITION BY medallion ORDER BY pickup_datetime NULLS FIRST, trip_id)
           AS place_in_group
FROM trips
"""
