"""DuckDB reference SQL for the deterministic parts of the model query results."""

from rainfare.plans.rain.sql import HOURLY_RAIN, TRIPS_WITH_RAIN, USABLE_TRIPS

DURATIONS_BY_HOUR_AND_WEATHER = f"""
SELECT hour(pickup_datetime)::INT AS hour_of_day, wet, list(trip_time_in_secs) AS durations
FROM ({TRIPS_WITH_RAIN}) WHERE trip_time_in_secs > 0 GROUP BY 1, 2
"""

TRIP_STRATA = f"""
SELECT trip_id, date_trunc('month', pickup_datetime)::DATE AS pickup_month, wet,
       count(*) OVER (PARTITION BY pickup_month, wet) AS stratum_trips,
       row_number() OVER (PARTITION BY pickup_month, wet ORDER BY trip_id) AS place
FROM ({TRIPS_WITH_RAIN})
"""

HELD_OUT_TRIPS = f"""
SELECT trip_id, trip_time_in_secs AS actual_secs
FROM ({USABLE_TRIPS}) WHERE pickup_datetime >= TIMESTAMP '2024-03-01'
"""

HOURLY_DEMAND = f"""
SELECT hour_start, coalesce(rain, 0.0) AS rain, count(trip_id) AS actual_trips
FROM range(TIMESTAMP '2023-10-01', TIMESTAMP '2024-04-01', INTERVAL 1 HOUR) calendar(hour_start)
LEFT JOIN ({HOURLY_RAIN}) USING (hour_start)
LEFT JOIN trips ON hour_start = date_trunc('hour', pickup_datetime)
GROUP BY ALL
"""
