"""DuckDB reference SQL for the rain queries."""

from rainfare.plans.enrichment.sql import READING_MINUTES

RAIN_SERIES = f"""
SELECT reading_id, observed_at, coalesce(rain, 0.0) AS rain FROM ({READING_MINUTES})
"""

HOURLY_RAIN = f"""
SELECT date_trunc('hour', observed_at) AS hour_start, count(*) AS n_readings, max(rain) AS rain
FROM ({RAIN_SERIES}) GROUP BY 1
"""

TRIPS_WITH_RAIN = f"""
SELECT trips.*, rain, coalesce(rain > 0, false) AS wet
FROM trips LEFT JOIN ({HOURLY_RAIN}) ON hour_start = date_trunc('hour', pickup_datetime)
WHERE pickup_datetime IS NOT NULL
"""

USABLE_TRIPS = f"""
SELECT * FROM ({TRIPS_WITH_RAIN})
WHERE trip_distance > 0 AND trip_distance <= 100 AND trip_time_in_secs BETWEEN 1 AND 86400
"""

OBSERVED_HOURS = f"""
SELECT hour_start, rain, count(trip_id) AS demand
FROM ({HOURLY_RAIN}) LEFT JOIN trips ON hour_start = date_trunc('hour', pickup_datetime)
GROUP BY ALL
"""

ENRICH_TRIPS_AS_OF = f"""
SELECT trip_id, CASE WHEN age <= 60 THEN reading_id END AS reading_id,
       CASE WHEN age <= 60 THEN age::INT END AS age_minutes,
       CASE WHEN age <= 60 THEN rain * 10 ELSE 0.0 END AS rain_x10
FROM (SELECT *, date_diff('minute', observed_at, date_trunc('minute', pickup_datetime)) AS age
      FROM trips ASOF LEFT JOIN ({RAIN_SERIES}) ON pickup_datetime >= observed_at)
"""

ENRICH_TRIPS_INTERPOLATED = f"""
WITH series AS ({RAIN_SERIES})
SELECT trip_id, b.observed_at AS before_at, a.observed_at AS after_at,
       CASE WHEN before_at = after_at THEN b.rain
            WHEN date_diff('minute', before_at, after_at) <= 120
            THEN b.rain + (a.rain - b.rain) * date_diff('second', before_at, pickup_datetime)
                          / date_diff('second', before_at, after_at) END AS rain
FROM trips
ASOF LEFT JOIN series b ON pickup_datetime >= b.observed_at
ASOF LEFT JOIN series a ON pickup_datetime <= a.observed_at
"""

RAIN_DURING_TRIP = f"""
SELECT trip_id, count(rain) AS n_readings, count(*) FILTER (rain > 0) AS n_wet,
       max(rain) AS max_rain, avg(rain) AS mean_rain
FROM trips LEFT JOIN ({RAIN_SERIES})
  ON observed_at BETWEEN date_trunc('minute', pickup_datetime) AND dropoff_datetime
WHERE dropoff_datetime >= pickup_datetime GROUP BY 1
"""

WEATHER_OUTAGES = f"""
WITH gaps AS (SELECT lag(observed_at) OVER (ORDER BY observed_at) AS gap_start,
                     observed_at AS gap_end, date_diff('minute', gap_start, gap_end) AS gap_minutes
              FROM ({RAIN_SERIES}) QUALIFY gap_minutes > 60)
SELECT gap_start, gap_end, gap_minutes, count(trip_id) AS n_trips
FROM gaps LEFT JOIN trips
  ON date_trunc('minute', pickup_datetime) > gap_start AND pickup_datetime < gap_end
GROUP BY ALL
"""

RAIN_EPISODES = f"""
WITH linked AS (SELECT *, lag(rain) OVER w > 0
                          AND observed_at <= lag(observed_at) OVER w + INTERVAL 1 HOUR AS link
                FROM ({RAIN_SERIES}) WINDOW w AS (ORDER BY observed_at)),
numbered AS (SELECT *, count(*) FILTER (link IS NOT TRUE) OVER (ORDER BY observed_at) AS episode
             FROM linked WHERE rain > 0),
episodes AS (SELECT min(observed_at) AS first_minute, max(observed_at) AS last_minute,
                    count(*) AS n_readings, max(rain) AS peak_rain
             FROM numbered GROUP BY episode)
SELECT first_minute, last_minute, n_readings, peak_rain, count(trip_id) AS n_trips
FROM episodes LEFT JOIN trips
  ON date_trunc('minute', pickup_datetime) BETWEEN first_minute AND last_minute
GROUP BY ALL
"""

RAIN_ONSET_RESPONSE = f"""
WITH quarters AS (
    SELECT unnest(range(day, day + INTERVAL 1 DAY, INTERVAL 15 MINUTE)) AS began
    FROM (SELECT DISTINCT pickup_datetime::DATE::TIMESTAMP AS day FROM trips)),
demand AS (
    SELECT began, count(trip_id) AS seen,
           avg(count(trip_id)) OVER (PARTITION BY isodow(began), began::TIME) AS usual
    FROM quarters LEFT JOIN trips ON began = time_bucket(INTERVAL 15 MINUTE, pickup_datetime)
    GROUP BY began),
around AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, first_minute) AS onset, after_dry_hour,
           unnest(range(-60, 120, 15))::INT AS offset_minutes
    FROM (SELECT *, coalesce(first_minute > lag(last_minute) OVER (ORDER BY first_minute)
                                            + INTERVAL 1 HOUR, true) AS after_dry_hour
          FROM ({RAIN_EPISODES})))
SELECT after_dry_hour, offset_minutes, count(*) AS n_spells, sum(seen)::BIGINT AS n_trips,
       sum(usual) AS usual_trips, n_trips / nullif(usual_trips, 0) AS lift
FROM around JOIN demand ON began = onset + to_minutes(offset_minutes) GROUP BY 1, 2
"""

HOURLY_DEMAND_AND_RAIN = f"""
WITH demand AS (SELECT date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS n_trips,
                       count(DISTINCT medallion) AS n_cabs, sum(passenger_count) AS passengers,
                       sum(trip_distance) AS distance
                FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1),
known AS (SELECT * FROM demand FULL JOIN ({HOURLY_RAIN}) USING (hour_start)),
spine AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
                 AS hour_start FROM known)
SELECT hour_start, coalesce(n_trips, 0) AS n_trips, coalesce(n_cabs, 0) AS n_cabs,
       coalesce(passengers, 0)::BIGINT AS passengers, coalesce(distance, 0.0) AS distance,
       coalesce(n_readings, 0) AS n_readings, rain AS max_rain
FROM spine LEFT JOIN known USING (hour_start)
"""

TRIP_STATS_BY_RAIN_BAND = f"""
SELECT CASE WHEN rain IS NULL THEN 'unknown' WHEN rain <= 0 THEN 'dry'
            WHEN rain <= 0.25 THEN 'light' WHEN rain <= 0.75 THEN 'moderate'
            ELSE 'heavy' END AS band,
       count(*) AS n_trips, avg(trip_distance) AS mean_distance,
       median(trip_time_in_secs::DOUBLE) AS median_secs,
       3600 * sum(trip_distance) / sum(trip_time_in_secs) AS speed_mph
FROM ({USABLE_TRIPS}) GROUP BY 1
"""

RAIN_DEMAND_LIFT = f"""
SELECT isodow(hour_start)::INT AS weekday, hour(hour_start)::INT AS hour_of_day,
       count(*) FILTER (rain > 0) AS wet_hours, count(*) FILTER (rain <= 0) AS dry_hours,
       avg(demand) FILTER (rain > 0) AS wet_mean, avg(demand) FILTER (rain <= 0) AS dry_mean,
       wet_mean / nullif(dry_mean, 0) AS lift
FROM ({OBSERVED_HOURS}) GROUP BY 1, 2
"""

RAIN_DEMAND_LAG_CORRELATION = f"""
WITH observed AS ({OBSERVED_HOURS}),
pairs AS (SELECT date_diff('hour', a.hour_start, b.hour_start) AS lag_hours, a.rain, b.demand
          FROM observed a JOIN observed b
            ON b.hour_start BETWEEN a.hour_start - INTERVAL 6 HOUR
                                AND a.hour_start + INTERVAL 6 HOUR)
SELECT lag_hours::INT AS lag_hours, count(rain) AS n_pairs,
       CASE WHEN count(DISTINCT rain) > 1 AND count(DISTINCT demand) > 1
            THEN corr(rain, demand) END AS correlation
FROM range(-6, 7) lags(lag_hours) LEFT JOIN pairs USING (lag_hours) GROUP BY lags.lag_hours
"""
