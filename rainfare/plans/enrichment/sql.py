"""DuckDB reference SQL for the enrichment queries.

The order of lines with equal sort keys is unspecified, so the two sorted runs omit ``row_no`` here.
"""

from rainfare.plans.feeds.sql import READABLE_TRIP_LINES, READABLE_WEATHER_LINES


def _text_key(time: str) -> str:
    return (
        f"year({time})::VARCHAR || (month({time}) - 1) || day({time}) || hour({time})"
        f" || minute({time})"
    )


READING_MINUTES = """
SELECT * FROM rain_readings WHERE observed_at IS NOT NULL
QUALIFY reading_id = max(reading_id) OVER (PARTITION BY observed_at)
"""

ENRICHED_TRIP_LINES = f"""
WITH weather AS ({READABLE_WEATHER_LINES}),
in_utc AS (SELECT observed_at AS local_minute, arg_max(rain, line_id) AS rain
           FROM weather GROUP BY 1),
in_local AS (SELECT timezone('America/New_York', timezone('UTC', observed_at)) AS local_minute,
                    arg_max(rain, line_id) AS rain
             FROM weather GROUP BY 1)
SELECT t.*, epoch_ms(local_minute) AS minute_ms,
       coalesce(in_utc.rain * 10, 0.0) AS rain_x10,
       coalesce(in_local.rain * 10, 0.0) AS local_rain_x10
FROM (SELECT *, date_trunc('minute', pickup_datetime) AS local_minute
      FROM ({READABLE_TRIP_LINES})) t
LEFT JOIN in_utc USING (local_minute) LEFT JOIN in_local USING (local_minute)
"""

ENRICH_TRIPS_BY_INSTANT = (
    f"SELECT trip_line, minute_ms, rain_x10 FROM ({ENRICHED_TRIP_LINES})"
)

ENRICH_TRIPS_BY_WALL_CLOCK = f"""
SELECT trip_line, local_minute, {_text_key("local_minute")} AS text_key, local_rain_x10 AS rain_x10
FROM ({ENRICHED_TRIP_LINES})
"""

ENRICH_LAST_TRIP_PER_MINUTE = f"""
SELECT minute_ms, trip_line, rain_x10 FROM ({ENRICHED_TRIP_LINES})
QUALIFY line_id = max(line_id) OVER (PARTITION BY minute_ms)
"""

COMPARE_ENRICHMENT_RUNS = f"""
SELECT pickup_datetime::DATE AS pickup_date, count(*) AS n_trips,
       count(*) FILTER (rain_x10 > 0) AS wet_utc,
       count(*) FILTER (local_rain_x10 > 0) AS wet_local,
       count(*) FILTER (rain_x10 <> local_rain_x10) AS n_changed
FROM ({ENRICHED_TRIP_LINES}) GROUP BY 1
"""

LATE_READINGS_MERGE = f"""
WITH on_time AS (SELECT * FROM rain_readings WHERE loaded_on <= observed_at::DATE + 1
                 QUALIFY reading_id = max(reading_id) OVER (PARTITION BY observed_at))
SELECT trip_id, coalesce(on_time.rain * 10, 0.0) AS first_rain_x10,
       coalesce(final.rain * 10, 0.0) AS rain_x10, first_rain_x10 <> rain_x10 AS revised
FROM trips
LEFT JOIN on_time ON on_time.observed_at = date_trunc('minute', pickup_datetime)
LEFT JOIN ({READING_MINUTES}) final ON final.observed_at = date_trunc('minute', pickup_datetime)
WHERE pickup_datetime IS NOT NULL
"""

JOIN_EVENTS_ON_MINUTE = """
WITH timed AS (SELECT *, epoch_ms(date_trunc('minute', ts)) AS minute_ms
               FROM events WHERE ts IS NOT NULL),
readings AS (SELECT * FROM timed WHERE event_type = 'view'
             QUALIFY row_number() OVER (PARTITION BY minute_ms
                                        ORDER BY event_id DESC, value DESC NULLS LAST) = 1)
SELECT timed.event_id, minute_ms, readings.event_id IS NOT NULL AS matched,
       coalesce(readings.value * 10, 0.0) AS rain_x10
FROM timed LEFT JOIN readings USING (minute_ms)
WHERE timed.event_type IS DISTINCT FROM 'view'
"""

LAST_READING_PER_MINUTE = """
SELECT observed_at, reading_id, rain, loaded_on, count(*) OVER same_minute AS n_readings
FROM rain_readings WHERE observed_at IS NOT NULL
WINDOW same_minute AS (PARTITION BY observed_at)
QUALIFY reading_id = max(reading_id) OVER same_minute
"""

# DuckDB resolves an ambiguous DST time to the later instant, so subtract an hour when that maps to
# the same local time.
TRIP_MINUTE_KEYS = f"""
SELECT trip_id, local_minute, {_text_key("local_minute")} AS text_key,
       epoch_ms(local_minute) AS utc_minute_ms,
       epoch_ms(CASE WHEN timezone('America/New_York', instant - INTERVAL 1 HOUR) = local_minute
                     THEN instant - INTERVAL 1 HOUR ELSE instant END) AS zoned_minute_ms
FROM (SELECT trip_id, date_trunc('minute', pickup_datetime) AS local_minute,
             timezone('America/New_York', local_minute) AS instant
      FROM trips)
"""

TAGGED_UNION_BY_MINUTE = """
SELECT 'T' AS source, trip_id AS source_id,
       epoch_ms(date_trunc('minute', pickup_datetime)) AS minute_ms,
       medallion, trip_distance, NULL::DOUBLE AS rain
FROM trips
UNION ALL
SELECT 'W', reading_id, epoch_ms(date_trunc('minute', observed_at)), NULL, NULL, rain
FROM rain_readings
"""

TEXT_KEY_COLLISIONS = f"""
SELECT {_text_key("m")} AS text_key, count(DISTINCT m) AS n_minutes,
       min(m) AS first_minute, max(m) AS last_minute, count(*) AS n_trips
FROM (SELECT date_trunc('minute', pickup_datetime) AS m FROM trips)
GROUP BY 1 HAVING n_minutes > 1
"""

MATCH_COVERAGE_BY_DAY = f"""
SELECT pickup_datetime::DATE AS pickup_date, count(*) AS n_trips,
       count(*) - count(reading_id) AS n_unmatched, count(reading_id) - count(rain) AS n_empty,
       count(*) FILTER (rain <= 0) AS n_dry, count(*) FILTER (rain > 0) AS n_wet,
       count(reading_id) / count(*) AS match_rate
FROM trips LEFT JOIN ({READING_MINUTES}) ON observed_at = date_trunc('minute', pickup_datetime)
WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""

CROWDED_PICKUP_MINUTES = """
SELECT *, greatest((sum(n_trips) OVER (PARTITION BY minute_at::DATE) - n_trips) / 1439, 1.0::DOUBLE)
          AS usual_trips
FROM (SELECT date_trunc('minute', pickup_datetime) AS minute_at, count(*) AS n_trips
      FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1)
QUALIFY n_trips > 10 * usual_trips
"""
