"""DuckDB reference queries that compute each streaming job's expected result on the full input."""

from rainfare.plans.counts.sql import DAILY_PAGE_VIEWS, WORDS
from rainfare.plans.enrichment.sql import ENRICHED_TRIP_LINES, READING_MINUTES
from rainfare.plans.feeds.sql import READABLE_TRIP_LINES, READABLE_WEATHER_LINES
from rainfare.plans.rain.sql import RAIN_SERIES
from rainfare.plans.tasklogs.sql import TASK_LIFECYCLE

INCREMENTAL_ENRICHMENT = f"""
SELECT file_name, trip_line, pickup_datetime::DATE AS pickup_date, rain_x10
FROM ({ENRICHED_TRIP_LINES})
"""

STREAM_ENRICH_TRIPS = (
    f"SELECT line_id, trip_line, minute_ms, rain_x10 FROM ({ENRICHED_TRIP_LINES})"
)

STREAM_DISTINCT_TRIPS = (
    f"SELECT DISTINCT trip_line, pickup_datetime FROM ({READABLE_TRIP_LINES})"
)

STREAM_LATEST_READING = f"""
SELECT observed_at, line_id, rain FROM ({READABLE_WEATHER_LINES})
QUALIFY line_id = max(line_id) OVER (PARTITION BY observed_at)
"""

STREAM_JOIN_TRIPS_READINGS = f"""
SELECT trip_id, date_trunc('minute', pickup_datetime) AS pickup_minute, reading_id,
       coalesce(rain * 10, 0.0) AS rain_x10
FROM trips LEFT JOIN ({READING_MINUTES}) ON observed_at = date_trunc('minute', pickup_datetime)
WHERE pickup_datetime IS NOT NULL
"""

STREAM_SLIDING_DEMAND = f"""
WITH demand AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(back) AS window_start,
           count(*) AS n_trips, sum(coalesce(passenger_count, 0))::BIGINT AS passengers
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM trips WHERE pickup_datetime IS NOT NULL)
    GROUP BY 1)
SELECT window_start, n_trips, passengers, max(rain) AS max_rain
FROM demand LEFT JOIN ({RAIN_SERIES})
  ON observed_at >= window_start AND observed_at < window_start + INTERVAL 60 MINUTE
GROUP BY ALL
"""

STREAM_CAB_SESSIONS = """
WITH marked AS (
    SELECT medallion, pickup_datetime, pickup_datetime > lag(pickup_datetime)
           OVER (PARTITION BY medallion ORDER BY pickup_datetime) + INTERVAL 60 MINUTE AS opens
    FROM trips WHERE medallion IS NOT NULL AND pickup_datetime IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens)
              OVER (PARTITION BY medallion ORDER BY pickup_datetime) AS session
    FROM marked)
SELECT medallion, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
       count(*) AS n_trips
FROM numbered GROUP BY medallion, session
"""

STREAM_JOB_PROGRESS = f"""
SELECT job_id, kind, count(start_s) AS n_started,
       count(*) FILTER (finish_s >= start_s) AS n_finished, n_started - n_finished AS n_open,
       coalesce(sum(finish_s - start_s) FILTER (finish_s >= start_s), 0)::BIGINT AS busy_s
FROM ({TASK_LIFECYCLE}) GROUP BY 1, 2
"""

STREAM_PAGE_VIEWS = DAILY_PAGE_VIEWS

STREAM_WORD_COUNT = f"SELECT lang, word, count(*) AS n FROM ({WORDS}) GROUP BY 1, 2"
