"""DuckDB reference SQL for the feed queries."""


def _trim(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _parse_number(text: str, pattern: str, data_type: str) -> str:
    trimmed = _trim(text)
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN try_cast({trimmed} AS {data_type}) END"


def _parse_decimal(text: str) -> str:
    return _parse_number(text, r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", "DOUBLE")


def _parse_integer(text: str) -> str:
    return _parse_number(text, "[+-]?[0-9]+", "INTEGER")


def _parse_trip_time(text: str) -> str:
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return f"""CASE WHEN year({parsed}) >= 1 AND strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text}
                    THEN {parsed} END"""


def _parse_gauge_time(month: str, day: str) -> str:
    return f"""CASE WHEN try_cast(t.y AS INT) >= 1 AND try_cast(t.h AS INT) <= 23
        THEN try_strptime(concat_ws(' ', t.y, {month}, {day}, t.h, t.m), '%Y %m %d %H %M')
             + to_hours(CASE t.z WHEN 'EST' THEN 5 WHEN 'EDT' THEN 4 ELSE 0 END) END"""


CHECKED_TRIP_LINES = f"""
SELECT *, {_parse_trip_time("f[6]")} AS pickup_datetime
FROM (SELECT *, {_trim("line_text")} AS trip_line, string_split(trip_line, ',') AS f
      FROM trip_lines)
"""

READABLE_TRIP_LINES = (
    f"SELECT * FROM ({CHECKED_TRIP_LINES}) WHERE pickup_datetime IS NOT NULL"
)

CHECKED_WEATHER_LINES = rf"""
SELECT *, {_parse_gauge_time("t.a", "t.b")} AS observed_at, {_parse_gauge_time("t.b", "t.a")} AS day_first,
       {_parse_decimal("amount")} AS rain
FROM (SELECT *, string_split(regexp_replace(replace(line_text, '"', ''), ',+$', ''), ',') AS f,
             regexp_extract(f[1], '^(\d\d?)-(\d\d?)-(\d\d\d\d) (\d\d?):(\d\d) (GMT|UTC|EST|EDT)$',
                            ['a', 'b', 'y', 'h', 'm', 'z']) AS t,
             CASE len(f) WHEN 2 THEN f[2] WHEN 3 THEN f[2] || '.' || f[3] ELSE '0' END AS amount
      FROM weather_lines)
"""

READABLE_WEATHER_LINES = f"""
SELECT * FROM ({CHECKED_WEATHER_LINES}) WHERE observed_at IS NOT NULL AND rain IS NOT NULL
"""

SCAN_TEXT_LINES = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no, line_text
FROM trip_lines
"""

PARSE_TRIP_LINES = f"""
SELECT line_id,
       nullif(f[1], '') AS medallion,
       nullif(f[2], '') AS hack_license,
       nullif(f[3], '') AS vendor_id,
       {_parse_integer("f[4]")} AS rate_code,
       nullif(f[5], '') AS store_and_fwd_flag,
       pickup_datetime,
       {_parse_trip_time("f[7]")} AS dropoff_datetime,
       {_parse_integer("f[8]")} AS passenger_count,
       {_parse_integer("f[9]")} AS trip_time_in_secs,
       {_parse_decimal("f[10]")} AS trip_distance,
       {_parse_decimal("f[11]")} AS pickup_longitude,
       {_parse_decimal("f[12]")} AS pickup_latitude,
       {_parse_decimal("f[13]")} AS dropoff_longitude,
       {_parse_decimal("f[14]")} AS dropoff_latitude,
       line_text
FROM ({READABLE_TRIP_LINES})
"""

PARSE_WEATHER_LINES = f"""
SELECT line_id, observed_at, epoch_ms(observed_at) AS minute_ms, len(f)::INT AS n_fields, rain
FROM ({READABLE_WEATHER_LINES})
"""

WEATHER_DATE_ORDER_AUDIT = f"""
SELECT line_id, observed_at AS month_first, day_first,
       CASE WHEN observed_at IS NULL AND day_first IS NULL THEN 'neither'
            WHEN day_first IS NULL THEN 'month_first_only'
            WHEN observed_at IS NULL THEN 'day_first_only'
            WHEN observed_at = day_first THEN 'same'
            ELSE 'ambiguous' END AS verdict
FROM ({CHECKED_WEATHER_LINES})
"""

QUARANTINE_BAD_LINES = f"""
SELECT 'T' AS source, line_id, file_name, line_text,
       CASE WHEN len(f) < 6 THEN 'too_few_fields' ELSE 'bad_time' END AS reason
FROM ({CHECKED_TRIP_LINES}) WHERE pickup_datetime IS NULL
UNION ALL
SELECT 'W', line_id, file_name, line_text,
       CASE WHEN observed_at IS NULL THEN 'bad_time' ELSE 'bad_amount' END
FROM ({CHECKED_WEATHER_LINES}) WHERE observed_at IS NULL OR rain IS NULL
"""

TRIP_FILE_REPORT = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (len(f) < 6) AS too_few_fields,
       count(*) FILTER (len(f) >= 6 AND pickup_datetime IS NULL) AS bad_time,
       (too_few_fields + bad_time) / n_lines AS reject_rate,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM ({CHECKED_TRIP_LINES}) GROUP BY 1
"""
