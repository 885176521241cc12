"""DuckDB SQL equivalents of the task log queries."""


def _extract_pairs(text_expr: str, pattern: str) -> str:
    """Build SELECT expressions for each regex match's ``name``, ``value`` and ``place`` (index)."""
    names, values = (
        f"regexp_extract_all({text_expr}, '{pattern}', {group})" for group in (1, 2)
    )
    return (
        f"unnest({names}) AS name, unnest({values}) AS value, "
        f"generate_subscripts({names}, 1) AS place"
    )


def _parse_epoch_seconds(attr_name: str) -> str:
    attr_expr = f"attrs['{attr_name}']"
    return f"CASE WHEN regexp_full_match({attr_expr}, '[0-9]{{1,18}}') THEN {attr_expr}::BIGINT // 1000 END"


_ATTRIBUTES = _extract_pairs(
    "line_text[instr(line_text, ' ') + 1:]", '([^=]+)="([^"]*)" *'
)
_COUNTERS = _extract_pairs("attrs['COUNTERS']", "([^:]+):([^,]*),?")

PARSE_TASK_LOG = f"""
SELECT line_id, job_id, event, name AS attr_name, arg_max(value, place) AS attr_value
FROM (SELECT line_id, job_id, split_part(line_text, ' ', 1) AS event, {_ATTRIBUTES}
      FROM task_log WHERE contains(line_text, ' '))
GROUP BY ALL
"""

PARSED_LINES = f"""
SELECT line_id, job_id, event, map_from_entries(list((attr_name, attr_value))) AS attrs
FROM ({PARSE_TASK_LOG}) GROUP BY ALL
"""

LOGGED_TIMES = f"""
WITH lines AS (
    SELECT *, attrs['TASKID'] AS task_id, if(event = 'MapAttempt', 'map', 'reduce') AS kind
    FROM ({PARSED_LINES})
    WHERE event IN ('MapAttempt', 'ReduceAttempt') AND map_contains(attrs, 'TASKID')),
endings AS (
    SELECT * FROM lines
    WHERE map_contains(attrs, 'FINISH_TIME') AND NOT map_contains(attrs, 'START_TIME'))
SELECT * FROM (
    SELECT *, 'start' AS field, {_parse_epoch_seconds("START_TIME")} AS time_s FROM lines
    UNION ALL SELECT *, 'finish', {_parse_epoch_seconds("FINISH_TIME")} FROM endings
    UNION ALL SELECT *, 'shuffle', {_parse_epoch_seconds("SHUFFLE_FINISHED")} FROM endings WHERE kind = 'reduce'
    UNION ALL SELECT *, 'sort', {_parse_epoch_seconds("SORT_FINISHED")} FROM endings WHERE kind = 'reduce')
WHERE time_s IS NOT NULL
"""

TASK_EVENTS = (
    f"SELECT line_id, job_id, task_id, kind, field, time_s FROM ({LOGGED_TIMES})"
)

TASK_LIFECYCLE = f"""
SELECT job_id, kind, task_id,
       arg_max(time_s, line_id) FILTER (field = 'start') AS start_s,
       arg_max(time_s, line_id) FILTER (field = 'shuffle') AS shuffle_s,
       arg_max(time_s, line_id) FILTER (field = 'sort') AS sort_s,
       arg_max(time_s, line_id) FILTER (field = 'finish') AS finish_s
FROM ({LOGGED_TIMES}) GROUP BY ALL
"""

ATTEMPTS = f"""
SELECT job_id, attrs['TASK_ATTEMPT_ID'] AS attempt_id,
       arg_max(time_s, line_id) FILTER (field = 'start') AS start_s,
       arg_max(time_s, line_id) FILTER (field = 'finish') AS finish_s,
       arg_max(kind, line_id) FILTER (field = 'finish') AS kind,
       arg_max(attrs, line_id) FILTER (field = 'finish') AS ending
FROM ({LOGGED_TIMES}) WHERE map_contains(attrs, 'TASK_ATTEMPT_ID') GROUP BY 1, 2
"""

TASK_COUNTERS = f"""
SELECT job_id, task_type, task_id, name AS counter_name,
       arg_max(value, (line_id, place))::BIGINT AS amount
FROM (SELECT line_id, job_id, attrs['TASK_TYPE'] AS task_type, attrs['TASKID'] AS task_id,
             {_COUNTERS}
      FROM ({PARSED_LINES}) WHERE event = 'Task')
WHERE task_type IS NOT NULL AND task_id IS NOT NULL AND regexp_full_match(value, '[0-9]{{1,18}}')
GROUP BY ALL
"""

REDUCE_OUTPUTS = f"""
SELECT job_id, task_id, amount AS output_bytes FROM ({TASK_COUNTERS})
WHERE task_type = 'REDUCE' AND counter_name = 'File Systems.HDFS bytes written'
"""

JOB_TIME_BOUNDS = f"""
SELECT job_id, min(start_s) AS start_s, max(finish_s) AS end_s,
       max(finish_s) - min(start_s) AS duration_s,
       count(*) FILTER (kind = 'map') AS n_maps, count(*) FILTER (kind = 'reduce') AS n_reduces
FROM ({TASK_LIFECYCLE}) GROUP BY 1
"""

REDUCE_TASK_SUMMARY = f"""
SELECT job_id, task_id, row_number() OVER (PARTITION BY job_id ORDER BY task_id) AS row_no,
       output_bytes, shuffle_s - job_start AS shuffle_finish, finish_s - job_start AS reduce_finish
FROM (SELECT *, min(start_s) OVER (PARTITION BY job_id) AS job_start FROM ({TASK_LIFECYCLE}))
JOIN ({REDUCE_OUTPUTS}) USING (job_id, task_id)
WHERE kind = 'reduce'
"""

TASK_PHASE_SECONDS = f"""
WITH tasks AS ({TASK_LIFECYCLE})
SELECT job_id, task_id, 'maps' AS phase, unnest(range(start_s, finish_s)) AS epoch_s
FROM tasks WHERE kind = 'map'
UNION ALL SELECT job_id, task_id, 'shuffle', unnest(range(start_s, shuffle_s)) FROM tasks
UNION ALL SELECT job_id, task_id, 'merge', unnest(range(shuffle_s, sort_s)) FROM tasks
UNION ALL SELECT job_id, task_id, 'reduce', unnest(range(sort_s, finish_s)) FROM tasks
"""

PHASE_TIMELINE = f"""
SELECT job_id, epoch_s - start_s AS time_s,
       count(*) FILTER (phase = 'maps') AS maps, count(*) FILTER (phase = 'shuffle') AS shuffling,
       count(*) FILTER (phase = 'merge') AS merging, count(*) FILTER (phase = 'reduce') AS reducing
FROM (SELECT job_id, start_s, unnest(range(start_s, end_s)) AS epoch_s FROM ({JOB_TIME_BOUNDS}))
LEFT JOIN ({TASK_PHASE_SECONDS}) USING (job_id, epoch_s)
GROUP BY 1, 2
"""

JOB_HISTORY_REPORT = f"""
WITH lines(job_id, section, place, line_text) AS (
    SELECT DISTINCT job_id, unnest([1, 3, 4]), 0, unnest([
        'Name reduce-output-bytes shuffle-finish reduce-finish', '',
        'time maps shuffle merge reduce']) FROM task_log
    UNION ALL SELECT job_id, 2, row_no, concat_ws(' ', task_id, output_bytes,
        coalesce(shuffle_finish::VARCHAR, '-'), coalesce(reduce_finish::VARCHAR, '-'))
    FROM ({REDUCE_TASK_SUMMARY})
    UNION ALL SELECT job_id, 5, time_s, concat_ws(' ', time_s, maps, shuffling, merging, reducing)
    FROM ({PHASE_TIMELINE}))
SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY section, place) AS line_no, line_text
FROM lines
"""

BACKUP_ATTEMPT_OUTCOMES = f"""
WITH attempts AS (
    SELECT job_id, kind, task_id, attrs['TASK_ATTEMPT_ID'] AS id,
           arg_max(time_s, line_id) FILTER (field = 'start') AS began,
           arg_max(time_s, line_id) FILTER (field = 'finish') AS ended,
           (arg_max(attrs, line_id) FILTER (field = 'finish'))['TASK_STATUS']
               IS NOT DISTINCT FROM 'SUCCESS' AS succeeded
    FROM ({LOGGED_TIMES.replace("task_log", "backup_log")})
    WHERE map_contains(attrs, 'TASK_ATTEMPT_ID') GROUP BY 1, 2, 3, 4 HAVING began IS NOT NULL),
raced AS (
    SELECT a.job_id, greatest(a.ended - a.began, 0) AS cost, b.id IS NOT NULL AS twin,
           twin AND a.succeeded AND NOT (b.succeeded AND b.ended <= a.ended) AS won,
           twin AND NOT won AND b.succeeded AS lost
    FROM attempts a LEFT JOIN attempts b
      ON a.job_id = b.job_id AND a.kind = b.kind AND a.task_id = b.task_id
     AND (b.began < a.began OR b.began = a.began AND b.id < a.id)
     AND (b.ended IS NULL OR b.ended > a.began)
    QUALIFY row_number() OVER (
        PARTITION BY a.job_id, a.kind, a.task_id, a.id ORDER BY b.began, b.id) = 1)
SELECT job_id, count(*) AS n_attempts, count(*) FILTER (twin) AS n_twins,
       count(*) FILTER (won) AS n_won, count(*) FILTER (lost) AS n_lost,
       n_won / nullif(n_twins, 0) AS win_rate, sum(cost)::BIGINT AS total_s,
       sum(if(twin, cost, 0))::BIGINT AS twin_s,
       sum(if(twin AND NOT won, cost, 0))::BIGINT AS wasted_s
FROM raced GROUP BY 1
"""

WASTE_TIMELINE = f"""
WITH submitted AS (SELECT job_id, arg_max({_parse_epoch_seconds("SUBMIT_TIME")}, line_id) AS submit_s
                   FROM ({PARSED_LINES}) WHERE event = 'Job' GROUP BY 1)
SELECT job_id, epoch_s, epoch_s - submit_s AS since_submit_s, count(*) AS running,
       count(*) FILTER (status IN ('FAILED', 'KILLED')) AS waste
FROM (SELECT job_id, ending['TASK_STATUS'] AS status, unnest(range(start_s, finish_s)) AS epoch_s
      FROM ({ATTEMPTS}))
LEFT JOIN submitted USING (job_id)
GROUP BY 1, 2, 3
"""

CLUSTER_LOAD_BY_HOUR = f"""
SELECT make_timestamp(epoch_s // 3600 * 3600000000) AS hour_start, count(*) AS task_seconds,
       max(running) AS peak_tasks, count(DISTINCT job_id) AS n_jobs
FROM (SELECT *, count(*) OVER (PARTITION BY epoch_s) AS running
      FROM (SELECT job_id, unnest(range(start_s, finish_s)) AS epoch_s FROM ({TASK_LIFECYCLE})))
GROUP BY 1
"""

JOB_COUNTER_TOTALS = f"""
SELECT job_id, task_type, counter_name, count(*) AS n_tasks,
       sum(amount)::DECIMAL(38, 0) AS total, max(amount) AS max_value
FROM ({TASK_COUNTERS}) GROUP BY ALL
"""

STRAGGLER_TASKS = f"""
SELECT job_id, kind, task_id, finish_s - start_s AS duration_s,
       median(duration_s::DOUBLE) OVER (PARTITION BY job_id, kind) AS median_s
FROM ({TASK_LIFECYCLE}) WHERE finish_s >= start_s
QUALIFY duration_s > 2 * median_s
"""

REDUCE_OUTPUT_BALANCE = f"""
SELECT job_id, count(*) AS n_reduces, min(output_bytes) AS min_bytes,
       max(output_bytes) AS max_bytes, avg(output_bytes) AS mean_bytes,
       max_bytes / nullif(mean_bytes, 0) AS imbalance,
       first(task_id ORDER BY output_bytes DESC, task_id) AS largest_task_id
FROM ({REDUCE_OUTPUTS}) GROUP BY 1
"""

HOST_FAILURE_RATES = f"""
SELECT host, count(*) AS n_attempts, count(*) FILTER (status = 'FAILED') AS n_failed,
       count(*) FILTER (status = 'KILLED') AS n_killed, n_failed / n_attempts AS failure_rate,
       sum(if(status IN ('FAILED', 'KILLED') AND finish_s > start_s, finish_s - start_s, 0))::BIGINT
           AS wasted_s
FROM (SELECT *, ending['HOSTNAME'] AS host, ending['TASK_STATUS'] AS status FROM ({ATTEMPTS}))
WHERE host IS NOT NULL GROUP BY 1
"""

HOST_SLOWDOWNS = f"""
SELECT host, count(*) AS n_attempts, count(*) FILTER (seconds > 2 * usual) AS n_stragglers,
       sum(seconds)::BIGINT AS busy_s, sum(usual) AS usual_s,
       busy_s / nullif(usual_s, 0) AS slowdown
FROM (SELECT ending['HOSTNAME'] AS host, finish_s - start_s AS seconds,
             median(seconds::DOUBLE) OVER (PARTITION BY job_id, kind) AS usual
      FROM ({ATTEMPTS})
      WHERE ending['TASK_STATUS'] = 'SUCCESS' AND host IS NOT NULL AND seconds >= 0)
GROUP BY 1
"""

JOB_TIME_BREAKDOWN = f"""
WITH submitted AS (SELECT job_id, arg_max({_parse_epoch_seconds("SUBMIT_TIME")}, line_id) AS submit_s
                   FROM ({PARSED_LINES}) WHERE event = 'Job' GROUP BY 1)
SELECT job_id, min(start_s) - submit_s AS launch_s,
       max(finish_s) FILTER (kind = 'map') - min(start_s) AS map_s,
       max(shuffle_s) - max(finish_s) FILTER (kind = 'map') AS shuffle_tail_s,
       max(finish_s) FILTER (kind = 'reduce') - max(shuffle_s) AS reduce_tail_s,
       max(finish_s) - submit_s AS total_s
FROM ({TASK_LIFECYCLE}) LEFT JOIN submitted USING (job_id) GROUP BY job_id, submit_s
"""
