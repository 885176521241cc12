"""Edge-case tests for log, record and word queries on synthetic rows with hand-computed results."""

from pytest import approx

from tests.cases import make_attempt_lines, log

BYTES_WRITTEN_COUNTER = "File Systems.HDFS bytes written"
PHASE_FINISH_FIELDS = 'SHUFFLE_FINISHED="103000" SORT_FINISHED="103999"'
JOB_LOG_LINES = [
    'Job JOBID="j" SUBMIT_TIME="97999"',
    *make_attempt_lines("m", "m_0", 50),
    *make_attempt_lines("m", "m_1", 100, 102),
    'ReduceAttempt TASKID="r" START_TIME="101000"',
    f'ReduceAttempt TASKID="r" FINISH_TIME="105000" {PHASE_FINISH_FIELDS}',
]


def make_counter_line(task_id, counters, task_type="REDUCE"):
    return f'Task TASKID="{task_id}" TASK_TYPE="{task_type}" COUNTERS="{counters}"'


def make_host_attempt_log(*attempts):
    """Build a log from (host, duration_secs, status) tuples. All attempts start at second 100."""
    lines = [
        f'{line} HOSTNAME="{host}"'
        for i, (host, duration_secs, status) in enumerate(attempts)
        for line in make_attempt_lines(
            f"t{i}", f"a{i}", 100, 100 + duration_secs, status
        )
    ]
    return log(*lines)


def test_job_timing_uses_only_latest_attempts(run):
    lines = log(*JOB_LOG_LINES) + log(*make_attempt_lines("m", "m_0", 7), job=2)
    assert run("job_time_bounds", task_log=lines) == [
        (1, 100, 105, 5, 1, 1),
        (2, 7, None, None, 1, 0),
    ]
    assert run("job_time_breakdown", task_log=lines) == [
        (1, 3, 2, 1, 2, 8),
        (2, *[None] * 5),
    ]
    assert run("task_phase_seconds", "phase", "epoch_s", task_log=lines) == [
        ("maps", 100),
        ("maps", 101),
        ("reduce", 103),
        ("reduce", 104),
        ("shuffle", 101),
        ("shuffle", 102),
    ]


def test_task_at_exactly_twice_median_duration_is_not_straggler(run):
    durations = {"quick": [1, 2, 4, 5], "slow": [9, 10]}
    lines = make_host_attempt_log(
        *((host, secs, "SUCCESS") for host in durations for secs in durations[host])
    )
    assert run("straggler_tasks", task_log=lines) == [(1, "map", "t5", 10, 4.5)]
    assert run("host_slowdowns", task_log=lines) == [
        ("quick", 4, 0, 12, 18.0, approx(12 / 18)),
        ("slow", 2, 1, 19, 9.0, approx(19 / 9)),
    ]


def test_killed_attempt_counts_as_wasted_time_but_not_failure(run):
    lines = make_host_attempt_log(
        ("h", 3, "FAILED"), ("h", -9, "FAILED"), ("h", 4, "KILLED"), ("h", 8, "failed")
    )
    assert run("host_failure_rates", task_log=lines) == [("h", 4, 2, 1, 0.5, 7)]


def test_counters_use_last_valid_value_and_break_ties_by_lowest_task_id(run):
    lines = log(
        make_counter_line("b", f"{BYTES_WRITTEN_COUNTER}:1,{BYTES_WRITTEN_COUNTER}:6"),
        make_counter_line("b", f"{BYTES_WRITTEN_COUNTER}:-2"),
        make_counter_line("a", f"{BYTES_WRITTEN_COUNTER}:6"),
        make_counter_line("c", f"{BYTES_WRITTEN_COUNTER}:0"),
        make_counter_line("m", f"{BYTES_WRITTEN_COUNTER}:99", "MAP"),
    )
    assert run("reduce_output_balance", task_log=lines) == [(1, 3, 0, 6, 4.0, 1.5, "a")]
    assert run("job_counter_totals", task_log=lines) == [
        (1, "MAP", BYTES_WRITTEN_COUNTER, 1, 99, 99),
        (1, "REDUCE", BYTES_WRITTEN_COUNTER, 3, 12, 6),
    ]


def test_counter_total_can_exceed_bigint_range(run):
    lines = log(
        *(make_counter_line(task_id, f"n:{10**18 - 1}") for task_id in range(10))
    )
    assert run("job_counter_totals", "total", task_log=lines) == [(10**19 - 10,)]


def test_duplicate_detection_compares_all_ten_key_bytes(run):
    key1, key2, key3 = (bytes(9) + bytes([last_byte]) for last_byte in (1, 2, 255))
    records = [
        (key1, b"a"),
        (key2, b"a"),
        (key2, b"a"),
        (key3, b"a"),
        (key3, b"b"),
        (key3, b"b"),
    ]
    actual = run(
        "duplicate_sort_keys",
        sort_records=[(key, 90 * value) for key, value in records],
    )
    assert actual == [("00" * 9 + "02", 2, 1), ("00" * 9 + "ff", 3, 2)]


def test_word_length_counts_code_points_and_vertical_tab_is_not_delimiter(run):
    documents = list(enumerate(["🚕\fab\r\nab", " abc\vdef\t", None]))
    assert run("word_length_stats", documents=documents) == [
        (4, 3.0, 2.0, approx(5.5**0.5))
    ]
