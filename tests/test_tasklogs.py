"""Tests for log parsing and reports, using a synthetic log with hand-computed expected results."""

import re
from random import Random

from rainfare.plans.tasklogs import parsing, reports, tasks
from tests.support import assert_same_rows, collect_sorted_rows, table, visible_files

LOG = [
    'MapAttempt TASKID="m1" START_TIME="1000"',
    'MapAttempt TASKID="m2" START_TIME="2500"',
    'ReduceAttempt TASKID="r2" START_TIME="2000"',
    "junk",
    'MapAttempt TASKID="m1" FINISH_TIME="3000"',
    'MapAttempt TASKID="m2" FINISH_TIME="4999"',
    'ReduceAttempt TASKID="r2" SHUFFLE_FINISHED="5000" SORT_FINISHED="6000" FINISH_TIME="8000"',
    'Task TASKID="r2" TASK_TYPE="REDUCE" COUNTERS="File Systems.HDFS bytes written:4096,Records:7"',
    'ReduceAttempt TASKID="r10" FINISH_TIME="9000"',
    'Task TASKID="r10" TASK_TYPE="REDUCE" COUNTERS="File Systems.HDFS bytes written:0"',
]


def create_task_log_df(spark, lines, jobs=(1,)):
    rows = [(job_id, line) for job_id in jobs for line in lines]
    return table(
        spark, "task_log", [(line_id, *row) for line_id, row in enumerate(rows)]
    )


def read_lines_by_file(directory):
    return {
        path.name: path.read_text().splitlines() for path in visible_files(directory)
    }


def test_reduce_report_per_job(spark, many_tasks, tmp_path):
    reports.write_reduce_reports(
        create_task_log_df(spark, LOG, jobs=(1, 2)), f"{tmp_path}/out"
    )
    report = [
        "Name reduce-output-bytes shuffle-finish reduce-finish",
        "r10 0 - 8",
        "r2 4096 4 7",
    ]
    assert read_lines_by_file(tmp_path / "out") == {
        "job-1.txt": report,
        "job-2.txt": report,
    }


def test_timeline_report_shows_idle_seconds(spark, many_tasks, tmp_path):
    reports.write_timeline_reports(create_task_log_df(spark, LOG), f"{tmp_path}/out")
    assert read_lines_by_file(tmp_path / "out")["job-1.txt"] == [
        "time maps shuffle merge reduce",
        "0 1 0 0 0",
        "1 2 1 0 0",
        "2 1 1 0 0",
        "3 0 1 0 0",
        "4 0 0 1 0",
        "5 0 0 0 1",
        "6 0 0 0 1",
        "7 0 0 0 0",
    ]


def test_retry_overwrites_timestamp_unless_malformed(spark):
    lines = [
        'MapAttempt TASKID="m" START_TIME="9000"',
        'MapAttempt TASKID="m" FINISH_TIME="999999999999999999" SORT_FINISHED="1000"',
        'MapAttempt TASKID="m" START_TIME="5000"',
        'MapAttempt TASKID="m" START_TIME="soon" FINISH_TIME="7000"',
    ]
    actual = collect_sorted_rows(
        tasks.build_task_lifecycles(create_task_log_df(spark, lines))
    )
    assert actual == [(1, "map", "m", 5, None, None, 999_999_999_999_999)]


def test_exploded_attributes_match_reference_regex(spark):
    rng = Random(4)
    tokens = ["A", "B", " ", '"', "=", '="', '" ']
    payloads = ["".join(rng.choices(tokens, k=14)) for _ in range(3000)]
    expected = [
        (line_id, *pair)
        for line_id, payload in enumerate(payloads)
        for pair in dict(re.findall(r'([^=]+)="([^"]*)" *', payload)).items()
    ]
    parsed_df = parsing.explode_attributes(
        create_task_log_df(spark, [f"E {payload}" for payload in payloads])
    )
    assert_same_rows(
        collect_sorted_rows(parsed_df, "line_id", "attr_name", "attr_value"), expected
    )


def test_selected_attributes_match_reference_regex(spark):
    rng = Random(5)
    tokens = ["A", "B", " ", '"', "=", '="', '" ', 'A="', 'B="', "$1"]
    payloads = ["".join(rng.choices(tokens, k=12)) for _ in range(5000)]
    line_attrs = [
        dict(re.findall(r'([^=]+)="([^"]*)" *', payload)) for payload in payloads
    ]
    expected = [
        (line_id, attrs.get("A"), attrs.get("B"))
        for line_id, attrs in enumerate(line_attrs)
    ]
    log_df = create_task_log_df(
        spark, [*(f"E {payload}" for payload in payloads), "E", 'Ex A="1"']
    )
    assert (
        collect_sorted_rows(
            parsing.parse_event_lines(log_df, ["E"], a="A", b="B"), "line_id", "a", "b"
        )
        == expected
    )


def test_counters_match_reference_regex(spark):
    rng = Random(6)
    payloads = [
        "".join(rng.choices(["a", "1", "2", ":", ",", " "], k=10)) for _ in range(3000)
    ]
    expected = {
        (str(task_id), name): int(value)
        for task_id, payload in enumerate(payloads)
        for name, value in re.findall(r"([^:]+):([^,]*),?", payload)
        if value.isdigit()
    }
    lines = [
        f'Task TASKID="{task_id}" TASK_TYPE="MAP" COUNTERS="{payload}"'
        for task_id, payload in enumerate(payloads)
    ]
    actual = collect_sorted_rows(
        parsing.parse_task_counters(create_task_log_df(spark, lines)),
        "task_id",
        "counter_name",
        "value",
    )
    assert_same_rows(actual, [(*key, value) for key, value in expected.items()])


def test_parses_multi_megabyte_line_without_truncation(spark):
    padding = "x" * 3_000_000
    parsed_df = parsing.explode_attributes(
        create_task_log_df(spark, [f'Job {padding}=USER="last" {padding}'])
    )
    assert collect_sorted_rows(parsed_df, "attr_name", "attr_value") == [
        ("USER", "last")
    ]


def test_parses_line_with_many_attributes(spark):
    line = "Job " + " ".join(f'N{i % 7}="{i}"' for i in range(200_000))
    parsed_df = parsing.parse_event_lines(
        create_task_log_df(spark, [line]), ["Job"], last="N2"
    )
    assert collect_sorted_rows(parsed_df, "last") == [("199999",)]
