"""Test that streaming jobs match batch results regardless of arrival order, batching or restarts."""

import os
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from rainfare.operators.rejects import split_by_status
from rainfare.session import overridden
from rainfare.sources.tables import SCHEMAS, load_table
from rainfare.streaming import counts, feeds, queries, sql, trips
from rainfare.streaming.jobs import JOBS
from rainfare.streaming.runtime import read_line_stream, read_parquet_stream, replay
from tests import awkward, cases
from tests.support import (
    arrow_table,
    assert_matches_sql,
    at,
    collect_sorted_rows,
    stopping_at_commit,
    table,
)

REFERENCE_SQL_BY_JOB = {
    "enriched-lines": sql.STREAM_ENRICH_TRIPS,
    "distinct-lines": sql.STREAM_DISTINCT_TRIPS,
    "latest-readings": sql.STREAM_LATEST_READING,
    "enriched-trips": sql.STREAM_JOIN_TRIPS_READINGS,
    "sliding-demand": sql.STREAM_SLIDING_DEMAND,
    "cab-sessions": sql.STREAM_CAB_SESSIONS,
    "job-progress": sql.STREAM_JOB_PROGRESS,
    "page-views": sql.STREAM_PAGE_VIEWS,
    "word-counts": sql.STREAM_WORD_COUNT,
}


def write_input_batch(input_dir: Path, table_name: str, rows) -> None:
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(SCHEMAS[table_name], rows),
        table_dir / f"{len(os.listdir(table_dir))}.parquet",
    )


def stream(spark, input_dir: Path, table_name: str):
    return read_parquet_stream(
        spark,
        f"{input_dir}/{table_name}.parquet",
        SCHEMAS[table_name],
        files_per_batch=1,
    )


def remove_last_commit(job_dir: Path) -> None:
    """Simulate a crash between writing a batch's output and committing it to the checkpoint."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", JOBS)
def test_matches_sql_with_out_of_order_input_and_replayed_batches(
    spark, awkward_archive, tmp_path, job
):
    rows_by_table = awkward.tables(seed=1)
    for name in JOBS[job].static:
        write_input_batch(tmp_path, name, rows_by_table[name])
    for batch_no in range(3):
        if batch_no == 2:
            remove_last_commit(tmp_path / "job")
        for name in JOBS[job].streamed:
            write_input_batch(tmp_path, name, rows_by_table[name][batch_no::3])
        result_df = (
            JOBS[job].following(spark, str(tmp_path), f"{tmp_path}/job", 1).catch_up()
        )
    assert_matches_sql(result_df, REFERENCE_SQL_BY_JOB[job], awkward_archive)


def test_multi_file_table_is_streamed_without_copying(spark, awkward_archive, tmp_path):
    for part in range(7):
        write_input_batch(tmp_path, "trips", awkward.tables(seed=1)["trips"][part::7])
    with patch.object(
        queries, "replay", side_effect=AssertionError("the table was copied")
    ):
        sessions_df = queries.stream_cab_sessions(spark, str(tmp_path))
    assert_matches_sql(sessions_df, sql.STREAM_CAB_SESSIONS, awkward_archive)


def test_join_with_few_readings_distributes_trips_across_tasks(
    spark, tmp_path, no_broadcast
):
    pickups = cases.trips(*(cases.trip(cases.after(minute)) for minute in range(1200)))
    for part in range(6):
        write_input_batch(tmp_path, "trips", pickups[part::6])
    write_input_batch(tmp_path, "rain_readings", cases.readings((0, 0.5)))
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = queries.stream_join_trips_readings(spark, str(tmp_path))
    assert collect_sorted_rows(joined_df, "trip_id", "rain_x10") == [
        (n, 0.0 if n else 5.0) for n in range(1200)
    ]
    assert max(pq.read_metadata(file).num_rows for file in joined_df.inputFiles()) < 100


@pytest.mark.parametrize("after", [False, True])
def test_join_recovers_from_failure_between_table_commits(spark, tmp_path, after):
    early = at("2024-01-01 10:00")
    late = at("2024-01-01 11:00")
    batches = [
        ([(1, late)], [(8, early, 0.5)]),
        ([(2, early)], [(7, early, 0.1), (9, late, 0.2)]),
    ]

    def run_job():
        inputs = [stream(spark, tmp_path, name) for name in ("trips", "rain_readings")]
        return trips.join_with_readings(*inputs, f"{tmp_path}/job").catch_up()

    for pickups, readings in batches:
        write_input_batch(
            tmp_path,
            "trips",
            [{"trip_id": n, "pickup_datetime": time} for n, time in pickups],
        )
        write_input_batch(tmp_path, "rain_readings", readings)
        with stopping_at_commit(2, after):
            run_job()
        result_df = run_job()
    assert collect_sorted_rows(result_df) == [(1, late, 9, 2.0), (2, early, 8, 5.0)]


def test_late_arriving_trip_merges_two_sessions(spark, tmp_path):
    def process_pickups(*times):
        pickups = [
            {"medallion": "M", "pickup_datetime": at(f"2024-01-01 {t}")} for t in times
        ]
        write_input_batch(tmp_path, "trips", pickups)
        sessions_df = trips.cab_sessions(
            stream(spark, tmp_path, "trips"), f"{tmp_path}/job"
        ).catch_up()
        return [
            (f"{start:%H:%M}", f"{end:%H:%M}", n)
            for _, start, end, n in collect_sorted_rows(sessions_df)
        ]

    assert process_pickups("10:00", "12:00") == [
        ("10:00", "10:00", 1),
        ("12:00", "12:00", 1),
    ]
    assert process_pickups("11:00") == [("10:00", "12:00", 3)]
    extended_sessions = process_pickups("09:30", "12:00", "13:01")
    assert extended_sessions == [("09:30", "12:00", 5), ("13:01", "13:01", 1)]


def test_enriches_only_new_files_regardless_of_modification_time(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = f"{tmp_path}/job"
    input_dir.mkdir()
    weather_df = table(
        spark, "weather_lines", [(1, "rain.csv", "1-1-2024 10:00 GMT,2")]
    )

    def run_job():
        job = feeds.enrich_lines(
            read_line_stream(spark, str(input_dir)), weather_df, job_dir, by_date=True
        )
        return collect_sorted_rows(job.catch_up(), "file_name", "rain_x10")

    assert run_job() == []
    (input_dir / "first").write_text("M,H,V,1,N,2024-01-01 10:00:30\n header \n")
    assert run_job() == run_job() == [("first", 20.0)]
    (input_dir / "first").write_text("M,H,V,1,N,2024-05-05 10:00:00\n")
    (input_dir / "late").write_text("M,H,V,1,N,2024-01-01 09:00:00\n")
    os.utime(input_dir / "late", (1_000_000, 1_000_000))
    assert run_job() == [("first", 20.0), ("late", 0.0)]
    date_partitions = [
        path.name for path in Path(job_dir, "rows", "status=accepted").iterdir()
    ]
    assert date_partitions == ["pickup_date=2024-01-01"]
    _, rejected_df = split_by_status(spark.read.parquet(f"{job_dir}/rows"))
    assert collect_sorted_rows(rejected_df, "trip_line", "reason") == [
        (" header ", "too_few_fields")
    ]


def test_replay_runs_multiple_batches_without_changing_session_conf(
    spark, awkward_archive, tmp_path
):
    original_conf = spark.conf.getAll
    hits_stream = replay(
        load_table(spark, awkward_archive, "page_hits"), f"{tmp_path}/inbox"
    )
    query = counts.page_views(hits_stream, f"{tmp_path}/job").start()
    query.awaitTermination()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    assert spark.conf.getAll == original_conf
