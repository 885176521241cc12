"""Tests for the CLI, using synthetic input files."""

import json

import pytest

from rainfare.cli import main
from rainfare.plans.enrichment.revisions import EnrichedTrips
from rainfare.plans.fleet.by_cab import read_trips_by_cab
from rainfare.sources.database import scratch_database
from rainfare.streaming.sql import STREAM_JOIN_TRIPS_READINGS
from tests.support import (
    archive_path,
    assert_matches_sql,
    collect_sorted_rows,
    table,
    visible_files,
)


@pytest.fixture
def run(spark, capsys):
    """Provide a CLI runner that checks the exit ``status`` and returns any parsed JSON output."""

    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        *json_lines, elapsed = capsys.readouterr().out.splitlines()
        assert elapsed.isdigit()
        return json.loads(json_lines[0]) if json_lines else None

    return run_command


@pytest.fixture
def feed_files(tmp_path):
    (tmp_path / "trips").mkdir()
    (tmp_path / "trips" / "a.csv").write_text("M,H,V,1,N,2024-01-02 10:00:30\nheader\n")
    (tmp_path / "rain.csv").write_text("2-1-2024 15:00 GMT,2\n")
    return tmp_path / "trips", tmp_path / "rain.csv"


@pytest.mark.parametrize(
    "line",
    [
        "",
        "enrich a b",
        "enrich a b c d",
        "enrich-wall-clock a b",
        "sort a b many",
        "query x y",
    ],
)
def test_invalid_arguments_exit_with_code_2(line):
    with pytest.raises(SystemExit) as exc_info:
        main(line.split())
    assert exc_info.value.code == 2


def test_missing_input_fails_without_creating_run_directory(run, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run("enrich", tmp_path / "none", tmp_path / "none", tmp_path / "runs")
    assert not (tmp_path / "runs").exists()


def test_enrich_and_compare(spark, run, feed_files, tmp_path):
    paths = (*feed_files, tmp_path / "runs")
    first = run("enrich", *paths)
    assert first["rejects"] == {"T too_few_fields": 1}
    second = run("enrich-wall-clock", *paths, "America/New_York", "--date-order", "dmy")
    run("enrich-last-per-minute", *paths)
    assert len(visible_files(tmp_path / "runs")) == 3
    run("compare-runs", first["run"], second["run"], tmp_path / "changes")
    assert spark.read.parquet(f"{tmp_path}/changes").first()[1:] == (1, 0, 1, 1)


def test_parse_and_enrich_into_tables(spark, run, feed_files, tmp_path):
    trips_path, weather_path = feed_files
    run("parse-trips", trips_path, tmp_path / "typed")
    run("parse-weather", weather_path, tmp_path / "readings")
    run("enrich-new-files", trips_path, weather_path, tmp_path / "table")
    for name in ("typed", "table/rows"):
        statuses = collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{name}"), "status"
        )
        assert statuses == [("accepted",), ("rejected",)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/readings"), "line_no", "rain"
    ) == [(1, 2.0)]


def test_generate_sort_and_validate(run, tmp_path):
    input_dir = tmp_path / "made"
    sorted_dir = tmp_path / "sorted"
    run("generate", 1000, 3, input_dir)
    assert [path.stat().st_size for path in visible_files(input_dir)] == [
        33_300,
        33_300,
        33_400,
    ]
    assert run("validate", input_dir, tmp_path / "bad", status=1)["order_errors"] > 400
    run("sort", input_dir, sorted_dir, 4)
    assert len(visible_files(sorted_dir)) == 4
    checksum = run("checksum", input_dir)["checksum"]
    assert run("validate", sorted_dir, tmp_path / "good")["checksum"] == checksum
    assert (
        run("sort-and-verify", input_dir, tmp_path / "proved", 2)["output_checksum"]
        == checksum
    )


def test_word_stats_and_word_count(spark, run, tmp_path):
    (tmp_path / "text").write_text("a bb\tbb\n\ncccc dddddd")
    assert list(run("word-stats", tmp_path / "text").values()) == pytest.approx(
        [5, 3, 2, 1.788854]
    )
    run("word-count", tmp_path / "text", tmp_path / "counts")
    counts = dict(spark.read.parquet(f"{tmp_path}/counts").collect())
    assert counts == {"a": 1, "bb": 2, "cccc": 1, "dddddd": 1}


def test_task_reports_from_map_only_log(run, tmp_path):
    lines = 'MapAttempt TASKID="m" START_TIME="1000"\nMapAttempt TASKID="m" FINISH_TIME="2000"\n'
    (tmp_path / "nightly").write_text(lines)
    run("task-reports", tmp_path / "nightly", tmp_path / "out")
    timeline = (tmp_path / "out" / "timelines" / "job-nightly.txt").read_text()
    assert timeline == "time maps shuffle merge reduce\n0 1 0 0 0\n"


def test_sort_upsert_and_compact_trips(spark, run, tmp_path):
    trips_path = f"{archive_path('sf0.001')}/trips.parquet"
    run("sort-trips", trips_path, tmp_path / "by_cab", 3)
    input_df = spark.read.parquet(trips_path)
    output_df = read_trips_by_cab(spark, f"{tmp_path}/by_cab")
    assert collect_sorted_rows(output_df, *input_df.columns) == collect_sorted_rows(
        input_df
    )
    run("upsert-trips", trips_path, tmp_path / "table", "first")
    assert [path.name for path in visible_files(tmp_path / "table")] == [
        "current",
        "set_aside",
    ]
    # Each load is merged on write, so compaction is a no-op until the second load.
    assert run("compact-trips", tmp_path / "table")["obsolete_folders"] == []
    run("upsert-trips", trips_path, tmp_path / "table", "again")
    assert len(run("compact-trips", tmp_path / "table")["obsolete_folders"]) == 2


def test_load_enriched_handles_late_arriving_readings(spark, run, tmp_path):
    data_dir = archive_path("sf0.001")
    run("load-enriched", tmp_path, "monday", "--trips", f"{data_dir}/trips.parquet")
    run(
        "load-enriched",
        tmp_path,
        "tuesday",
        "--readings",
        f"{data_dir}/rain_readings.parquet",
    )
    expected_sql = (
        f"SELECT trip_id, reading_id, rain_x10 FROM ({STREAM_JOIN_TRIPS_READINGS})"
    )
    assert_matches_sql(
        EnrichedTrips(spark, str(tmp_path)).read(), expected_sql, data_dir
    )


def test_follow_processes_archive_incrementally(spark, run, tmp_path):
    for text in ("rain rain", "no rain"):
        documents = table(spark, "documents", [(1, text, "en")])
        documents.write.mode("append").parquet(f"{tmp_path}/documents.parquet")
        run("follow", "word-counts", tmp_path, tmp_path / "job")
    run("snapshot", "word-counts", tmp_path, tmp_path / "job", tmp_path / "counts")
    counts = spark.read.parquet(f"{tmp_path}/counts")
    assert collect_sorted_rows(counts) == [("en", "no", 1), ("en", "rain", 3)]


def test_page_views(spark, run):
    with scratch_database(spark) as database:
        database.write(table(spark, "url string", [("/",), ("/",)]), "hits")
        run("page-views", database.url, "hits", "totals")
        assert collect_sorted_rows(database.read("totals"), "url", "views") == [
            ("/", 2)
        ]


def test_runs_query_by_name(spark, run, tmp_path):
    run("query", "records_checksum", archive_path("sf0.001"), tmp_path / "out")
    assert spark.read.parquet(f"{tmp_path}/out").columns == ["n_records", "checksum"]
