"""End-to-end enrichment tests using synthetic files with some deliberately malformed lines."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from rainfare.plans.enrichment import runs
from rainfare.plans.enrichment.queries import (
    enrich_trips_by_instant,
    enrich_trips_by_wall_clock,
)
from rainfare.session import overridden
from tests.cases import after
from tests.support import (
    at,
    physical_plan,
    collect_sorted_rows,
    count_rows_read,
    visible_files,
)

WEATHER = [
    '1-1-2013 15:11 GMT,"0,03"',
    '1-1-2013 15:11 GMT,"0,05"',
    '1-31-2013 8:43 GMT,"0,36"',
    "1-1-2013 15:11 GMT,T",
    '1-11-2013 5:11 GMT,"1,234,5"',
    "1-7-2015 8:43 GMT,2",
    "",
]
PICKUPS = {
    "late second": "2013-01-01 15:11:48",
    "same minute": "2013-01-01 15:11:00",
    "next minute": "2013-01-01 15:12:00",
    "same text key": "2013-01-11 05:11:07",
    "month first": "2013-01-31 08:43:59",
    "day first": "2015-07-01 08:43:10",
    "local": "2013-01-01 10:11:30",
    "header": "pickup_datetime",
}


def line(name):
    return f"{name},H~1,VND,1,N,{PICKUPS[name]},,2,492,.90"


@pytest.fixture
def feeds(spark, tmp_path):
    (tmp_path / "trips.csv").write_text(
        "".join(f" {line(name)}\t\r\n" for name in PICKUPS)
    )
    (tmp_path / "rain.csv").write_text("".join(f"{text}\n" for text in WEATHER))
    return runs.Feeds.scan(spark, f"{tmp_path}/trips.csv", f"{tmp_path}/rain.csv")


def read_output_lines(run_dir):
    return "".join(path.read_text() for path in visible_files(run_dir)).splitlines()


def wet_trips(run_dir):
    rows = (text.split(",") for text in read_output_lines(run_dir))
    return {name: rain for name, *_, rain in rows if rain != "0.0"}


def test_trips_join_to_last_valid_reading_in_pickup_minute(feeds, tmp_path):
    run_dir = runs.enrich_by_instant(feeds, f"{tmp_path}/runs")
    assert Path(run_dir).name.isdigit() and len(read_output_lines(run_dir)) == 7
    expected = {
        "late second": "0.5",
        "same minute": "0.5",
        "month first": "3.5999999999999996",
    }
    assert wet_trips(run_dir) == expected


def test_last_per_minute_keeps_last_trip_in_input_order(feeds, tmp_path):
    assert read_output_lines(
        runs.enrich_last_per_minute(feeds, f"{tmp_path}/runs")
    ) == [
        f"{line('local')}\t,0.0",
        f"{line('same minute')}\t,0.5",
        f"{line('next minute')}\t,0.0",
        f"{line('same text key')}\t,0.0",
        f"{line('month first')}\t,3.5999999999999996",
        f"{line('day first')}\t,0.0",
    ]


def test_wall_clock_join_in_utc_matches_instant_join(spark, feeds, tmp_path):
    root = f"{tmp_path}/runs"
    instant_dir = runs.enrich_by_instant(feeds, root)
    utc_dir = runs.enrich_by_wall_clock(feeds, root)
    assert instant_dir != utc_dir and sorted(read_output_lines(instant_dir)) == sorted(
        read_output_lines(utc_dir)
    )
    assert wet_trips(runs.enrich_by_wall_clock(feeds, root, "America/New_York")) == {
        "local": "0.5"
    }


def test_text_keys_sort_lexicographically(spark, feeds, tmp_path):
    lines = {day: f"M,H,V,1,N,2013-01-{day:02} 18:00:00" for day in (1, 5, 6, 7, 12)}
    (tmp_path / "days.csv").write_text("\n".join(lines.values()))
    multi_day_feeds = runs.Feeds.scan(
        spark, f"{tmp_path}/days.csv", f"{tmp_path}/rain.csv"
    )
    run_dir = runs.enrich_by_wall_clock(multi_day_feeds, f"{tmp_path}/runs")
    assert read_output_lines(run_dir) == [
        f"{lines[day]}\t,0.0" for day in (1, 12, 5, 6, 7)
    ]


def test_day_first_dates_are_parsed_strictly(spark, feeds, tmp_path):
    day_first_feeds = runs.Feeds.scan(
        spark, f"{tmp_path}/trips.csv", f"{tmp_path}/rain.csv", "dmy"
    )
    run_dir = runs.enrich_by_instant(day_first_feeds, f"{tmp_path}/runs")
    assert wet_trips(run_dir) == {
        "late second": "0.5",
        "same minute": "0.5",
        "day first": "20.0",
    }


def test_rejects_are_reported_verbatim(spark, feeds, tmp_path):
    assert collect_sorted_rows(
        runs.read_rejects(spark, runs.enrich_by_instant(feeds, f"{tmp_path}/runs"))
    ) == [
        ("T", "trips.csv", "bad_time", f" {line('header')}\t"),
        ("W", "rain.csv", "bad_amount", "1-1-2013 15:11 GMT,T"),
        ("W", "rain.csv", "bad_time", ""),
    ]


def test_existing_run_cannot_be_overwritten(feeds, tmp_path):
    run_dir = runs.enrich_by_instant(feeds, f"{tmp_path}/runs", run_id="kept")
    original_lines = read_output_lines(run_dir)
    with pytest.raises(FileExistsError):
        runs.enrich_last_per_minute(feeds, f"{tmp_path}/runs", run_id="kept")
    assert read_output_lines(run_dir) == original_lines


def test_compare_runs_rejects_mismatched_trips(spark, feeds, tmp_path):
    root = f"{tmp_path}/runs"
    full_dir = runs.enrich_by_instant(feeds, root)
    deduped_dir = runs.enrich_last_per_minute(feeds, root)
    with pytest.raises(Exception, match="different trips"):
        runs.compare_runs(spark, full_dir, deduped_dir).collect()


def test_compared_runs_share_trip_scans(spark, run, many_tasks):
    tables = {
        "trip_lines": [(n, "trips.csv", f"M,H,V,1,N,{after(n)}") for n in range(500)],
        "weather_lines": [(n, "rain.csv", text) for n, text in enumerate(WEATHER)],
    }
    rows_read = count_rows_read(spark, lambda: run("compare_enrichment_runs", **tables))
    # Expected scans: two for the export, one for rejects, two for the sort and one per run output.
    assert rows_read // len(tables["trip_lines"]) == 7


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_runs_with_shared_sort_match_separate_runs(spark, feeds, tmp_path, threshold):
    def read_text_keys(run_dir):
        times = (at(text.split(",")[5].strip()) for text in read_output_lines(run_dir))
        return [f"{t.year}{t.month - 1}{t.day}{t.hour}{t.minute}" for t in times]

    edge_cases = [f"\ufeff{line('local')}", "", "M,H", ",,,,,1969-12-31 23:59:59 "]
    valid_lines = [f"M,H,V,1,N,{after(700 * n)}" for n in range(200)]
    (tmp_path / "odd.csv").write_text(
        "\n".join(2 * [*edge_cases, *map(line, PICKUPS), *valid_lines])
    )
    input_feeds = runs.Feeds.scan(spark, f"{tmp_path}/odd.csv", f"{tmp_path}/rain.csv")
    root = f"{tmp_path}/runs"
    zones = ("UTC", "America/New_York")
    with (
        overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}),
        runs.sharing_one_sort(replace(input_feeds, tasks=4)) as shared_feeds,
    ):
        run_dirs = {
            zone: runs.enrich_by_wall_clock(shared_feeds, root, zone) for zone in zones
        }
    assert not shared_feeds.sorted_trips.storageLevel.useDisk

    for zone, run_dir in run_dirs.items():
        separate_dir = runs.enrich_by_wall_clock(input_feeds, root, zone)
        assert len(visible_files(run_dir)) == 4 and read_text_keys(run_dir) == sorted(
            read_text_keys(run_dir)
        )
        assert sorted(read_output_lines(run_dir)) == sorted(
            read_output_lines(separate_dir)
        )
        rejects = [
            collect_sorted_rows(runs.read_rejects(spark, path))
            for path in (run_dir, separate_dir)
        ]
        assert rejects[0] == rejects[1]


def test_run_output_uses_range_partitioning(feeds, tmp_path, monkeypatch):
    plans = []
    monkeypatch.setattr(
        DataFrameWriter, "text", lambda self, _: plans.append(physical_plan(self._df))
    )
    runs.enrich_by_instant(replace(feeds, tasks=3), f"{tmp_path}/runs")
    assert "Exchange rangepartitioning(key" in plans[0]


def test_skewed_minute_is_split_across_partitions(spark, feeds, many_tasks, tmp_path):
    skewed_csv = "".join(f"{line('same minute')},{i}\n" for i in range(800))
    (tmp_path / "crowd.csv").write_text(skewed_csv)
    skewed_feeds = runs.Feeds.scan(
        spark, f"{tmp_path}/crowd.csv", f"{tmp_path}/rain.csv"
    )
    run_dir = runs.enrich_by_instant(skewed_feeds, f"{tmp_path}/runs")
    line_counts = [path.read_text().count("\n") for path in visible_files(run_dir)]
    assert sum(line_counts) == 800 and max(line_counts) < 250


@pytest.mark.parametrize(
    ("query", "key"),
    [(enrich_trips_by_instant, "minute_ms"), (enrich_trips_by_wall_clock, "text_key")],
)
def test_output_is_globally_sorted_by_key(
    spark, awkward_archive, many_tasks, query, key
):
    row_numbers, keys = zip(
        *collect_sorted_rows(query(spark, awkward_archive), "row_no", key)
    )
    assert row_numbers == tuple(range(1, len(row_numbers) + 1))
    assert list(keys) == sorted(keys)
