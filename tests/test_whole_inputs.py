"""Tests that jobs read their entire input and that update cost scales with the changed data."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from rainfare.operators.sorting import sort_at_cuts
from rainfare.plans.enrichment.revisions import EnrichedTrips
from rainfare.plans.fleet.quality import CurrentTrips
from rainfare.plans.records.validation import summarize_folder
from rainfare.plans.tasklogs.parsing import read_log_files
from rainfare.session import overridden
from rainfare.sources import filesystem
from rainfare.sources.text_files import scan_lines
from rainfare.streaming.feeds import distinct_lines
from rainfare.streaming.runtime import MAX_BATCH_BYTES_KEY, read_line_stream
from tests.support import at, physical_plan, collect_sorted_rows, table


def write_files(directory, contents):
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(content)
    return str(directory)


def test_same_log_name_in_different_directories_yields_separate_jobs(spark, tmp_path):
    names = ["top", "x/history", "y/history"]
    input_dir = write_files(
        tmp_path, {name: name for name in [*names, "_hidden/history"]}
    )
    assert collect_sorted_rows(read_log_files(spark, input_dir)) == [
        (1, name, name) for name in names
    ]
    assert collect_sorted_rows(read_log_files(spark, f"{input_dir}/?/history")) == [
        (1, name, name) for name in names[1:]
    ]


def test_records_in_subdirectories_are_validated(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a": "1" * 100, "b/a": "3" * 100 + "2" * 100, "_c/a": "junk"}
    )
    assert collect_sorted_rows(
        summarize_folder(spark, input_dir), "n_records", "order_errors"
    ) == [(3, 1)]


def test_bom_restoration_runs_only_when_input_has_bom(spark, tmp_path):
    input_dir = write_files(tmp_path, {f"{i}.txt": "x\n" for i in range(40)})
    assert "Python" not in physical_plan(scan_lines(spark, input_dir))
    write_files(tmp_path, {"a b.txt": "\ufeffy\nz\n"})
    assert collect_sorted_rows(scan_lines(spark, input_dir), "line_text")[40:] == [
        ("z",),
        ("\ufeffy",),
    ]


def test_only_one_concurrent_run_claims_directory(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        futures = [
            pool.submit(filesystem.claim, spark, f"{tmp_path}/run") for _ in range(8)
        ]
    assert (
        sum(isinstance(future.exception(), FileExistsError) for future in futures) == 7
    )


def test_only_hot_key_file_spans_multiple_partitions(spark):
    skewed_df = spark.range(4000).selectExpr("if(id % 2 = 0, 1500, id) AS key", "id")
    sorted_df = sort_at_cuts(
        skewed_df, "key", ["id"], [1000, 1500, 1501, 2500, 3500], tasks=8
    )
    partitions_by_file = (
        sorted_df.select("file_name", F.spark_partition_id())
        .distinct()
        .groupBy("file_name")
    )
    assert [count for _, count in collect_sorted_rows(partitions_by_file.count())] == [
        1,
        1,
        4,
        1,
        1,
        1,
    ]


def test_load_rewrites_only_affected_days_and_read_avoids_shuffle(spark, tmp_path):
    def create_trips_df(*trip_days):
        columns = ("trip_id", "medallion", "hack_license", "pickup_datetime")
        rows = [
            (trip_id, "M", "H", at(f"2024-01-0{day}")) for trip_id, day in trip_days
        ]
        return table(spark, "trips", [dict(zip(columns, row)) for row in rows])

    current_trips = CurrentTrips(spark, str(tmp_path))
    current_trips.load(create_trips_df((1, 1), (2, 2), (3, 3)), "first")
    current_trips.load(create_trips_df((4, 2)), "second")
    assert spark.read.parquet(str(next(tmp_path.glob("current/*-second")))).count() == 1
    assert collect_sorted_rows(
        current_trips.current.read(), "trip_id", "first_trip_id"
    ) == [(1, 1), (3, 3), (4, 2)]
    assert "hashpartitioning" not in physical_plan(current_trips.current.read())


def test_trips_are_deduplicated_across_loads(spark, tmp_path):
    trips_df = table(
        spark, "trip_id bigint, pickup_datetime timestamp_ntz", [(1, at("2024-01-01"))]
    )
    enriched_trips = EnrichedTrips(spark, str(tmp_path))
    enriched_trips.load("first", trips_df)
    enriched_trips.load("again", trips_df)
    assert collect_sorted_rows(enriched_trips.read(), "trip_id") == [(1,)]


def test_backlog_is_split_into_micro_batches_by_byte_limit(spark, tmp_path):
    line = "M,H,V,1,N,2024-01-08 00:00:00"
    input_dir = write_files(tmp_path / "inbox", {f"{i}.csv": line for i in range(4)})
    with overridden(
        spark,
        {MAX_BATCH_BYTES_KEY: str(2 * len(line)), "spark.sql.shuffle.partitions": "1"},
    ):
        result_df = distinct_lines(
            read_line_stream(spark, input_dir), f"{tmp_path}/job"
        ).catch_up()
    assert collect_sorted_rows(result_df, "trip_line") == [(line,)]
    assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]*"))) == 2
