"""CLI for the trip, log and record jobs. Each ``@command`` function is a subcommand."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import SparkSession

from rainfare.catalog import get_named_queries
from rainfare.commands import CommandLine
from rainfare.functions.times import UTC
from rainfare.operators.rejects import write_by_status
from rainfare.plans.counts import pages, words
from rainfare.plans.enrichment import runs
from rainfare.plans.enrichment.revisions import EnrichedTrips
from rainfare.plans.feeds.trips import parse_trip_fields
from rainfare.plans.feeds.weather import DATE_ORDERS, MONTH_FIRST, check_weather_lines
from rainfare.plans.fleet.by_cab import write_trips_by_cab
from rainfare.plans.fleet.quality import CurrentTrips
from rainfare.plans.fleet.repairs import repair_archive
from rainfare.plans.records import generation, partitioning, sorting, validation
from rainfare.plans.tasklogs import parsing, reports
from rainfare.session import build_session
from rainfare.sources.database import ROW_ID, Database
from rainfare.sources.fixed_width import read_records, write_records
from rainfare.sources.tables import read_table
from rainfare.sources.text_files import read_text, scan_lines, scan_numbered_lines
from rainfare.streaming.feeds import enrich_lines
from rainfare.streaming.jobs import JOBS
from rainfare.streaming.runtime import read_line_stream

_CHOICES = {
    "date_order": DATE_ORDERS,
    "job": list(JOBS),
    "method": sorting.SPLIT_METHODS,
    "query_name": sorted(get_named_queries()),
}
_COMMAND_LINE = CommandLine("rainfare", _CHOICES)
command = _COMMAND_LINE.command
main = _COMMAND_LINE.main


@command
def enrich(
    spark: SparkSession,
    trips: str,
    weather: str,
    output: str,
    *,
    date_order: str = MONTH_FIRST,
) -> None:
    """Enrich each trip line with the rainfall for its UTC pickup minute and write a new run."""
    feeds = runs.Feeds.scan(spark, trips, weather, date_order)
    _describe_run(spark, runs.enrich_by_instant(feeds, output))


@command
def enrich_wall_clock(
    spark: SparkSession,
    trips: str,
    weather: str,
    output: str,
    zone: str = UTC,
    *,
    date_order: str = MONTH_FIRST,
) -> None:
    """Join rainfall on wall-clock minute in a time zone and write a new run sorted by text key."""
    feeds = runs.Feeds.scan(spark, trips, weather, date_order)
    _describe_run(spark, runs.enrich_by_wall_clock(feeds, output, zone))


@command
def enrich_last_per_minute(
    spark: SparkSession,
    trips: str,
    weather: str,
    output: str,
    *,
    date_order: str = MONTH_FIRST,
) -> None:
    """Join each minute's last trip line to that minute's last reading and write a new run."""
    feeds = runs.Feeds.scan(spark, trips, weather, date_order)
    _describe_run(spark, runs.enrich_last_per_minute(feeds, output))


@command
def enrich_new_files(spark: SparkSession, inbox: str, weather: str, table: str) -> None:
    """Incrementally enrich new trip files into a table partitioned by pickup date."""
    trip_stream = read_line_stream(spark, inbox)
    enrich_lines(
        trip_stream, scan_lines(spark, weather), table, by_date=True
    ).catch_up()


@command
def compare_runs(spark: SparkSession, first: str, second: str, output: str) -> None:
    """Write daily counts of trips whose rainfall differs between two runs."""
    runs.compare_runs(spark, first, second).write.parquet(output)


@command
def parse_trips(spark: SparkSession, trips: str, output: str) -> None:
    """Parse trip files into a typed table, quarantining malformed lines."""
    lines = scan_lines(spark, trips).select("file_name", "line_text")
    write_by_status(parse_trip_fields(lines), output)


@command
def parse_weather(
    spark: SparkSession, weather: str, output: str, *, date_order: str = MONTH_FIRST
) -> None:
    """Parse rain gauge files into a typed table, quarantining malformed lines."""
    write_by_status(
        check_weather_lines(scan_numbered_lines(spark, weather), date_order), output
    )


@command
def upsert_trips(spark: SparkSession, trips: str, table: str, load_name: str) -> None:
    """Upsert a Parquet batch into a table that holds the latest version of each trip."""
    CurrentTrips(spark, table).load(read_table(spark, trips, "trips"), load_name)


@command
def compact_trips(spark: SparkSession, table: str) -> None:
    """Compact a table of upserted trips, dropping superseded versions; list obsolete folders."""
    current = CurrentTrips(spark, table).current
    current.compact()
    _print_json({"obsolete_folders": current.obsolete_folders()})


@command
def load_enriched(
    spark: SparkSession,
    table: str,
    load_name: str,
    *,
    trips: str = "",
    readings: str = "",
) -> None:
    """Load Parquet trips or readings into an enriched trips table, updating affected trips."""
    EnrichedTrips(spark, table).load(
        load_name,
        trips=read_table(spark, trips, "trips") if trips else None,
        readings=read_table(spark, readings, "rain_readings") if readings else None,
    )


@command
def repair_trips(spark: SparkSession, trips: str, output: str) -> None:
    """Repair Parquet trips into an analysis-ready table, quarantining unrepairable rows."""
    repaired = repair_archive(read_table(spark, trips, "trips"), output)
    _print_json(dict(sorted(repaired.groupBy("status").count().collect())))


@command
def sort_trips(spark: SparkSession, trips: str, output: str, files: int) -> None:
    """Export Parquet trips as text, grouped by cab and sorted by pickup time."""
    write_trips_by_cab(read_table(spark, trips, "trips"), output, files)


@command
def task_reports(spark: SparkSession, logs: str, output: str) -> None:
    """Write reduce summaries and phase timelines from history logs (one log file per job)."""
    log = parsing.read_log_files(spark, logs)
    reports.write_reduce_reports(log, f"{output}/reduces")
    reports.write_timeline_reports(log, f"{output}/timelines")


@command
def history_reports(spark: SparkSession, logs: str, output: str) -> None:
    """Parse history logs and write each job's reduce summary and timeline to a single file."""
    reports.write_history_reports(parsing.read_log_files(spark, logs), output)


@command
def word_count(spark: SparkSession, texts: str, output: str) -> None:
    """Count the words in text files and write the counts as Parquet."""
    words.count_words(read_text(spark, texts).toDF("text")).write.parquet(output)


@command
def word_stats(spark: SparkSession, texts: str) -> None:
    """Print the mean, median and standard deviation of word length in text files."""
    _print_json(
        words.compute_length_stats(read_text(spark, texts).toDF("text"))
        .first()
        .asDict()
    )


@command
def page_views(
    spark: SparkSession,
    jdbc_url: str,
    hits_table: str,
    views_table: str,
    *,
    split_by: str = ROW_ID,
) -> None:
    """Aggregate hits per URL from one database table into another, and verify the total."""
    pages.count_views_in_database(
        Database(spark, jdbc_url), hits_table, views_table, split_by
    )


@command
def generate(
    spark: SparkSession,
    rows: int,
    tasks: int,
    output: str,
    *,
    seed: int = generation.DEFAULT_SEED,
) -> None:
    """Generate 100-byte records, writing one file per task."""
    write_records(generation.generate(spark, rows, tasks, seed), output)


@command
def sort(spark: SparkSession, records: str, output: str, files: int) -> None:
    """Sort record files by key into a new folder, with a total order across the output files."""
    sorting.sort_folder(spark, records, output, files)


@command
def make_splits(
    spark: SparkSession,
    records: str,
    output: str,
    files: int,
    *,
    method: str = "sampled",
) -> None:
    """Write sampled or evenly spaced split keys for range partitioning into the given file count."""
    splits = sorting.choose_splits(spark, records, files, method)
    partitioning.write_split_list(spark, splits, output)


@command
def sort_by_splits(spark: SparkSession, records: str, output: str, splits: str) -> None:
    """Sort record files into one file per key range of a saved split list."""
    sorting.sort_by_splits(spark, records, output, splits)


@command
def checksum(spark: SparkSession, records: str) -> None:
    """Print the record count and order-independent checksum of record files."""
    _print_json(validation.checksum(read_records(spark, records)).first().asDict())


@command
def validate(spark: SparkSession, records: str, report: str) -> int:
    """Report out-of-order keys in a folder, exiting with status 1 if there are any."""
    summary = validation.write_validation_report(spark, records, report)[0].first()
    _print_json(summary.asDict())
    return 1 if summary.order_errors else 0


@command
def sort_and_verify(spark: SparkSession, records: str, output: str, files: int) -> None:
    """Sort record files and verify that the output is ordered and complete."""
    _print_json(asdict(sorting.sort_with_verification(spark, records, output, files)))


@command
def follow(
    spark: SparkSession, job: str, data_dir: str, folder: str, *, every: str = ""
) -> None:
    """Stream new archive files into a persisted result, once or at an interval ("1 minute")."""
    JOBS[job].following(spark, data_dir, folder).start(every).awaitTermination()


@command
def snapshot(
    spark: SparkSession, job: str, data_dir: str, folder: str, output: str
) -> None:
    """Write the current result of a streaming job as a plain Parquet table."""
    JOBS[job].following(spark, data_dir, folder).result().write.parquet(output)


@command
def query(
    spark: SparkSession, query_name: str, data_dir: str, output: str = ""
) -> None:
    """Run a named query on the archive; write the result as Parquet, or show its first rows."""
    result = get_named_queries()[query_name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _describe_run(spark: SparkSession, run_dir: str) -> None:
    counts = (
        runs.read_rejects(spark, run_dir).groupBy("source", "reason").count().collect()
    )
    _print_json(
        {
            "run": run_dir,
            "rejects": {
                f"{source} {reason}": n for source, reason, n in sorted(counts)
            },
        }
    )


def _print_json(payload: dict) -> None:
    print(json.dumps(payload, default=int))
