"""Enrichment runs: read raw trip and rain gauge files and write enriched, sorted text files.

Each run is written to ``<root>/<run id>``, where the id defaults to the current time in epoch
milliseconds. The output is globally sorted across part files. The ``_rejects`` subfolder holds the
invalid lines from both feeds as JSON. Earlier runs are never modified.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.times import UTC, epoch_minute, from_epoch_minute, text_key
from rainfare.operators.rejects import accepted, rejected
from rainfare.operators.rows import last_per_key, tagged_union
from rainfare.plans.enrichment.matching import get_latest_rain_per_minute, with_rain_x10
from rainfare.plans.feeds.quarantine import TRIP_TAG, WEATHER_TAG
from rainfare.plans.feeds.trips import check_trip_lines, extract_pickup_datetime
from rainfare.plans.feeds.weather import MONTH_FIRST, check_weather_lines
from rainfare.session import run_concurrently
from rainfare.sizing import (
    MAX_PART_FILES,
    get_plan_size_bytes,
    fits_broadcast,
    choose_task_count,
    choose_task_count_for_size,
)
from rainfare.sources import filesystem
from rainfare.sources.scratch import materialize, materialize_for_size_estimate
from rainfare.sources.text_files import (
    INPUT_ORDER_COLUMNS,
    read_text,
    scan_lines,
    scan_numbered_lines,
)

# Enriched line format: the trip line, a tab, a comma and the rain value.
SEPARATOR = "\t,"
# The leading underscore makes Spark skip the rejects when reading the run folder.
_REJECTS_PATH = "_rejects/lines"
_REJECT_COLUMNS = ("source", "file_name", "reason", "line_text")


@dataclass(frozen=True)
class Feeds:
    """Validated trip and weather lines, reusable across runs.

    ``unreadable_trips`` is materialized once for all runs. ``tasks`` is the number of output
    partitions. ``sorted_trips`` is only set inside :func:`sharing_one_sort`.
    """

    trips: DataFrame
    weather: DataFrame
    unreadable_trips: DataFrame
    tasks: int
    sorted_trips: DataFrame | None = None

    @classmethod
    def scan(
        cls,
        spark: SparkSession,
        trips_path: str,
        weather_path: str,
        date_order: str = MONTH_FIRST,
    ) -> Feeds:
        """Read and validate both feeds. Each path can be a text file, a folder or a glob."""
        weather_lines = check_weather_lines(scan_lines(spark, weather_path), date_order)
        size_bytes = get_plan_size_bytes(read_text(spark, trips_path))
        num_partitions = min(
            choose_task_count_for_size(spark, size_bytes), MAX_PART_FILES
        )
        trip_lines = check_trip_lines(scan_lines(spark, trips_path))
        invalid_trips = trip_lines.filter(F.isnotnull("reason"))
        return cls(
            trip_lines,
            weather_lines,
            materialize(invalid_trips.drop("trip_line")),
            num_partitions,
        )

    def readable_trips(self) -> DataFrame:
        """Return valid trips with ``trip_line``, ``pickup_datetime`` and input order columns."""
        return accepted(self.trips).drop("line_text", "file_name")

    def rain_by_minute(self, zone: str = UTC) -> DataFrame:
        """Return the latest valid rain amount for each local minute in time zone ``zone``."""
        return get_latest_rain_per_minute(self.weather, zone)

    def rejects(self) -> DataFrame:
        """Return the rejected lines from both feeds."""
        lines = tagged_union(
            {TRIP_TAG: self.unreadable_trips, WEATHER_TAG: self.weather}
        )
        return rejected(lines).select(*_REJECT_COLUMNS)


@contextmanager
def sharing_one_sort(feeds: Feeds) -> Iterator[Feeds]:
    """Yield feeds that cache the parsed, sorted trips for reuse across wall-clock runs.

    The sort order does not depend on the time zone. The first run populates the cache on executor
    disks, so start the other runs after it finishes. Lost partitions are recomputed, and the cache
    is released on exit.
    """
    sort_key = text_key("pickup_datetime")
    lines = _sort_by_key(feeds.readable_trips(), "trip_line", sort_key, feeds.tasks)
    trips = lines.withColumn("pickup_datetime", extract_pickup_datetime("trip_line"))
    try:
        yield replace(feeds, sorted_trips=trips.persist(StorageLevel.DISK_ONLY))
    finally:
        trips.unpersist()


def enrich_by_instant(feeds: Feeds, root: str, run_id: str | None = None) -> str:
    """Write enriched trips sorted by minute, treating pickups as UTC. Return the run folder."""
    enriched = with_rain_x10(feeds.readable_trips(), feeds.rain_by_minute())
    return _write_run(feeds, enriched, epoch_minute("pickup_datetime"), root, run_id)


def enrich_by_wall_clock(
    feeds: Feeds, root: str, zone: str = UTC, run_id: str | None = None
) -> str:
    """Write enriched trips sorted by text key, treating pickups as local time in ``zone``."""
    rain = feeds.rain_by_minute(zone)
    if feeds.sorted_trips is not None:
        rain = materialize_for_size_estimate(rain)
        # Only a broadcast join preserves the order of the sorted trips.
        if fits_broadcast(rain):
            return _write_run(
                feeds, with_rain_x10(feeds.sorted_trips, rain), None, root, run_id
            )
    enriched = with_rain_x10(feeds.readable_trips(), rain)
    return _write_run(feeds, enriched, text_key("pickup_datetime"), root, run_id)


def enrich_last_per_minute(feeds: Feeds, root: str, run_id: str | None = None) -> str:
    """Enrich and write the last trip in input order for each UTC minute, sorted by minute."""
    minute = epoch_minute("pickup_datetime")
    trips = feeds.readable_trips().withColumn("minute", minute)
    last_trips = last_per_key(trips, ["minute"], INPUT_ORDER_COLUMNS)
    # At most one row per minute remains, so base the partition count on the deduplicated size.
    deduplicated = materialize(
        last_trips.select("trip_line", "pickup_datetime", "line_seq")
    )
    enriched = with_rain_x10(deduplicated, feeds.rain_by_minute())
    return _write_run(feeds, enriched, minute, root, run_id, deduplicated)


def _sort_by_key(
    trips: DataFrame, text_col: str, sort_key: Column, num_partitions: int
) -> DataFrame:
    """Return only ``text_col``, range-partitioned and globally sorted by ``sort_key``."""
    # The tie-breaker salts the key so a hot minute or heavily duplicated line can span partitions.
    keys = {"key": sort_key, "tie": F.hash("line_seq")}
    partitioned = (
        trips.withColumns(keys)
        .select(*keys, text_col)
        .repartitionByRange(num_partitions, *keys)
    )
    return partitioned.sortWithinPartitions("key").select(text_col)


def _write_run(
    feeds: Feeds,
    enriched: DataFrame,
    sort_key: Column | None,
    root: str,
    run_id: str | None,
    trip_subset: DataFrame | None = None,
) -> str:
    """Write the enriched trips and the rejects, and return the run folder.

    If ``enriched`` covers only some of the trips in ``feeds``, pass those as ``trip_subset`` to
    size the output partitions. If ``sort_key`` is None, ``enriched`` must already be sorted.
    """
    spark = enriched.sparkSession
    folder = f"{root}/{run_id or time.time_ns() // 1_000_000}"
    filesystem.claim(spark, folder)
    num_partitions = (
        feeds.tasks if trip_subset is None else choose_task_count(trip_subset)
    )
    lines = enriched.withColumn("line", F.concat_ws(SEPARATOR, "trip_line", "rain_x10"))
    sorted_lines = (
        lines.select("line")
        if sort_key is None
        else _sort_by_key(lines, "line", sort_key, num_partitions)
    )
    run_concurrently(
        spark,
        partial(sorted_lines.write.mode("append").text, folder),
        partial(feeds.rejects().write.json, f"{folder}/{_REJECTS_PATH}"),
    )
    return folder


def read_rejects(spark: SparkSession, run_path: str) -> DataFrame:
    """Read a run's rejected lines with their source feed, file name and reject reason."""
    schema = ", ".join(f"{name} string" for name in _REJECT_COLUMNS)
    return spark.read.schema(schema).json(f"{run_path}/{_REJECTS_PATH}")


def read_run(spark: SparkSession, run_path: str, numbered: bool = True) -> DataFrame:
    """Read ``trip_line``, ``pickup_datetime``, ``rain_x10`` and, if ``numbered``, ``row_no``."""
    lines = (
        scan_numbered_lines(spark, run_path)
        if numbered
        else scan_lines(spark, run_path)
    )
    rain_text = F.substring_index("line_text", SEPARATOR, -1)
    trip_bytes = (
        F.octet_length("line_text") - F.octet_length(rain_text) - len(SEPARATOR)
    )
    trip_line = F.substring(F.col("line_text").cast("binary"), 1, trip_bytes).cast(
        "string"
    )
    return lines.withColumn("trip_line", trip_line).select(
        *(["row_no"] if numbered else []),
        "trip_line",
        extract_pickup_datetime("trip_line").alias("pickup_datetime"),
        rain_text.cast("double").alias("rain_x10"),
    )


def compare_runs(spark: SparkSession, first_path: str, second_path: str) -> DataFrame:
    """Compare two runs over the same trips, counting wet and changed trips per pickup date.

    All trips in a minute have the same rain value, so each run is aggregated by minute before the
    join, which prevents fan-out from duplicate lines. Fails if any minute's trip counts differ.
    """

    def aggregate_by_minute(run_path: str, label: str) -> DataFrame:
        trips = read_run(spark, run_path, numbered=False)
        return trips.groupBy(epoch_minute("pickup_datetime").alias("minute")).agg(
            F.count("*").alias(f"n_{label}"), F.max("rain_x10").alias(label)
        )

    def count_trips_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    matching_count = F.when(F.col("n_first") == F.col("n_second"), F.col("n_first"))
    return (
        aggregate_by_minute(first_path, "first")
        .join(aggregate_by_minute(second_path, "second"), "minute", "full")
        .withColumn(
            "n",
            matching_count.otherwise(F.raise_error("the runs hold different trips")),
        )
        .groupBy(from_epoch_minute("minute").cast("date").alias("pickup_date"))
        .agg(
            F.sum("n").alias("n_trips"),
            count_trips_where(F.col("first") > 0).alias("wet_first"),
            count_trips_where(F.col("second") > 0).alias("wet_second"),
            count_trips_where(F.col("first") != F.col("second")).alias("n_changed"),
        )
    )
