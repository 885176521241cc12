"""Registry of streaming jobs that process new files as they arrive in the archive tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from rainfare.sources.tables import SCHEMAS, load_table, table_path
from rainfare.streaming import counts, feeds, trips
from rainfare.streaming.runtime import StreamJob, read_parquet_stream


@dataclass(frozen=True)
class ArchiveJob:
    """A job builder and the names of its streaming and static input tables."""

    build: Callable[..., StreamJob]
    streamed: Sequence[str]
    static: Sequence[str] = ()

    def following(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        files_per_batch: int | None = None,
    ) -> StreamJob:
        """Build a job that reads ``data_dir`` and writes checkpoints and output to ``folder``."""
        stream_dfs = [
            read_parquet_stream(
                spark, table_path(data_dir, name), SCHEMAS[name], files_per_batch
            )
            for name in self.streamed
        ]
        static_dfs = [load_table(spark, data_dir, name) for name in self.static]
        return self.build(*stream_dfs, *static_dfs, folder)


JOBS = {
    "enriched-lines": ArchiveJob(feeds.enrich_lines, ["trip_lines"], ["weather_lines"]),
    "distinct-lines": ArchiveJob(feeds.distinct_lines, ["trip_lines"]),
    "latest-readings": ArchiveJob(feeds.latest_readings, ["weather_lines"]),
    "enriched-trips": ArchiveJob(trips.join_with_readings, ["trips", "rain_readings"]),
    "sliding-demand": ArchiveJob(trips.sliding_demand, ["trips"], ["rain_readings"]),
    "cab-sessions": ArchiveJob(trips.cab_sessions, ["trips"]),
    "job-progress": ArchiveJob(counts.job_progress, ["task_log"]),
    "page-views": ArchiveJob(counts.page_views, ["page_hits"]),
    "word-counts": ArchiveJob(counts.word_counts, ["documents"]),
}
