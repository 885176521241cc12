"""Space-separated text reports with a header, one file ``job-<id>.txt`` per job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.operators.intervals import expand_intervals
from rainfare.plans.tasklogs.tasks import build_task_lifecycles, summarize_reduce_tasks
from rainfare.plans.tasklogs.timelines import COUNT_COLUMNS, count_tasks_by_phase
from rainfare.sizing import get_shuffle_partitions
from rainfare.sources.named_files import sort_globally
from rainfare.sources.scratch import materialize
from rainfare.sources.text_files import escape_file_name, write_lines

# Maps each heading in the reduce report to its source column.
_REDUCE_REPORT_COLUMNS = {
    "Name": "task_id",
    "reduce-output-bytes": "output_bytes",
    "shuffle-finish": "shuffle_finish",
    "reduce-finish": "reduce_finish",
}
_REDUCE_HEADER = " ".join(_REDUCE_REPORT_COLUMNS)
_TIMELINE_HEADER = " ".join(["time", *COUNT_COLUMNS])
_NULL_MARKER = "-"


def write_reduce_reports(log: DataFrame, output_dir: str) -> DataFrame:
    """Write each job's reduce task summary, ordered by task id, and return the rows."""
    summary = materialize(summarize_reduce_tasks(log))
    _write_reports(log, output_dir, _REDUCE_HEADER, _build_reduce_entries(summary))
    return summary


def write_timeline_reports(log: DataFrame, output_dir: str) -> DataFrame:
    """Write each job's per-second task counts by phase, and return the rows."""
    phase_counts = materialize(count_tasks_by_phase(build_task_lifecycles(log)))
    _write_reports(
        log, output_dir, _TIMELINE_HEADER, _build_timeline_entries(phase_counts)
    )
    return expand_intervals(phase_counts, "time_s").select(
        "job_id", "time_s", *COUNT_COLUMNS.values()
    )


def write_history_reports(log: DataFrame, output_dir: str) -> None:
    """Write each job's reduce and timeline reports to one file, separated by a blank line."""
    tasks = materialize(build_task_lifecycles(log))
    reduce_entries = _build_reduce_entries(
        materialize(summarize_reduce_tasks(log, tasks))
    )
    timeline_entries = _build_timeline_entries(materialize(count_tasks_by_phase(tasks)))
    _write_reports(
        log,
        output_dir,
        _REDUCE_HEADER,
        reduce_entries,
        f"\n{_TIMELINE_HEADER}",
        timeline_entries,
    )


def _format_cells(*columns: str) -> Column:
    cells = (
        F.coalesce(F.col(column).cast("string"), F.lit(_NULL_MARKER))
        for column in columns
    )
    return F.concat_ws(" ", *cells).alias("cells")


def _build_reduce_entries(summary: DataFrame) -> DataFrame:
    return summary.select(
        "job_id",
        F.col("row_no").alias("start"),
        _format_cells(*_REDUCE_REPORT_COLUMNS.values()),
    )


def _build_timeline_entries(phase_counts: DataFrame) -> DataFrame:
    return phase_counts.select(
        "job_id", "start", "end", _format_cells(*COUNT_COLUMNS.values())
    )


def _write_reports(log: DataFrame, output_dir: str, *sections: str | DataFrame) -> None:
    """Write ``sections`` in order: strings once per job, and DataFrame entries sorted by ``start``.

    An entry with an ``end`` expands to one line per second, prefixed with that second. Entries are
    expanded after sorting, so the sort shuffles far fewer rows than the output has lines.
    """
    jobs = log.select("job_id").distinct().withColumn("end", F.lit(None).cast("long"))
    section_entries = [
        (
            jobs.withColumn("cells", F.lit(section))
            if isinstance(section, str)
            else section
        )
        for section in sections
    ]
    entries = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            df.withColumn("section", F.lit(index))
            for index, df in enumerate(section_entries)
        ),
    )
    # Set the partition count explicitly: the output is far larger than the optimizer's size
    # estimate for the unexpanded entries.
    num_partitions = get_shuffle_partitions(log.sparkSession)
    file_name = escape_file_name(F.concat(F.lit("job-"), "job_id", F.lit(".txt")))
    file_entries = entries.withColumn("file_name", file_name)
    lines = (
        sort_globally(file_entries, ["job_id", "section", "start"], num_partitions)
        .withColumn("time", F.explode_outer(F.sequence("start", F.col("end") - 1)))
        .withColumn("line_text", F.concat_ws(" ", "time", "cells"))
    )
    write_lines(lines, output_dir)
