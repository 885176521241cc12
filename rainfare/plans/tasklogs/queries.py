"""Report queries over the archived job history logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.plans.tasklogs import backups, hosts, parsing, reports, tasks, timelines
from rainfare.sizing import spread
from rainfare.sources.scratch import create_work_folder
from rainfare.sources.tables import load_table
from rainfare.sources.text_files import scan_numbered_lines


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(load_table(spark, data_dir, "task_log"))


def parse_task_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log line's event and attributes into one row per attribute."""
    return parsing.explode_attributes(_log(spark, data_dir))


def task_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every start, shuffle end, sort end and finish time from the attempt lines."""
    return parsing.extract_logged_times(_log(spark, data_dir))


def task_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per task with the last logged time of each stage."""
    return tasks.build_task_lifecycles(_log(spark, data_dir))


def job_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's start time, end time, duration and task counts."""
    return tasks.compute_job_bounds(task_lifecycle(spark, data_dir))


def job_time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each job's elapsed time into launch, map, shuffle tail and reduce tail."""
    return tasks.compute_time_breakdown(_log(spark, data_dir))


def reduce_task_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each reduce task's output bytes and its shuffle and reduce finish times."""
    return reports.write_reduce_reports(
        _log(spark, data_dir), f"{create_work_folder(spark)}/reduces"
    )


def phase_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's per-second task counts for the map, shuffle, merge and reduce phases."""
    return reports.write_timeline_reports(
        _log(spark, data_dir), f"{create_work_folder(spark)}/timelines"
    )


def job_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each job's full report (reduce summary, then timeline) and read its lines back."""
    output_dir = f"{create_work_folder(spark)}/reports"
    reports.write_history_reports(_log(spark, data_dir), output_dir)
    lines = scan_numbered_lines(spark, output_dir)
    job_id = (
        F.regexp_extract("file_name", r"job-(.*)\.txt", 1).cast("long").alias("job_id")
    )
    return lines.select(job_id, "line_no", "line_text")


def backup_attempt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the win rate and time cost of speculative attempts for each job."""
    return backups.summarize_speculative_attempts(
        spread(load_table(spark, data_dir, "backup_log"))
    )


def task_phase_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per task, phase and second, for joining with per-second metrics."""
    return timelines.explode_phase_seconds(task_lifecycle(spark, data_dir))


def waste_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the running attempts that later failed or were killed, per job and second."""
    return timelines.count_wasted_attempts(_log(spark, data_dir))


def cluster_load_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total task time and peak task concurrency per hour across all jobs."""
    return timelines.compute_hourly_load(task_lifecycle(spark, data_dir))


def job_counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each task counter per job and task type."""
    return tasks.sum_counters(_log(spark, data_dir))


def straggler_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks that took more than twice the median duration for their job and kind."""
    return tasks.find_stragglers(task_lifecycle(spark, data_dir))


def reduce_output_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure output skew across each job's reduce tasks."""
    return tasks.compute_output_skew(_log(spark, data_dir))


def host_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attempt failure rate and wasted time for each host."""
    return hosts.summarize_host_failures(_log(spark, data_dir))


def host_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each host's successful attempt durations with the medians for their job and kind."""
    return hosts.compute_host_slowdowns(_log(spark, data_dir))
