"""The latest logged state of tasks and attempts, and per-job summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.operators.joins import lookup_join
from rainfare.operators.ordered import OrderedRows
from rainfare.operators.statistics import exact_median
from rainfare.plans.tasklogs.parsing import (
    MAP,
    REDUCE,
    STAGES,
    parse_attempt_lines,
    get_counter_values,
    parse_event_lines,
    parse_epoch_seconds,
    parse_task_counters,
)
from rainfare.sources.scratch import materialize

# The counter that holds a task's output size.
OUTPUT_BYTES_COUNTER = "File Systems.HDFS bytes written"
STRAGGLER_FACTOR = 2
_EXACT_SUM_TYPE = "decimal(38,0)"


def last_logged_value(time_column: str, value: Column | str) -> Column:
    """Build an aggregate that takes ``value`` from the last line with non-null ``time_column``."""
    return F.max_by(value, F.when(F.isnotnull(time_column), F.col("line_id")))


def build_task_lifecycles(log: DataFrame) -> DataFrame:
    """Return each task's last logged time for every stage. Retries overwrite earlier times."""
    stage_times = [
        last_logged_value(f"{stage}_s", f"{stage}_s").alias(f"{stage}_s")
        for stage in STAGES
    ]
    return (
        parse_attempt_lines(log).groupBy("job_id", "kind", "task_id").agg(*stage_times)
    )


def summarize_attempts(log: DataFrame) -> DataFrame:
    """Return each attempt's last start and finish, with the host and status of that finish."""
    status = F.col("status")
    return (
        parse_attempt_lines(
            log, attempt_id="TASK_ATTEMPT_ID", status="TASK_STATUS", host="HOSTNAME"
        )
        .dropna(subset="attempt_id")
        .groupBy("job_id", "attempt_id")
        .agg(
            last_logged_value("start_s", "start_s").alias("start_s"),
            last_logged_value("finish_s", "finish_s").alias("finish_s"),
            last_logged_value("finish_s", "kind").alias("kind"),
            last_logged_value("finish_s", "host").alias("host"),
            last_logged_value("finish_s", status.eqNullSafe("SUCCESS")).alias(
                "succeeded"
            ),
            last_logged_value("finish_s", status.eqNullSafe("FAILED")).alias("failed"),
            last_logged_value("finish_s", status.eqNullSafe("KILLED")).alias("killed"),
        )
    )


def get_submit_times(log: DataFrame) -> DataFrame:
    """Return each job's last logged submission time as ``submit_s``."""
    lines = parse_event_lines(log, ["Job"], submit="SUBMIT_TIME")
    submissions = lines.withColumn("submit_s", parse_epoch_seconds("submit"))
    return submissions.groupBy("job_id").agg(
        last_logged_value("submit_s", "submit_s").alias("submit_s")
    )


def compute_job_bounds(tasks: DataFrame) -> DataFrame:
    """Compute each job's earliest start, latest finish and task counts.

    ``tasks`` is the output of :func:`build_task_lifecycles`.
    """
    return tasks.groupBy("job_id").agg(
        F.min("start_s").alias("start_s"),
        F.max("finish_s").alias("end_s"),
        (F.max("finish_s") - F.min("start_s")).alias("duration_s"),
        F.count_if(F.col("kind") == MAP).alias("n_maps"),
        F.count_if(F.col("kind") == REDUCE).alias("n_reduces"),
    )


def compute_time_breakdown(log: DataFrame) -> DataFrame:
    """Break down each job's time from submission to completion by the phase it was waiting on.

    The phases end at the first task start and at the last map, shuffle and reduce finishes. A
    duration is null if either of its bounds was never logged, as in a map-only job.
    """

    def max_finish_time(kind: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col("finish_s")))

    first_start = F.min("start_s")
    last_shuffle = F.max("shuffle_s")
    jobs = (
        build_task_lifecycles(log)
        .groupBy("job_id")
        .agg(
            first_start.alias("start_s"),
            F.max("finish_s").alias("end_s"),
            (max_finish_time(MAP) - first_start).alias("map_s"),
            (last_shuffle - max_finish_time(MAP)).alias("shuffle_tail_s"),
            (max_finish_time(REDUCE) - last_shuffle).alias("reduce_tail_s"),
        )
    )
    return jobs.join(get_submit_times(log), "job_id", "left").select(
        "job_id",
        (F.col("start_s") - F.col("submit_s")).alias("launch_s"),
        "map_s",
        "shuffle_tail_s",
        "reduce_tail_s",
        (F.col("end_s") - F.col("submit_s")).alias("total_s"),
    )


def get_reduce_output_bytes(log: DataFrame) -> DataFrame:
    """Return the last reported ``output_bytes`` for each reduce task."""
    output_sizes = get_counter_values(log, OUTPUT_BYTES_COUNTER, "REDUCE")
    return output_sizes.withColumnRenamed("value", "output_bytes")


def summarize_reduce_tasks(log: DataFrame, tasks: DataFrame | None = None) -> DataFrame:
    """Return each reduce task's output size and its shuffle and reduce finish times.

    Times are relative to the job's start. ``row_no`` numbers the tasks within each job by task id.
    Pass ``tasks`` to reuse lifecycles already materialized from the same log.
    """
    if tasks is None:
        tasks = materialize(build_task_lifecycles(log))
    job_starts = compute_job_bounds(tasks).select(
        "job_id", F.col("start_s").alias("job_start")
    )
    reduce_tasks = tasks.filter(F.col("kind") == REDUCE).join(
        get_reduce_output_bytes(log), ["job_id", "task_id"]
    )
    tasks_with_job_start = materialize(
        lookup_join(reduce_tasks, job_starts, ["job_id"])
    )
    numbered_tasks = OrderedRows.by_sampling(
        tasks_with_job_start, "job_id", ["task_id"]
    ).with_row_number("row_no")
    return numbered_tasks.select(
        "job_id",
        "task_id",
        "row_no",
        "output_bytes",
        (F.col("shuffle_s") - F.col("job_start")).alias("shuffle_finish"),
        (F.col("finish_s") - F.col("job_start")).alias("reduce_finish"),
    )


def compute_output_skew(log: DataFrame) -> DataFrame:
    """Compute each job's output skew as the ratio of maximum to mean reduce output size."""
    output_bytes = F.col("output_bytes")
    mean_bytes = F.sum(output_bytes.cast(_EXACT_SUM_TYPE)).cast("double") / F.count("*")
    return (
        get_reduce_output_bytes(log)
        .groupBy("job_id")
        .agg(
            F.count("*").alias("n_reduces"),
            F.min(output_bytes).alias("min_bytes"),
            F.max(output_bytes).alias("max_bytes"),
            mean_bytes.alias("mean_bytes"),
            F.try_divide(F.max(output_bytes), mean_bytes).alias("imbalance"),
            F.min_by("task_id", F.struct(-output_bytes, "task_id")).alias(
                "largest_task_id"
            ),
        )
    )


def sum_counters(log: DataFrame) -> DataFrame:
    """Compute each counter's exact total per job and task type, counting each task once."""
    return (
        parse_task_counters(log)
        .groupBy("job_id", "task_type", "counter_name")
        .agg(
            F.count("*").alias("n_tasks"),
            F.sum(F.col("value").cast(_EXACT_SUM_TYPE)).alias("total"),
            F.max("value").alias("max_value"),
        )
    )


def with_median_duration(runs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return finished tasks or attempts with ``duration_s`` and ``median_s`` per job and kind."""
    group_keys = ["job_id", "kind"]
    duration = (F.col("finish_s") - F.col("start_s")).alias("duration_s")
    finished_runs = materialize(
        runs.select(*group_keys, *extra_columns, duration).filter(
            F.col("duration_s") >= 0
        )
    )
    medians = exact_median(finished_runs, group_keys, "duration_s")
    return lookup_join(
        finished_runs,
        medians.select(*group_keys, F.col("median").alias("median_s")),
        group_keys,
    )


def is_straggler() -> Column:
    """Check whether a duration exceeds ``STRAGGLER_FACTOR`` times the median.

    Applies to the output of :func:`with_median_duration`.
    """
    return F.col("duration_s") > STRAGGLER_FACTOR * F.col("median_s")


def find_stragglers(tasks: DataFrame) -> DataFrame:
    """Find straggler tasks relative to the median duration for their job and kind.

    ``tasks`` is the output of :func:`build_task_lifecycles`.
    """
    return with_median_duration(tasks, "task_id").filter(is_straggler())


def progress(tasks: DataFrame) -> DataFrame:
    """Count started, finished and in-progress tasks per job and kind.

    ``tasks`` is the output of :func:`build_task_lifecycles`. A task counts as in progress again
    if a retry starts after its last finish.
    """
    duration = F.col("finish_s") - F.col("start_s")
    started_count = F.count("start_s")
    finished_count = F.count_if(duration >= 0)
    return tasks.groupBy("job_id", "kind").agg(
        started_count.alias("n_started"),
        finished_count.alias("n_finished"),
        (started_count - finished_count).alias("n_open"),
        F.sum(F.greatest(duration, F.lit(0))).alias("busy_s"),
    )
