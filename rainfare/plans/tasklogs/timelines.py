"""Per-second timelines of running tasks. Intervals are half-open: ``[start, end)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.functions.times import HOUR, from_epoch_hour
from rainfare.operators.intervals import (
    count_active,
    split_into_blocks,
    expand_intervals,
)
from rainfare.operators.joins import lookup_join
from rainfare.plans.tasklogs.parsing import MAP, REDUCE
from rainfare.plans.tasklogs.tasks import (
    summarize_attempts,
    compute_job_bounds,
    get_submit_times,
)
from rainfare.sources.scratch import materialize

# Maps each phase to (task kind, start column, end column, timeline count column).
PHASES = {
    "maps": (MAP, "start_s", "finish_s", "maps"),
    "shuffle": (REDUCE, "start_s", "shuffle_s", "shuffling"),
    "merge": (REDUCE, "shuffle_s", "sort_s", "merging"),
    "reduce": (REDUCE, "sort_s", "finish_s", "reducing"),
}
COUNT_COLUMNS = {phase: column for phase, (*_, column) in PHASES.items()}


def build_phase_intervals(tasks: DataFrame) -> DataFrame:
    """Convert task lifecycles to one row per task and ``phase``, with ``start`` and ``end``."""
    phase_structs = [
        F.when(
            F.col("kind") == kind,
            F.struct(
                F.lit(phase).alias("phase"),
                F.col(start).alias("start"),
                F.col(end).alias("end"),
            ),
        )
        for phase, (kind, start, end, _) in PHASES.items()
    ]
    return tasks.select("job_id", "task_id", F.inline(F.array(*phase_structs))).dropna()


def explode_phase_seconds(tasks: DataFrame) -> DataFrame:
    """Return one row per task, phase and second (``epoch_s``) spent in that phase."""
    return expand_intervals(build_phase_intervals(tasks), "epoch_s")


def count_tasks_by_phase(tasks: DataFrame) -> DataFrame:
    """Count tasks per phase over intervals of at most an hour that cover each job's duration.

    ``start`` and ``end`` are offsets in seconds from the start of the job.
    """
    tasks = materialize(tasks)
    phase_indicators = {
        name: (F.col("phase") == phase).cast("int")
        for phase, name in COUNT_COLUMNS.items()
    }
    # Add each job's full span as an extra interval. It fills idle gaps, flags the seconds within
    # the job, and propagates the job's start time to each of them as a weight.
    job_spans = compute_job_bounds(tasks).select(
        "job_id",
        F.col("start_s").alias("start"),
        F.col("end_s").alias("end"),
        F.lit(1).alias("in_job"),
        F.col("start_s").alias("job_start"),
    )
    weight_columns = [*phase_indicators, "in_job", "job_start"]
    # A bad timestamp can make a phase extremely long, so clip phases to the job's bounds before
    # splitting them into hourly blocks.
    job_bounds = (
        job_spans.select("job_id", "start", "end")
        .dropna()
        .toDF("job_id", "first", "last")
    )
    clipped_bounds = {
        "start": F.greatest("start", "first"),
        "end": F.least("end", "last"),
    }
    phases = lookup_join(build_phase_intervals(tasks), job_bounds, ["job_id"], "inner")
    phases = phases.withColumns(phase_indicators | clipped_bounds)
    intervals = phases.unionByName(job_spans, allowMissingColumns=True).fillna(
        0, weight_columns
    )
    active_counts = count_active(intervals, ["job_id"], weight_columns, HOUR).filter(
        F.col("in_job") > 0
    )
    offsets = [
        (F.col(name) - F.col("job_start")).alias(name) for name in ("start", "end")
    ]
    return active_counts.select("job_id", *offsets, *phase_indicators)


def count_wasted_attempts(log: DataFrame) -> DataFrame:
    """Count running attempts, and those that later failed or were killed, per job and second.

    Seconds with no running attempts are omitted.
    """
    attempt_intervals = summarize_attempts(log).select(
        "job_id",
        F.col("start_s").alias("start"),
        F.col("finish_s").alias("end"),
        (F.col("failed") | F.col("killed")).cast("int").alias("waste"),
    )
    active_counts = count_active(attempt_intervals, ["job_id"], ["waste"], HOUR)
    return expand_intervals(
        lookup_join(active_counts, get_submit_times(log), ["job_id"]), "epoch_s"
    ).select(
        "job_id",
        "epoch_s",
        (F.col("epoch_s") - F.col("submit_s")).alias("since_submit_s"),
        F.col("active").alias("running"),
        "waste",
    )


def compute_hourly_load(tasks: DataFrame) -> DataFrame:
    """Compute cluster-wide task time, peak concurrency and active job count per clock hour."""
    task_intervals = materialize(
        tasks.select("job_id", "start_s", "finish_s").toDF("job_id", "start", "end")
    )
    hourly_load = (
        count_active(task_intervals, [], [], HOUR)
        .groupBy("block")
        .agg(
            F.sum((F.col("end") - F.col("start")) * F.col("active")).alias(
                "task_seconds"
            ),
            F.max("active").alias("peak_tasks"),
        )
    )
    hourly_intervals = split_into_blocks(task_intervals, HOUR)
    job_counts = hourly_intervals.groupBy("block").agg(
        F.count_distinct("job_id").alias("n_jobs")
    )
    return hourly_load.join(job_counts, "block").select(
        from_epoch_hour("block").alias("hour_start"),
        "task_seconds",
        "peak_tasks",
        "n_jobs",
    )
