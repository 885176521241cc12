"""Per-host failure and slowdown metrics for task attempts across all jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.plans.tasklogs.tasks import (
    summarize_attempts,
    is_straggler,
    with_median_duration,
)


def summarize_host_failures(log: DataFrame) -> DataFrame:
    """Count finished, failed and killed attempts per host, and sum the seconds wasted."""
    duration = F.greatest(F.col("finish_s") - F.col("start_s"), F.lit(0))
    wasted_seconds = F.when(F.col("failed") | F.col("killed"), duration).otherwise(0)
    return (
        summarize_attempts(log)
        .dropna(subset="host")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if("failed").alias("n_failed"),
            F.count_if("killed").alias("n_killed"),
            (F.count_if("failed") / F.count("*")).alias("failure_rate"),
            F.sum(wasted_seconds).alias("wasted_s"),
        )
    )


def compute_host_slowdowns(log: DataFrame) -> DataFrame:
    """Compare each host's successful attempt durations with the medians for their job and kind.

    A host with a failing disk rarely fails outright, but it slows down every job that runs on it.
    """
    successful_attempts = (
        summarize_attempts(log).filter("succeeded").dropna(subset="host")
    )
    return (
        with_median_duration(successful_attempts, "host")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if(is_straggler()).alias("n_stragglers"),
            F.sum("duration_s").alias("busy_s"),
            F.sum("median_s").alias("usual_s"),
        )
        .withColumn("slowdown", F.try_divide("busy_s", "usual_s"))
    )
