"""Outcomes and costs of speculative execution (backup attempts for slow tasks)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainfare.plans.tasklogs.parsing import parse_attempt_lines
from rainfare.plans.tasklogs.tasks import last_logged_value
from rainfare.sources.scratch import materialize

_TASK_KEY_COLUMNS = ["job_id", "kind", "task_id"]
_MAX_TIME_SENTINEL = 2**63 - 1


def summarize_speculative_attempts(log: DataFrame) -> DataFrame:
    """Summarize the wins, losses and run time of speculative attempts for each job.

    The log does not flag speculative attempts, so they are inferred. An attempt is *speculative*
    (a "twin" in the output columns) if it starts while earlier attempts of the same task are still
    running. The earliest of those is its *original*. It wins if it succeeds and the original has
    not succeeded by then. Otherwise, it loses if the original succeeds.
    """
    attempts = materialize(
        parse_attempt_lines(log, attempt_id="TASK_ATTEMPT_ID", status="TASK_STATUS")
        .groupBy(*_TASK_KEY_COLUMNS, "attempt_id")
        .agg(
            last_logged_value("start_s", "start_s").alias("start_s"),
            last_logged_value("finish_s", "finish_s").alias("finish_s"),
            last_logged_value(
                "finish_s", F.expr("if(status = 'SUCCESS', finish_s, NULL)")
            ).alias("done_s"),
        )
        .dropna(subset=["attempt_id", "start_s"])
    )
    attempt_struct = F.struct("start_s", "attempt_id", "done_s")
    original_success_time = F.col("original.done_s")
    is_speculative = F.col("original") < attempt_struct
    has_won = (
        F.col("done_s") < F.coalesce(original_success_time, F.lit(_MAX_TIME_SENTINEL))
    ).eqNullSafe(True)

    def sum_duration(condition: Column) -> Column:
        return F.sum(
            F.greatest(
                F.when(condition, F.col("finish_s") - F.col("start_s")), F.lit(0)
            )
        )

    return (
        attempts.join(
            _find_first_running_attempt(attempts, attempt_struct),
            [*_TASK_KEY_COLUMNS, "start_s"],
            "left",
        )
        .groupBy("job_id")
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if(is_speculative).alias("n_twins"),
            F.count_if(is_speculative & has_won).alias("n_won"),
            F.count_if(
                is_speculative & ~has_won & original_success_time.isNotNull()
            ).alias("n_lost"),
            F.try_divide(
                F.count_if(is_speculative & has_won), F.count_if(is_speculative)
            ).alias("win_rate"),
            sum_duration(F.lit(True)).alias("total_s"),
            sum_duration(is_speculative).alias("twin_s"),
            sum_duration(is_speculative & ~has_won).alias("wasted_s"),
        )
    )


def _find_first_running_attempt(
    attempts: DataFrame, attempt_struct: Column
) -> DataFrame:
    """For each task and ``start_s``, return the earliest attempt not yet finished as ``original``.

    To avoid a self-join, attempts are aggregated to one row per second in which any of them starts
    or is last active. A running minimum is then taken over those rows in descending time order.
    """
    last_active_second = F.coalesce("finish_s", F.lit(_MAX_TIME_SENTINEL)) - 1
    end_events = attempts.select(
        *_TASK_KEY_COLUMNS,
        last_active_second.alias("start_s"),
        attempt_struct.alias("ending"),
    )
    events_by_second = (
        end_events.unionByName(
            attempts.select(*_TASK_KEY_COLUMNS, "start_s"), allowMissingColumns=True
        )
        .groupBy(*_TASK_KEY_COLUMNS, "start_s")
        .agg(
            F.min("ending").alias("ending"),
            F.bool_or(F.isnull("ending")).alias("has_start"),
        )
    )
    original = F.min("ending").over(
        Window.partitionBy(*_TASK_KEY_COLUMNS).orderBy(F.desc("start_s"))
    )
    start_events = events_by_second.withColumn("original", original).filter("has_start")
    return materialize(start_events.select(*_TASK_KEY_COLUMNS, "start_s", "original"))
