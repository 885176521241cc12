"""Running counts of page views, words and finished tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rainfare.plans.counts.pages import daily_views
from rainfare.plans.counts.words import count_words
from rainfare.plans.tasklogs.tasks import build_task_lifecycles, progress
from rainfare.streaming.runtime import StreamJob
from rainfare.streaming.sinks import upsert_to_table


def page_views(hits: DataFrame, folder: str) -> StreamJob:
    """Maintain daily view counts per URL; late hits count toward their event date."""
    return upsert_to_table(daily_views(hits), folder, ["hit_date", "url"])


def word_counts(documents: DataFrame, folder: str) -> StreamJob:
    """Maintain running word counts per language."""
    return upsert_to_table(count_words(documents, "lang"), folder, ["lang", "word"])


def job_progress(log: DataFrame, folder: str) -> StreamJob:
    """Upsert each task's latest logged times; the result aggregates them by job and task kind."""
    job = upsert_to_table(
        build_task_lifecycles(log), folder, ["job_id", "kind", "task_id"]
    )
    return job.viewed_as(progress)
