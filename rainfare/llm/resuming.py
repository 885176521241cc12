"""Checkpoint pipeline stages to tables so that a restarted job resumes at the interrupted stage.

Tables are written to ``<output_dir>/<fingerprint>/<stage>/attempt-<n>``. The fingerprint covers the
location and size of the corpus tables, so a different corpus starts from scratch. An attempt is
valid only once it has a completion marker; incomplete attempts are left in place and never read.
Code changes do not invalidate checkpoints, so they require a new output directory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64_hexdigest

from rainfare.llm.corpus import SCHEMAS, load_corpus_table
from rainfare.llm.tasks import STEP_SETTINGS
from rainfare.session import defaulted
from rainfare.sources import filesystem
from rainfare.sources.scratch import scratch_scope
from rainfare.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_FINISHED = "_FINISHED"


class StageResult(NamedTuple):
    """A stage's output path and document count, and whether an existing checkpoint was reused."""

    stage: str
    table: str
    documents: int
    reused: bool


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus_dir: str,
    output_dir: str,
) -> Iterator[StageResult]:
    """Run the named stages in order on the corpus documents, yielding a result after each."""
    docs = load_corpus_table(spark, corpus_dir, "documents")
    fingerprint = _corpus_fingerprint(spark, corpus_dir)
    reused = True
    for name, stage in stages:
        stage_dir = f"{output_dir}/{fingerprint}/{name}"
        attempts = (
            child.rpartition("-")[2]
            for child in filesystem.list_child_names(spark, stage_dir)
        )
        latest = max(map(int, filter(str.isdecimal, attempts)), default=0)
        reused = reused and filesystem.exists(
            spark, f"{stage_dir}/attempt-{latest}/{_FINISHED}"
        )
        attempt_dir = f"{stage_dir}/attempt-{latest if reused else latest + 1}"
        if not reused:
            with scratch_scope(), defaulted(spark, STEP_SETTINGS):
                stage(spark, docs, corpus_dir).write.parquet(attempt_dir)
            filesystem.touch(spark, f"{attempt_dir}/{_FINISHED}")
        docs = spark.read.parquet(attempt_dir)
        yield StageResult(name, attempt_dir, docs.count(), reused)


def _corpus_fingerprint(spark: SparkSession, corpus_dir: str) -> str:
    table_metadata = [
        (filesystem.to_uri(spark, path), filesystem.size_in_bytes(spark, path))
        for path in (table_path(corpus_dir, name) for name in SCHEMAS)
        if filesystem.exists(spark, path)
    ]
    return xxh3_64_hexdigest(repr(table_metadata).encode())
