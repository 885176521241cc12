"""Scratch storage in the cluster's shared checkpoint directory.

The data is not stored on executors, so it survives executor loss.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rainfare.session import runs_in_one_process
from rainfare.sizing import fits_broadcast
from rainfare.sources.filesystem import ManagedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), optional only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if not runs_in_one_process(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rainfare-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession) -> str:
    """Create an empty scratch directory that can back lazily evaluated DataFrames.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise at application exit.
    """
    folder = temporary_folder(spark)
    scope = _current_scope.get()
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created within the block.

    Long-running sessions need this cleanup. DataFrames built inside the block must not be used
    after it.
    """
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def temporary_folder(spark: SparkSession) -> ManagedFolder:
    """Create an empty directory and return a context manager that deletes it on exit."""
    return ManagedFolder(spark, get_scratch_root(spark), "rainfare")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage and, unlike a checkpoint, gives Spark accurate size statistics
    and allows column pruning.
    """
    return write_and_reread(rows, f"{create_work_folder(rows.sparkSession)}/rows")


def materialize_for_size_estimate(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` unless its size estimate is already within the broadcast threshold.

    Spark estimates an aggregate to be as large as its input, which can prevent a broadcast join.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def write_and_reread(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table at ``path`` and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
