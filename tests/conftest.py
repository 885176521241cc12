"""Fixtures shared by the tests."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rainfare.catalog import get_named_queries
from rainfare.session import build_session, overridden
from tests import awkward
from tests.support import collect_sorted_rows


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session(
        "rainfare tests",
        {
            # Retry a failed task once to mimic cluster behaviour.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with DST to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # Tests run many tiny queries, so favour fast planning and compilation over throughput.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins."""
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def many_tasks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Distribute tiny inputs across all shuffle partitions to simulate large inputs."""
    monkeypatch.setattr("rainfare.sizing.SMALLEST_TASK_BYTES", 1)


@pytest.fixture
def run(spark: SparkSession, tmp_path: Path) -> Callable[..., list[tuple]]:
    """Provide a named-query runner that returns sorted rows, optionally limited to some columns."""

    def run_query(name: str, *columns: str, **tables: list) -> list[tuple]:
        data_dir = awkward.write_archive(tmp_path, tables)
        return collect_sorted_rows(get_named_queries()[name](spark, data_dir), *columns)

    return run_query


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_archive(
        tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_archive(tmp_path_factory.mktemp("empty"), {})
