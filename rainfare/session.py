"""Helpers for creating, configuring and using Spark sessions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Results do not depend on these settings, so externally created sessions also work.
_DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "rainfare", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster configuration override the defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    for key, value in _get_unset_settings(spark, _DEFAULT_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def defaulted(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Like :func:`overridden`, but apply only the settings that are not already set."""
    with overridden(spark, _get_unset_settings(spark, settings)):
        yield


def snapshot_session(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Create a session from a snapshot of the current settings, with ``defaults`` for any unset."""
    new_session = spark.newSession()
    session_overrides = dict(
        spark.conf.getAll.items() - new_session.conf.getAll.items()
    )
    for key, value in (
        session_overrides | _get_unset_settings(spark, defaults)
    ).items():
        new_session.conf.set(key, value)
    return new_session


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so that a step's final tasks do not leave cores idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run as threads in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
