"""Registry of named queries: every public function in each domain's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

SUBJECTS = (
    "rainfare.plans.feeds",
    "rainfare.plans.enrichment",
    "rainfare.plans.rain",
    "rainfare.plans.fleet",
    "rainfare.plans.places",
    "rainfare.plans.models",
    "rainfare.plans.tasklogs",
    "rainfare.plans.records",
    "rainfare.plans.counts",
    "rainfare.streaming",
)


def get_named_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a session and the archive directory."""
    modules = [import_module(f"{package}.queries") for package in SUBJECTS]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }
