"""Shared test helpers."""

from __future__ import annotations

import datetime
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from importlib import import_module
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from rainfare.catalog import Query
from rainfare.sources import filesystem
from rainfare.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def archive_path(name: str) -> str:
    """Return the directory of the named test archive under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def at(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    fields = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(", "))
    }
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def table(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame. ``schema`` is a DDL string or the name of an archive table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def visible_files(directory: Path | str) -> list[Path]:
    return sorted(
        path
        for path in Path(directory).iterdir()
        if not path.name.startswith(("_", "."))
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of input records its Spark jobs read from files."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Long sessions evict skipped stages from the status store. They read no rows, so ignore them.
    stages = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    return sum(store.lastStageAttempt(stage).inputRecords() for stage in stages)


@contextmanager
def stopping_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Inject a failure just before (or ``after``) the ``number``-th commit and expect an error."""
    original_touch = filesystem.touch
    commit_counter = count(1)

    def failing_touch(spark: SparkSession, path: str) -> None:
        should_fail = next(commit_counter) == number
        if after or not should_fail:
            original_touch(spark, path)
        if should_fail:
            raise OSError("stopped by the test")

    with patch.object(filesystem, "touch", failing_touch), pytest.raises(
        Exception, match="stopped by"
    ):
        yield


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL from the sibling ``sql`` module, or None if it has none."""
    module = import_module(query.__module__.replace(".queries", ".sql"))
    return getattr(module, query.__name__.upper(), None)


def run_sql(sql: str, data_dir: str) -> tuple[dict[str, str], list[tuple]]:
    """Run ``sql`` in DuckDB and return the result schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        cursor = connection.execute(sql)
        duckdb_types = {
            name: str(dtype).lower() for name, dtype, *_ in cursor.description
        }
        columns = {
            name: _SPARK_TYPES.get(dtype, dtype) for name, dtype in duckdb_types.items()
        }
        return columns, cursor.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    assert len(actual) == len(expected)
    for found, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(found) == len(wanted)
        assert found == wanted or all(map(_same, found, wanted)), f"{found} != {wanted}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert [field for field in df.dtypes if field[0] in columns] == list(
        columns.items()
    )
    assert_same_rows(collect_sorted_rows(df, *columns), expected)


def _same(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _sort_key(row: tuple) -> list[tuple]:
    """Return a sort key that orders nulls first and NaN last."""
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]
