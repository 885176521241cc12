"""Small general-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def create_local_table(
    spark: SparkSession, schema: str, **columns: Sequence
) -> DataFrame:
    """Create a small DataFrame of local values (e.g. model parameters) without a Python worker."""
    return spark.createDataFrame(pa.table(columns), schema)


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune dependent work."""
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Spark pushes a later filter below an ordinary projection by inlining the column's expression,
    which repeats the work. It cannot push the filter below a generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order``.

    The first ``order`` column must not be null. The whole row is kept, including nulls. ``totals``
    are aggregates over all rows of the key and replace any columns of the same name. Partial
    aggregation means that even a hot key shuffles only one row per task.
    """
    # Avoiding structs allows column pruning, and hash aggregation for fixed-width rows.
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    aggregates = {
        name: F.max_by(name, sort_key) for name in rows.columns if name not in keys
    } | totals
    grouped = rows.groupBy(*keys).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    return grouped.select(*dict.fromkeys([*rows.columns, *totals]))


def tagged_union(inputs: Mapping[str, DataFrame], tag_col: str = "source") -> DataFrame:
    """Union inputs by column name, tagging each row with its source. Missing columns are null."""
    tagged = [df.select(F.lit(name).alias(tag_col), "*") for name, df in inputs.items()]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)
