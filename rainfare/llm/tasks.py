"""Helpers for running vectorized code in Spark tasks on size-bounded batches of text."""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rainfare.llm.texts import SLICE_BYTES, iter_slices
from rainfare.session import defaulted
from rainfare.sources.scratch import materialize

Made = TypeVar("Made")
Columns = Mapping[str, ArrayLike | pa.Array]

_STRIPE_CELLS = 2048
STEP_SETTINGS = {
    # Split skewed join keys across tasks, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def valid_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def document_key() -> Column:
    """Return the key that identifies and sorts documents: id (nulls last), then text hash."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id, F.xxhash64("text").alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from the columns named in ``schema``, cast to its types."""
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    """Like :func:`to_record_batch`, but return a table for Spark's grouped map functions."""
    return pa.Table.from_batches([to_record_batch(columns, schema)])


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared folder and clean up its shuffle files."""
    with defaulted(df.sparkSession, STEP_SETTINGS):
        return materialize(df)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Made]
) -> Callable[[], Made]:
    """Return a getter for tasks that calls ``factory`` once per Python worker, caching the result.

    ``factory`` and the data it captures are broadcast once per worker, not sent with every task.
    """
    cache = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> Made:
        if "made" not in cache.value:
            cache.value["made"] = pickle.loads(cache.value["recipe"])()
        return cache.value["made"]

    return get_or_create


def with_derived_columns(
    df: DataFrame,
    derive: Callable[..., Columns],
    schema: str,
    inputs: Sequence[Column] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` without a shuffle.

    ``derive`` receives one Arrow array per column in ``inputs`` (by default, only the text), sliced
    so that the first array holds about ``slice_bytes``. All other columns stay in the JVM.
    """
    output_schema = arrow_schema(schema)
    temp_col = unique_column_name(df, "_derived")

    def derive_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch.field(0), slice_bytes):
                yield to_record_batch(
                    derive(*batch[chunk].flatten()), output_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it in a downstream filter.
    derive_udf = F.arrow_udf(
        derive_batches, StructType.fromDDL(schema)
    ).asNondeterministic()
    input_cols = [
        column.alias(f"_{i}") for i, column in enumerate(inputs or [valid_text()])
    ]
    derived_df = df.withColumn(temp_col, derive_udf(F.struct(*input_cols)))
    return (
        derived_df.drop(*output_schema.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def aggregate_counters(
    df: DataFrame,
    update: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate ``df`` into a counter array of fixed ``shape``, calling ``update`` on each batch.

    Each task builds a partial array. These are shuffled and summed by stripe, so the driver
    collects only one array regardless of the number of tasks.
    """
    schema = "start long, counters binary"

    def serialize(totals: Mapping[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if nonzero := {
            start: stripe.tobytes() for start, stripe in totals.items() if stripe.any()
        }:
            yield pa.record_batch(
                {"start": list(nonzero), "counters": list(nonzero.values())}
            )

    def deserialize(
        batch: pa.RecordBatch | pa.Table,
    ) -> Iterator[tuple[int, np.ndarray]]:
        for start, counters in zip(batch["start"].to_pylist(), batch["counters"]):
            yield start, np.frombuffer(counters.as_buffer(), np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(shape, np.int64)
        for batch in batches:
            update(counters, batch)
        flat_counters = counters.ravel()
        starts = range(0, counters.size, _STRIPE_CELLS)
        return serialize(
            {start: flat_counters[start : start + _STRIPE_CELLS] for start in starts}
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for start, stripe in deserialize(batch):
                totals[start] += stripe
        return serialize(totals)

    merged_df = (
        df.mapInArrow(count, schema).repartition("start").mapInArrow(merge, schema)
    )
    total = np.zeros(shape, np.int64)
    for start, stripe in deserialize(merged_df.toArrow()):
        total.ravel()[start : start + len(stripe)] = stripe
    return total
