"""Sharded lookup of corpus-wide statistics for every token, without exploding to a row per token.

The corpus is partitioned into blocks of a few megabytes, and the 64-bit keys into as many shards.
A block sends each shard one packed request with its distinct keys, so even a hot key costs one
entry per block. The shard replies with one value per key, in request order, and the replies are
cogrouped with the block's texts. Nothing is broadcast, and no task holds more than a block of data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.llm.arrays import packed, is_run_start, unpack_binary_column
from rainfare.llm.tasks import (
    Columns,
    arrow_schema,
    document_key,
    to_arrow_table,
    valid_text,
)
from rainfare.llm.texts import ROW_BYTES
from rainfare.sizing import choose_task_count_for_size

BLOCK_BYTES = 8 * 1024 * 1024
REQUEST_SCHEMA = "shard long, block long, keys binary, counts binary"
REPLY_SCHEMA = "shard long, block long, values binary"

_CHUNKS_PER_BLOCK = 8


@dataclass(frozen=True)
class DocumentBlocks:
    """Rows of ``block``, ``document`` and ``text``, split into ``count`` blocks of similar size.

    Blocks are assigned by hashing id and text, so a retried task sees the same blocks, and
    duplicate texts with different ids are spread across all blocks. Exact duplicate rows are
    salted across blocks if they would overflow a single block.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, *extra_cols: Column) -> DocumentBlocks:
        """Partition ``docs`` into blocks, keeping ``extra_cols``. Runs a scan to measure size."""
        rows = docs.select(
            document_key().alias("document"), valid_text().alias("text"), *extra_cols
        )
        sizes_by_key = rows.groupBy(F.xxhash64("document")).agg(
            F.sum(_row_bytes()).alias("together"), F.min(_row_bytes()).alias("each")
        )
        total_bytes, max_duplicate_bytes = sizes_by_key.agg(
            F.sum("together"), F.max(F.expr("together - each"))
        ).first()
        num_blocks = max(
            choose_task_count_for_size(docs.sparkSession, total_bytes or 0),
            1 + (total_bytes or 0) // BLOCK_BYTES,
        )
        if (max_duplicate_bytes or 0) > BLOCK_BYTES:
            return cls(_assign_salted_blocks(rows, num_blocks), num_blocks)
        return cls(
            rows.withColumn("block", F.pmod(F.xxhash64("document"), F.lit(num_blocks))),
            num_blocks,
        )

    def ask(
        self, func: Callable[[pa.Table], Columns], schema: str = REQUEST_SCHEMA
    ) -> DataFrame:
        """Build lookup requests by applying ``func`` to each block's rows."""
        return apply_per_group(self.rows, "block", func, schema)

    def answer(
        self,
        replies: DataFrame,
        func: Callable[[pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block's rows with its replies and apply ``func``."""
        return apply_per_cogroup(self.rows, replies, "block", func, schema)


def _row_bytes() -> Column:
    return F.octet_length("text").cast("long") + ROW_BYTES


def _assign_salted_blocks(df: DataFrame, num_blocks: int) -> DataFrame:
    """Add a salted ``block`` column that spreads duplicate rows across blocks in small chunks.

    Duplicates are indistinguishable, so they are counted and then re-expanded after the shuffle.
    """
    copies = F.col("copies")
    chunk_bytes = BLOCK_BYTES / _CHUNKS_PER_BLOCK
    copies_in_chunk = F.expr("copies div lots + int(lot < copies % lots)").cast("int")
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "lots", F.least(copies, F.ceil(copies * _row_bytes() / chunk_bytes))
        )
        .withColumn("lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)))
        .withColumn(
            "block", F.pmod(F.hash("document") + F.col("lot"), F.lit(num_blocks))
        )
        .repartition("block")
        .withColumn("copy", F.explode(F.array_repeat(F.lit(True), copies_in_chunk)))
        .select(*df.columns, "block")
    )


def apply_per_group(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. Groups must be of bounded size."""
    pa_schema = arrow_schema(schema)
    return df.groupBy(key).applyInArrow(
        lambda group: to_arrow_table(func(group), pa_schema), schema
    )


def apply_per_cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`apply_per_group`, but for two DataFrames cogrouped by ``key``."""
    pa_schema = arrow_schema(schema)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda lhs, rhs: to_arrow_table(func(lhs, rhs), pa_schema), schema
    )


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition uniformly distributed keys into shards, preserving key order."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(
        np.int64
    )


def build_requests(
    block: pa.Table,
    keys: np.ndarray,
    counts: np.ndarray,
    shards: int,
    key_dtype: DTypeLike,
) -> Columns:
    """Build a block's requests from its sorted, distinct ``keys``, truncated to ``key_dtype``."""
    shard_ids = assign_shards(keys, shards)
    shard_starts = np.flatnonzero(is_run_start(shard_ids))
    bounds = np.append(shard_starts, len(keys))
    return {
        "shard": pa.array(shard_ids[shard_starts]),
        "block": pa.repeat(block["block"][0], len(shard_starts)),
        "keys": packed(keys.astype(key_dtype), bounds),
        "counts": packed(counts.astype(np.uint32), bounds),
    }


def aggregate_shard_counts(
    requests: pa.Table, key_dtype: DTypeLike
) -> tuple[np.ndarray, ...]:
    """Return a shard's distinct keys, their total counts and each requested key's index in them."""
    keys, inverse = np.unique(
        unpack_binary_column(requests["keys"], key_dtype)[0], return_inverse=True
    )
    totals = np.bincount(
        inverse, unpack_binary_column(requests["counts"], np.uint32)[0], len(keys)
    )
    return keys, totals.astype(np.int64), inverse


def build_replies(
    requests: pa.Table, values: np.ndarray, key_dtype: DTypeLike
) -> Columns:
    """Pack ``values``, one per requested key, into a reply for each request."""
    values = packed(values, unpack_binary_column(requests["keys"], key_dtype)[1])
    routing_cols = {
        name: requests[name].combine_chunks() for name in ("shard", "block")
    }
    return routing_cols | {"values": values}


def unpack_replies(replies: pa.Table, dtype: DTypeLike) -> np.ndarray:
    """Unpack a block's reply values in ascending key order."""
    return unpack_binary_column(replies.sort_by("shard")["values"], dtype)[0]
