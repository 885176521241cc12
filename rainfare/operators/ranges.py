"""Deterministic range partitioning into ranges of roughly equal size.

Unlike the partitions of ``repartitionByRange``, these ranges are fixed by a list of split points.
A row's range is therefore the same in every branch of a plan and across task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rainfare.functions.literals import array_literal

Split = tuple
"""The values of the key columns at which a range begins."""

Sampler = Callable[[int], DataFrame]
"""Returns a random sample of a table with approximately the requested number of rows."""

SAMPLE_ROWS_PER_RANGE = 100
SAMPLE_SEED = 17
_MAX_SAMPLE_ROWS = 1_000_000


def sample_splits(
    df: DataFrame,
    keys: Sequence[str],
    num_ranges: int,
    *,
    sample_rows: int | None = None,
    draw: Sampler | None = None,
) -> list[Split]:
    """Choose ``num_ranges - 1`` sorted split points that divide ``df`` into roughly equal ranges.

    Collects about ``sample_rows`` keys, capped at roughly a million. A frequent key may repeat
    as a split; empty input gives no splits. Sampling requires a count and a scan, unless ``draw``
    provides a cheaper sampler.
    """
    if num_ranges < 2:
        return []
    sample_size = min(
        sample_rows or num_ranges * SAMPLE_ROWS_PER_RANGE, _MAX_SAMPLE_ROWS
    )
    sample_df = (
        draw(sample_size)
        if draw
        else df.sample(sample_size / max(df.count(), sample_size), SAMPLE_SEED)
    )
    sample = sample_df.select(*keys).toArrow()
    if not sample.num_rows:
        return []
    sample = sample.sort_by(
        [(key, "ascending") for key in keys], null_placement="at_start"
    )
    splits = sample.take(
        [i * sample.num_rows // num_ranges for i in range(1, num_ranges)]
    )
    return list(zip(*(column.to_pylist() for column in splits.columns)))


def even_splits(num_ranges: int, key_length: int) -> list[Split]:
    """Return split points that divide a fixed-length binary keyspace into equal ranges."""
    num_keys = 256**key_length
    return [
        ((i * num_keys // num_ranges).to_bytes(key_length, "big"),)
        for i in range(1, num_ranges)
    ]


def with_range_id(
    df: DataFrame,
    keys: Sequence[str],
    splits: Sequence[Split],
    name: str,
    where: Column | None = None,
) -> DataFrame:
    """Add a range id column ``name``: the number of sorted ``splits`` at or below the row's key.

    This is a binary search with one projection per step, so it runs as generated code and 10,000
    ranges cost 14 comparisons per row. Nulls sort first and bytes compare as unsigned. Rows that
    do not match ``where`` skip the search and get 0.
    """
    splits_type = ArrayType(df.select(*keys).schema)
    key = F.struct(*keys) if where is None else F.when(where, F.struct(*keys))
    df = df.withColumns({"_range_key": key, name: F.lit(0)})
    for level in reversed(range(len(splits).bit_length())):
        pivots = [
            dict(zip(keys, split)) for split in splits[2**level - 1 :: 2 ** (level + 1)]
        ]
        in_upper_half = F.col("_range_key") >= F.get(
            array_literal(pivots, splits_type), name
        )
        df = df.withColumn(
            name, F.col(name) * 2 + F.when(in_upper_half, 1).otherwise(0)
        )
    return df.drop("_range_key")
