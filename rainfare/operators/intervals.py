"""Operators on half-open integer intervals stored in the columns ``start`` and ``end``.

Intervals that are empty, reversed or have a null bound contain no points and are ignored. None of
these operators self-joins the intervals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainfare.operators.ordered import OrderedRows
from rainfare.sizing import get_shuffle_partitions

_POINTS_PER_PIECE = 4096


def split_into_blocks(intervals: DataFrame, width: int) -> DataFrame:
    """Split each interval at multiples of ``width`` and add each segment's ``block`` index."""
    start = F.col("start")
    end = F.col("end")
    block = F.col("block")
    block_ids = F.sequence(F.floor(start / width), F.floor((end - 1) / width))
    segments = intervals.filter(end > start).withColumn("block", F.explode(block_ids))
    return segments.withColumns(
        {
            "start": F.greatest(start, block * width),
            "end": F.least(end, (block + 1) * width),
        }
    )


def expand_intervals(intervals: DataFrame, point_col: str) -> DataFrame:
    """Explode each interval into one row per point, distributing long intervals across tasks."""
    segments = split_into_blocks(intervals, _POINTS_PER_PIECE)
    # Segments are small but explode into many rows, so AQE must not coalesce the partitions.
    num_partitions = get_shuffle_partitions(intervals.sparkSession)
    points = F.explode(F.sequence("start", F.col("end") - 1))
    repartitioned = segments.repartition(num_partitions, *segments.columns)
    return repartitioned.withColumn(point_col, points).drop("start", "end", "block")


def count_active(
    intervals: DataFrame,
    group_cols: Sequence[str],
    weight_cols: Sequence[str],
    block_width: int,
) -> DataFrame:
    """Count each group's active intervals over segments where the active set is constant.

    Returns ``group_cols``, ``block``, the segment's ``start`` and ``end``, the number of
    ``active`` intervals (at least 1) and the sum of each of ``weight_cols`` over those intervals.

    An interval produces two deltas per block, regardless of its length. Deltas are pre-aggregated
    per point, so a window partition has at most ``block_width + 1`` rows.
    """
    keys = [*group_cols, "block"]
    sign = F.col("_sign")
    deltas = (
        split_into_blocks(intervals, block_width)
        .select(*keys, *weight_cols, _explode_endpoints())
        .groupBy(*keys, "_point")
        .agg(
            F.sum(sign).alias("active"),
            *(F.sum(sign * F.col(w)).alias(w) for w in weight_cols),
        )
    )
    window = Window.partitionBy(*keys).orderBy("_point")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return deltas.select(
        *keys,
        F.col("_point").alias("start"),
        F.lead("_point").over(window).alias("end"),
        *(
            F.sum(name).over(running_window).alias(name)
            for name in ("active", *weight_cols)
        ),
    ).filter(F.col("active") > 0)


def count_overlaps(
    intervals: DataFrame, group_col: str, id_col: str, num_blocks: int | None = None
) -> DataFrame:
    """Return ``n_overlaps`` per interval: the number of others in its group that overlap it.

    This is the number of intervals that start before it ends, minus those that end at or before
    its start, minus one for itself. Both are running counts over the group's sorted endpoints.
    """
    endpoints = intervals.filter(F.col("end") > F.col("start")).select(
        group_col, id_col, _explode_endpoints()
    )
    is_start = F.col("_sign") > 0
    # Ends sort before starts at the same point, so adjacent intervals do not overlap.
    ordered = OrderedRows.by_sampling(
        endpoints, group_col, ["_point", "_sign", id_col], num_blocks
    )
    running_counts = ordered.with_running_sums(
        {"_begun": is_start.cast("int"), "_ended": (~is_start).cast("int")}
    )
    contribution = F.when(is_start, -F.col("_ended")).otherwise(F.col("_begun") - 1)
    return running_counts.groupBy(id_col, group_col).agg(
        F.sum(contribution).alias("n_overlaps")
    )


def _explode_endpoints() -> Column:
    """Emit two rows per interval: ``_point`` with ``_sign`` 1 at its start and -1 at its end."""
    endpoints = [
        F.struct(F.col(bound).alias("_point"), F.lit(sign).alias("_sign"))
        for bound, sign in (("start", 1), ("end", -1))
    ]
    return F.inline(F.array(*endpoints))
