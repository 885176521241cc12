"""Data-skipping filters that prune files irrelevant to a batch of new rows."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A batch covering more periods than this touches too much data for pruning to help.
_MAX_PERIODS = 10_000
# Keeps the filter small enough for Parquet pushdown and code generation.
_MAX_RANGES = 32


def build_proximity_filter(
    points: DataFrame, period: int, low_col: str, high_col: str, margin: int = 0
) -> Column:
    """Build a filter for spans ``[low_col, high_col]`` within ``margin`` of any point.

    The filter may also keep other spans. ``points`` has one integer column, such as epoch times.
    The filter compares against a few literals, so Parquet can skip most of a table using file
    statistics. Points are aggregated per ``period``, so outliers add only their own periods.
    """
    point = F.col(points.columns[0])
    bounds_df = (
        points.dropna().groupBy(F.floor(point / period)).agg(F.min(point), F.max(point))
    )
    bounds = sorted(row[1:] for row in bounds_df.take(_MAX_PERIODS + 1))
    if not bounds or len(bounds) > _MAX_PERIODS:
        return F.lit(bool(bounds))

    gaps = [
        (end, start)
        for (_, end), (start, _) in pairwise(bounds)
        if start - end > period
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    endpoints = sorted(
        [bounds[0][0], *(bound for gap in widest_gaps for bound in gap), bounds[-1][1]]
    )
    ranges = zip(endpoints[::2], endpoints[1::2])
    predicates = (
        f"`{high_col}` >= {start - margin} AND `{low_col}` <= {end + margin}"
        for start, end in ranges
    )
    return F.expr(" OR ".join(predicates))
