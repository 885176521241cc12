"""Exact statistics that pre-aggregate within each partition before shuffling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, sums: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's row count ``n``, exact ``median`` of ``value_col`` and column sums.

    Intended for non-null integer measures such as seconds: rows are first counted per value, and
    only that histogram is sorted. Each column in ``sums`` is summed as ``sum_<column>``.
    """
    sum_aliases = [f"sum_{name}" for name in sums]
    histogram = df.groupBy(*group_cols, value_col).agg(
        F.count("*").alias("n"),
        *(F.sum(name).alias(alias) for name, alias in zip(sums, sum_aliases)),
    )
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    frame_start = Window.unboundedPreceding
    frame_end = Window.unboundedFollowing
    cumulative_df = histogram.withColumns(
        {
            "_through": F.sum("n").over(
                window.rowsBetween(frame_start, Window.currentRow)
            ),
            "_all": F.sum("n").over(window.rowsBetween(frame_start, frame_end)),
        }
    )
    midpoint_offset = 2 * F.col("_through") - F.col("_all")
    measure = F.col(value_col).cast("double")
    lower = F.min(F.when(midpoint_offset >= 0, measure))
    upper = F.min(F.when(midpoint_offset > 0, measure))
    return cumulative_df.groupBy(*group_cols).agg(
        ((lower + upper) / 2).alias("median"),
        *(F.sum(name).alias(name) for name in ("n", *sum_aliases)),
    )


def pearson(x: str, y: str) -> Column:
    """Aggregate two non-null columns to their Pearson correlation, or null if either is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
