"""As-of joins and range aggregations over a time series.

A series has at most one row per ``minute`` (minutes since 1970). Every lookup is an equi-join
on a time bin, so each fact matches a bounded number of rows and facts are never sorted by time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainfare.operators.intervals import split_into_blocks
from rainfare.operators.joins import lookup_join
from rainfare.operators.ordered import OrderedRows
from rainfare.sources.scratch import materialize, materialize_for_size_estimate

_BIN_MINUTES = 60
# Top-level rollup blocks cover 2 ** 20 minutes, about two years.
_TOP_LEVEL = 20


def join_as_of(facts: DataFrame, series: DataFrame, max_age: int) -> DataFrame:
    """Add ``latest``: the last series row at or before each fact, up to ``max_age`` minutes old."""
    minute = F.col("minute")
    validity_ranges = series.select(
        F.struct(*series.columns).alias("latest"),
        minute.alias("start"),
        (minute + max_age + 1).alias("end"),
    )
    next_start = F.lead("start").over(
        Window.partitionBy("block").orderBy("latest.minute")
    )
    segments = split_into_blocks(validity_ranges, _BIN_MINUTES).withColumn(
        "end", F.least("end", next_start)
    )
    return _join_binned(facts, segments.filter(F.col("end") > F.col("start")))


def join_surrounding(facts: DataFrame, series: DataFrame) -> DataFrame:
    """Add the previous and next series rows to each fact, with no limit on their distance.

    ``latest`` is the last row at or before the fact's ``minute`` and ``upcoming`` the first one
    after it. Only bins that contain a fact are filled, so long gaps add no cost.
    """
    minute = F.col("minute")
    block = F.floor(minute / _BIN_MINUTES)
    bin_starts = (
        facts.select((block * _BIN_MINUTES).alias("minute")).dropna().distinct()
    )
    points = (
        series.select("minute", F.struct(*series.columns).alias("own"))
        .unionByName(bin_starts, allowMissingColumns=True)
        .groupBy("minute")
        .agg(F.first("own", ignorenulls=True).alias("own"))
    )
    series_row = F.col("own")
    filled = OrderedRows.by_minute(materialize(points)).with_neighbours(
        before={"earlier": series_row}, after={"upcoming": series_row}
    )
    segments = filled.select(
        block.alias("block"),
        minute.alias("start"),
        F.least("upcoming.minute", (block + 1) * _BIN_MINUTES).alias("end"),
        F.coalesce(series_row, "earlier").alias("latest"),
        "upcoming",
    )
    return _join_binned(facts, segments)


def _join_binned(facts: DataFrame, segments: DataFrame) -> DataFrame:
    """Left join each fact to the segment in its bin whose ``[start, end)`` contains its minute."""
    minute = F.col("minute")
    in_range = (minute >= F.col("start")) & (minute < F.col("end"))
    binned = facts.withColumn("block", F.floor(minute / _BIN_MINUTES))
    return lookup_join(binned, segments, ["block"], where=in_range).drop(
        "block", "start", "end"
    )


def aggregate_over_spans(
    spans: DataFrame,
    id_col: str,
    series: DataFrame,
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Aggregate the series over the minutes ``[start, end)`` of each span, which must be non-empty.

    ``agg_funcs`` maps series columns to ``F.sum``, ``F.min`` or ``F.max``; a span with no matching
    rows gets nulls. A span that ends in the bin where it starts, or in the next, looks up those
    two bins' rows as one array and is not shuffled. For longer spans the series is rolled up into
    aligned blocks of 1, 2, 4... minutes, of which a span uses at most two per level.
    """
    series = materialize_for_size_estimate(series)
    block = F.floor(F.col("minute") / _BIN_MINUTES)
    bin_lookup = (
        series.withColumn("block", F.explode(F.array(block - 1, block)))
        .groupBy("block")
        .agg(
            F.array_sort(F.collect_list(F.struct("minute", *agg_funcs))).alias("nearby")
        )
    )
    binned = spans.withColumn("block", F.floor(F.col("start") / _BIN_MINUTES))
    is_short = F.col("end") <= (F.col("block") + 2) * _BIN_MINUTES
    span_rows = F.filter(
        "nearby", lambda row: row["minute"].between(F.col("start"), F.col("end") - 1)
    )
    short_spans = lookup_join(
        binned.filter(is_short), bin_lookup, ["block"]
    ).withColumn("nearby", span_rows)
    long_span_aggs = _aggregate_from_rollups(
        binned.filter(~is_short), id_col, series, agg_funcs
    )

    def aggregate_array(name: str, agg_func: Callable[[str], Column]) -> Column:
        values = F.array_compact(F.col("nearby")[name])
        dtype = long_span_aggs.schema[name].dataType
        total = F.aggregate(
            values, F.lit(0).cast(dtype), lambda acc, value: acc + value
        )
        total_or_null = F.when(F.size(values) > 0, total)
        array_aggs = {
            F.sum: total_or_null,
            F.min: F.array_min(values),
            F.max: F.array_max(values),
        }
        return array_aggs[agg_func].alias(name)

    return long_span_aggs.union(
        short_spans.select(id_col, *map(aggregate_array, agg_funcs, agg_funcs.values()))
    )


def _aggregate_from_rollups(
    spans: DataFrame,
    id_col: str,
    series: DataFrame,
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    aggregates = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    rollups = (
        series.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(_TOP_LEVEL))))
        .groupBy("level", F.expr("shiftright(minute, level)").alias("block"))
        .agg(*aggregates)
    )
    partial_aggs = lookup_join(
        _split_into_aligned_blocks(spans, id_col),
        materialize(rollups),
        ["level", "block"],
    )
    return partial_aggs.groupBy(id_col).agg(*aggregates)


def _split_into_aligned_blocks(spans: DataFrame, id_col: str) -> DataFrame:
    """Decompose each span into maximal aligned power-of-two blocks (dyadic intervals)."""
    max_level = F.least(
        F.floor(F.log2(F.col("end") - F.col("start") + 0.5)), F.lit(_TOP_LEVEL)
    )
    levels = spans.withColumn(
        "level", F.explode(F.sequence(F.lit(0), max_level.cast("int")))
    )
    first, last = F.col("first"), F.col("last")
    block_ranges = levels.select(
        id_col,
        "level",
        F.expr("shiftright(start - 1, level) + 1").alias("first"),
        F.expr("shiftright(end, level) - 1").alias("last"),
    ).filter(first <= last)
    # Only a span's first and last blocks can lack the sibling needed to merge into a parent block.
    unpaired = F.array(F.when(first % 2 != 0, first), F.when(last % 2 == 0, last))
    blocks = F.when(F.col("level") == _TOP_LEVEL, F.sequence(first, last)).otherwise(
        unpaired
    )
    return block_ranges.select(
        id_col, "level", F.explode(blocks).alias("block")
    ).dropna(subset="block")
