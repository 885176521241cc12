"""Row numbers, running sums and lag/lead values within groups of any size.

A plain window sends a whole group to one task. Here large groups are range-partitioned into
blocks: one window runs within each block, and a second, over a single summary row per block,
computes the values that carry over between blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rainfare.operators.ranges import sample_splits, with_range_id
from rainfare.sizing import choose_task_count

_BLOCK = "_block"
# Blocks are hash-partitioned, so the load is balanced only if there are many per task.
_BLOCKS_PER_TASK = 16
_MAX_SAMPLED_BLOCKS = 50_000
# About 45 days. The years 1 to 9999 span fewer than 81,000 such blocks.
_MINUTES_PER_BLOCK = 65_536


@dataclass(frozen=True)
class OrderedRows:
    """Grouped rows split into bounded blocks along a sort key that is unique within each group.

    ``is_cut`` is true for rows whose group spans multiple blocks, and is ``None`` if no group
    does. Those rows are read twice, so materialize them first if they are expensive to compute.
    """

    rows: DataFrame
    groups: Sequence[str]
    order: Sequence[str]
    is_cut: Column | None

    @classmethod
    def by_sampling(
        cls,
        df: DataFrame,
        group_col: str | None,
        order: Sequence[str],
        num_blocks: int | None = None,
    ) -> OrderedRows:
        """Split the groups that fill more than one of ``num_blocks`` equal sample ranges.

        ``group_col`` must not contain nulls. If it is ``None``, all rows form a single group.
        """
        if num_blocks is None:
            num_blocks = min(
                _MAX_SAMPLED_BLOCKS, 1 + _BLOCKS_PER_TASK * (choose_task_count(df) - 1)
            )
        group_cols = [group_col] if group_col else []
        splits, is_cut = sample_splits(df, [*group_cols, *order], num_blocks), F.lit(
            True
        )
        if group_col:
            split_counts = Counter(split[0] for split in splits)
            splits = [split for split in splits if split_counts[split[0]] > 1]
            is_cut = F.col(group_col).isin(
                [group for group, n in split_counts.items() if n > 1]
            )
        blocked = with_range_id(df, [*group_cols, *order], splits, _BLOCK, where=is_cut)
        return cls(blocked, group_cols, order, is_cut if splits else None)

    @classmethod
    def by_minute(cls, series: DataFrame) -> OrderedRows:
        """Split a series with unique ``minute`` values into fixed time blocks, without sampling."""
        block = F.floor(F.col("minute") / _MINUTES_PER_BLOCK)
        return cls(series.withColumn(_BLOCK, block), [], ["minute"], F.lit(True))

    def with_row_number(self, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.with_running_sums({name: F.lit(1)})

    def with_running_sums(self, values: Mapping[str, Column]) -> DataFrame:
        """Add a running sum of each value, including the current row. Values must not be null."""
        window = self._inside_block().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self.rows.withColumns(
            {name: F.sum(v).over(window) for name, v in values.items()}
        )
        if self.is_cut is not None:
            preceding_blocks = _preceding_rows(self._across_blocks())
            summaries = {name: F.sum(value) for name, value in values.items()}
            carry_exprs = {name: F.sum(name).over(preceding_blocks) for name in values}
            totals = {
                name: F.col(name) + F.coalesce(_carry_column_name(name), F.lit(0))
                for name in values
            }
            df = self._with_inherited(df, summaries, carry_exprs).withColumns(totals)
        return self._without_helpers(df, values)

    def with_neighbours(
        self,
        before: Mapping[str, Column] | None = None,
        after: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add the nearest non-null value from the group's preceding or following rows.

        For a value that is never null, such as a struct, these are ``lag`` and ``lead``.
        """
        local_exprs, summaries, carry_exprs = {}, {}, {}
        for values, descending in ((before, False), (after, True)):
            row_window = _preceding_rows(self._inside_block(descending))
            block_window = _preceding_rows(self._across_blocks(descending))
            last_by = F.min_by if descending else F.max_by
            for name, value in (values or {}).items():
                local_exprs[name] = F.last(value, ignorenulls=True).over(row_window)
                summaries[name] = last_by(
                    value, F.when(value.isNotNull(), F.struct(*self.order))
                )
                carry_exprs[name] = F.last(name, ignorenulls=True).over(block_window)
        df = self.rows.withColumns(local_exprs)
        if self.is_cut is not None:
            nearest = {
                name: F.coalesce(name, _carry_column_name(name)) for name in local_exprs
            }
            df = self._with_inherited(df, summaries, carry_exprs).withColumns(nearest)
        return self._without_helpers(df, local_exprs)

    def _with_inherited(
        self,
        df: DataFrame,
        summaries: Mapping[str, Column],
        carry_exprs: Mapping[str, Column],
    ) -> DataFrame:
        keys = [*self.groups, _BLOCK]
        carry_df = (
            self.rows.filter(self.is_cut)
            .groupBy(*keys)
            .agg(*(summary.alias(name) for name, summary in summaries.items()))
            .select(
                *keys,
                *(
                    value.alias(_carry_column_name(name))
                    for name, value in carry_exprs.items()
                ),
            )
        )
        # Safe to broadcast: both splitting strategies yield under 100,000 blocks for any row count.
        return df.join(F.broadcast(carry_df), keys, "left")

    def _without_helpers(
        self, df: DataFrame, added_cols: Mapping[str, Column]
    ) -> DataFrame:
        return df.select(
            *(name for name in self.rows.columns if name != _BLOCK), *added_cols
        )

    def _inside_block(self, descending: bool = False) -> WindowSpec:
        direction = F.desc if descending else F.asc
        return Window.partitionBy(*self.groups, _BLOCK).orderBy(
            *map(direction, self.order)
        )

    def _across_blocks(self, descending: bool = False) -> WindowSpec:
        direction = F.desc if descending else F.asc
        return Window.partitionBy(*self.groups).orderBy(direction(_BLOCK))


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _carry_column_name(name: str) -> str:
    return f"_inherited_{name}"
