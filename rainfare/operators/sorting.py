"""Range-partition and sort rows into globally ordered output files."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rainfare.functions.literals import array_literal
from rainfare.operators.ranges import Sampler, Split, sample_splits, with_range_id
from rainfare.sizing import choose_task_count
from rainfare.sources.task_io import part_name

_TASK = "_task"
# Sampled keys per task. Oversampling gives a size estimate for the group at each split point.
_CANDIDATE_SPLITS_PER_TASK = 4


def partition_by_splits(
    rows: DataFrame, keys: Sequence[str], splits: Sequence[Split]
) -> DataFrame:
    """Repartition into one partition per key range defined by ``splits``, in range order."""
    return (
        with_range_id(rows, keys, splits, _TASK)
        .repartitionById(len(splits) + 1, _TASK)
        .drop(_TASK)
    )


def sort_into_files(
    rows: DataFrame,
    group: str,
    order: Sequence[str],
    files: int,
    *,
    tasks: int | None = None,
    draw: Sampler | None = None,
    place: str | None = None,
) -> DataFrame:
    """Sort by ``group`` and ``order`` and add a ``file_name`` column for ``write_named_files``.

    File names follow the sort order, and a group never spans two files. Fewer than ``files`` are
    produced if one group holds several files' worth of rows. Parallelism is independent of the
    file count: a skewed group is split across tasks in proportion to its size, provided ``order``
    distinguishes its rows. If ``place`` is set, a column of that name holds the 1-based row number
    within each group, computed without shuffling the rows again.
    """
    if files < 1:
        raise ValueError(f"a sort needs at least one file, not {files}")
    keys = [group, *order]
    tasks_per_file = math.ceil((tasks or choose_task_count(rows)) / files)
    candidates = sample_splits(
        rows, keys, files * tasks_per_file * _CANDIDATE_SPLITS_PER_TASK, draw=draw
    )
    return _sort_by_task(
        rows, keys, *_align_splits_with_groups(candidates, tasks_per_file), place
    )


def sort_at_cuts(
    rows: DataFrame,
    group: str,
    order: Sequence[str],
    cuts: Sequence,
    *,
    tasks: int | None = None,
    draw: Sampler | None = None,
) -> DataFrame:
    """Sort like :func:`sort_into_files`, using ``cuts`` as explicit file boundaries.

    A row's file index is the number of ``cuts`` less than or equal to its group value. Keys must
    be non-null. A file larger than the target partition size is still sorted by several tasks;
    every other file is written whole by a single task.
    """
    keys = [group, *order]
    candidates_by_file = defaultdict(list)
    for split in sample_splits(
        rows,
        keys,
        (tasks or choose_task_count(rows)) * _CANDIDATE_SPLITS_PER_TASK,
        draw=draw,
    ):
        candidates_by_file[bisect_right(cuts, split[0])].append(split)
    splits, file_index_by_task = [], [0]
    for file_index in range(len(cuts) + 1):
        file_splits = (
            [(cuts[file_index - 1], *[None] * len(order))] if file_index else []
        )
        file_splits += candidates_by_file[file_index][
            _CANDIDATE_SPLITS_PER_TASK:-1:_CANDIDATE_SPLITS_PER_TASK
        ]
        splits += file_splits
        file_index_by_task += [file_index] * len(file_splits)
    return _sort_by_task(rows, keys, splits, file_index_by_task)


def _sort_by_task(
    rows: DataFrame,
    keys: Sequence[str],
    splits: Sequence[Split],
    file_index_by_task: Sequence[int],
    place: str | None = None,
) -> DataFrame:
    file_names = array_literal(
        [part_name(index) for index in file_index_by_task], "array<string>"
    )
    if place:
        sorted_df = _sort_with_row_numbers(rows, keys, splits, place)
    else:
        sorted_df = partition_by_splits(rows, keys, splits).sortWithinPartitions(*keys)
    return sorted_df.withColumn("file_name", F.get(file_names, F.spark_partition_id()))


def _sort_with_row_numbers(
    rows: DataFrame, keys: Sequence[str], splits: Sequence[Split], place: str
) -> DataFrame:
    """Sort the rows and add the row number within each group as column ``place``.

    Row numbers are computed per partition. For a group that spans partitions, they are offset by
    its row count in the preceding ones, precomputed by :func:`_count_rows_before_splits`.
    """
    (group, *order), task_id = keys, F.col(_TASK)
    ranged_df = with_range_id(rows, keys, splits, _TASK)
    split_groups = [split[0] for split in splits]
    split_groups_array = array_literal(
        split_groups, ArrayType(rows.schema[group].dataType)
    )
    tail_counts = _count_rows_before_splits(rows, keys, splits)
    running_counts = defaultdict(int)
    offsets = [0]
    for index, value in enumerate(split_groups):
        running_counts[value] += tail_counts.get(index, 0)
        offsets.append(running_counts[value])

    continues_group = F.get(split_groups_array, task_id - 1).eqNullSafe(F.col(group))
    offset = F.when(
        continues_group, F.get(array_literal(offsets, "array<long>"), task_id)
    ).otherwise(0)
    local_row_number = F.row_number().over(
        Window.partitionBy(task_id, group).orderBy(*order)
    )
    numbered_df = ranged_df.repartitionById(len(splits) + 1, task_id).withColumn(
        place, local_row_number + offset
    )
    return numbered_df.sortWithinPartitions(task_id, *keys).drop(_TASK)


def _count_rows_before_splits(
    rows: DataFrame, keys: Sequence[str], splits: Sequence[Split]
) -> dict[int, int]:
    """Count, per task, the rows of the group that continues into the next task.

    Range IDs are computed only for groups that span tasks. A split with all-null order values lies
    on a group boundary and divides no group; if that holds for every split, the scan is skipped.
    """
    spanning_groups = {
        value for value, *order in splits if any(part is not None for part in order)
    }
    if not spanning_groups:
        return {}
    group = F.col(keys[0])
    array_type = ArrayType(rows.schema[keys[0]].dataType)
    spans_tasks = group.isin(
        [array_literal([value], array_type)[0] for value in spanning_groups - {None}]
    )
    if None in spanning_groups:
        spans_tasks |= group.isNull()
    ranged_df = with_range_id(rows.filter(spans_tasks), keys, splits, _TASK)
    last_group = F.get(array_literal([split[0] for split in splits], array_type), _TASK)
    return dict(
        ranged_df.groupBy(_TASK).agg(F.count_if(group.eqNullSafe(last_group))).collect()
    )


def _align_splits_with_groups(
    candidates: Sequence[Split], tasks_per_file: int
) -> tuple[list[Split], list[int]]:
    """Return splits that start every file on a group boundary, and each range's file index."""
    splits, file_index_by_task = [], [0]
    for group, indexed_splits in groupby(
        enumerate(candidates, start=1), key=lambda item: item[1][0]
    ):
        group_candidates = dict(indexed_splits)
        group_splits = [
            split
            for i, split in group_candidates.items()
            if i % _CANDIDATE_SPLITS_PER_TASK == 0
        ]
        has_file_boundary = any(
            i % (_CANDIDATE_SPLITS_PER_TASK * tasks_per_file) == 0
            for i in group_candidates
        )
        # The first sampled group may have no rows before it, so starting a new file there
        # could leave the first file empty.
        starts_file = has_file_boundary and 1 not in group_candidates
        if starts_file:
            group_start = (group, *[None] * (len(group_splits[0]) - 1))
            group_splits = (
                [group_start, *group_splits]
                if len(group_candidates) > 1
                else [group_start]
            )
        splits += group_splits
        file_index_by_task += [file_index_by_task[-1] + starts_file] * len(group_splits)
    return splits, file_index_by_task
