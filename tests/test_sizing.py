"""Test task count selection and input repartitioning."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rainfare.sizing import (
    get_plan_size_bytes,
    spread,
    choose_task_count,
    choose_task_count_for_size,
)
from rainfare.sources.tables import load_table
from tests.support import archive_path

GIB = 1024**3


@pytest.mark.parametrize(
    ("size", "tasks"), [(0, 1), (GIB, 8), (100 * GIB, 401), (100_000 * GIB, 400_001)]
)
def test_task_count_keeps_task_size_within_bounds(spark, size, tasks):
    assert choose_task_count_for_size(spark, size) == tasks


def test_task_count_ignores_inflated_join_size_estimate(spark):
    joined_df = spark.range(1_000_000).join(spark.range(1_000_000), "id")
    assert get_plan_size_bytes(joined_df) > 1000 * GIB
    assert choose_task_count(joined_df) == 8


def test_only_small_inputs_are_repartitioned_for_parallelism(spark, many_tasks):
    small_df = load_table(spark, archive_path("sf0.001"), "task_log")
    large_df = spark.range(10**12)
    assert spread(small_df).rdd.getNumPartitions() == min(
        8, spark.sparkContext.defaultParallelism
    )
    assert spread(large_df) is large_df


@pytest.mark.parametrize(("group_rows", "shuffled"), [(30_000, True), (1000, False)])
def test_large_file_is_repartitioned_only_with_few_row_groups(
    spark, tmp_path, group_rows, shuffled
):
    path, rng = f"{tmp_path}/a b.parquet", Random(1)
    pq.write_table(
        pa.table({"x": [rng.randbytes(700) for _ in range(30_000)]}), path, group_rows
    )
    df = spark.read.parquet(path)
    assert (spread(df) is not df) == (
        shuffled and spark.sparkContext.defaultParallelism > 1
    )
