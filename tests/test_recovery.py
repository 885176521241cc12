"""Test recovery from task failures and lost shuffle output, such as after executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rainfare.operators.joins import lookup_join
from rainfare.operators.ordered import OrderedRows
from rainfare.operators.sorting import sort_into_files
from rainfare.sources.text_files import write_lines
from tests.support import collect_sorted_rows, visible_files

OPERATIONS = {
    "window": lambda df: OrderedRows.by_sampling(df, "key", ["id"]).with_row_number(
        "place"
    ),
    "sort": lambda df: sort_into_files(df, "key", ["id"], files=4),
    "salted join": lambda df: lookup_join(df, df.groupBy("key").count(), ["key"]),
}


@pytest.mark.parametrize("operation", OPERATIONS)
def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, many_tasks, no_broadcast, operation
):
    df = spark.range(3000).withColumn("key", F.expr("if(id % 3 = 0, 7, id % 50)"))
    result_df = OPERATIONS[operation](df)
    original_rows = collect_sorted_rows(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert (
        len(original_rows) == 3000 and collect_sorted_rows(result_df) == original_rows
    )


def test_failed_task_attempt_output_is_discarded(spark, tmp_path):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    lines_df = spark.range(0, 120_000, 1, 3).selectExpr(
        "'all' AS file_name", "string(id) line_text"
    )
    write_lines(
        lines_df.mapInArrow(fail_at_end_of_first_attempt, lines_df.schema),
        f"{tmp_path}/out",
    )
    (output_file,) = visible_files(tmp_path / "out")
    assert output_file.read_text().split() == [str(number) for number in range(120_000)]
