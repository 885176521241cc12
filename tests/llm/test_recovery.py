"""Tests that results are unchanged after shuffle output loss and task retries."""

import random

from pyspark import TaskContext
from pyspark.sql import functions as F

from rainfare.llm.corpus import load_vocabulary
from rainfare.llm.lm_scoring import score_texts
from rainfare.llm.token_store import _ShardWriter, read_token_store, write_token_store
from tests.llm.support import documents, prose
from tests.support import collect_sorted_rows, visible_files

TEXTS = [prose(random.Random(seed), 60) for seed in range(200)]


def test_scores_are_unchanged_after_shuffle_output_loss(spark, small_blocks):
    scores = score_texts(
        documents(spark, TEXTS).repartition(5), F.col("doc_id") % 7 == 0
    )
    expected = collect_sorted_rows(scores)
    spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().removeOutputsOnExecutor(
        spark._jvm.org.apache.spark.SparkEnv.get().executorId()
    )
    assert collect_sorted_rows(scores) == expected


def test_shard_write_is_idempotent_on_task_retry(
    spark, tmp_path, many_tasks, monkeypatch
):
    docs = documents(spark, TEXTS)
    vocabulary = load_vocabulary("byte_bpe_50k.json")
    write_token_store(docs, f"{tmp_path}/calm", vocabulary, 2)

    class FailOnceShardWriter(_ShardWriter):
        def write(self, batches):
            yield from super().write(batches)
            if (
                TaskContext.get().attemptNumber() == 0
                and TaskContext.get().partitionId() < 2
            ):
                raise OSError("lost before it could report")

    monkeypatch.setattr("rainfare.llm.token_store._ShardWriter", FailOnceShardWriter)
    write_token_store(docs, f"{tmp_path}/troubled", vocabulary, 2)
    baseline, retried = (
        read_token_store(spark, str(path)) for path in visible_files(tmp_path)
    )
    assert collect_sorted_rows(retried) == collect_sorted_rows(baseline)
