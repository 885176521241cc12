"""Tests on a skewed synthetic corpus dominated by exact duplicates of one row, including its ID."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rainfare.llm import blocks, jaccard, line_dedup, token_store
from rainfare.llm.corpus import load_vocabulary
from rainfare.llm.lm_scoring import score_texts
from rainfare.llm.tasks import stored
from rainfare.llm.texts import ROW_BYTES
from tests.llm.support import documents, create_documents_df, prose
from tests.support import assert_same_rows, collect_sorted_rows

RNG = random.Random(23)
TEXTS = ["\n".join(prose(RNG, 8) for _ in range(4)) for _ in range(50)]
NUM_COPIES = 401
ROWS = [*enumerate(TEXTS), *[(None, TEXTS[7])] * NUM_COPIES]


@pytest.fixture
def docs(spark, small_blocks):
    return create_documents_df(spark, ROWS)


def test_duplicates_are_distributed_across_blocks(docs):
    block_rows = blocks.DocumentBlocks.of(docs).rows
    assert Counter(
        collect_sorted_rows(block_rows, "document.doc_id", "text")
    ) == Counter(ROWS)
    block_sizes = block_rows.groupBy("block").agg(F.sum(F.length("text") + ROW_BYTES))
    assert (
        max(size for _, size in collect_sorted_rows(block_sizes))
        < 1.5 * blocks.BLOCK_BYTES
    )


def test_duplicates_share_component_with_original(docs):
    clusters = jaccard.cluster_near_duplicates(docs).filter("component_size > 1")
    result = collect_sorted_rows(
        clusters, "doc_id", "component_id", "component_size", "is_first"
    )
    assert result == [(None, 7, NUM_COPIES + 1, False)] * NUM_COPIES + [
        (7, 7, NUM_COPIES + 1, True)
    ]


def test_duplicates_score_same_as_rows_with_unique_ids(spark, docs):
    unique_id_docs = documents(spark, [text for _, text in ROWS])
    assert_same_rows(
        *(
            collect_sorted_rows(score_texts(df).drop("doc_id"))
            for df in (docs, unique_id_docs)
        )
    )


def test_duplicates_do_not_cause_row_explosion_in_line_dedup(docs, monkeypatch):
    stored_dfs = []

    def stored_spy(df):
        stored_dfs.append(stored(df))
        return stored_dfs[-1]

    monkeypatch.setattr(line_dedup, "stored", stored_spy)
    cleaned = collect_sorted_rows(
        line_dedup.remove_repeated_runs(docs), "doc_id", "text"
    )
    assert cleaned == [*[(None, "")] * NUM_COPIES, *enumerate(TEXTS)]
    assert max(df.count() for df in stored_dfs) <= len(ROWS)


def test_duplicates_are_distributed_across_token_shards(
    spark, docs, many_tasks, tmp_path
):
    store_dir = f"{tmp_path}/tokens"
    token_store.write_token_store(
        docs, store_dir, load_vocabulary("byte_bpe_50k.json"), 2
    )
    assert max(
        collect_sorted_rows(token_store.read_manifest(spark, store_dir), "n_docs")
    ) < (NUM_COPIES / 3,)
    written = collect_sorted_rows(
        token_store.read_token_store(spark, store_dir), "start", "doc_id", "ids"
    )
    assert [doc_id for _, doc_id, _ in written] == [doc_id for doc_id, _ in ROWS]
    assert all(token_ids == written[7][2] for _, _, token_ids in written[len(TEXTS) :])
