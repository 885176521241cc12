"""Tests for the corpus pipeline on a synthetic corpus with one case targeting each stage."""

import random

import pyarrow.parquet as pq

import corpus_pipeline
from rainfare.llm.corpus import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    apply_random_edits,
    create_documents_df,
    prose,
)
from tests.support import arrow_table, collect_sorted_rows


def write_corpus(corpus_dir, texts, benchmark_items):
    doc_rows = [
        (doc_id, text, "xx", None, len(text or "")) for doc_id, text in enumerate(texts)
    ]
    for name, rows in {
        "documents": doc_rows,
        "benchmark": enumerate(benchmark_items),
    }.items():
        pq.write_table(arrow_table(SCHEMAS[name], rows), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(17)
    clean_text, shared_text, unique_text, benchmark_item = (
        prose(rng, n) for n in (200, 60, 40, 20)
    )
    texts = [
        clean_text,
        f"{prose(rng, 30)}\n{shared_text}",
        f"{shared_text}\n{unique_text}",
        prose(rng, 50).upper(),
        None,
        clean_text,
        apply_random_edits(rng, clean_text, 2),
        f"{prose(rng, 100)} {benchmark_item.title()}",
    ]
    rows = collect_sorted(
        corpus_pipeline.run(spark, write_corpus(tmp_path, texts, [benchmark_item]))
    )
    assert [(row["doc_id"], row["text"], row["n_chars"]) for row in rows] == [
        (doc_id, text, len(text))
        for doc_id, text in enumerate([*texts[:2], unique_text])
    ]
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["ids"]) > 0 for row in rows
    )


def test_stages_handle_edge_cases_and_preserve_extra_columns(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [], ["one"])
    extra_cols = ["row", "kept", "removed_lines", "spans"]
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, prose(random.Random(18), 12))] * 2]
    docs = create_documents_df(spark, rows).selectExpr(
        "*", *(f"'mine' AS {name}" for name in extra_cols)
    )
    for (_, stage), expected_count in zip(
        corpus_pipeline.STAGES, [2, 11, 10, 10, 11], strict=True
    ):
        result = stage(spark, docs, corpus_dir)
        assert result.dtypes[: len(docs.columns)] == docs.dtypes
        assert (
            collect_sorted_rows(result, *extra_cols)
            == [("mine",) * len(extra_cols)] * expected_count
        )
