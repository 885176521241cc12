"""Tests for the queries and the pipeline on the sample corpus and on empty tables."""

import inspect
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rainfare.llm import queries, sql
from rainfare.llm.corpus import SCHEMAS
from tests.llm.support import collect_sorted
from tests.support import (
    archive_path,
    arrow_table,
    assert_same_rows,
    collect_sorted_rows,
)

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


def sample(table_name):
    return pq.read_table(f"{archive_path('sf0.01')}/{table_name}.parquet")


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_components, sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.quality_ledger, sql.BASE_QUALITY_MEASURES),
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, query, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, sample(name))
        expected = connection.sql(statement)
        result = collect_sorted_rows(
            query(spark, archive_path("sf0.01")), *expected.columns
        )
        assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize(
    "query, guess, source, truth, fold, folds",
    [
        (queries.quality_scores, "predicted", "labels", "quality", 2, 4),
        (queries.document_languages, "lang_pred", "documents", "lang", 0, 5),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, query, guess, source, truth, fold, folds
):
    labels = {row["doc_id"]: row[truth] for row in sample(source).to_pylist()}
    rows = collect_sorted(query(spark, archive_path("sf0.01")))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % folds == fold)
    test_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        sum(row[guess] == labels[row["doc_id"]] for row in test_rows)
        >= 0.95 * len(test_rows)
        > 50
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        pq.write_table(arrow_table(schema, []), tmp_path / f"{name}.parquet")

    def run_query(query):
        return query(spark.newSession(), str(tmp_path)).collect()

    with ThreadPoolExecutor(6) as pool:
        assert list(pool.map(run_query, [corpus_pipeline.run, *QUERIES])) == [[]] * 11
