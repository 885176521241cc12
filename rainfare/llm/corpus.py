"""Loaders for corpus tables, stored as ``<data_dir>/<name>.parquet``, and vocabulary files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rainfare.llm.bpe import Vocabulary
from rainfare.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_vocabulary(name: str, tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary file ``name`` from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds the vocabulary files"
        )
    return Vocabulary.load(os.path.join(tokenizer_dir, name))
