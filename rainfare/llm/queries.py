"""Queries that run each operator on its full input table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.llm import (
    bpe,
    decontamination,
    jaccard,
    line_dedup,
    lm_scoring,
    rules,
    token_store,
)
from rainfare.llm.corpus import load_vocabulary, load_corpus_table
from rainfare.llm.html_extraction import extract_main_text
from rainfare.llm.language import LanguageModel
from rainfare.llm.quality_model import QualityModel
from rainfare.sizing import spread
from rainfare.sources.scratch import create_work_folder

_END_OF_DOCUMENT = 2


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 over three-word shingles."""
    clusters = jaccard.cluster_near_duplicates(_load_documents(spark, data_dir), 3, 0.9)
    return clusters.select("doc_id", "n_shingles", "component_id")


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each text and report which lines were removed."""
    deduplicated = line_dedup.remove_boilerplate(_load_documents(spark, data_dir))
    return deduplicated.select("doc_id", "text", "removed_lines")


def extract_page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each crawled page, removing its host's template boilerplate."""
    pages = spread(load_corpus_table(spark, data_dir, "pages"))
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on 75% of the labels and score every document."""
    docs = _load_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = QualityModel.train(
        docs, load_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 80% of the documents and label all of them at span level."""
    docs = _load_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    predictions = LanguageModel.train(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, and base and current policy decisions."""
    ledger = rules.evaluate_rules(_load_documents(spark, data_dir))
    base_metrics = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return rules.apply_policy(ledger).select(
        "doc_id",
        *base_metrics,
        (~rules.BASE_POLICY.keeps(F.col("failure_bits"))).alias("base_failed"),
        "kept",
        "policy_version",
        "failure_bits",
        *(name for name in rules.MEASURES if name not in base_metrics),
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store, read it back and checksum each document's token ids."""
    docs = load_corpus_table(spark, data_dir, "documents")
    store_dir = f"{create_work_folder(spark)}/tokens"
    vocabulary = load_vocabulary("byte_bpe_50k.json")
    token_store.write_token_store(docs, store_dir, vocabulary, _END_OF_DOCUMENT)
    stored_docs = token_store.read_token_store(spark, store_dir, as_bytes=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text with the multilingual vocabulary, decode it, and hash both results."""
    vocabulary = load_vocabulary("byte_bpe_multi_50k.tiktoken")
    return bpe.encode_texts(
        _load_documents(spark, data_dir), vocabulary, decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        F.coalesce(F.array_max("token_ends"), F.lit(0))
        .cast("long")
        .alias("n_chars_covered"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a byte-level language model on six of seven folds and score every document."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return lm_scoring.score_texts(docs, held_out=_in_fold(2, of=7))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    items = load_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _load_documents(spark, data_dir), items
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(load_corpus_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` as a string. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _digest(strings: Column) -> Column:
    return F.sha2(F.concat_ws(",", strings), 256)
