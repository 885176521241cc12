"""CLI for running the corpus operators as jobs on Parquet tables, with one function per command."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.commands import CommandLine
from rainfare.llm import (
    bpe,
    decontamination,
    jaccard,
    line_dedup,
    lm_scoring,
    rules,
    token_store,
)
from rainfare.llm.html_extraction import MIN_PAGES, extract_main_text
from rainfare.llm.language import LanguageModel
from rainfare.llm.quality_model import QualityModel
from rainfare.sizing import spread

_COMMAND_LINE = CommandLine("rainfare.llm", {"policy": list(rules.POLICIES)})
command = _COMMAND_LINE.command
main = _COMMAND_LINE.main


@command
def extract(
    spark: SparkSession, pages: str, output: str, *, min_pages: int = MIN_PAGES
) -> None:
    """Extract the article text from crawled pages and drop the html column."""
    extract_main_text(_read(spark, pages), min_pages).drop("html").write.parquet(output)


@command
def identify_languages(spark: SparkSession, documents: str, output: str) -> None:
    """Train a language classifier on the documents that have a lang, and label all documents."""
    docs = _read(spark, documents)
    LanguageModel.train(docs).identify(docs).write.parquet(output)


@command
def score_quality(
    spark: SparkSession, documents: str, labels: str, output: str
) -> None:
    """Train a quality model on the labelled documents, and score all documents."""
    docs = _read(spark, documents)
    QualityModel.train(docs, spark.read.parquet(labels)).score(docs).write.parquet(
        output
    )


@command
def score_fluency(
    spark: SparkSession, documents: str, output: str, *, held_out: str = "false"
) -> None:
    """Score all texts with a byte-level model trained on rows not held out by the SQL condition."""
    docs = spark.read.parquet(documents)
    lm_scoring.score_texts(docs, held_out=F.expr(held_out)).write.parquet(output)


@command
def measure(spark: SparkSession, documents: str, ledger: str) -> None:
    """Write each document's metrics and failed rules, without its text."""
    rules.evaluate_rules(_read(spark, documents)).drop("text").write.parquet(ledger)


@command
def ablate(
    spark: SparkSession, ledger: str, *, policy: int = rules.CURRENT_POLICY.version
) -> None:
    """Show what removing each rule from a policy version would recover, using saved results."""
    report = rules.ablate(spark.read.parquet(ledger), rules.POLICIES[policy])
    report.orderBy(F.desc("n_regained"), "rule").show(len(rules.RULES), truncate=False)


@command
def dedup_lines(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    min_lines: int = line_dedup.MIN_LINES,
    min_words: int = line_dedup.MIN_WORDS,
    min_documents: int = line_dedup.MIN_DOCUMENTS,
) -> None:
    """Remove runs of lines that already appeared earlier in the corpus."""
    docs = _read(spark, documents)
    line_dedup.remove_repeated_runs(
        docs, min_lines, min_words, min_documents
    ).write.parquet(output)


@command
def dedup_documents(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    shingle_words: int = jaccard.SHINGLE_WORDS,
    similarity: float = jaccard.SIMILARITY,
) -> None:
    """Keep the first document of each group of near duplicates."""
    docs = spark.read.parquet(documents)
    jaccard.drop_near_duplicates(docs, shingle_words, similarity).write.parquet(output)


@command
def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    *,
    fields: str = "text",
) -> None:
    """Drop documents contaminated by the given benchmark columns, such as "question,answer"."""
    docs = _read(spark, documents)
    items = spark.read.parquet(benchmark)
    decontamination.drop_contaminated(docs, items, fields.split(",")).write.parquet(
        output
    )


@command
def encode(spark: SparkSession, documents: str, vocabulary: str, output: str) -> None:
    """Add each text's token ids and their offsets."""
    tokenizer = bpe.Vocabulary.load(vocabulary)
    bpe.encode_texts(_read(spark, documents), tokenizer).write.parquet(output)


@command
def store_tokens(
    spark: SparkSession, documents: str, vocabulary: str, folder: str, end_id: int
) -> None:
    """Write the corpus as shards of token ids, with end_id after every document."""
    tokenizer = bpe.Vocabulary.load(vocabulary)
    token_store.write_token_store(
        spark.read.parquet(documents), folder, tokenizer, end_id
    )


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spread(spark.read.parquet(path))
