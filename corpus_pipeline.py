"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output and the corpus directory. All stages
except the last preserve the input schema. The first stage drops null and blank texts; see each
operator's module for how it handles null ids, duplicate rows and other edge cases.

``spark-submit corpus_pipeline.py build CORPUS FOLDER`` runs the stages as a resumable job.
"""

from __future__ import annotations

import json
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.commands import CommandLine
from rainfare.llm import bpe, decontamination, jaccard, line_dedup, rules
from rainfare.llm.corpus import load_vocabulary, load_corpus_table
from rainfare.llm.resuming import run_stages
from rainfare.llm.tasks import stored, valid_text
from rainfare.sizing import spread


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy."""
    return rules.filter_by_policy(spread(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen line sequences, and drop documents that this leaves without words.

    ``n_chars`` is recomputed for modified texts.
    """
    rows = spread(docs).select(
        F.struct("*").withField("text", F.lit("")).alias("row"), "text"
    )
    cleaned = line_dedup.remove_boilerplate(
        rows.withColumn("doc_id", F.col("row.doc_id"))
    )
    is_modified = F.size("removed_lines") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", length)
    has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return (
        cleaned.filter(~is_modified | has_words)
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return jaccard.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    benchmark = load_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(spread(docs), benchmark)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ``ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text)."""
    vocabulary = load_vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode_texts(spread(docs), vocabulary, offsets=False, decode=True)
    checks = {
        "n_tokens": F.size("ids").cast("long"),
        "round_trips": F.col("decoded_text") == valid_text(),
    }
    return encoded.withColumns(checks).drop("decoded_bytes", "decoded_text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing the output of each."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def build(spark: SparkSession, corpus: str, folder: str) -> None:
    """Run or resume the pipeline, writing each stage's table to the folder and printing stats."""
    for stage_result in run_stages(spark, STAGES, corpus, folder):
        print(json.dumps(stage_result._asdict()), flush=True)


if __name__ == "__main__":
    command_line = CommandLine("corpus_pipeline.py")
    command_line.command(build)
    sys.exit(command_line.main())
