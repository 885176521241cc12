"""Count queries over the archived documents and page hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainfare.plans.counts import words
from rainfare.sources.database import ROW_ID, scratch_database
from rainfare.sources.scratch import create_work_folder, write_and_reread
from rainfare.sources.tables import load_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word, write the counts and read them back."""
    counts = words.count_words(load_table(spark, data_dir, "documents"))
    return write_and_reread(counts, f"{create_work_folder(spark)}/counts")


def word_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and standard deviation of word length."""
    return words.compute_length_stats(load_table(spark, data_dir, "documents"))
