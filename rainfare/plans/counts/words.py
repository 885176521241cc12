"""Word statistics over a ``text`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.functions.text import words
from rainfare.sizing import spread


def _occurrences(documents: DataFrame, *keep_cols: str) -> DataFrame:
    texts = spread(documents.select(*keep_cols, "text"))
    return texts.select(*keep_cols, F.explode(words("text")).alias("word"))


def count_words(documents: DataFrame, *group_cols: str) -> DataFrame:
    """Count the occurrences of each ``word`` as ``n``, optionally grouped by ``group_cols``."""
    return (
        _occurrences(documents, *group_cols)
        .groupBy(*group_cols, "word")
        .agg(F.count("*").alias("n"))
    )


def compute_length_stats(documents: DataFrame) -> DataFrame:
    """Return one row with the word count and the mean, exact median and stddev of word length.

    Only a histogram of the lengths is shuffled. Its moments are summed as exact integers to avoid
    catastrophic cancellation in the variance.
    """
    histogram = (
        _occurrences(documents).groupBy(F.length("word").alias("length")).count()
    )
    length = F.col("length")
    count = F.col("count").cast("decimal(38,0)")
    n = F.sum(count)
    sum_lengths = F.sum(count * length)
    sum_squares = F.sum(count * length * length)
    return histogram.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_words"),
        (sum_lengths.cast("double") / n).alias("mean_length"),
        F.percentile(length, 0.5, F.col("count")).alias("median_length"),
        (F.sqrt(n * sum_squares - sum_lengths * sum_lengths) / n).alias(
            "stddev_length"
        ),
    )
