"""Synthetic texts and helpers shared by the corpus operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "ÉCOLE Straße\u00a0no-break 東京 🚕🌧️ \x00 end",
    "line\r\nline\n\n\nline\n",
    "x" * 30_000,
    "again and " * 8_000,
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts`` with sequential IDs starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id bigint, text string", rows).coalesce(2)


def collect_sorted(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(sort_key).to_pylist()


def split_words(text: str | None, lower: bool = True) -> list[str]:
    text = (text or "").encode()
    return [word.decode() for word in (text.lower() if lower else text).split()]


def prose(rng: random.Random, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate random text made of pronounceable pseudowords."""
    word_ids = (str(10 + rng.randrange(vocabulary)) for _ in range(num_words))
    syllables = "ba ce di fo gu ha ke li mo nu".split()
    return re.sub(r"\d", lambda match: syllables[int(match[0])], " ".join(word_ids))


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, vocabulary: int = 5_000
) -> str:
    """Apply ``num_edits`` edits, each replacing a random word with zero, one or two new words."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(max(len(words), 1))
        words[index : index + 1] = prose(rng, rng.randrange(3), vocabulary).split()
    return " ".join(words)
