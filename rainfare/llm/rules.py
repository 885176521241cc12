"""Heuristic quality rules, evaluated once per text and recorded in a ledger for later filtering.

The ledger holds each document's metrics and a bitmask of the rules it fails. Policies and their
ablations decide from that bitmask alone, so trying another policy never rescans the text.

Words are split on ASCII whitespace and lines on line feeds. A null text has no words. Each row is
evaluated on its text alone, so ids may be null or duplicated. Other columns pass through unless
their names collide with an added column.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.llm.arrays import (
    mix64,
    bounds_to_group_ids,
    concat_ranges,
    is_run_start,
    group_sums,
    window_hashes,
)
from rainfare.llm.tasks import Columns, with_derived_columns
from rainfare.llm.texts import Lines, Texts, byte_class, is_continuation_byte

MEASURES = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_lines": "lines with a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_repeat_words": "words in a five-word window that the text has twice or more",
    "n_top_word": "occurrences of the commonest word",
    "n_letterless_words": "words without a letter",
    "n_shouted_words": "words in capitals",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
    "n_blocked_words": "words on the block list",
}

# Failure conditions in bit order. Append new rules at the end to keep stored ledgers valid.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "few_real_words": "100 * n_letterless_words > 30 * n_words",
    "shouting": "100 * n_shouted_words > 50 * n_words",
    "one_word_dominates": "100 * n_top_word > 30 * n_words",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "many_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "abusive": "200 * n_blocked_words > n_words",
}

# Default blocklist of common English insults.
BLOCKED_WORDS = (
    "asshole bastard bitch clown cretin dimwit disgusting dumb dumbass halfwit idiot idiots "
    "imbecile jerk loser losers moron morons pathetic scum scumbag stupid trash worthless"
).split()

_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_REPEAT_WORDS = 5


def rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """Reject documents that fail any ``fatal`` rule or more than ``tolerated`` warning rules."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, bits: Column) -> Column:
        """Return a boolean column that is true where the failure bits pass this policy."""
        n_warnings = F.bit_count(bits.bitwiseAND(rule_mask(self.warnings)))
        return (bits.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            n_warnings <= self.tolerated
        )


BASE_POLICY = Policy(1, fatal=("too_few_words", "repeated_passages"))
PROSE_POLICY = Policy(
    2,
    fatal=(*BASE_POLICY.fatal, "many_symbols", "few_real_words", "shouting"),
    warnings=(
        "repeated_lines",
        "odd_word_length",
        "one_word_dominates",
        "mostly_bullets",
        "many_ellipses",
    ),
)
CIVIL_PROSE_POLICY = Policy(3, (*PROSE_POLICY.fatal, "abusive"), PROSE_POLICY.warnings)
POLICIES = {
    policy.version: policy for policy in (BASE_POLICY, PROSE_POLICY, CIVIL_PROSE_POLICY)
}
CURRENT_POLICY = CIVIL_PROSE_POLICY


def evaluate_rules(
    docs: DataFrame, blocked_words: Sequence[str] = BLOCKED_WORDS
) -> DataFrame:
    """Add the ``MEASURES`` columns and ``failure_bits``, a bitmask of the failed ``RULES``."""
    schema = ", ".join(f"{name} long" for name in MEASURES)
    metrics = with_derived_columns(
        docs, partial(_compute_measures, blocked_words=list(blocked_words)), schema
    )
    failure_flags = (F.expr(condition).cast("long") for condition in RULES.values())
    bits = [F.shiftleft(flag, bit) for bit, flag in enumerate(failure_flags)]
    return metrics.withColumn("failure_bits", reduce(lambda a, b: a.bitwiseOR(b), bits))


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it."""
    passes_policy = policy.keeps(F.col("failure_bits"))
    return ledger.withColumns(
        {"kept": passes_policy, "policy_version": F.lit(policy.version)}
    )


def filter_by_policy(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows of ``docs`` that pass ``policy``, unmodified."""
    ledger = evaluate_rules(docs.select(F.struct("*").alias("row"), "text"))
    return apply_policy(ledger, policy).filter("kept").select("row.*")


def ablate(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Count each rule's failures and the documents and words recovered if ``policy`` dropped it.

    The ledger is first aggregated to one row per combination of failures. An empty ledger returns
    no rows.
    """
    failure_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    masks = F.create_map(
        *(F.lit(value) for rule in RULES for value in (rule, rule_mask([rule])))
    )
    bits = F.col("failure_bits")
    mask = F.col("mask").cast("long")
    is_recovered = policy.keeps(bits.bitwiseAND(F.bitwise_not(mask))) & ~policy.keeps(
        bits
    )

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    return (
        failure_counts.select("*", F.explode(masks).alias("rule", "mask"))
        .groupBy("rule")
        .agg(
            sum_if("docs", bits.bitwiseAND(mask) != 0).alias("n_failed"),
            sum_if("docs", bits == mask).alias("n_failed_alone"),
            sum_if("docs", is_recovered).alias("n_regained"),
            sum_if("words", is_recovered).alias("words_regained"),
        )
    )


def _compute_measures(column: pa.Array, blocked_words: list[str]) -> Columns:
    texts = Texts.of(column)
    words = texts.words()
    lines, (codes, vocabulary) = words.lines(), words.coded()
    first_words = codes[lines.word_bounds[:-1]]
    last_words = codes[lines.word_bounds[1:] - 1]
    normalised = pc.utf8_lower(pc.ascii_trim(vocabulary, string.punctuation))

    def match_vocab(pattern: str) -> np.ndarray:
        return np.asarray(pc.match_substring_regex(vocabulary, pattern))

    is_all_caps = np.asarray(pc.utf8_is_upper(vocabulary)) & (
        np.asarray(pc.utf8_length(normalised)) > 1
    )
    is_blocked = np.asarray(
        pc.is_in(normalised, pa.array(blocked_words, normalised.type))
    )
    word_bytes = group_sums(words.ends - words.starts, words.bounds)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - texts.count(is_continuation_byte(texts.data)),
        "n_symbols": texts.count(texts.matches(_SYMBOLS)),
        "n_lines": np.diff(lines.bounds),
        "n_dup_lines": _count_repeated_lines(texts, lines),
        "n_repeat_words": _count_repeated_words(codes, words.bounds),
        "n_top_word": _top_counts(codes, words.bounds),
        "n_letterless_words": group_sums(~match_vocab(r"\pL")[codes], words.bounds),
        "n_shouted_words": group_sums(is_all_caps[codes], words.bounds),
        "n_bullet_lines": group_sums(
            match_vocab("^([-*]$|[•‣◦▪])")[first_words], lines.bounds
        ),
        "n_ellipsis_lines": group_sums(
            match_vocab(r"(\.\.\.|…)$")[last_words], lines.bounds
        ),
        "n_blocked_words": group_sums(is_blocked[codes], words.bounds),
    }


def _count_repeated_lines(texts: Texts, lines: Lines) -> list[int]:
    spans = zip(lines.starts.tolist(), lines.ends.tolist())
    contents = [texts.content[start:end] for start, end in spans]
    return [
        stop - start - len(set(contents[start:stop]))
        for start, stop in pairwise(lines.bounds)
    ]


def _count_repeated_words(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count words in repeated n-grams, compared by a 64-bit hash that includes the text index."""
    starts = concat_ranges(
        bounds[:-1], np.maximum(np.diff(bounds) - _REPEAT_WORDS + 1, 0)
    )
    hashes = window_hashes(
        mix64(bounds_to_group_ids(bounds) << 32 | codes), _REPEAT_WORDS
    )[starts]
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(~is_run_start(hashes[order]))
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices - 1, duplicate_indices])]
    ]
    is_repeated = np.zeros(len(codes), bool)
    for offset in range(_REPEAT_WORDS):
        is_repeated[repeated_starts + offset] = True
    return group_sums(is_repeated, bounds)


def _top_counts(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    text_word_keys, counts = np.unique(
        bounds_to_group_ids(bounds) << 32 | codes, return_counts=True
    )
    max_counts = np.zeros(len(bounds) - 1, np.int64)
    np.maximum.at(max_counts, text_word_keys >> 32, counts)
    return max_counts
