"""Tests for language model scoring against a recursive context-tree weighting (CTW) reference."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import pytest
from pyspark.sql import functions as F

from rainfare.llm.lm_scoring import score_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    create_documents_df,
    prose,
    split_words,
)
from tests.support import collect_sorted_rows


def get_bit_contexts(text, depth):
    """Yield (tree, context, bit) for each bit; the byte's preceding bits identify the tree."""
    data = (
        b"\xff" * depth
        + "".join(f"{word} " for word in split_words(text)).encode()
        + b"\xff"
    )
    for offset in range(depth, len(data)):
        bits, context = f"{data[offset]:08b}", data[offset - depth : offset][::-1]
        yield from ((bits[:i], context, int(bit)) for i, bit in enumerate(bits))


def build_reference_model(texts, depth):
    """Train a reference CTW model and return a function that gives a bit's probability.

    This is the ratio of the root's weighted probability with and without that bit.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    kt_estimates = defaultdict(lambda: Fraction(1))

    def next_kt_estimate(node, bit):
        return kt_estimates[node] * Fraction(
            2 * counts[node][bit] + 1, 2 * sum(counts[node]) + 2
        )

    for tree, context, bit in (
        step for text in texts for step in get_bit_contexts(text, depth)
    ):
        for length in range(depth + 1):
            node = (tree, context[:length])
            kt_estimates[node] = next_kt_estimate(node, bit)
            counts[node][bit] += 1
            children[node].add(context[: length + 1])

    @cache
    def weighted_prob(tree, path, context=None, bit=None):
        estimate = (
            kt_estimates[tree, path]
            if context is None
            else next_kt_estimate((tree, path), bit)
        )
        if len(path) == depth:
            return estimate
        child_probs = {
            child: weighted_prob(tree, child) for child in children[tree, path]
        }
        if context is not None:
            child = context[: len(path) + 1]
            child_probs[child] = weighted_prob(tree, child, context, bit)
        return (estimate + math.prod(child_probs.values())) / 2

    return cache(
        lambda tree, *step: weighted_prob(tree, b"", *step) / weighted_prob(tree, b"")
    )


@pytest.mark.parametrize("depth", [4, 7])
def test_scores_match_reference_model(spark, monkeypatch, depth):
    monkeypatch.setattr("rainfare.llm.blocks.BLOCK_BYTES", 2_000)
    rng = random.Random(9)
    texts = EDGE_CASE_TEXTS[:7] + [prose(rng, rng.randrange(8), 30) for _ in range(25)]
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 3 != 2]
    bit_prob = build_reference_model(train_texts, depth)
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    result = collect_sorted(
        score_texts(documents(spark, texts), F.col("doc_id") % 3 == 2, depth)
    )
    for doc_id, (row, text) in enumerate(zip(result, texts, strict=True)):
        tokens, steps = [*split_words(text), None], list(get_bit_contexts(text, depth))
        score, denominator = (
            sum(math.log10(bit_prob(*step)) for step in steps),
            counts.total() + len(counts) + 1,
        )
        assert row == {
            "doc_id": doc_id,
            "held_out": doc_id % 3 == 2,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": counts.total(),
            "base_score": pytest.approx(
                sum(math.log10((counts[t] + 1) / denominator) for t in tokens)
            ),
            "score": pytest.approx(score, rel=1e-9),
            "n_bytes": len(steps) // 8,
            "bits_per_byte": pytest.approx(-score / math.log10(2) / (len(steps) // 8)),
        }


def test_held_out_prose_has_lower_bits_per_byte_than_shuffled_text(spark):
    rng = random.Random(10)
    fluent = prose(rng, 200, 300)
    shuffled = "".join(rng.sample(fluent, len(fluent)))
    texts = [fluent, shuffled, prose(rng, 30_000, 300), *EDGE_CASE_TEXTS]
    rows = collect_sorted(score_texts(documents(spark, texts), F.col("doc_id") < 2))
    assert rows[0]["bits_per_byte"] < 1.6 and rows[1]["bits_per_byte"] > 5


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    docs = create_documents_df(spark, [(None, "ab"), (1, None), (1, None)]).selectExpr(
        "*", "0 AS block"
    )
    scored = score_texts(docs, held_out=F.lit(True), depth=2)
    assert collect_sorted_rows(
        scored, "doc_id", "n_known", "train_tokens", "base_score", "bits_per_byte"
    ) == [(doc_id, 0, 0, 0.0, pytest.approx(8)) for doc_id in (None, 1, 1)]
