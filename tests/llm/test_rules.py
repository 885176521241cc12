"""Tests for quality rule evaluation, filtering policies and rule ablations."""

import random
import re
from collections import Counter

from rainfare.llm import rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    create_documents_df,
    prose,
    split_words,
)
from tests.support import physical_plan, collect_sorted_rows, table

RNG = random.Random(4)
WORDS = prose(RNG, 100).split()
LINES = [" ".join(WORDS[start : start + 4]) for start in range(0, 100, 4)]
# Synthetic texts, each constructed to fail exactly one rule.
FAILING_TEXT_BY_RULE = {
    "too_few_words": " ".join(WORDS[:9]),
    "repeated_passages": " ".join(WORDS[:44] + WORDS[:5]),
    "many_symbols": "## ".join(WORDS[:7]) + " " + " ".join(WORDS[7:]),
    "repeated_lines": "\nhome\n".join(LINES),
    "odd_word_length": " ".join(word * 3 for word in WORDS),
    "few_real_words": " ".join(f"{word} {i}" for i, word in enumerate(WORDS)),
    "shouting": " ".join(WORDS).upper(),
    "one_word_dominates": " buy ".join(WORDS),
    "mostly_bullets": "\n".join(f"• {line}" for line in LINES),
    "many_ellipses": "...\n".join(LINES),
    "abusive": " ".join(WORDS) + ", you Idiot!",
}


def compute_base_metrics(text):
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_top_word": max(Counter(words).values(), default=0),
    }


def test_metrics_match_reference(spark):
    fragments = ["a ", "a ", "A ", "é#", "<>", "\n", "\n", "\t", "\u2003"]
    texts = EDGE_CASE_TEXTS + [
        "".join(RNG.choices(fragments, k=RNG.randrange(60))) for _ in range(300)
    ]
    for row, text in zip(
        collect_sorted(rules.evaluate_rules(documents(spark, texts))),
        texts,
        strict=True,
    ):
        assert compute_base_metrics(text).items() <= row.items()


def test_each_rule_sets_distinct_bit_and_boundary_values_pass(spark):
    boundary_texts = [" ".join(WORDS[:10]), " ".join(WORDS[:45] + WORDS[:5])]
    rule_results = rules.evaluate_rules(
        documents(spark, [*FAILING_TEXT_BY_RULE.values(), *boundary_texts])
    )
    assert list(FAILING_TEXT_BY_RULE) == list(rules.RULES)
    expected_masks = [1 << bit for bit in range(len(FAILING_TEXT_BY_RULE))]
    assert [row["failure_bits"] for row in collect_sorted(rule_results)] == [
        *expected_masks,
        0,
        0,
    ]


def test_policies_and_ablations_are_computed_from_failure_bits(spark):
    failures = [
        [],
        ["shouting"],
        ["shouting"],
        ["shouting", "too_few_words"],
        ["mostly_bullets"],
        ["mostly_bullets", "many_ellipses"],
        ["abusive"],
    ]
    rows = [
        (doc_id, 10, rules.rule_mask(failed)) for doc_id, failed in enumerate(failures)
    ]
    rule_results = table(
        spark, "doc_id bigint, n_words bigint, failure_bits bigint", rows
    )

    def get_passing_ids(policy):
        return [
            row["doc_id"]
            for row in collect_sorted(rules.apply_policy(rule_results, policy))
            if row["kept"]
        ]

    assert get_passing_ids(rules.BASE_POLICY) == [0, 1, 2, 4, 5, 6]
    assert get_passing_ids(rules.PROSE_POLICY) == [0, 4, 6]
    assert get_passing_ids(rules.CURRENT_POLICY) == [0, 4]
    assert collect_sorted_rows(rules.ablate(rule_results).filter("n_failed > 0")) == [
        ("abusive", 1, 1, 1, 10),
        ("many_ellipses", 1, 0, 1, 10),
        ("mostly_bullets", 2, 1, 1, 10),
        ("shouting", 3, 2, 2, 20),
        ("too_few_words", 1, 0, 0, 0),
    ]


def test_filter_computes_metrics_once_and_preserves_row_values(spark):
    valid_text = " ".join(WORDS)
    rows = [
        (None, valid_text),
        (1, valid_text),
        (1, valid_text),
        (2, None),
        (3, FAILING_TEXT_BY_RULE["shouting"]),
    ]
    filtered = rules.filter_by_policy(
        create_documents_df(spark, rows).selectExpr("*", "'mine' AS kept")
    )
    assert physical_plan(filtered).count("ArrowEvalPython") == 1
    assert collect_sorted_rows(filtered) == [(*row, "mine") for row in rows[:3]]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    docs = spark.sql(
        "SELECT 0 AS doc_id, CAST(X'61FF2062' AS string) AS text, 9 AS N_WORDS"
    )
    assert collect_sorted_rows(rules.evaluate_rules(docs), "n_words", "word_chars") == [
        (2, 3)
    ]
