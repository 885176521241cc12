"""Tests for line deduplication against a brute-force search for repeated runs of lines."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from rainfare.llm.line_dedup import remove_boilerplate, remove_repeated_runs
from rainfare.llm.queries import deduplicate_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    create_documents_df,
    prose,
    split_words,
)
from tests.llm.test_pipeline import write_corpus
from tests.support import collect_sorted_rows


def find_repeated_lines(texts, min_lines, min_words):
    """Yield each text's line indices in previously seen runs, including trailing blank lines."""
    seen = set()
    for text in texts:
        raw_lines = (text or "").split("\n")
        indices = [i for i, line in enumerate(raw_lines) if split_words(line)]
        lines = [raw_lines[i].encode().strip() for i in indices]
        removed = set()
        for start in range(len(lines)):
            for stop in range(start + 1, min(start + 3 * min_lines, len(lines)) + 1):
                run = tuple(lines[start:stop])
                if len(run) >= min_lines or len(b" ".join(run).split()) >= min_words:
                    if run in seen:
                        removed.update(
                            range(indices[start], [*indices, len(raw_lines)][stop])
                        )
                    seen.add(run)
        yield sorted(removed)


@pytest.mark.parametrize("min_lines, min_words", [(3, 50), (5, 30), (1, 1)])
def test_remove_repeated_runs_matches_reference(
    spark, no_broadcast, min_lines, min_words
):
    rng = random.Random(min_lines)
    common_lines = [prose(rng, n_words) for n_words in (1, 2, 3, 8, 20, 29, 30, 55)] + [
        "",
        " \r",
    ]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(60):
        n_lines = rng.choice([2, 6, 15, 150])
        lines = [rng.choice([*common_lines, prose(rng, 4)]) for _ in range(n_lines)]
        texts.append("\n".join(line + rng.choice(["", "", " "]) for line in lines))
    result = collect_sorted(
        remove_repeated_runs(documents(spark, texts), min_lines, min_words)
    )
    expected = find_repeated_lines(texts, min_lines, min_words)
    for row, text, removed in zip(result, texts, expected, strict=True):
        assert row["removed_lines"] == removed
        kept_lines = [
            line for i, line in enumerate((text or "").split("\n")) if i not in removed
        ]
        assert row["text"] == (text and "\n".join(kept_lines))


def test_handles_thresholds_null_and_duplicate_ids_and_column_collisions(spark):
    at_threshold = prose(random.Random(1), 50)
    below_threshold = prose(random.Random(2), 49)
    rows = [
        (1, f"a\nb\nc\n{at_threshold}\n-\n{below_threshold}"),
        (2, "a\nb\nown"),
        (3, "top\na\n\n b\nc\nend"),
        (3, "top\na\n\n b\nc\nend"),
        (4, f"{below_threshold}\nmine\n{at_threshold}"),
        (5, "echo\n" * 5_000),
        (None, "a\nb\nc"),
    ]
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "7 AS _lines", "'old' AS removed_lines"
    )
    assert collect_sorted_rows(
        remove_repeated_runs(docs), "doc_id", "text", "_lines"
    ) == [
        (None, "", 7),
        (*rows[0], 7),
        (*rows[1], 7),
        (3, "top\nend", 7),
        (3, "top\nend", 7),
        (4, f"{below_threshold}\nmine", 7),
        (5, "echo", 7),
    ]


def test_query_and_pipeline_stage_remove_short_boilerplate(spark, tmp_path):
    eight_words = prose(random.Random(3), 8)
    seven_words = prose(random.Random(4), 7)
    cases = [
        (f"{eight_words}\na\nb\n{seven_words}\nfooter",) * 2,
        (f"one\n{eight_words}", "one"),
        ("a\nb\ntwo", "two"),
        (f"{seven_words}\nthree\nfooter", f"{seven_words}\nthree"),
        (" footer\n\nfour", "four"),
    ]
    texts, expected = zip(*cases)
    corpus_dir = write_corpus(tmp_path, texts, [])
    stage_output = corpus_pipeline.remove_repeated_lines(
        spark, documents(spark, texts), corpus_dir
    )
    for cleaned in (deduplicate_lines(spark, corpus_dir), stage_output):
        assert collect_sorted_rows(cleaned, "doc_id", "text") == list(
            enumerate(expected)
        )


def test_remove_boilerplate_drops_only_repeats_of_runs_and_frequent_lines(
    spark, no_broadcast
):
    rng = random.Random(5)
    pool = [prose(rng, rng.randint(1, 10)) for _ in range(900)]
    texts = [
        "\n".join(rng.choices(pool, k=rng.choice([1, 5, 64, 65, 150])))
        for _ in range(40)
    ]
    texts.append("refrain\na\nrefrain\nb\nrefrain")
    doc_freq = Counter(line for text in texts for line in set(text.split("\n")))
    result = collect_sorted(remove_boilerplate(documents(spark, texts)))
    seen = set()
    for row, text, removed in zip(
        result, texts, find_repeated_lines(texts, 2, 8), strict=True
    ):
        for i, line in enumerate(text.split("\n")):
            if line in seen and doc_freq[line] >= 3:
                removed.append(i)
            seen.add(line)
        assert row["removed_lines"] == sorted(set(removed))
