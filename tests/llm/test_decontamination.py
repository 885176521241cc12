"""Tests for decontamination against a brute-force n-gram matching reference."""

import random
import re

import pyarrow as pa
import pytest

from rainfare.llm.decontamination import _Matcher, drop_contaminated, find_contamination
from rainfare.llm.tasks import stored
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    create_documents_df,
    prose,
)
from tests.support import physical_plan, collect_sorted_rows, table


def tokenize_normalized(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def findings(text, items, width):
    words = tokenize_normalized(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        tokens = tokenize_normalized(item)
        n = min(width, len(tokens))
        ngrams = (
            {tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)}
            if tokens
            else ()
        )
        for i in range(len(words)):
            if tuple(words[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                item_ids.add(item_id)
    return len(words), hit_positions, sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 300])
def test_finds_all_matches_with_single_or_multiple_automata(spark, automaton_bytes):
    rng = random.Random(5)
    items = [(item_id, prose(rng, rng.randrange(3, 12), 4)) for item_id in range(14)]
    items += [(2, "Again, AND again"), (None, "東京"), (20, None), (21, "?!"), items[0]]
    texts = EDGE_CASE_TEXTS + [
        prose(rng, rng.randrange(40), 4).title() for _ in range(150)
    ]
    benchmark = table(spark, "item_id bigint, text string", items)
    result = find_contamination(
        documents(spark, texts), benchmark, ["text"], 5, automaton_bytes
    )
    for row, text in zip(collect_sorted(result), texts, strict=True):
        n_words, hit_positions, item_ids = findings(text, items, 5)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        words = tokenize_normalized(text)
        span_words = [
            word
            for span in row["spans"]
            for word in tokenize_normalized(text[span["start"] : span["end"]])
        ]
        assert span_words == [words[i] for i in sorted(hit_positions)]


def test_span_offsets_refer_to_original_text(spark):
    # Synthetic benchmark item.
    rows = [("geo-7", "Which city lies on the Sumida?", "東京, of course")]
    benchmark = table(spark, "item_id string, question string, answer string", rows)
    text = "🌧️ Quiz: WHICH city -- lies on\nthe «Sumida»? "
    text += "which city lies on the sumida… No. 東京 of course!"
    result = find_contamination(
        documents(spark, [text]), benchmark, ["question", "answer"], 5
    )
    assert "Exchange" not in physical_plan(result)
    (row,) = collect_sorted(result)
    assert [text[span["start"] : span["end"]] for span in row["spans"]] == [
        "WHICH city -- lies on\nthe",
        "which city lies on the",
        "東京 of course",
    ]
    assert row["item_ids"] == ["geo-7"]


def test_drops_documents_at_five_percent_contamination(spark):
    benchmark = table(spark, "item_id bigint, text string", [(1, "leak")])
    rows = [
        (None, None),
        (1, "leak" + " x" * 20),
        (1, "leaky"),
        (2, "leak" + " x" * 19),
    ]
    docs = create_documents_df(spark, rows).selectExpr("*", "'mine' AS contaminated")
    assert collect_sorted_rows(drop_contaminated(docs, benchmark)) == [
        (*row, "mine") for row in rows[:3]
    ]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4


@pytest.mark.parametrize("width", [1, 2, 3, 4, 8, 13])
def test_anchor_matching_finds_all_ngrams_and_ignores_partial_matches(width):
    rng = random.Random(width)
    items = [(str(size), prose(rng, size, rng.choice([3, 500]))) for size in range(30)]
    texts = []
    for _, item in items:
        words = item.split()
        for size in (width - 1, width):
            texts += [" ".join(words[i : i + size]) for i in range(len(words))]
        texts.append(f"{prose(rng, 20, 3)} {item} {item}")
    matcher = _Matcher(
        pa.table(list(map(list, zip(*items))), ["item_id", "text"]), width
    )
    result = matcher.findings(pa.array(texts))
    for text, n_hit, item_ids in zip(
        texts, result["n_hit"], result["item_ids"], strict=True
    ):
        _, hit_positions, expected_ids = findings(text, items, width)
        assert (n_hit, item_ids) == (len(hit_positions), expected_ids)


def test_split_benchmark_materializes_only_matches(spark, no_broadcast, monkeypatch):
    stored_dfs = []

    def stored_spy(df):
        stored_dfs.append(stored(df))
        return stored_dfs[-1]

    monkeypatch.setattr("rainfare.llm.decontamination.stored", stored_spy)
    benchmark = table(spark, "item_id bigint, text string", enumerate("abcdef"))
    docs = create_documents_df(spark, [(1, "a b c d e f")] * 50 + [(2, None)])
    docs = docs.selectExpr("*", "7 AS _digest", "8 AS _spans", "9 AS spans")
    result = find_contamination(docs, benchmark, automaton_text_bytes=8)
    assert (
        collect_sorted_rows(result, "n_hit", "_digest", "_spans")
        == [(0, 7, 8)] + [(6, 7, 8)] * 50
    )
    assert [(df.columns, df.count()) for df in stored_dfs] == [
        (["digest", "spans", "item_ids"], 1)
    ] * 2
