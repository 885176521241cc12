"""Tests for quality classification and language identification on held-out and edge-case texts."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from rainfare.llm.arrays import lengths_to_bounds
from rainfare.llm.language import LanguageModel, viterbi_decode
from rainfare.llm.network import Network, best_temperature
from rainfare.llm.quality_model import QualityModel
from rainfare.llm.word_vectors import DIMENSIONS, WordVectors
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    create_documents_df,
    prose,
)
from tests.support import collect_sorted_rows, table

# Syllables used to generate synthetic text for each language.
SYLLABLES = {
    "de": "sch ung ei ver ach zu kö st",
    "it": "zio ne la tto ri ca mo ve",
    "ru": "по ст ов ни ка ть ра же",
}


def generate_language_text(rng, language, num_words):
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = [
        " ".join(words)
        for words in product(["one", "my"], ["cab", "taxi"], ["left", "came"])
    ]
    docs_df = documents(spark, [*texts, "heavy rain fell", None])
    vectors = WordVectors.learn(docs_df)
    cab, taxi, rain = vectors.pooled(pa.array(["cab", "taxi", "rain"]))[:, :DIMENSIONS]
    assert cab @ taxi == pytest.approx(1) and abs(cab @ rain) < 0.6
    assert (WordVectors.learn(docs_df.repartition(3)).table == vectors.table).all()


def test_network_learns_xor_boundary_with_calibrated_probabilities():
    rng = np.random.default_rng(11)
    features = rng.choice([-1.0, 1.0], (6_000, 2)) + rng.normal(0, 0.1, (6_000, 2))
    true_probs = np.where(features[:, 0] * features[:, 1] > 0, 0.85, 0.1)
    network = Network.fit(
        features[:4_000], (rng.random(6_000) < true_probs)[:4_000].astype(float)
    )
    assert (
        np.abs(network.probabilities(features[4_000:]) - true_probs[4_000:]).mean()
        < 0.04
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(12)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(float)
    assert best_temperature(3 * logits, labels) == pytest.approx(3, rel=0.08)


def test_predicts_quality_for_unlabelled_texts(spark):
    rng = random.Random(13)
    # Corrupt every other text to create low-quality examples.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "$$ "),
        lambda text: text[:8] * 40,
    ]
    texts = [prose(rng, rng.randint(30, 90), 400) for _ in range(400)]
    texts = [
        text if doc_id % 2 else rng.choice(corruptions)(text)
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(300)] + [
        (None, 1),
        (1, None),
        (1, 1),
        (9_999, 0),
    ]
    docs_df = create_documents_df(
        spark, [*enumerate(texts + EDGE_CASE_TEXTS), (None, None), (400, None)]
    )
    model = QualityModel.train(
        docs_df, table(spark, "doc_id bigint, quality int", labels), 200
    )
    rows = collect_sorted(model.score(docs_df.selectExpr("*", "'old' AS score")))
    assert [row["predicted"] for row in rows[300:400]] == [0, 1] * 50
    assert len(rows) == 411 and all(0 <= row["score"] <= 1 for row in rows)
    assert (
        len({round(row["score"], 9) for row in rows if not (row["text"] or "").strip()})
        == 1
    )


@pytest.mark.parametrize("labels, share", [([], 1 / 2), ([1.0, 1.0], 3 / 4)])
def test_network_predicts_smoothed_prior_when_a_class_is_missing(labels, share):
    network = Network.fit(np.ones((len(labels), 3)), np.array(labels))
    assert network.probabilities(np.eye(3)) == pytest.approx([share] * 3)


def test_viterbi_matches_brute_force_optimum():
    rng = np.random.default_rng(14)
    scores = -rng.integers(6, size=(3, 20)).astype("f4")
    bounds = lengths_to_bounds(rng.integers(7, size=60))
    word_ids = rng.integers(20, size=bounds[-1])
    decoded = viterbi_decode(scores, word_ids, bounds, 2.5)
    for start, stop in pairwise(bounds):

        def score_path(path, doc_word_ids=word_ids[start:stop]):
            num_switches = sum(prev != curr for prev, curr in pairwise(path))
            return (
                sum(scores[pair] for pair in zip(path, doc_word_ids))
                - 2.5 * num_switches
            )

        assert score_path(decoded[start:stop]) == max(
            map(score_path, product(range(3), repeat=stop - start))
        )


def test_identifies_language_spans_in_multilingual_text(spark):
    rng = random.Random(15)
    training_rows = [
        (0, generate_language_text(rng, lang, 800), lang) for lang in SYLLABLES
    ]
    training_rows += [
        (None, None, "it"),
        (1, generate_language_text(rng, "ru", 900), None),
    ]
    model = LanguageModel.train(table(spark, "documents", training_rows))
    segments = [
        ("de", generate_language_text(rng, "de", 30)),
        ("it", generate_language_text(rng, "it", 8)),
        ("ru", "ПОСТОВ"),
    ]
    mixed_text = "🚕 1. " + ", 2 ".join(text for _, text in segments) + "!"
    text_with_foreign_name = f"{generate_language_text(rng, 'it', 9)} Verschung {generate_language_text(rng, 'it', 9)}"
    texts = [mixed_text, text_with_foreign_name, "щыэ", "12 + ٣ — 🚕", *EDGE_CASE_TEXTS]
    docs_df = documents(spark, texts).selectExpr("*", "'xx' AS lang", "0 AS spans")
    rows = collect_sorted(model.identify(docs_df))
    assert [
        (span["lang"], mixed_text[span["start"] : span["end"]])
        for span in rows[0]["spans"]
    ] == segments
    assert [row["lang_pred"] for row in rows[:7]] == ["de", "it", "ru", *["und"] * 4]
    assert (
        0.6 < rows[0]["score"] < 0.9 < rows[1]["score"] and len(rows[1]["spans"]) == 1
    )
    assert all(
        row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1 for row in rows[7:]
    )
    with pytest.raises(ValueError, match="over 2 values"):
        LanguageModel.train(table(spark, "documents", training_rows), max_languages=2)


def test_model_without_language_labels_predicts_undetermined(spark):
    docs_df = table(spark, "documents", [(1, "some words", None), (2, None, None)])
    assert (
        collect_sorted_rows(LanguageModel.train(docs_df).identify(docs_df), "lang_pred")
        == [("und",)] * 2
    )
