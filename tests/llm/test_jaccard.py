"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from rainfare.llm import jaccard
from rainfare.llm.signatures import prefix_signatures
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    apply_random_edits,
    create_documents_df,
    prose,
    split_words,
)
from tests.support import collect_sorted_rows


def compute_shingles(text, width):
    words = split_words(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(shingle_sets, similarity):
    pairs = combinations(enumerate(shingle_sets), 2)
    threshold = Fraction(str(similarity))
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a & b and len(a & b) >= threshold * len(a | b)
    ]


def compute_component_labels(n_nodes, edges):
    labels = list(range(n_nodes))
    for edge in edges:
        min_label, max_label = sorted(labels[node] for node in edge)
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def generate_near_duplicate_corpus():
    """Generate borderline near-duplicates, an edit chain, and texts with only frequent shingles."""
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS) * 2
    for length in (4, 9, 30, 66, 130, 260):
        original = prose(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(1 + length // 25))
            for _ in range(12)
        ]
    base_text = edited_text = prose(rng, 150)
    texts += [
        apply_random_edits(rng, base_text, rng.randrange(1, 5)) for _ in range(90)
    ]
    texts += [edited_text := apply_random_edits(rng, edited_text, 2) for _ in range(40)]
    texts += [
        prose(rng, rng.randrange(1, 120), vocabulary=3).upper() for _ in range(120)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("similarity", ["1/2", "4/5", "9/10", "1"])
def test_similar_sets_share_signature_within_size_bounds(similarity):
    rng = np.random.default_rng(2)
    threshold = Fraction(similarity)
    for _ in range(600):
        n_shared = int(rng.integers(1, 200))
        n_unshared = int(n_shared / threshold) - n_shared
        shingles = np.sort(
            rng.integers(2**63, size=n_shared + n_unshared).astype(np.uint64)
        )
        membership = rng.permutation(
            [0] * n_shared + list(rng.integers(1, rng.integers(2, 4), n_unshared))
        )
        levels = rng.integers(rng.integers(1, 14), 14, size=len(shingles))
        # Worst case for prefix filtering: the unshared shingles sort first.
        levels[membership > 0] = rng.integers(0, 1 + levels.min(), size=n_unshared)
        masks = [(membership == 0) | (membership == set_id) for set_id in (1, 2)]
        left, right = (
            dict(zip(*prefix_signatures(shingles[mask], levels[mask], threshold)))
            for mask in masks
        )
        sizes = [mask.sum() for mask in masks]
        assert any(
            left[key] >= sizes[1] and right[key] >= sizes[0]
            for key in left.keys() & right
        )


def test_frequent_shingles_yield_bounded_number_of_composite_signatures():
    shingles = np.sort(
        np.random.default_rng(3).integers(2**63, size=20_000).astype(np.uint64)
    )
    rare_signatures, _ = prefix_signatures(
        shingles, np.full(20_000, 2), Fraction(9, 10)
    )
    frequent_signatures, _ = prefix_signatures(
        shingles, np.full(20_000, 15), Fraction(9, 10)
    )
    assert rare_signatures.tolist() == shingles[:2_001].tolist()
    assert (
        2_001 <= len(frequent_signatures) < 10_000
        and not np.isin(frequent_signatures, shingles).any()
    )


@pytest.mark.parametrize("width, similarity", [(3, 0.9), (5, 0.8)])
def test_clusters_match_brute_force_connected_components(
    spark, small_blocks, no_broadcast, width, similarity
):
    texts = generate_near_duplicate_corpus()
    shingle_sets = [compute_shingles(text, width) for text in texts]
    labels = compute_component_labels(
        len(texts), brute_force_similar_pairs(shingle_sets, similarity)
    )
    result = collect_sorted(
        jaccard.cluster_near_duplicates(documents(spark, texts), width, similarity)
    )
    assert [tuple(row.values()) for row in result] == [
        (doc_id, len(shingle_sets[doc_id]), label, labels.count(label), doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, small_blocks):
    texts = generate_near_duplicate_corpus()
    shingle_sets = [compute_shingles(text, 3) for text in texts]
    canonical_ids = [
        shingle_sets.index(s) if s else i for i, s in enumerate(shingle_sets)
    ]
    pairs, members = jaccard.find_similar_pairs(documents(spark, texts), 3, 0.85)
    assert collect_sorted_rows(members) == list(enumerate(canonical_ids))
    assert collect_sorted_rows(pairs) == [
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in brute_force_similar_pairs(shingle_sets, 0.85)
        if (canonical_ids[i], canonical_ids[j]) == (i, j)
    ]


def test_keeps_one_row_per_cluster_regardless_of_ids_and_extra_columns(spark):
    nine_words = "a b c d e f g h i"
    ten_words = "A b c d e f g h i j"
    dissimilar = "a b c d e f g h x y"
    rows = [
        (5, ten_words),
        (5, ten_words),
        (7, nine_words),
        (None, nine_words),
        (5, dissimilar),
    ]
    rows += [(None, "z"), (8, None), (9, "")]
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "1 AS _key", "2 AS block", "3 AS `a.b`"
    )
    deduplicated = jaccard.drop_near_duplicates(docs, shingle_words=1, similarity=0.9)
    assert deduplicated.columns == docs.columns
    expected = [(None, "z"), (5, ten_words), (5, dissimilar), (8, None), (9, "")]
    assert collect_sorted_rows(deduplicated) == [(*row, 1, 2, 3) for row in expected]


def test_rejects_invalid_similarity_threshold(spark):
    with pytest.raises(ValueError, match="similarity"):
        jaccard.cluster_near_duplicates(documents(spark, []), similarity=0)
