"""Word embeddings using random indexing (Kanerva, Kristoferson and Holst, 2000).

Every word has a fixed, sparse random *index vector*. Its *context vector* is the sum of the index
vectors of its neighbours across the corpus, so words in similar contexts get similar vectors.
Training is a single pass of integer additions, and the result is independent of partitioning.

Each word yields two features: the word itself and its shape, such as ``Aa,`` or ``A!``, which is a
fallback for words too rare to have a useful context. Both are hashed into fixed-size tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rainfare.llm.arrays import (
    lengths_to_bounds,
    mix64,
    packed,
    is_run_start,
    group_sums,
    unpack_binary_column,
)
from rainfare.llm.tasks import aggregate_counters, valid_text
from rainfare.llm.texts import Texts, hash_strings, iter_slices

WORD_ROWS = 1 << 16
SHAPE_ROWS = 1 << 12
DIMENSIONS = 32
# For both words and shapes: mean, standard deviation and deduplicated sum divided by word count.
POOLED_SIZE = 2 * 3 * DIMENSIONS

_ROWS = WORD_ROWS + SHAPE_ROWS
# The nonzero entries of an index vector.
_SIGNS = (1, -1, 1, -1)
# Word shape mapping: uppercase to "A", lowercase and non-ASCII bytes to "a", digits to "0".
_SHAPES = bytes.maketrans(
    bytes([*range(65, 91), *range(97, 123), *range(128, 256), *range(48, 58)]),
    b"A" * 26 + b"a" * (26 + 128) + b"0" * 10,
)


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with an L2-normalized context vector per word or shape bucket (9 MB total)."""

    table: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame) -> WordVectors:
        """Learn embeddings by accumulating context vectors over all texts in ``docs``."""
        texts = docs.select(valid_text().alias("text"))
        contexts = aggregate_counters(texts, _add_contexts, (_ROWS, DIMENSIONS)).astype(
            np.float32
        )
        return cls(
            contexts / np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)
        )

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return ``POOLED_SIZE`` features pooled over each full text, or zeros if it has no words."""
        feature_indices, bounds = _embedding_indices(texts)
        pooled = np.zeros((len(texts), len(feature_indices), 3, DIMENSIONS), np.float32)
        for feature, rows in enumerate(feature_indices):
            keys = np.repeat(np.arange(len(texts)) * _ROWS, np.diff(bounds)) + rows
            keys, counts = np.unique(keys, return_counts=True)
            text_bounds = np.searchsorted(
                keys, np.arange(len(texts) + 1) * _ROWS
            ).tolist()
            rows = keys % _ROWS
            weights = np.stack([counts, np.ones_like(counts)], dtype=np.float32)
            for totals, (start, stop) in zip(pooled[:, feature], pairwise(text_bounds)):
                vectors = self.table.take(rows[start:stop], axis=0)
                totals[::2] = weights[:, start:stop] @ vectors
                totals[1] = weights[0, start:stop] @ np.square(vectors, out=vectors)
        pooled /= np.maximum(np.diff(bounds), 1)[:, None, None, None]
        pooled[:, :, 1] = np.sqrt(np.maximum(pooled[:, :, 1] - pooled[:, :, 0] ** 2, 0))
        return pooled.reshape(len(texts), POOLED_SIZE)


def _embedding_indices(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the embedding row indices of each word and its shape, and per-text word offsets."""
    words = Texts.of(texts).words()
    codes, vocabulary = words.coded()
    data, bounds = unpack_binary_column(vocabulary)
    classes = np.frombuffer(data.tobytes().translate(_SHAPES), np.uint8)
    keep_mask = is_run_start(classes)
    keep_mask[bounds[:-1]] = True
    shapes = packed(
        classes[keep_mask], lengths_to_bounds(group_sums(keep_mask, bounds))
    ).dictionary_encode()
    shape_rows = (WORD_ROWS + hash_strings(shapes.dictionary) % SHAPE_ROWS)[
        shapes.indices.to_numpy()
    ]
    vocabulary_rows = (hash_strings(vocabulary) % WORD_ROWS, shape_rows)
    return [rows.astype(np.int64)[codes] for rows in vocabulary_rows], words.bounds


def _add_contexts(contexts: np.ndarray, batch: pa.RecordBatch) -> None:
    # Each byte of a row's hash selects the dimension of one nonzero entry. Left and right
    # neighbours use different bytes, so context vectors also encode word order.
    dims = (
        mix64(np.arange(_ROWS)).view(np.uint8).reshape(_ROWS, 8) % DIMENSIONS
    ).T.copy()
    flat_contexts = contexts.ravel()
    for chunk in iter_slices(batch["text"]):
        feature_indices, bounds = _embedding_indices(batch["text"][chunk])
        is_interior = np.ones(bounds[-1] + 1, bool)
        is_interior[bounds] = False
        for rows in feature_indices:
            left = rows[:-1][is_interior[1:-1]]
            right = rows[1:][is_interior[1:-1]]
            for targets, neighbours, side_dims in (
                (left, right, dims[:4]),
                (right, left, dims[4:]),
            ):
                row_offsets = targets * DIMENSIONS
                for sign, dim_by_row in zip(_SIGNS, side_dims):
                    np.add.at(flat_contexts, row_offsets + dim_by_row[neighbours], sign)
