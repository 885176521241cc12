"""Score texts with a language model trained on the corpus itself to detect junk and outliers.

The model uses byte-level context-tree weighting (see ``context_tree``). Each text is split on ASCII
whitespace and lowercased (A to Z only). Every word is followed by a space, and an end-of-text
marker is appended. The baseline is a unigram model with add-one smoothing over the same words and
end marker.

Neither model is pruned or collected to the driver: counts cover all training texts and stay sharded
(see ``blocks``). At the default depth, a branch has at most 256**3 n-grams. Only the top levels of
the trees, at most 65,536 nodes, are collected.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    concat_ranges,
    group_sums,
    unpack_binary_column,
)
from rainfare.llm.blocks import (
    REPLY_SCHEMA,
    REQUEST_SCHEMA,
    DocumentBlocks,
    apply_per_cogroup,
    apply_per_group,
    unpack_replies,
    build_replies,
    build_requests,
    aggregate_shard_counts,
    assign_shards,
)
from rainfare.llm.context_tree import (
    BRANCH_DEPTH,
    MAX_DEPTH,
    TopLevels,
    compute_branch_roots,
    get_branch_keys,
)
from rainfare.llm.tasks import Columns, stored
from rainfare.llm.texts import Texts, Words, hash_strings

DEPTH = 4

# This byte never occurs in UTF-8. It terminates each text and pads the context before its start.
_END = 0xFF
# Multiplying by an odd constant distributes n-grams evenly across shards and is invertible.
_SCATTER = np.uint64(GOLDEN_GAMMA)
_GATHER = np.uint64(pow(GOLDEN_GAMMA, -1, 2**64))
_NGRAM_SCHEMA = "branches long, gram long, n long"
_TOP_LEVELS_SCHEMA = "key long, zeros double, ones double, log_children double"
_SCORE_SCHEMA = """
    held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double,
    score double, n_bytes long, bits_per_byte double
"""


def score_texts(
    docs: DataFrame, held_out: Column | None = None, depth: int = DEPTH
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    Returns one row per input row with ``doc_id``, ``held_out``, ``score`` (the model's log10
    probability of the text), ``n_bytes``, ``bits_per_byte``, ``n_tokens``, ``n_known`` (the text's
    tokens seen in training), ``train_tokens`` (total training tokens) and ``base_score`` (the
    baseline's log10 probability).

    A null or blank text consists of just the end marker. Ids may be null or duplicated; rows are
    not deduplicated. Rows where ``held_out`` is null are used for training. With no training data,
    every byte costs eight bits. Other columns are ignored.
    """
    if not BRANCH_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be from {BRANCH_DEPTH} to {MAX_DEPTH} bytes")
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    corpus = DocumentBlocks.of(docs, is_held_out.alias("held_out"))
    request_fn = partial(_build_count_requests, depth=depth, shards=corpus.count)
    requests = stored(corpus.ask(request_fn, f"is_word boolean, {REQUEST_SCHEMA}"))

    schema = f"{REPLY_SCHEMA}, tokens long, types long"
    word_replies = stored(
        apply_per_group(
            requests.filter("is_word"), "shard", _build_word_count_replies, schema
        )
    )
    tokens, types = (
        n or 0 for n in word_replies.agg(F.sum("tokens"), F.sum("types")).first()
    )
    code_lengths = _compute_code_lengths(
        requests.filter("NOT is_word"), depth, corpus.count
    )
    replies = code_lengths.withColumn("is_word", F.lit(False)).union(
        word_replies.select(*code_lengths.columns, F.lit(True))
    )
    score_fn = partial(_score_block, depth=depth, tokens=tokens, types=types)
    id_type = docs.select("doc_id").schema[0].dataType.simpleString()
    return corpus.answer(replies, score_fn, f"doc_id {id_type}, {_SCORE_SCHEMA}")


def _compute_code_lengths(requests: DataFrame, depth: int, shards: int) -> DataFrame:
    """Run context-tree weighting and reply with each requested n-gram's code length in bits."""

    def aggregate_ngrams(asked: pa.Table) -> Columns:
        keys, counts, _ = aggregate_shard_counts(asked, np.uint64)
        ngrams = keys * _GATHER
        branch_shards = assign_shards(mix64(get_branch_keys(ngrams, depth)), shards)
        return {"branches": branch_shards, "gram": ngrams.view(np.int64), "n": counts}

    def compute_top_nodes(group: pa.Table) -> Columns:
        parts = [
            nodes.merged()[1:]
            for nodes, *_ in compute_branch_roots(*_unpack_ngram_counts(group), depth)
        ]
        keys, (zeros, ones), log_probs = (
            np.concatenate(part, axis=-1) for part in zip(*parts)
        )
        return {"key": keys, "zeros": zeros, "ones": ones, "log_children": log_probs}

    ngram_counts = stored(
        apply_per_group(requests, "shard", aggregate_ngrams, _NGRAM_SCHEMA)
    )
    by_key = apply_per_group(
        ngram_counts, "branches", compute_top_nodes, _TOP_LEVELS_SCHEMA
    ).groupBy("key")
    keys, *counts, log_probs = map(
        np.asarray, by_key.sum("zeros", "ones", "log_children").toArrow()
    )
    top_levels = TopLevels.over(keys, np.stack(counts), log_probs)

    def compute_lengths(group: pa.Table) -> Columns:
        ngrams, counts = _unpack_ngram_counts(group)
        keys = ngrams * _SCATTER
        bits = top_levels.code_lengths(ngrams, counts, depth)
        return {
            "shard": assign_shards(keys, shards),
            "key": keys.view(np.int64),
            "bits": bits,
        }

    def look_up_lengths(asked: pa.Table, lengths: pa.Table) -> Columns:
        keys = lengths["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        indices = order[
            np.searchsorted(
                keys[order], unpack_binary_column(asked["keys"], np.uint64)[0]
            )
        ]
        return build_replies(asked, lengths["bits"].to_numpy()[indices], np.uint64)

    lengths = apply_per_group(
        ngram_counts, "branches", compute_lengths, "shard long, key long, bits double"
    )
    return apply_per_cogroup(
        requests.drop("counts"), lengths, "shard", look_up_lengths, REPLY_SCHEMA
    )


def _unpack_ngram_counts(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return group["gram"].to_numpy().view(np.uint64), group["n"].to_numpy()


class _TokenSequence:
    """Dictionary-encoded tokens (``codes``) for a batch of texts, with text offsets ``bounds``."""

    def __init__(self, codes: np.ndarray, keys: np.ndarray, bounds: np.ndarray) -> None:
        self.codes, self.bounds = codes, bounds
        self.keys, self._places = np.unique(keys, return_inverse=True)

    @classmethod
    def of_words(cls, words: Words) -> _TokenSequence:
        codes, vocabulary = words.coded()
        # Words are never empty, so the empty string is a safe end-of-text marker.
        keys = np.append(hash_strings(vocabulary), hash_strings(pa.array([""])))
        codes = np.insert(codes, words.bounds[1:], len(vocabulary))
        return cls(codes, keys, words.bounds + np.arange(len(words.bounds)))

    @classmethod
    def of_grams(cls, words: Words, depth: int) -> _TokenSequence:
        text_bytes, word_offsets = words.spaced()
        text_offsets = word_offsets[words.bounds]
        text_indices = np.arange(len(words.bounds))
        marker_offsets = np.append(
            np.repeat(text_offsets, depth), np.full(8, len(text_bytes))
        )
        stream = np.insert(text_bytes, marker_offsets, _END)
        # Only the first marker between two texts is encoded; the rest are context padding.
        is_encoded = np.ones(len(stream) - depth - 8, bool)
        pad_starts = text_offsets[1:] + depth * text_indices[:-1] + 1
        is_encoded[concat_ranges(pad_starts, np.full(len(pad_starts), depth - 1))] = (
            False
        )
        ngrams = np.ndarray(len(is_encoded), "<u8", stream, strides=(1,))[is_encoded]
        ngrams &= np.uint64(256 ** (depth + 1) - 1)
        encoded = pa.array(ngrams).dictionary_encode()
        return cls(
            encoded.indices.to_numpy(),
            encoded.dictionary.to_numpy() * _SCATTER,
            text_offsets + text_indices,
        )

    def counts(self, text_mask: np.ndarray) -> np.ndarray:
        """Count occurrences of each key in the texts selected by ``text_mask``."""
        codes = self.codes[np.repeat(text_mask, np.diff(self.bounds))]
        return np.bincount(
            self._places, np.bincount(codes, minlength=len(self._places))
        )

    def totals(self, values_by_key: np.ndarray) -> np.ndarray:
        """Look up each token's value by key and sum the values per text."""
        return group_sums(values_by_key[self._places][self.codes], self.bounds)


def _build_sequences(
    block: pa.Table, depth: int
) -> tuple[_TokenSequence, _TokenSequence]:
    words = Texts.of(block["text"], lower=True).words()
    return _TokenSequence.of_words(words), _TokenSequence.of_grams(words, depth)


def _build_count_requests(block: pa.Table, depth: int, shards: int) -> Columns:
    """Build lookup requests for the block's words and n-grams, with their training counts."""
    is_train = ~block["held_out"].to_numpy()
    words, ngrams = (
        build_requests(block, tokens.keys, tokens.counts(is_train), shards, np.uint64)
        for tokens in _build_sequences(block, depth)
    )
    requests = {name: pa.concat_arrays([words[name], ngrams[name]]) for name in words}
    return requests | {
        "is_word": np.arange(len(requests["shard"])) < len(words["shard"])
    }


def _build_word_count_replies(asked: pa.Table) -> Columns:
    """Reply with training counts. The first reply also holds the shard's token and type totals."""
    _, counts, indices = aggregate_shard_counts(asked, np.uint64)
    is_first = np.arange(len(asked)) == 0
    shard_totals = {
        "tokens": is_first * counts.sum(),
        "types": is_first * np.count_nonzero(counts),
    }
    return build_replies(asked, counts[indices], np.uint64) | shard_totals


def _score_block(
    block: pa.Table, replies: pa.Table, depth: int, tokens: int, types: int
) -> Columns:
    words, ngrams = _build_sequences(block, depth)
    is_word = replies["is_word"].to_numpy()
    counts = unpack_replies(replies.filter(is_word), np.int64)
    bits = ngrams.totals(unpack_replies(replies.filter(~is_word), np.float64))
    return {
        "doc_id": block["document"].combine_chunks().field("doc_id"),
        "held_out": block["held_out"].combine_chunks(),
        "n_tokens": np.diff(words.bounds),
        "n_known": words.totals(counts > 0),
        "train_tokens": np.full(len(block), tokens),
        "base_score": words.totals(np.log10((counts + 1) / (tokens + types + 1))),
        "score": -math.log10(2) * bits,
        "n_bytes": np.diff(ngrams.bounds),
        "bits_per_byte": bits / np.diff(ngrams.bounds),
    }
