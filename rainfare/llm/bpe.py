"""Byte-level BPE encoding and decoding of whole corpora, using the ``tokenizers`` library.

A byte-level vocabulary maps bytes to printable characters, so any text can be encoded, and a token
may contain only part of a character. Each batch of texts is split into pieces at positions where
the pre-tokenizer is guaranteed to split too. The library encodes each distinct piece once per
worker, and vectorized operations concatenate the ids, compute their offsets and decode them.

A null text is treated as empty and has no ids. Rows are processed independently, so there is no
shuffle. Other columns pass through unless their names collide with an output column.
"""

from __future__ import annotations

import base64
import json
from array import array
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from rainfare.llm.arrays import (
    lengths_to_bounds,
    lists,
    packed,
    group_sums,
    unpack_binary_column,
)
from rainfare.llm.tasks import (
    Columns,
    cache_per_worker,
    valid_text,
    with_derived_columns,
)
from rainfare.llm.texts import byte_class, is_continuation_byte

# Printable bytes map to themselves in a byte-level vocabulary. The remaining bytes map, in order,
# to the characters starting at U+0100.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
BYTE_TO_CHARACTER = {byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE)}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

_LETTERS = byte_class(rb"[A-Za-z]")
# Non-ASCII whitespace can only start with the bytes C2 and E1 to E3.
_NEVER_SPACE = byte_class(rb"[^\x00-\x20\xC2\xE1-\xE3]")
_MAX_CACHED_PIECES = 750_000
_PIECES_PER_CALL = 256
_SLICE_BYTES = 2 * 1024 * 1024
_DECODED_SCHEMA = "decoded_bytes binary"


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer, in the JSON format of the ``tokenizers`` library."""

    definition: str

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a tokenizer JSON file, or a ``.tiktoken`` file of base64 tokens and ranks."""
        if not path.endswith(".tiktoken"):
            return cls(Path(path).read_text("utf-8"))
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls.of_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def of_ranks(cls, ranks: dict[bytes, int]) -> Vocabulary:
        """Build a tokenizer that always merges the adjacent pair forming the lowest-ranked token.

        It splits text with the byte-level pre-tokenizer's built-in regex and has no special tokens.
        """
        ids = {
            _bytes_to_token_string(token): ranks[token]
            for token in sorted(ranks, key=ranks.get)
        }
        splits = ((token[:i], token[i:]) for token in ids for i in range(1, len(token)))
        merges = [
            (left, right) for left, right in splits if left in ids and right in ids
        ]
        tokenizer = Tokenizer(models.BPE(ids, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        tokenizer.decoder = decoders.ByteLevel()
        return cls(tokenizer.to_str())

    def __post_init__(self) -> None:
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        flags = ("lstrip", "rstrip", "single_word")
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(config[step] for step in ("normalizer", "truncation", "padding"))
            or any(token[flag] for token in config["added_tokens"] for flag in flags)
        ):
            raise ValueError(
                "the tokenizer must be byte-level and leave the text as it is"
            )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, offsets: bool = True, decode: bool = False
) -> DataFrame:
    """Add each text's token ``ids``. Special tokens in the text are recognized, but none are added.

    With ``offsets``, ``token_starts`` and ``token_ends`` give each token's code point range in the
    text; a character split across tokens falls in the range of each. With ``decode``, the ids are
    decoded in the same pass, as in :func:`decode_ids`.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, partial(Codec, vocabulary.definition)
    )

    def encode_batch(texts: pa.Array) -> Columns:
        ids, bounds = get_codec().encode(texts)
        columns = {"ids": lists(ids, bounds)}
        if offsets:
            starts, ends = get_codec().offsets(ids, bounds)
            columns |= {
                "token_starts": lists(starts, bounds),
                "token_ends": lists(ends, bounds),
            }
        if decode:
            columns["decoded_bytes"] = get_codec().decode(ids, bounds)
        return columns

    fields = ["ids array<int>"]
    fields += ["token_starts array<int>", "token_ends array<int>"] if offsets else []
    fields += [_DECODED_SCHEMA] if decode else []
    encoded = with_derived_columns(
        docs, encode_batch, ", ".join(fields), slice_bytes=_SLICE_BYTES
    )
    return _with_decoded_text(encoded) if decode else encoded


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into ``decoded_bytes`` and ``decoded_text`` columns.

    Token bytes are concatenated before UTF-8 decoding, which restores characters split across
    tokens. If the ids start or end mid-character, the text contains U+FFFD at that position.
    Nulls decode to empty output, and an out-of-vocabulary id raises an error.
    """
    get_codec = cache_per_worker(df.sparkSession, partial(Codec, vocabulary.definition))

    def decode_batch(ids: pa.ListArray) -> Columns:
        bounds = lengths_to_bounds(ids.value_lengths().to_numpy())
        return {"decoded_bytes": get_codec().decode(ids.flatten().to_numpy(), bounds)}

    non_null_ids = F.coalesce(F.array_compact("ids"), F.array())
    return _with_decoded_text(
        with_derived_columns(
            df, decode_batch, _DECODED_SCHEMA, [non_null_ids], _SLICE_BYTES
        )
    )


def _with_decoded_text(df: DataFrame) -> DataFrame:
    return df.withColumn("decoded_text", valid_text("decoded_bytes"))


def _bytes_to_token_string(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_TO_CHARACTER)


class Codec:
    """A per-worker tokenizer with an id-to-bytes lookup table and a cache of encoded pieces."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[bytes, bytes] = {}
        vocab = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        tokens: list[bytes | None] = [None] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            raw = token.translate(CHARACTER_TO_BYTE)
            tokens[token_id] = (
                token.encode() if token_id in added_tokens else raw.encode("latin-1")
            )
        self._tokens = pa.array(tokens, pa.binary())
        data, bounds = unpack_binary_column(self._tokens)
        self._lengths = np.diff(bounds)
        self._characters = group_sums(~is_continuation_byte(data), bounds).astype(
            np.int32
        )
        self._starts_inside = is_continuation_byte(np.append(data, 0)[bounds[:-1]])

        # A piece must not start at a byte that could be in the middle of an added token.
        protected_bytes = set(
            b"".join(tokens[token_id][1:] for token_id in added_tokens)
        )
        self._cuts_spaces = ord(" ") not in protected_bytes
        self._ends_word = bytes(
            byte < 0x80 and not _LETTERS[byte] and byte not in protected_bytes
            for byte in range(256)
        )

    def __len__(self) -> int:
        return len(self._tokens)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's bounds within them."""
        data, bounds = unpack_binary_column(texts)
        split_points = self._cuts(data, bounds)
        dict_encoded = packed(data, split_points).dictionary_encode()
        pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids, piece_bounds = unpack_binary_column(
            self._ids_of(pieces).take(dict_encoded.indices), np.int32
        )
        return ids, piece_bounds[np.searchsorted(split_points, bounds)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
        """Decode each group of token ids to bytes."""
        is_in_range = (ids >= 0) & (ids < len(self))
        tokens = self._tokens.take(ids) if is_in_range.all() else None
        if tokens is None or tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        data, token_bounds = unpack_binary_column(tokens)
        return packed(data, token_bounds[bounds])

    def offsets(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and exclusive end offset within its text, in code points."""
        char_counts = self._characters.take(ids)
        char_bounds = lengths_to_bounds(char_counts)
        ends = (
            char_bounds[1:] - np.repeat(char_bounds[bounds[:-1]], np.diff(bounds))
        ).astype(np.int32)
        return ends - char_counts - self._starts_inside.take(ids), ends

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Find split points: between texts, after letter runs, and at the space before a word."""
        content = data.tobytes()
        is_split = np.zeros(len(data) + 1, bool)
        is_letter, ends_word, never_space = (
            np.frombuffer(content.translate(table), bool)
            for table in (_LETTERS, self._ends_word, _NEVER_SPACE)
        )
        is_split[1:-1] = is_letter[:-1] & ends_word[1:]
        if self._cuts_spaces:
            is_split[:-2] |= (data[:-1] == ord(" ")) & never_space[1:]
        is_split[bounds] = True
        return np.flatnonzero(is_split)

    def _ids_of(self, pieces: np.ndarray) -> pa.BinaryArray:
        """Return the packed token ids of distinct pieces, tokenizing only the cache misses."""
        if len(self._known) > _MAX_CACHED_PIECES:
            self._known.clear()
        results = list(map(self._known.get, pieces))
        miss_indices = [index for index, ids in enumerate(results) if ids is None]
        uncached, ids = pieces[miss_indices].tolist(), array("i")
        for start in range(0, len(uncached), _PIECES_PER_CALL):
            words = list(map(bytes.decode, uncached[start : start + _PIECES_PER_CALL]))
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.extend(encoding.ids)
        ids = np.frombuffer(ids, np.int32)
        piece_bounds = np.searchsorted(
            lengths_to_bounds(self._lengths[ids]),
            lengths_to_bounds(list(map(len, uncached))),
        )
        encoded = packed(ids, piece_bounds).to_numpy(zero_copy_only=False)
        for index, piece, piece_ids in zip(miss_indices, uncached, encoded):
            results[index] = self._known[piece] = piece_ids
        return pa.array(results, pa.binary())
