"""Vectorized word and line splitting for batches of UTF-8 encoded texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from rainfare.llm.arrays import lengths_to_bounds, is_run_start, unpack_binary_column

SLICE_BYTES = 4 * 1024 * 1024
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 256


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table mapping bytes that match ``pattern`` to 1, others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column at row boundaries into slices of about ``size`` bytes (or list items)."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    lengths = length_fn(texts).fill_null(0).to_numpy() + np.int64(ROW_BYTES)
    starts = np.flatnonzero(
        is_run_start(lengths_to_bounds(lengths)[:-1] // size)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


@dataclass(frozen=True)
class Texts:
    """Concatenated texts, each terminated by a line feed. Nulls are treated as empty strings."""

    content: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Texts:
        """Build from an Arrow column. ``lower`` lowercases ASCII letters only."""
        terminated = pc.binary_join_element_wise(
            column.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        data, bounds = unpack_binary_column(terminated)
        return cls(data.tobytes().lower() if lower else data.tobytes(), bounds)

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.content, np.uint8)

    def matches(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in the given :func:`byte_class`."""
        return np.frombuffer(self.content.translate(byte_table), bool)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def words(self, word_bytes: bytes = NOT_SPACE) -> Words:
        """Split into maximal runs of a :func:`byte_class`, which must exclude the line feed."""
        edges = np.flatnonzero(np.diff(self.matches(word_bytes), prepend=False))
        return Words(self, edges, np.searchsorted(edges, self.bounds) // 2)

    def character_offsets(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the buffer to code point offsets within their own texts."""
        starts = self.bounds[np.searchsorted(self.bounds, offsets, "right") - 1]
        continuations = np.flatnonzero(is_continuation_byte(self.data))
        return (
            offsets
            - starts
            - np.searchsorted(continuations, offsets)
            + np.searchsorted(continuations, starts)
        )


@dataclass(frozen=True)
class Words:
    """Word spans in a batch of texts. ``edges`` alternates start and exclusive end byte offsets."""

    texts: Texts
    edges: np.ndarray
    bounds: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return self.edges[::2]

    @property
    def ends(self) -> np.ndarray:
        return self.edges[1::2]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the vocabulary."""
        if not len(self.edges):
            return np.zeros(0, np.intp), pa.array([], pa.large_string())
        # Words alternate with separators; marking the separators as null avoids a copy.
        validity_bitmap = b"\x55" * (len(self.edges) // 8 + 1)
        buffers = [
            pa.py_buffer(part)
            for part in (validity_bitmap, self.edges, self.texts.content)
        ]
        spans = pa.Array.from_buffers(pa.large_string(), len(self.edges) - 1, buffers)
        encoded = spans.dictionary_encode()
        indices = np.frombuffer(encoded.indices.buffers()[1], np.int32, len(encoded))
        return indices[::2].astype(np.intp), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        codes, vocabulary = self.coded()
        return hash_strings(vocabulary)[codes]

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of all words, each followed by one space, and their offsets in it."""
        data = self.texts.data.copy()
        is_edge = np.zeros(len(self.texts.content), bool)
        is_edge[self.edges] = True
        data[self.ends] = ord(" ")
        keep_mask = np.logical_xor.accumulate(is_edge) | is_edge
        return data[keep_mask], lengths_to_bounds(self.ends - self.starts + 1)

    def lines(self) -> Lines:
        """Return the lines that contain at least one word."""
        ends = np.flatnonzero(self.texts.data == ord("\n"))
        starts = np.concatenate([[0], ends + 1])
        word_bounds = np.searchsorted(self.edges, starts) // 2
        text_bounds = self.texts.bounds
        nonblank = np.flatnonzero(np.diff(word_bounds))
        line_bounds = np.searchsorted(starts, text_bounds)
        bounds = np.searchsorted(nonblank, line_bounds)
        return Lines(
            starts=starts[nonblank],
            ends=ends[nonblank],
            numbers=nonblank - np.repeat(line_bounds[:-1], np.diff(bounds)),
            word_bounds=np.append(word_bounds[nonblank], word_bounds[-1]),
            bounds=bounds,
            totals=np.diff(line_bounds),
        )


@dataclass(frozen=True)
class Lines:
    """Lines that contain a word. Line ``numbers`` and per-text ``totals`` include blank lines."""

    starts: np.ndarray
    ends: np.ndarray
    numbers: np.ndarray
    word_bounds: np.ndarray
    bounds: np.ndarray
    totals: np.ndarray
