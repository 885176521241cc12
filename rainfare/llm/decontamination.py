"""Benchmark contamination detection in a corpus, using an Aho-Corasick automaton.

Documents and benchmark items are normalised the same way: A to Z are lowercased, and words are runs
of ASCII letters, digits and non-ASCII characters. A *window* is ``window_words`` consecutive words
of a benchmark item's question or answer, or all of its words if it has fewer.

The automaton stores each benchmark text once, split into *anchors* of half a window, so that every
window contains a complete anchor. One scan of a document finds the anchors; the candidate windows
around each are then compared exactly, and the matches are mapped back to the original text.

A null text has no words. Each document is evaluated on its text alone, so ids may be null or
duplicated, and other columns pass through unless their names collide with an output column. Items
without words match nothing, and rows sharing an ``item_id`` are treated as one item. An item with a
null id still produces hits but is omitted from ``item_ids``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.llm.arrays import lists, concat_ranges, to_struct_array, group_sums
from rainfare.llm.tasks import (
    Columns,
    cache_per_worker,
    stored,
    unique_column_name,
    valid_text,
    with_derived_columns,
)
from rainfare.llm.texts import Texts, Words, byte_class

WINDOW_WORDS = 13
# A document is contaminated if at least 1 / WORDS_PER_HIT of its words are hits.
WORDS_PER_HIT = 20
# An automaton and its windows use about 80 times as much memory as their source texts.
AUTOMATON_TEXT_BYTES = 8 << 20

_WORD_BYTES = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
_CONTAMINATION_SCHEMA = """
    n_words long, n_hit long, item_ids array<string>,
    spans array<struct<start: long, end: long, first_word: long, n_words: long>>
"""


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` to ``docs``.

    ``items`` has an ``item_id`` and the text columns ``fields``, such as a question and its answer.
    A word is a hit if it falls within a matched window. ``spans`` are the contiguous runs of hits,
    as code point offsets into the original text, and ``item_ids`` are sorted as strings.

    The corpus is scanned once, without a shuffle. Benchmarks larger than ``automaton_text_bytes``
    are split into shards of about that size, with one scan per shard. Only the hits from these
    scans are materialized, and they are joined to the corpus for the final scan.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    *prior_shards, last_shard = _parts(items, fields, automaton_text_bytes)
    prior_cols = []
    if prior_shards:
        join_key, *prior_cols = (
            unique_column_name(docs, name)
            for name in ("_digest", "_spans", "_item_ids")
        )
        prior_hits = _find_hits_by_text(
            docs.select("text"), prior_shards, window_words
        ).toDF(join_key, *prior_cols)
        docs = (
            docs.withColumn(join_key, _text_digest())
            .join(prior_hits, join_key, "left")
            .drop(join_key)
        )
    docs = _scan_documents(docs, last_shard, window_words, prior_cols).drop(*prior_cols)
    n_hit = F.col("n_hit")
    return docs.withColumn(
        "contaminated", (n_hit > 0) & (WORDS_PER_HIT * n_hit >= F.col("n_words"))
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, fields: Sequence[str] = ("text",)
) -> DataFrame:
    """Return the uncontaminated rows of ``docs``, unchanged."""
    flagged = find_contamination(
        docs.select(F.struct("*").alias("row"), "text"), items, fields
    )
    return flagged.filter(~F.col("contaminated")).select("row.*")


def _parts(
    items: DataFrame, fields: Sequence[str], shard_bytes: int
) -> list[DataFrame]:
    """Hash-partition the benchmark texts into one or more shards of about ``shard_bytes``."""
    texts = F.explode(F.array(*map(valid_text, fields))).alias("text")
    item_texts = items.select(F.col("item_id").cast("string"), texts).distinct()
    n_shards = (
        1
        + (item_texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0)
        // shard_bytes
    )
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    return [item_texts.filter(shard_id == i) for i in range(n_shards)]


def _scan_documents(
    docs: DataFrame, shard: DataFrame, window_words: int, prior_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the matches for one shard, merged with the spans and item ids in ``prior_cols``."""
    get_matcher = cache_per_worker(
        docs.sparkSession, partial(_Matcher, shard.toArrow(), window_words)
    )
    inputs = [valid_text(), *map(F.col, prior_cols)]
    return with_derived_columns(
        docs,
        lambda *columns: get_matcher().findings(*columns),
        _CONTAMINATION_SCHEMA,
        inputs,
    )


def _find_hits_by_text(
    texts: DataFrame, shards: Sequence[DataFrame], window_words: int
) -> DataFrame:
    """Return ``digest``, ``spans`` and ``item_ids`` for each distinct text matching any shard."""
    hit_cols = ("spans", "item_ids")

    def find_shard_hits(shard: DataFrame) -> DataFrame:
        matched = _scan_documents(texts, shard, window_words).filter("n_hit > 0")
        return stored(
            matched.select(_text_digest().alias("digest"), *hit_cols).distinct()
        )

    agg_exprs = (F.flatten(F.collect_list(name)).alias(name) for name in hit_cols)
    return stored(
        reduce(DataFrame.union, map(find_shard_hits, shards))
        .groupBy("digest")
        .agg(*agg_exprs)
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(valid_text(), 256))


class _NormalisedTexts:
    """The normalised ``words`` of a batch of texts, also joined into one space-delimited ``text``.

    ``places`` holds the offset of the space before each word.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray) -> None:
        self.words = Texts.of(column, lower=True).words(_WORD_BYTES)
        joined_bytes, self.places = self.words.spaced()
        # Latin-1 maps each byte to one character, so string offsets equal byte offsets.
        self.text = " " + joined_bytes.tobytes().decode("latin-1")

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[str]:
        """Yield each word range with a space on either side, so that only whole words match."""
        spans = zip(self.places[starts], self.places[stops] + 1)
        return (self.text[start:stop] for start, stop in spans)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.words.bounds, word_indices, "right") - 1

    def runs(self, widths: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and stops of sliding word windows, using each text's own width."""
        counts = np.where(widths > 0, (self.words.counts - widths) // stride + 1, 0)
        offsets = stride * concat_ranges(np.zeros_like(counts), counts)
        starts = np.repeat(self.words.bounds[:-1], counts) + offsets
        return starts, starts + np.repeat(widths, counts)


class _Matcher:
    """An anchor automaton for benchmark items, with an inverted index from windows to items."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        self._window_words = window_words
        self._anchor_words = (window_words + 1) // 2
        self._item_ids = items["item_id"].to_pylist()
        item_texts = _NormalisedTexts(items["text"])
        lengths = item_texts.words.counts

        self._windows: dict[str, int] = {}
        starts, stops = item_texts.runs(np.minimum(lengths, window_words), 1)
        windows = item_texts.phrases(starts, stops)
        window_ids = (
            self._windows.setdefault(window, len(self._windows)) for window in windows
        )
        window_ids, self._holders = _distinct_pairs(
            np.fromiter(window_ids, np.int64), item_texts.owners(starts)
        )
        self._holder_bounds = np.searchsorted(
            window_ids, np.arange(len(self._windows) + 1)
        )

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        widths = np.where(lengths < window_words, lengths, self._anchor_words)
        for anchor in item_texts.phrases(*item_texts.runs(widths, self._anchor_words)):
            self._automaton.add_word(anchor, anchor.count(" ") - 1)
        self._automaton.make_automaton()

    def findings(
        self,
        texts: pa.Array,
        prior_spans: pa.Array | None = None,
        prior_item_ids: pa.Array | None = None,
    ) -> Columns:
        """Return the contamination columns for ``texts``, merged with any prior matches."""
        docs = _NormalisedTexts(texts)
        starts, stops, window_ids = self._occurrences(docs)
        matched_ids = self._items_by_text(docs.owners(starts), window_ids, len(texts))
        if prior_spans is not None:
            prior_starts = docs.words.bounds[
                prior_spans.value_parent_indices().to_numpy()
            ]
            prior_starts = (
                prior_starts + prior_spans.flatten().field("first_word").to_numpy()
            )
            starts = np.append(starts, prior_starts)
            stops = np.append(
                stops, prior_starts + prior_spans.flatten().field("n_words").to_numpy()
            )
            matched_ids = [
                ids.union(prior or ())
                for ids, prior in zip(matched_ids, prior_item_ids.to_pylist())
            ]
        sorted_ids = [sorted(ids - {None}) for ids in matched_ids]
        return _merge_hit_spans(docs.words, starts, stops) | {"item_ids": sorted_ids}

    def _occurrences(
        self, docs: _NormalisedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, stop and window id of every match contained in a single text."""
        matches = self._automaton.iter(docs.text) if self._windows else ()
        ends, widths = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        starts = np.searchsorted(docs.places, ends) - widths

        # A match is an entire short item, an anchor at any offset within a window, or both.
        anchor_offsets = np.arange(self._window_words - self._anchor_words + 1)
        candidate_starts = np.unique(
            starts[widths == self._anchor_words, None] - anchor_offsets
        )
        candidate_starts = candidate_starts[candidate_starts >= 0]
        stops = np.append(starts + widths, candidate_starts + self._window_words)
        starts = np.append(starts, candidate_starts)
        in_one_text = stops <= docs.words.bounds[docs.owners(starts) + 1]
        starts, stops = starts[in_one_text], stops[in_one_text]

        window_ids = (
            self._windows.get(phrase, -1) for phrase in docs.phrases(starts, stops)
        )
        window_ids = np.fromiter(window_ids, np.int64)
        return (
            starts[window_ids >= 0],
            stops[window_ids >= 0],
            window_ids[window_ids >= 0],
        )

    def _items_by_text(
        self, text_indices: np.ndarray, window_ids: np.ndarray, n_texts: int
    ) -> list[set]:
        matched_ids = [set() for _ in range(n_texts)]
        text_indices, window_ids = _distinct_pairs(text_indices, window_ids)
        bounds = self._holder_bounds[window_ids], self._holder_bounds[window_ids + 1]
        for text_index, start, stop in zip(text_indices, *bounds):
            matched_ids[text_index].update(
                self._item_ids[row] for row in self._holders[start:stop]
            )
        return matched_ids


def _distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``(major, minor)`` integer pairs in ascending order."""
    return np.divmod(np.unique(major << 32 | minor), 1 << 32)


def _merge_hit_spans(words: Words, starts: np.ndarray, stops: np.ndarray) -> dict:
    """Merge overlapping or adjacent word ranges and map them to offsets in the original texts."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_stops[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    starts = starts[is_new_span]
    stops = max_stops[np.roll(is_new_span, -1)]
    text_indices = text_indices[is_new_span]

    offsets = words.texts.character_offsets(
        np.stack([words.starts[starts], words.ends[stops - 1]])
    )
    lengths = stops - starts
    text_bounds = np.searchsorted(starts, words.bounds)
    first_words = starts - words.bounds[text_indices]
    spans = to_struct_array(
        start=offsets[0], end=offsets[1], first_word=first_words, n_words=lengths
    )
    hit_counts = group_sums(lengths, text_bounds)
    return {
        "n_words": words.counts,
        "n_hit": hit_counts,
        "spans": lists(spans, text_bounds),
    }
