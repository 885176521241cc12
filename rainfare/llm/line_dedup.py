"""Corpus-wide deduplication of repeated runs of lines, using winnowing.

Texts are split on line feeds, and lines are trimmed and compared by a 64-bit hash. Blank lines are
skipped. A *run* is at least ``min_lines`` consecutive lines, or fewer if they total at least
``min_words`` words. A line is removed if it belongs to a run that also occurs earlier, in the same
document or in one with a smaller id. The first occurrence of every line is therefore kept.

1. Each minimal run is a window, and its minimum line hash is its fingerprint. Identical runs have
   identical windows, so they always share a fingerprint (Schleimer, Wilkerson and Aiken, 2003).
2. Each occurrence of a fingerprint is joined only to its earliest occurrence, and the match is
   extended in both directions while the lines are equal.
3. A common line can be the fingerprint of unrelated runs. Windows not covered by their match are
   therefore joined again on all of their lines, which makes the result exact.
4. A line too short to be a run counts as one if it occurs in at least ``min_documents`` documents.
   It may not be any window's fingerprint, so short lines are counted separately by hash.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rainfare.llm.arrays import (
    lengths_to_bounds,
    lists,
    bounds_to_group_ids,
    concat_ranges,
    to_struct_array,
)
from rainfare.llm.tasks import (
    Columns,
    document_key,
    stored,
    unique_column_name,
    with_derived_columns,
)
from rainfare.llm.texts import Lines, Texts
from rainfare.operators.rows import with_columns_evaluated_once

MIN_LINES = 2
MIN_WORDS = 8
# Two documents may share a short line by chance.
MIN_DOCUMENTS = 3

# Line hashes are stored in overlapping pages, so the cost of a match is independent of text length.
_PAGE_LINES = 64
_PAGES = """pages array<struct<
    page: int,
    hashes: array<long>,
    extents: array<struct<first: int, last: int>>,
    windows: array<struct<at: int, start: int, stop: int>>,
    short_lines: array<int>
>>"""


def remove_boilerplate(docs: DataFrame) -> DataFrame:
    """Remove duplicate lines, except isolated short ones in under ``MIN_DOCUMENTS`` documents."""
    return remove_repeated_runs(docs, MIN_LINES, MIN_WORDS, MIN_DOCUMENTS)


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    min_documents: int | None = None,
) -> DataFrame:
    """Remove duplicate runs from ``text`` and add a ``removed_lines`` column.

    The defaults remove only long passages; use :func:`remove_boilerplate` to clean a corpus.

    ``removed_lines`` holds zero-based line numbers in the original text. Blank lines following a
    removed line are removed too, and a fully duplicated document is left with no words. Null texts
    and texts without duplicates are returned unchanged. Rows with the same id are ordered by text
    hash and null ids sort last; identical rows count as one document and all get the same result.
    Other columns pass through.
    """
    key_col, removed_col, lines_col = (
        unique_column_name(docs, name) for name in ("_key", "_numbers", "_lines")
    )
    removed_lines = (
        _find_repeated_runs(docs, min_lines, min_words, min_documents)
        .select(
            F.col("document").alias(key_col),
            F.explode(F.sequence("first", "last")).alias("line"),
        )
        .groupBy(key_col)
        .agg(F.array_sort(F.collect_set("line")).alias(removed_col))
    )
    # Deletions grow with the corpus, so never broadcast them. A hash join avoids sorting the texts.
    deletions = stored(removed_lines).hint("shuffle_hash")
    joined = docs.withColumn(key_col, document_key()).join(deletions, key_col, "left")
    has_deletions = F.col(removed_col).isNotNull()
    joined = with_columns_evaluated_once(
        joined, **{lines_col: F.when(has_deletions, F.split("text", "\n"))}
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), removed_col
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get(lines_col, i)), "\n"
    )
    output_columns = {
        "text": F.when(has_deletions, deduplicated_text).otherwise(F.col("text")),
        "removed_lines": F.coalesce(removed_col, F.array().cast("array<int>")),
    }
    return joined.withColumns(output_columns).drop(key_col, removed_col, lines_col)


def _find_repeated_runs(
    docs: DataFrame, min_lines: int, min_words: int, min_documents: int | None
) -> DataFrame:
    """Return each duplicate run's ``document``, ``first`` and ``last`` line. Runs may overlap."""
    if min_lines < 1 or min_words < 1:
        raise ValueError("a run needs at least one line and one word")
    if min_documents is not None and min_documents < 1:
        raise ValueError("a common line needs at least one document")
    winnow = partial(_winnow_pages, min_lines=min_lines, min_words=min_words)
    paged_docs = with_derived_columns(
        docs.select(document_key().alias("document"), "text"), winnow, _PAGES
    )
    # Deduplicate the pages of identical rows, which the joins would otherwise pair with each other.
    pages = stored(paged_docs.select("document", F.inline("pages")).distinct())
    matches = stored(_extend_matches(pages))

    def is_covered(window: Column) -> Column:
        return (window["start"] >= F.col("start")) & (window["stop"] <= F.col("stop"))

    uncovered = F.filter("windows", lambda window: ~is_covered(window))
    windows = (
        matches.filter("positions > 2")
        .select("document", "hashes", "extents", F.inline(uncovered))
        .withColumn(
            "lines",
            F.slice("hashes", F.col("start") + 1, F.col("stop") - F.col("start")),
        )
        .select(_run_struct().alias("run"), F.xxhash64("lines").alias("lines"))
    )
    earliest = windows.groupBy("lines").agg(
        F.min("run").alias("earliest"), F.count("*").alias("n")
    )
    duplicate_windows = windows.join(stored(earliest.filter("n > 1")), "lines").filter(
        "run != earliest"
    )
    extended_runs = matches.filter(F.exists("windows", is_covered)).select(
        _run_struct().alias("run")
    )
    runs = extended_runs.union(duplicate_windows.select("run"))
    if min_documents is not None:
        runs = runs.union(_find_common_lines(pages, min_documents))
    return runs.select("run.*").distinct()


def _find_common_lines(pages: DataFrame, min_documents: int) -> DataFrame:
    """Return a ``run`` for each repeat of a short line in at least ``min_documents`` documents."""
    short_lines = (
        pages.select(
            "document", "hashes", "extents", F.explode("short_lines").alias("start")
        )
        .withColumn("stop", F.col("start") + 1)
        .select(_run_struct().alias("run"), F.get("hashes", "start").alias("line"))
    )
    common_lines = (
        short_lines.groupBy("line")
        .agg(
            F.min("run").alias("earliest"),
            F.count_distinct("run.document").alias("documents"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    return (
        short_lines.join(stored(common_lines), "line")
        .filter("run != earliest")
        .select("run")
    )


def _run_struct() -> Column:
    first = F.get("extents", "start")["first"]
    last = F.get("extents", F.col("stop") - 1)["last"]
    return F.struct("document", first.alias("first"), last.alias("last"))


def _extend_matches(pages: DataFrame) -> DataFrame:
    """Return each repeat occurrence of a fingerprint, with the ``windows`` that selected it.

    Page lines in [``start``, ``stop``) match the lines around the earliest occurrence.
    """
    positions = pages.withColumn(
        "at", F.explode(F.array_distinct("windows.at"))
    ).select(
        F.get("hashes", "at").alias("fingerprint"),
        F.struct("document", "page", "at").alias("position"),
    )
    repeated_fingerprints = (
        positions.groupBy("fingerprint")
        .agg(F.min("position").alias("origin"), F.count("*").alias("positions"))
        .filter("positions > 1")
    )
    first_occurrences = (
        repeated_fingerprints.select("*", "origin.document", "origin.page")
        .join(pages, ["document", "page"])
        .select(*repeated_fingerprints.columns, F.col("hashes").alias("origin_hashes"))
    )
    matches = (
        positions.join(stored(first_occurrences), "fingerprint")
        .filter("position != origin")
        .select("position.*", "positions", "origin", "origin_hashes")
        .join(pages, ["document", "page"])
    )

    def split_context(hashes_col: str, index_col: str) -> tuple[Column, Column]:
        reversed_prefix = F.reverse(F.slice(hashes_col, 1, F.col(index_col)))
        return reversed_prefix, F.slice(
            hashes_col, F.col(index_col) + 1, F.size(hashes_col)
        )

    def common_prefix_length(left: Column, right: Column) -> Column:
        is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
        return (F.array_position(F.array_append(is_equal, False), False) - 1).cast(
            "int"
        )

    backward_length, forward_length = map(
        common_prefix_length,
        split_context("hashes", "at"),
        split_context("origin_hashes", "origin.at"),
    )
    return matches.select(
        "document",
        "hashes",
        "extents",
        "positions",
        F.filter("windows", lambda window: window["at"] == F.col("at")).alias(
            "windows"
        ),
        (F.col("at") - backward_length).alias("start"),
        (F.col("at") + forward_length).alias("stop"),
    )


def _winnow_pages(texts: pa.Array, min_lines: int, min_words: int) -> Columns:
    """Split each text into pages, assigning each window to its fingerprint line's (``at``) page."""
    words = Texts.of(texts).words()
    lines = words.lines()
    content = words.texts.content
    spans = zip(
        words.starts[lines.word_bounds[:-1]], words.ends[lines.word_bounds[1:] - 1]
    )
    hashes = np.fromiter(
        (xxh3_64_intdigest(content[start:end]) for start, end in spans), np.uint64
    )
    text_ids = bounds_to_group_ids(lines.bounds)
    text_starts = lines.bounds[text_ids]
    text_stops = lines.bounds[text_ids + 1]
    line_indices = np.arange(len(hashes))
    next_line_numbers = np.where(
        line_indices + 1 < text_stops,
        np.roll(lines.numbers, -1),
        lines.totals[text_ids],
    )

    page_starts = np.flatnonzero((line_indices - text_starts) % _PAGE_LINES == 0)
    padded_starts = np.maximum(page_starts - min_lines + 1, text_starts[page_starts])
    lengths = (
        np.minimum(page_starts + _PAGE_LINES + min_lines - 1, text_stops[page_starts])
        - padded_starts
    )
    page_lines = concat_ranges(padded_starts, lengths)
    page_bounds = lengths_to_bounds(lengths)

    min_indices, starts, stops = _window_minima(
        hashes, *_windows(lines, min_lines, min_words)
    )
    window_bounds = np.append(
        np.searchsorted(min_indices, page_starts), len(min_indices)
    )
    offsets = np.repeat(padded_starts, np.diff(window_bounds))
    windows = to_struct_array(
        at=min_indices - offsets, start=starts - offsets, stop=stops - offsets
    )

    short_indices = np.flatnonzero(np.diff(lines.word_bounds) < min_words)
    short_bounds = np.append(
        np.searchsorted(short_indices, page_starts), len(short_indices)
    )
    pages = to_struct_array(
        page=(page_starts - text_starts[page_starts]) // _PAGE_LINES,
        hashes=lists(hashes.view(np.int64)[page_lines], page_bounds),
        extents=lists(
            to_struct_array(
                first=lines.numbers[page_lines], last=next_line_numbers[page_lines] - 1
            ),
            page_bounds,
        ),
        windows=lists(windows, window_bounds),
        short_lines=lists(
            short_indices - np.repeat(padded_starts, np.diff(short_bounds)),
            short_bounds,
        ),
    )
    return {"pages": lists(pages, np.searchsorted(page_starts, lines.bounds))}


def _windows(
    lines: Lines, min_lines: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the minimal runs that begin or end at each line."""
    word_bounds = lines.word_bounds
    text_ids = bounds_to_group_ids(lines.bounds)
    line_indices = np.arange(len(text_ids))
    stops = np.minimum(
        line_indices + min_lines,
        np.searchsorted(word_bounds, word_bounds[:-1] + min_words),
    )
    starts = np.searchsorted(word_bounds, word_bounds[1:] - min_words, "right") - 1
    starts = np.maximum(line_indices + 1 - min_lines, starts)
    forward_mask = stops <= lines.bounds[text_ids + 1]
    backward_mask = (starts >= lines.bounds[text_ids]) & (
        stops[starts] != line_indices + 1
    )
    return (
        np.concatenate([line_indices[forward_mask], starts[backward_mask]]),
        np.concatenate([stops[forward_mask], line_indices[backward_mask] + 1]),
    )


def _window_minima(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's rightmost minimum-hash index, start and stop, sorted by that index."""
    min_indices = starts
    for offset in range(1, (stops - starts).max(initial=0)):
        candidates = np.minimum(starts + offset, stops - 1)
        min_indices = np.where(
            hashes[candidates] <= hashes[min_indices], candidates, min_indices
        )
    order = np.argsort(min_indices, kind="stable")
    return min_indices[order], starts[order], stops[order]
