"""Shingle sets and prefix-filter signatures. Any two similar sets share at least one signature.

Shingles are sorted by ascending frequency. If up to ``m`` shingles of a set may be missing from a
match, its prefix is long enough that removing any ``m`` leaves at least one signature intact. A
rare shingle is a signature by itself. Frequent shingles would produce false-positive candidates, so
they are combined into pairs or triples, and the prefix is extended to compensate. Combinations are
formed within small hash buckets, which keeps their number linear in the prefix length. See Wang,
Xiao et al., "Local similarity search for unstructured text" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rainfare.llm.arrays import (
    lengths_to_bounds,
    mix64,
    concat_ranges,
    is_run_start,
    group_sums,
    window_hashes,
)
from rainfare.llm.texts import Texts

UNIQUE_LEVEL = 0
"""Frequency level of a shingle unique to one document. Level ``n`` is up to ``2**n`` documents."""

# Minimum levels for pair and triple signatures: over 32 and over 1,024 documents, respectively.
_CLASS_LEVELS = (6, 11)
# Across one bucket of each class, up to 0 + 1 + 2 shingles do not complete a combination.
_IDLE_PER_CELL = 3


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the per-text offsets."""
    words = Texts.of(texts, lower=True).words()
    hashes = words.hashes()
    word_offsets = words.bounds[:-1]
    counts = words.counts
    windows = window_hashes(np.append(hashes, np.zeros(width, np.uint64)), width)
    is_short = (counts > 0) & (counts < width)
    for offset, count in zip(
        word_offsets[is_short].tolist(), counts[is_short].tolist()
    ):
        windows[offset] = window_hashes(hashes[offset : offset + count], count)[0]

    sizes = np.maximum(counts - width + 1, is_short)
    shingles = windows[concat_ranges(word_offsets, sizes)]
    bounds = lengths_to_bounds(sizes)
    for start, stop in pairwise(bounds.tolist()):
        shingles[start:stop].sort()
    is_first = is_run_start(shingles)
    is_first[bounds[:-1][sizes > 0]] = True
    return shingles[is_first], lengths_to_bounds(group_sums(is_first, bounds))


def frequency_levels(doc_counts: np.ndarray) -> np.ndarray:
    """Convert document frequencies to levels: the base-2 logarithm, rounded up."""
    return np.ceil(np.log2(doc_counts)).astype(np.uint8)


def min_overlap(size: int | np.ndarray, threshold: Fraction) -> int | np.ndarray:
    """Return the minimum number of shingles a set of this size must share to meet the threshold."""
    return -(-size * threshold.numerator // threshold.denominator)


def prefix_signatures(
    shingles: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sorted shingle set's distinct signatures and the maximum match size for each.

    The later the first shared signature of two sets occurs, the more mismatches precede it. This
    bounds how large the other set can be while still meeting the similarity threshold.
    """
    order = np.argsort(levels, kind="stable")
    size = len(shingles)
    shingles, levels, min_shared = (
        shingles[order],
        levels[order],
        min_overlap(size, threshold),
    )
    # A pair is matched using the smaller set's bucket count, so generate signatures for every
    # power-of-two size range that could contain a smaller match.
    exponents = range(min_shared.bit_length() - 1, size.bit_length())
    bucket_counts = {
        (min_overlap(2**exp, threshold) - 1) // _IDLE_PER_CELL for exp in exponents
    }
    parts = [
        part
        for n in bucket_counts
        for part in _signatures_by_class(shingles, levels, size - min_shared, n)
    ]
    signatures, mismatches = map(np.concatenate, zip(*parts))

    order = np.lexsort((mismatches, signatures))
    earliest = order[is_run_start(signatures[order])]
    scale = 1 + 1 / threshold
    max_match_sizes = (
        size - mismatches[earliest]
    ) * scale.numerator // scale.denominator - size
    return signatures[earliest], max_match_sizes


def _signatures_by_class(
    shingles: np.ndarray, levels: np.ndarray, max_mismatches: int, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield prefix signatures by class, each with its mismatch count if it is the first shared."""
    arity = 1 + np.searchsorted(_CLASS_LEVELS if n_buckets else (), levels, "right")
    if arity[max_mismatches] == 1:
        shared = np.flatnonzero(levels[: max_mismatches + 1] != UNIQUE_LEVEL)
        yield shingles[shared], shared
        return

    bucket = (shingles % np.uint64(n_buckets)).astype(np.int64) + n_buckets * arity
    order = np.argsort(bucket, kind="stable")
    rank_in_bucket = np.empty(len(bucket), np.int64)
    rank_in_bucket[order] = np.arange(len(bucket)) - np.searchsorted(
        bucket[order], bucket[order]
    )
    # Mismatches needed to eliminate every signature of the prefix ending at each position.
    coverage = np.cumsum(rank_in_bucket >= arity - 1)
    in_prefix = order <= np.searchsorted(coverage, max_mismatches + 1)
    members = order[in_prefix & (levels[order] != UNIQUE_LEVEL)]

    # Build each combination backwards from its last member, adding earlier shingles in its bucket.
    last_idx = members
    first_idx = np.arange(len(members))
    hashes = shingles[members]
    for size in range(1, len(_CLASS_LEVELS) + 2):
        is_complete = arity[last_idx] == size
        yield hashes[is_complete], coverage[last_idx[is_complete]] - 1
        fanout = np.where(is_complete, 0, rank_in_bucket[members[first_idx]])
        last_idx = np.repeat(last_idx, fanout)
        first_idx = concat_ranges(first_idx - fanout, fanout)
        hashes = mix64(np.repeat(hashes, fanout)) + shingles[members[first_idx]]
