"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

A byte is encoded as eight binary decisions. Each of the 255 possible decisions has a context tree
over the preceding bytes, most recent first. A node with ``a`` zeros and ``b`` ones assigns its data
the Krichevsky-Trofimov probability ``Pe``, and weights that against its children:
``Pw = (Pe + product of the children's Pw) / 2``. The next bit's probability is thus a mixture of
the estimates at all depths, in which a node's own estimate has the weight ``Pe / (2 * Pw)``.

The model depends only on *n-gram* counts. An n-gram is a byte and the ``depth`` bytes before it,
packed into one integer with the oldest byte least significant. The trees split into independent
*branches*, keyed by the two most recent context bytes, and fixed-size *top levels* above them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BRANCH_DEPTH = 2
MAX_DEPTH = 7

_LOG_HALF = math.log(0.5)


def get_branch_keys(ngrams: np.ndarray, depth: int) -> np.ndarray:
    """Return the two most recent context bytes of each n-gram."""
    return ngrams >> np.uint64(8 * (depth - BRANCH_DEPTH)) & np.uint64(0xFFFF)


@dataclass(frozen=True)
class Nodes:
    """The nodes at one depth, keyed by decision and context, with bit counts and ``log(Pw)``."""

    keys: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_weight: np.ndarray

    @classmethod
    def over(
        cls, keys: np.ndarray, counts: np.ndarray, log_children: np.ndarray | None
    ) -> Nodes:
        """Build nodes weighted against their children's summed ``log(Pw)`` (None for leaves)."""
        log_estimate = _kt_log_probability(counts)
        if log_children is None:
            return cls(keys, counts, log_estimate, np.ones(len(keys)))
        log_sum = np.logaddexp(log_estimate, log_children)
        return cls(keys, counts, log_sum + _LOG_HALF, np.exp(log_estimate - log_sum))

    def merged(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return parent indices, plus each parent's key, counts and summed child ``log(Pw)``."""
        keys, parents = np.unique(self.keys >> np.uint64(8), return_inverse=True)
        counts = np.stack(
            [np.bincount(parents, bit_counts, len(keys)) for bit_counts in self.counts]
        )
        return parents, keys, counts, np.bincount(parents, self.log_weighted, len(keys))

    def mix(
        self, indices: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | float
    ) -> np.ndarray:
        """Mix the estimates of ``bits`` at the nodes in ``indices`` with ``child_probs``."""
        zeros, ones = self.counts[:, indices]
        estimate = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        return self.own_weight[indices] * (estimate - child_probs) + child_probs


def compute_branch_roots(
    ngrams: np.ndarray, counts: np.ndarray, depth: int
) -> Iterator[tuple[Nodes, np.ndarray, np.ndarray, np.ndarray]]:
    """Aggregate complete branches bottom-up, once for each bit position in a byte.

    Yields the branch roots and, for each n-gram, its root index, bit and that bit's probability.
    """
    symbols, contexts = np.divmod(ngrams, np.uint64(256**depth))
    for bit_position in reversed(range(8)):
        bits = (symbols >> np.uint64(bit_position) & np.uint64(1)).astype(bool)
        decisions = (symbols | np.uint64(256)) >> np.uint64(bit_position + 1)
        keys, indices = np.unique(
            decisions << np.uint64(8 * depth) | contexts, return_inverse=True
        )
        bit_counts = np.stack(
            [np.bincount(indices, counts * mask, len(keys)) for mask in (~bits, bits)]
        )
        nodes = Nodes.over(keys, bit_counts, None)
        probs = nodes.mix(indices, bits, 0.0)
        for _ in range(depth - BRANCH_DEPTH):
            parents, *parent_stats = nodes.merged()
            nodes, indices = Nodes.over(*parent_stats), parents[indices]
            probs = nodes.mix(indices, bits, probs)
        yield nodes, indices, bits, probs


@dataclass(frozen=True)
class TopLevels:
    """All nodes at depths 1 and 0, stored in dense arrays indexed by key."""

    levels: tuple[Nodes, Nodes]

    @classmethod
    def over(
        cls, keys: np.ndarray, counts: np.ndarray, log_children: np.ndarray
    ) -> TopLevels:
        """Build the top levels from branch statistics aggregated to depth 1."""
        dense_counts = np.zeros((2, 256 * 256))
        dense_log_children = np.zeros(256 * 256)
        dense_counts[:, keys], dense_log_children[keys] = counts, log_children
        level_one = Nodes.over(
            np.arange(256 * 256, dtype=np.uint64), dense_counts, dense_log_children
        )
        return cls((level_one, Nodes.over(*level_one.merged()[1:])))

    def code_lengths(
        self, ngrams: np.ndarray, counts: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte. Requires complete branches."""
        lengths = np.zeros(len(ngrams))
        for nodes, indices, bits, probs in compute_branch_roots(ngrams, counts, depth):
            keys = nodes.keys[indices].astype(np.int64)
            for level in self.levels:
                keys >>= 8
                probs = level.mix(keys, bits, probs)
            lengths -= np.log2(probs)
        return lengths


def _kt_log_probability(counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    gamma_args = np.concatenate([counts + 0.5, counts.sum(axis=0, keepdims=True) + 1])
    unique_args, inverse = np.unique(gamma_args, return_inverse=True)
    zeros, ones, total = np.fromiter(map(math.lgamma, unique_args), float)[
        inverse.reshape(3, -1)
    ]
    return zeros + ones - total - math.log(math.pi)
