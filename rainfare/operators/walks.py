"""Random walks on a graph given as an edge list of ``source``, ``target`` and ``weight``."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.functions.literals import array_literal
from rainfare.operators.rows import cached
from rainfare.sizing import choose_task_count
from rainfare.sources.scratch import materialize

MAX_RANKED_NODES = 100_000
_MAX_ITERATIONS = 1_000
_ANDERSON_HISTORY_SIZE = 30


def compute_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank, each node's stationary probability under a random walk.

    With probability ``damping`` the walk follows an outgoing edge, chosen in proportion to its
    integer ``weight``. Otherwise, or from a dangling node, it teleports to a random node. Returns
    ``node``, ``weight_out``, ``weight_in`` and ``score``, with an L1 error of at most ``tolerance``.

    The edge list can be large: it stays on the executors, partitioned by target so that iterations
    need no shuffle. Node IDs must be below ``MAX_RANKED_NODES``, as map grid cell IDs are,
    because every iteration sends the score vector to the tasks.
    """
    edges = materialize(
        edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )
    nodes = (
        edges.select(F.expr("stack(2, source, weight, 0L, target, 0L, weight)"))
        .toDF("node", "leaving", "arriving")
        .groupBy("node")
        .agg(F.sum("leaving").alias("weight_out"), F.sum("arriving").alias("weight_in"))
    )
    node_table = nodes.limit(MAX_RANKED_NODES + 1).toArrow().sort_by("node")
    node_ids = node_table["node"].to_numpy()
    weight_out = node_table["weight_out"].to_numpy()
    if not len(node_ids):
        return nodes.withColumn("score", F.lit(0.0))
    if node_ids.min() < 0 or node_ids.max() >= MAX_RANKED_NODES:
        raise ValueError(f"nodes must be numbered from 0 to {MAX_RANKED_NODES - 1}")

    index_by_node = array_literal(
        np.searchsorted(node_ids, range(node_ids.max() + 1)).tolist(), "array<int>"
    )

    def lookup_by_index(values: np.ndarray, index: Column | str) -> Column:
        return F.get(array_literal(values.tolist(), "array<double>"), index)

    def update_scores(scores: np.ndarray) -> np.ndarray:
        contribution = F.col("weight") * lookup_by_index(
            damping * scores / np.maximum(weight_out, 1), "place"
        )
        contributions_by_node = dict(
            edges_by_target.groupBy("target").agg(F.sum(contribution)).collect()
        )
        link_scores = np.array(
            [contributions_by_node.get(node, 0.0) for node in node_ids.tolist()]
        )
        return link_scores + (1 - link_scores.sum()) / len(node_ids)

    # Materialize to keep the large index array literal out of every iteration's query plan.
    indexed_edges = materialize(
        edges.select(F.get(index_by_node, "source").alias("place"), "target", "weight")
    )
    with cached(
        indexed_edges.repartition(choose_task_count(indexed_edges), "target")
    ) as edges_by_target:
        scores = _solve_fixed_point(
            update_scores,
            np.full(len(node_ids), 1 / len(node_ids)),
            tolerance * (1 - damping),
        )
    return nodes.withColumn(
        "score", lookup_by_index(scores, F.get(index_by_node, "node"))
    )


def _solve_fixed_point(
    update_fn: Callable[[np.ndarray], np.ndarray],
    initial_guess: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Iterate ``update_fn`` until the L1 norm of the residual is below ``tolerance``.

    Uses Anderson acceleration: each guess is the combination of recent results that minimizes the
    residual. This takes several times fewer iterations, and so Spark jobs, than plain fixed-point
    iteration.
    """
    results, residuals, guess = [], [], initial_guess
    for _ in range(_MAX_ITERATIONS):
        result = update_fn(guess)
        residual = result - guess
        if np.abs(residual).sum() < tolerance:
            return result
        results = [*results[-_ANDERSON_HISTORY_SIZE:], result]
        residuals = [*residuals[-_ANDERSON_HISTORY_SIZE:], residual]
        residual_diffs = np.diff(residuals, axis=0).T
        norms = np.maximum(np.linalg.norm(residual_diffs, axis=0), np.finfo(float).tiny)
        coefficients = (
            np.linalg.lstsq(residual_diffs / norms, residual, rcond=None)[0] / norms
        )
        guess = result - coefficients @ np.diff(results, axis=0)
    raise ArithmeticError(f"the walk did not settle in {_MAX_ITERATIONS} steps")
