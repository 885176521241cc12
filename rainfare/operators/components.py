"""Connected components of a graph given as edges from ``source`` to ``target``.

Uses randomized contraction: each node merges into the locally reachable node with the lowest
random priority (``ticket``), repeating until no edges remain. Each pass removes a constant
fraction of the nodes, so even a long chain takes logarithmically many passes, and high-degree
nodes are only aggregated or looked up. See Bögeholz, Brand and Todor, "In-database connected
component analysis" (2020). The paper considers only direct neighbours; this implementation
follows all edges buffered in a task, which reduces the number of passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.operators.joins import lookup_join
from rainfare.sizing import estimate_size_bytes
from rainfare.sources.scratch import materialize

_EDGE_COLUMNS = ("source", "target")
# With Spark's default of 10,000 rows per Arrow batch, a task buffers up to a million edges.
_MAX_BUFFERED_BATCHES = 100
_MAX_BUFFERED_BYTES = 16 * 1024 * 1024


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by a member node."""
    label_stack = []
    edges = _normalize_edges(edges)
    while not label_stack or not edges.isEmpty():
        label_stack.append(
            materialize(_min_neighbor_labels(edges, seed=len(label_stack)))
        )
        edges = materialize(
            _normalize_edges(_relabel(edges, label_stack[-1], *_EDGE_COLUMNS))
        )

    labels = label_stack.pop()
    while label_stack:
        labels = materialize(_relabel(label_stack.pop(), labels, "component"))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order each edge's endpoints and deduplicate."""
    non_loop_edges = edges.filter(F.col("source") != F.col("target"))
    return (
        non_loop_edges.select(F.least(*_EDGE_COLUMNS), F.greatest(*_EDGE_COLUMNS))
        .toDF(*_EDGE_COLUMNS)
        .distinct()
    )


def _min_neighbor_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``component`` it merges into in this pass."""

    # Nested so that it is serialized by value and executors do not need to import this package.
    def find_local_components(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        while buffered := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            frames = [
                batch[[col, f"{col}_ticket"]]
                for col in _EDGE_COLUMNS
                for batch in buffered
            ]
            endpoints = pd.concat(
                frame.set_axis(["node", "ticket"], axis=1) for frame in frames
            )
            nodes = endpoints.drop_duplicates("node").sort_values(
                "ticket", ignore_index=True
            )
            pairs = (
                pd.Index(nodes["node"]).get_indexer(endpoints["node"]).reshape(2, -1)
            )
            # Union-find over nodes indexed by priority. Link each edge's higher root to its lower
            # root, compressing paths after each round, until no edge connects different roots.
            parent = np.arange(len(nodes))
            while pairs.size:
                np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                pairs = parent[pairs]
                pairs = pairs[:, pairs[0] != pairs[1]]
            roots = nodes.take(parent).reset_index(drop=True)
            yield nodes.assign(ticket=roots["ticket"], holder=roots["node"])

    # Small partitions allow little local contraction, so coalesce them up to the buffer size.
    if (size_bytes := estimate_size_bytes(edges)) is not None:
        edges = edges.coalesce(1 + size_bytes // _MAX_BUFFERED_BYTES)
    hashed = edges.withColumns(
        {f"{col}_ticket": F.xxhash64(F.lit(seed), col) for col in _EDGE_COLUMNS}
    )
    node_type = edges.schema["source"].dataType.simpleString()
    local_labels = hashed.mapInPandas(
        find_local_components, f"node {node_type}, ticket bigint, holder {node_type}"
    )
    min_label = F.min(F.struct("ticket", "holder"))
    return local_labels.groupBy("node").agg(min_label["holder"].alias("component"))


def _relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` with their labels, leaving unlabelled nodes unchanged."""
    for column in columns:
        df = lookup_join(df, labels.toDF(column, "_label"), [column])
        df = df.withColumn(column, F.coalesce("_label", column)).drop("_label")
    return df
