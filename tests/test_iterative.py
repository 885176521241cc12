"""Tests for connected components, PageRank, k-means and least squares against reference results."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from rainfare.operators.clustering import k_means
from rainfare.operators.components import connected_components
from rainfare.operators.regression import fit_least_squares
from rainfare.operators.walks import MAX_RANKED_NODES, compute_pagerank
from rainfare.plans.places.queries import cell_flow_rank, pickup_hotspots
from rainfare.session import overridden
from tests.support import (
    archive_path,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    table,
)

WEIGHTED_EDGE_SCHEMA = "source int, target int, weight int"


def compute_reference_ranks(edges):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    transitions = 0.85 * weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    scores = np.linalg.solve(np.eye(len(nodes)) - transitions.T, np.ones(len(nodes)))
    return list(
        zip(nodes, weights.sum(axis=1), weights.sum(axis=0), scores / scores.sum())
    )


def assert_ranks_close(actual, expected):
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert sum(abs(a[-1] - b[-1]) for a, b in zip(actual, expected)) < 1e-10


@pytest.mark.parametrize("batch_rows", ["1", "10000"])
def test_connected_components_handles_long_chain_hub_and_cycles(spark, batch_rows):
    chain = Random(1).sample(range(900), 900)
    hub = [(1000, spoke) for spoke in range(1001, 1200)]
    edges = [
        *zip(chain, chain[1:]),
        *hub,
        *hub,
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    Random(2).shuffle(edges)
    # With one row per Arrow batch, each task processes only a small subgraph at a time.
    with overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        labels = collect_sorted_rows(
            connected_components(table(spark, "source int, target int", edges))
        )
    components = defaultdict(list)
    for node, label in labels:
        components[label].append(node)
    assert sorted(components.values()) == [
        list(range(900)),
        list(range(1000, 1200)),
        [2000, 2001],
    ]
    assert all(label in nodes for label, nodes in components.items())


def test_pagerank_handles_cycle_dangling_node_and_self_loop(spark):
    cycle = [(node, (node + 1) % 7, 1) for node in range(7)]
    edges = [*cycle, (0, 1, 2), (3, 20, 5), (30, 30, 1), (40, 0, 1), (40, 30, 3)]
    assert_ranks_close(
        collect_sorted_rows(
            compute_pagerank(table(spark, WEIGHTED_EDGE_SCHEMA, edges))
        ),
        compute_reference_ranks(edges),
    )


def test_pagerank_rejects_node_ids_beyond_limit(spark):
    with pytest.raises(ValueError, match="numbered"):
        compute_pagerank(table(spark, WEIGHTED_EDGE_SCHEMA, [(0, MAX_RANKED_NODES, 1)]))


@pytest.mark.parametrize("name", ["sf0.001", "awkward"])
def test_cell_ranks_match_stationary_distribution(spark, awkward_archive, name):
    data_dir = awkward_archive if name == "awkward" else archive_path(name)
    _, coordinates = run_sql(
        """SELECT pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude FROM trips
           WHERE pickup_longitude BETWEEN -75 AND -73 AND pickup_latitude BETWEEN 40 AND 42
             AND dropoff_longitude BETWEEN -75 AND -73 AND dropoff_latitude BETWEEN 40 AND 42""",
        data_dir,
    )
    cells = np.floor(np.array(coordinates) * 100).tolist()
    ranks = compute_reference_ranks(
        [((x1, y1), (x2, y2), 1) for x1, y1, x2, y2 in cells]
    )
    expected = [(*cell, *metrics) for cell, *metrics in ranks]
    assert_ranks_close(collect_sorted_rows(cell_flow_rank(spark, data_dir)), expected)


def test_k_means_breaks_ties_by_lowest_index_and_keeps_empty_clusters(spark):
    points = table(spark, "x double, y double", [(0.0, 0.0), (1.0, 0.0), (2.0, 0.0)])
    clusters = k_means(points, [(0.0, 0.0), (2.0, 0.0), (1e-7, 9.0)], iterations=1)
    assert collect_sorted_rows(clusters) == [
        (0, 0.5, 0.0, 2),
        (1, 2.0, 0.0, 1),
        (2, 1e-7, 9.0, 0),
    ]


@pytest.mark.parametrize("name", ["sf0.01", "awkward"])
def test_hotspots_match_reference_k_means_after_ten_iterations(
    spark, awkward_archive, name
):
    data_dir = awkward_archive if name == "awkward" else archive_path(name)
    _, coordinates = run_sql(
        """SELECT pickup_longitude, pickup_latitude FROM trips
           WHERE pickup_longitude BETWEEN -75 AND -73 AND pickup_latitude BETWEEN 40 AND 42""",
        data_dir,
    )
    points = np.array(coordinates)
    corners = np.floor(points * 100)
    _, cells, counts = np.unique(
        corners, axis=0, return_inverse=True, return_counts=True
    )
    top_cells = np.argsort(-counts, kind="stable")[:8]
    centroids = np.array([points[cells == cell].mean(axis=0) for cell in top_cells])
    for _ in range(10):
        labels = np.linalg.norm(
            (points[:, None] - centroids) * [0.76, 1], axis=2
        ).argmin(axis=1)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(8)]
        )
    expected = [
        (cluster, *centroids[cluster], (labels == cluster).sum())
        for cluster in range(8)
    ]
    assert_same_rows(collect_sorted_rows(pickup_hotspots(spark, data_dir)), expected)


@pytest.mark.parametrize("query", [pickup_hotspots, cell_flow_rank])
def test_location_queries_return_no_rows_for_empty_input(spark, empty_archive, query):
    assert query(spark, empty_archive).collect() == []


class TestLeastSquares:
    def rows(self, spark):
        return spark.range(60).selectExpr(
            "id % 3 AS level",
            "1e6 + id AS a",
            "sqrt(id) AS b",
            "0.1D AS flat",
            "a * 0.3 - 2 * b AS mix",
            "5 + 2 * a - 3 * b + 10 * level AS y",
        )

    def test_recovers_slopes_and_level_offsets(self, spark):
        fit = fit_least_squares(self.rows(spark), "y", ["a", "b"], category="level")
        assert fit.slopes == pytest.approx({"a": 2, "b": -3})
        assert fit.offsets == pytest.approx({0: -10, 1: 0, 2: 10}, abs=1e-6)
        actual, fitted = zip(*self.rows(spark).select("y", fit.prediction()).collect())
        assert fitted == pytest.approx(actual, abs=1e-6)

    @pytest.mark.parametrize("extra", ["flat", "mix"])
    def test_collinear_features_require_ridge_regularization(self, spark, extra):
        fit = fit_least_squares(self.rows(spark), "y", ["a", "b", extra])
        assert (fit.n_rows, fit.intercept, fit.slopes) == (60, None, {})
        assert fit_least_squares(
            self.rows(spark), "y", ["a", "b", extra], ridge=1e-6
        ).slopes
