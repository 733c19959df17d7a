"""Compare in-task and join-based network measures with dense-matrix reference implementations."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from entrepot.networks import (
    blocs,
    centrality,
    circles,
    complexity,
    potential,
    projection,
    reach,
)
from entrepot.networks.batches import rebatch_by_network
from entrepot.queries import networks as queries
from entrepot.sources.dataset import Dataset
from tests.support import assert_same_rows, create_flows_df, load_positive_flows


def filter_product_flows(flows: pd.DataFrame) -> pd.DataFrame:
    return flows[flows.k.notna()]


def adjacency_matrices(flows: pd.DataFrame, keys: list[str]):
    """Yield each network's key, countries and exporter-by-importer matrix of trade values."""
    for key, rows in flows[flows.i != flows.j].groupby(keys):
        countries = np.union1d(rows.i, rows.j)
        adjacency = np.zeros((len(countries), len(countries)))
        np.add.at(
            adjacency,
            (countries.searchsorted(rows.i), countries.searchsorted(rows.j)),
            rows.v,
        )
        yield tuple(
            k if isinstance(k, str) else int(k) for k in key
        ), countries.tolist(), adjacency


def shortest_path_lengths(adjacency: np.ndarray) -> np.ndarray:
    distances = np.where(np.eye(len(adjacency)), 0, np.where(adjacency > 0, 1, np.inf))
    for via in range(len(adjacency)):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    return distances


def plain_ranks(flows):
    for key, countries, adjacency in adjacency_matrices(
        filter_product_flows(flows), ["t", "chapter"]
    ):
        transition = np.where(adjacency.sum(axis=0) > 0, adjacency, 1)
        transition /= transition.sum(axis=0)
        scores = np.full(len(countries), 1 / len(countries))
        for _ in range(20):
            scores = 0.15 / len(countries) + 0.85 * transition @ scores
        yield from ((*key, *entry) for entry in zip(countries, scores, strict=True))


def plain_circles(flows):
    for key, countries, adjacency in adjacency_matrices(
        filter_product_flows(flows), ["t", "k"]
    ):
        for members in np.unique(
            np.isfinite(shortest_path_lengths(adjacency + adjacency.T)), axis=0
        ):
            yield *key, countries[members.argmax()], int(members.sum()), adjacency[
                members
            ].sum()


def plain_hops(flows):
    for key, countries, adjacency in adjacency_matrices(
        filter_product_flows(flows), ["t", "k"]
    ):
        source = adjacency.sum(axis=1).round(3).argmax()
        for country, hops in zip(
            countries, shortest_path_lengths(adjacency)[source], strict=True
        ):
            if 0 < hops < np.inf:
                yield *key, country, countries[source], int(hops)


def plain_complexity(flows):
    for year, rows in filter_product_flows(flows).groupby("t"):
        table = rows.pivot_table("v", "i", "heading", "sum", fill_value=0)
        exports = table.to_numpy()
        rca = (exports / exports.sum(axis=1, keepdims=True)) / (
            exports.sum(axis=0) / exports.sum()
        )
        has_advantage = rca.round(9) >= 1
        scores = diversity = has_advantage.sum(axis=1)
        for _ in range(10):
            scores = (
                has_advantage
                @ (scores @ has_advantage / has_advantage.sum(axis=0))
                / diversity
            )
            scores = (
                (scores - scores.mean()) / scores.std()
                if scores.std() >= 1e-9
                else 0 * scores
            )
        for entry in zip(
            table.index.tolist(), diversity.tolist(), scores.round(8), strict=True
        ):
            yield int(year), *entry


def plain_projection(flows):
    groups = dict(list(filter_product_flows(flows).groupby(["t", "chapter"])))
    for (year, chapter), rows in groups.items():
        prev_rows = groups.get((year - 1, chapter), rows[:0])
        prev_rows = prev_rows[prev_rows.i.isin(rows.i) & prev_rows.j.isin(rows.j)]
        prev_values = prev_rows.groupby(["i", "j"]).v.sum().to_dict()
        marginals = [rows.groupby(side).v.sum().to_dict() for side in "ij"]
        cells = dict(prev_values)
        for side in (0, 1) * 10:
            sums = defaultdict(float)
            for route, value in cells.items():
                sums[route[side]] += value
            cells = {
                r: v * marginals[side][r[side]] / sums[r[side]]
                for r, v in cells.items()
            }
        yield from (
            (int(year), chapter, *r, prev_values[r], value)
            for r, value in cells.items()
        )


def plain_potential(flows):
    for key, countries, adjacency in adjacency_matrices(flows, ["t"]):
        exporters, importers = np.nonzero(adjacency)
        design = np.hstack(
            [np.eye(len(countries))[exporters], np.eye(len(countries))[importers]]
        )
        values = adjacency[exporters, importers]
        expected = np.exp(design @ np.linalg.lstsq(design, np.log(values))[0])
        for exporter, importer, value, fitted in zip(
            exporters, importers, values, expected, strict=True
        ):
            yield *key, countries[exporter], countries[
                importer
            ], value, fitted, value / fitted


MEASURES = {
    "rank": (queries.trade_network_rank, centrality.supplier_rank, plain_ranks),
    "circles": (
        queries.product_trade_components,
        circles.trading_circles,
        plain_circles,
    ),
    "hops": (queries.supply_hops, reach.supply_hops, plain_hops),
    "complexity": (
        queries.export_complexity,
        complexity.export_complexity,
        plain_complexity,
    ),
    "projection": (
        queries.project_trade_matrix,
        projection.project_trade_matrix,
        plain_projection,
    ),
    "potential": (
        queries.route_trade_potential,
        potential.route_trade_potential,
        plain_potential,
    ),
}


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("measure", MEASURES)
def test_in_task_measure_matches_reference(spark, request, measure, data):
    query, _, reference = MEASURES[measure]
    data_dir = request.getfixturevalue(data)
    assert_same_rows(
        query(spark, data_dir), reference(load_positive_flows(data_dir)), tolerance=1e-7
    )


@pytest.mark.parametrize("measure", MEASURES)
def test_measure_matches_reference_when_some_networks_exceed_max_edges(
    spark, awkward_dir, measure
):
    _, operator, reference = MEASURES[measure]
    result = operator(Dataset(spark, awkward_dir).flows, max_edges=5)
    assert_same_rows(
        result, reference(load_positive_flows(awkward_dir)), tolerance=1e-7
    )


def test_long_path_graph_is_fully_traversed(spark):
    path_edges = spark.range(300).selectExpr(
        "0L AS t",
        "id * 11 % 301 AS i",
        "(id + 1) * 11 % 301 AS j",
        "'k' AS k",
        "1D AS v",
    )
    assert_same_rows(circles.trading_circles(path_edges), [(0, "k", 0, 301, 300.0)])
    assert sorted(row.hops for row in reach.supply_hops(path_edges).collect()) == list(
        range(1, 301)
    )


def test_rebatching_keeps_each_network_in_one_batch():
    edges = pa.table({"key": [1] * 2 + [2] * 25 + [3] + [4] * 6})
    batches = list(rebatch_by_network(iter(edges.to_batches(4)), ["key"], size=8))
    assert len(batches) > 1
    assert [n for batch in batches for n in np.bincount(batch.network)] == [2, 25, 1, 6]


def greedy_modularity(modularity_matrix: np.ndarray) -> float:
    while len(modularity_matrix) > 1:
        a, b = max(
            combinations(range(len(modularity_matrix)), 2), key=modularity_matrix.item
        )
        if modularity_matrix[a, b] <= 0:
            break
        merge_matrix = np.delete(np.eye(len(modularity_matrix)), b, axis=0)
        merge_matrix[a, b] = 1
        modularity_matrix = merge_matrix @ modularity_matrix @ merge_matrix.T
    return modularity_matrix.trace()


def assert_bloc_quality(result, data_dir):
    rows_by_key = {(row.t, row.country): row for row in result.collect()}
    for (year,), countries, adjacency in adjacency_matrices(
        load_positive_flows(data_dir), ["t"]
    ):
        rows = [rows_by_key.pop((year, country)) for country in countries]
        weights = adjacency + adjacency.T
        assert [row.two_way_value for row in rows] == pytest.approx(weights.sum(axis=1))
        bloc_ids = np.array([row.bloc_id for row in rows])
        same_bloc = np.equal.outer(bloc_ids, bloc_ids)
        assert bloc_ids.tolist() == [
            countries[first_member] for first_member in same_bloc.argmax(axis=1)
        ]
        shares = weights / weights.sum()
        modularity_matrix = shares - np.outer(shares.sum(axis=1), shares.sum(axis=1))
        assert (
            modularity_matrix[same_bloc].sum()
            >= 0.9 * greedy_modularity(modularity_matrix) - 1e-12
        )
    assert not rows_by_key


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
def test_bloc_modularity_is_competitive_with_greedy_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_bloc_quality(queries.trade_blocs(spark, data_dir), data_dir)


def test_detects_blocs_when_networks_exceed_max_edges(spark, awkward_dir):
    result = blocs.detect_trade_blocs(Dataset(spark, awkward_dir).flows, max_edges=5)
    assert_bloc_quality(result, awkward_dir)
    assert_same_rows(result, queries.trade_blocs(spark, awkward_dir))


def test_in_task_and_join_based_bloc_detection_break_ties_identically(spark):
    ring = create_flows_df(
        spark, [(2020, n, (n + 1) % 7, "k", 0.1, 1.0) for n in range(7)]
    )
    assert_same_rows(
        blocs.detect_trade_blocs(ring, max_edges=1), blocs.detect_trade_blocs(ring)
    )


@pytest.mark.parametrize("max_edges", [1, 100])
@pytest.mark.parametrize("value, tolerance", [(float("inf"), 1e-11), (7.0, -1.0)])
def test_trade_potential_raises_on_non_convergence(
    spark, monkeypatch, max_edges, value, tolerance
):
    monkeypatch.setattr(potential, "TOLERANCE", tolerance)
    monkeypatch.setattr(potential, "STEPS_PER_EFFECT", 0.5)
    routes = [
        (1, 2, value),
        (1, 3, 2.0),
        (2, 3, 5.0),
        (2, 1, 3.0),
        (3, 2, 11.0),
        (3, 1, 1.5),
    ]
    flows = create_flows_df(spark, [(2020, i, j, "k", v, 1.0) for i, j, v in routes])
    with pytest.raises(Exception, match="did not converge"):
        potential.route_trade_potential(flows, max_edges).collect()
