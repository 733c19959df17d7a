"""Detect trade blocs: communities of countries with more mutual trade than their sizes predict.

Uses greedy modularity maximisation (Clauset, Newman and Moore, 2004). The local and distributed
implementations make the same merges. Gains are compared in single precision, so that floating-point
summation order does not decide between equal gains; ties go to the smaller codes.
"""

import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrepot.networks.batches import MAX_EDGES_PER_TASK, NetworkBatch, NetworkAlgorithm
from entrepot.operators.selections import (
    filter_cross_border,
    filter_positive_flows,
    sum_value_by,
)
from entrepot.storage.workspace import materialize_to_parquet

# Two blocs merge only if their trade exceeds the expected value by more than rounding error.
MIN_MERGE_RATIO = 1 + 1e-9


def detect_trade_blocs(
    flows: DataFrame, max_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each country's two-way trade and bloc per year. A bloc's ID is its smallest code."""
    pair = [F.least("i", "j").alias("a"), F.greatest("i", "j").alias("b")]
    edges = sum_value_by(filter_cross_border(filter_positive_flows(flows)), "t", *pair)
    ddl = "country long, two_way_value double, bloc_id long"
    return NetworkAlgorithm(
        ["t"], ddl, _detect_blocs_local, _detect_blocs_distributed
    ).run(edges, max_edges)


def _detect_blocs_local(batch: NetworkBatch) -> pa.Table:
    countries, src, dst = batch.nodes("a", "b")
    value = batch["value"]
    strength = countries.sum(src, value) + countries.sum(dst, value)
    total_strength = countries.network_sum(strength)
    bloc = _merge_greedily(
        src, dst, value / total_strength[src], strength / total_strength
    )
    return batch.result(
        countries.network,
        country=countries.label,
        two_way_value=strength,
        bloc_id=countries.label[bloc],
    )


def _merge_greedily(
    src: np.ndarray, dst: np.ndarray, edge_share: np.ndarray, node_share: np.ndarray
) -> list[int]:
    """Return the smallest node index in each node's bloc. Stale heap entries are skipped on pop."""
    share = node_share.tolist()
    adjacency = defaultdict(dict)
    for a, b, weight in zip(
        src.tolist(), dst.tolist(), edge_share.tolist(), strict=True
    ):
        adjacency[a][b] = adjacency[b][a] = weight

    def modularity_loss(a: int, b: int) -> float:
        return float(
            np.float32(share[a] * share[b] * MIN_MERGE_RATIO - adjacency[a][b])
        )

    def push_merge_candidates(a: int) -> None:
        for b in adjacency[a]:
            if (loss := modularity_loss(a, b)) < 0:
                heapq.heappush(heap, (loss, min(a, b), max(a, b)))

    heap, bloc = [], list(range(len(share)))
    for node in bloc:
        push_merge_candidates(node)
    while heap:
        loss, root, child = heapq.heappop(heap)
        if child not in adjacency[root] or loss != modularity_loss(root, child):
            continue
        bloc[child] = root
        share[root] += share[child]
        for neighbour, weight in adjacency.pop(child).items():
            del adjacency[neighbour][child]
            if neighbour != root:
                merged_weight = adjacency[root].get(neighbour, 0) + weight
                adjacency[root][neighbour] = adjacency[neighbour][root] = merged_weight
        push_merge_candidates(root)
    for node, parent in enumerate(bloc):
        bloc[node] = bloc[parent]
    return bloc


def _detect_blocs_distributed(edges: DataFrame) -> DataFrame:
    """Detect blocs with joins, applying each year's best merge in every iteration."""
    adjacency = edges.selectExpr("t", "stack(2, a, b, b, a) AS (a, b)", "value")
    strengths = adjacency.groupBy("t", "a").agg(F.sum("value").alias("two_way_value"))
    members = materialize_to_parquet(strengths.withColumn("country", F.col("a")))
    yearly_totals = members.groupBy("t").agg(F.sum("two_way_value").alias("world"))
    adjacency = materialize_to_parquet(
        adjacency.join(yearly_totals, "t").selectExpr(
            "t", "a", "b", "value / world AS value"
        )
    )
    while not (
        merges := materialize_to_parquet(_find_best_merges(adjacency))
    ).isEmpty():
        members = materialize_to_parquet(_apply_merges(members, merges, "a"))
        merged_edges = _apply_merges(_apply_merges(adjacency, merges, "a"), merges, "b")
        adjacency = materialize_to_parquet(
            merged_edges.groupBy("t", "a", "b").agg(F.sum("value").alias("value"))
        )
    return members.withColumnRenamed("a", "bloc_id")


def _find_best_merges(adjacency: DataFrame) -> DataFrame:
    shares = adjacency.groupBy("t", "a").agg(F.sum("value"))
    loss = (
        F.col("a_share") * F.col("b_share") * MIN_MERGE_RATIO - F.col("value")
    ).cast("float")
    return (
        adjacency.join(shares.toDF("t", "a", "a_share"), ["t", "a"])
        .join(shares.toDF("t", "b", "b_share"), ["t", "b"])
        .filter((F.col("a") < F.col("b")) & (loss < 0))
        .groupBy("t")
        .agg(F.min(F.struct(loss, "a", "b")).alias("best"))
        .select("t", "best.a", "best.b")
    )


def _apply_merges(df: DataFrame, merges: DataFrame, bloc_col: str) -> DataFrame:
    joined_df = df.join(merges.toDF("t", "kept", bloc_col), ["t", bloc_col], "left")
    return joined_df.withColumn(bloc_col, F.coalesce("kept", bloc_col)).drop("kept")
