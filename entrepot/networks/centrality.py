"""Supplier centrality: PageRank on the trade network of each year and chapter."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrepot.functions.codes import chapter_code
from entrepot.functions.measures import missing_to_zero, total
from entrepot.networks.batches import MAX_EDGES_PER_TASK, NetworkBatch, NetworkAlgorithm
from entrepot.operators.selections import (
    filter_cross_border,
    filter_positive_product_flows,
    sum_value_by,
)
from entrepot.storage.workspace import materialize_to_parquet

NETWORK_KEYS = ["t", "chapter"]
DAMPING = 0.85
ITERATIONS = 20


def supplier_rank(flows: DataFrame, max_edges: int = MAX_EDGES_PER_TASK) -> DataFrame:
    """Compute each country's PageRank ``score``. Scores sum to 1 within each network.

    An importer's score is distributed to its suppliers in proportion to import value. The score of
    a dangling node (a country with no imports) is distributed uniformly over all countries.
    """
    edges = sum_value_by(
        filter_cross_border(filter_positive_product_flows(flows)),
        "t",
        chapter_code(),
        "i",
        "j",
    )
    algorithm = NetworkAlgorithm(
        NETWORK_KEYS,
        "country long, score double",
        _compute_with_numpy,
        _compute_with_joins,
    )
    return algorithm.run(edges, max_edges)


def _compute_with_numpy(batch: NetworkBatch) -> pa.Table:
    countries, exporter_idx, importer_idx = batch.nodes("i", "j")
    imports = countries.sum(importer_idx, batch["value"])
    share = batch["value"] / imports[importer_idx]
    node_count = countries.network_sum()
    score = 1 / node_count
    for _ in range(ITERATIONS):
        dangling_mass = countries.network_sum(np.where(imports == 0, score, 0))
        contributions = countries.sum(exporter_idx, score[importer_idx] * share)
        score = (1 - DAMPING) / node_count + DAMPING * (
            contributions + dangling_mass / node_count
        )
    return batch.result(countries.network, country=countries.label, score=score)


def _compute_with_joins(edges: DataFrame) -> DataFrame:
    node_key = [*NETWORK_KEYS, "j"]
    countries = materialize_to_parquet(
        edges.selectExpr(*NETWORK_KEYS, "stack(2, i, 0D, j, value) AS (j, imports)")
        .groupBy(node_key)
        .agg(F.sum("imports").alias("imports"))
    )
    network_sizes = countries.groupBy(NETWORK_KEYS).count()
    node_count = F.col("count")
    scores = countries.join(network_sizes, NETWORK_KEYS).withColumn(
        "score", 1 / node_count
    )
    for _ in range(ITERATIONS):
        contributions = (
            edges.join(scores, node_key)
            .groupBy(*NETWORK_KEYS, F.col("i").alias("j"))
            .agg(
                F.sum(F.col("score") * F.col("value") / F.col("imports")).alias(
                    "received"
                )
            )
        )
        dangling_mass = scores.groupBy(NETWORK_KEYS).agg(
            total("score", F.col("imports") == 0).alias("idle")
        )
        score = (1 - DAMPING) / node_count + DAMPING * (
            missing_to_zero("received") + F.col("idle") / node_count
        )
        scores = materialize_to_parquet(
            scores.join(contributions, node_key, "left")
            .join(dangling_mass, NETWORK_KEYS)
            .select(*node_key, "imports", node_count, score.alias("score"))
        )
    return scores.select(*NETWORK_KEYS, F.col("j").alias("country"), "score")
