"""Trading circles: connected components of the trade network of each year and product."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrepot.networks.batches import MAX_EDGES_PER_TASK, NetworkBatch, NetworkAlgorithm
from entrepot.operators.selections import (
    filter_cross_border,
    filter_positive_product_flows,
    sum_value_by,
)
from entrepot.storage.workspace import materialize_to_parquet

NETWORK_KEYS = ["t", "k"]


def trading_circles(flows: DataFrame, max_edges: int = MAX_EDGES_PER_TASK) -> DataFrame:
    """Find the weakly connected components, each identified by its smallest country code."""
    edges = sum_value_by(
        filter_cross_border(filter_positive_product_flows(flows)),
        *NETWORK_KEYS,
        "i",
        "j"
    )
    ddl = "circle_id long, countries long, total_value double"
    return NetworkAlgorithm(
        NETWORK_KEYS, ddl, _compute_with_numpy, _compute_with_joins
    ).run(edges, max_edges)


def _compute_with_numpy(batch: NetworkBatch) -> pa.Table:
    """Run union-find: link each root to its smallest adjacent root and compress paths until stable."""
    countries, exporter_idx, importer_idx = batch.nodes("i", "j")
    root = np.arange(len(countries))
    while (root[exporter_idx] != root[importer_idx]).any():
        endpoint_roots = root[exporter_idx], root[importer_idx]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root[root] != root).any():
            root = root[root]
    components, component_sizes = np.unique(root, return_counts=True)
    return batch.result(
        countries.network[components],
        circle_id=countries.label[components],
        countries=component_sizes,
        total_value=countries.sum(root[exporter_idx], batch["value"])[components],
    )


def _compute_with_joins(edges: DataFrame) -> DataFrame:
    """Run minimum-label propagation. Only nodes whose label decreased propagate it further."""
    node_key = [*NETWORK_KEYS, "country"]
    adjacency = edges.selectExpr(
        *NETWORK_KEYS, "stack(2, i, j, value, j, i, 0D) AS (country, other, value)"
    )
    labels = materialize_to_parquet(
        adjacency.groupBy(node_key)
        .agg(F.sum("value").alias("exports"))
        .withColumns({"circle_id": F.col("country"), "fell": F.lit(True)})
    )
    while not labels.filter("fell").isEmpty():
        candidate_labels = (
            adjacency.join(labels.filter("fell"), node_key)
            .groupBy(*NETWORK_KEYS, F.col("other").alias("country"))
            .agg(F.min("circle_id").alias("offer"))
        )
        update_exprs = {
            "fell": F.col("offer") < F.col("circle_id"),
            "circle_id": F.least("offer", "circle_id"),
        }
        labels = materialize_to_parquet(
            labels.join(candidate_labels, node_key, "left")
            .withColumns(update_exprs)
            .drop("offer")
        )
    return labels.groupBy(*NETWORK_KEYS, "circle_id").agg(
        F.count("*").alias("countries"), F.sum("exports").alias("total_value")
    )
