"""Reachability from a product's top exporter: breadth-first search per year and product."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrepot.functions.measures import AMOUNT_DECIMALS
from entrepot.networks.batches import MAX_EDGES_PER_TASK, NetworkBatch, NetworkAlgorithm
from entrepot.operators.ranking import top_n_per_group
from entrepot.operators.selections import (
    filter_cross_border,
    filter_positive_product_flows,
    sum_value_by,
)
from entrepot.storage.workspace import materialize_to_parquet

NETWORK_KEYS = ["t", "k"]


def supply_hops(flows: DataFrame, max_edges: int = MAX_EDGES_PER_TASK) -> DataFrame:
    """Find the countries that the largest exporter supplies directly or indirectly.

    ``hops`` is the shortest path length from ``source_country`` to the country.
    """
    edges = sum_value_by(
        filter_cross_border(filter_positive_product_flows(flows)),
        *NETWORK_KEYS,
        "i",
        "j"
    )
    ddl = "country long, source_country long, hops int"
    return NetworkAlgorithm(
        NETWORK_KEYS, ddl, _compute_with_numpy, _compute_with_joins
    ).run(edges, max_edges)


def _compute_with_numpy(batch: NetworkBatch) -> pa.Table:
    countries, exporter_idx, importer_idx = batch.nodes("i", "j")
    exports = countries.sum(exporter_idx, batch["value"])
    sort_key = np.where(exports > 0, exports.round(AMOUNT_DECIMALS), -1)
    # The sort is stable, so ties go to the smaller code.
    sorted_idx = np.lexsort((-sort_key, countries.network))
    source = sorted_idx[np.unique(countries.network, return_index=True)[1]]

    hops = np.full(len(countries), -1, dtype=np.int32)
    hops[source] = 0
    for depth in count(1):
        frontier = importer_idx[
            (hops[exporter_idx] == depth - 1) & (hops[importer_idx] < 0)
        ]
        if not len(frontier):
            break
        hops[frontier] = depth

    is_reachable = hops > 0
    network = countries.network[is_reachable]
    return batch.result(
        network,
        country=countries.label[is_reachable],
        source_country=countries.label[source[network]],
        hops=hops[is_reachable],
    )


def _compute_with_joins(edges: DataFrame) -> DataFrame:
    node_key = [*NETWORK_KEYS, "i"]
    exports = edges.groupBy(node_key).agg(F.sum("value").alias("value"))
    sources = top_n_per_group(exports, 1, "value", ties=["i"], within=NETWORK_KEYS)
    visited = frontier = materialize_to_parquet(
        sources.selectExpr(*node_key, "i AS source_country", "0 AS hops")
    )
    while not frontier.isEmpty():
        frontier = materialize_to_parquet(
            edges.join(frontier, node_key)
            .selectExpr(*NETWORK_KEYS, "j AS i", "source_country", "hops + 1 AS hops")
            .distinct()
            .join(visited, node_key, "left_anti")
        )
        visited = visited.unionByName(frontier)
    return visited.filter(F.col("hops") > 0).withColumnRenamed("i", "country")
