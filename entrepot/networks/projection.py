"""Project bilateral flows from country totals by iterative proportional fitting."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrepot.functions.codes import chapter_code
from entrepot.networks.batches import MAX_EDGES_PER_TASK, NetworkBatch, NetworkAlgorithm
from entrepot.operators.selections import (
    filter_positive_product_flows,
    sum_with_previous_year,
)
from entrepot.storage.workspace import materialize_to_parquet

NETWORK_KEYS = ["t", "chapter"]
ITERATIONS = 10


def project_trade_matrix(
    flows: DataFrame, max_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Scale each chapter's previous-year routes to the current year's export and import totals.

    Routes whose exporter or importer is no longer active in the chapter are dropped. Importers are
    scaled last, so their totals always match.
    """
    chapter_flows = filter_positive_product_flows(flows).withColumn(
        "chapter", chapter_code()
    )
    edges = sum_with_previous_year(chapter_flows, "chapter", "i", "j").fillna(0)
    ddl = "i long, j long, previous_value double, projected_value double"
    return NetworkAlgorithm(
        NETWORK_KEYS, ddl, _compute_with_numpy, _compute_with_joins
    ).run(edges, max_edges)


def _compute_with_numpy(batch: NetworkBatch) -> pa.Table:
    countries, exporter_idx, importer_idx = batch.nodes("i", "j")
    exports = countries.sum(exporter_idx, batch["value"])
    imports = countries.sum(importer_idx, batch["value"])
    mask = (
        (batch["previous_value"] > 0)
        & (exports[exporter_idx] > 0)
        & (imports[importer_idx] > 0)
    )
    exporter_idx = exporter_idx[mask]
    importer_idx = importer_idx[mask]
    previous = batch["previous_value"][mask]
    projected = previous.copy()
    for _ in range(ITERATIONS):
        for node_idx, targets in ((exporter_idx, exports), (importer_idx, imports)):
            projected *= (
                targets[node_idx] / countries.sum(node_idx, projected)[node_idx]
            )
    return batch.result(
        batch.network[mask],
        i=countries.label[exporter_idx],
        j=countries.label[importer_idx],
        previous_value=previous,
        projected_value=projected,
    )


def _compute_with_joins(edges: DataFrame) -> DataFrame:
    """Project each cell as its previous value times exporter and importer scaling factors.

    Only the factors are updated in each iteration, so the cells are never rewritten.
    """
    node_keys = {side: [*NETWORK_KEYS, side] for side in ("i", "j")}
    current_edges = edges.filter(F.col("value") > 0)
    cells = edges.filter(F.col("previous_value") > 0).drop("value")
    for side, key in node_keys.items():
        cells = cells.join(
            current_edges.groupBy(key).agg(F.sum("value").alias(f"{side}_target")), key
        )
    cells = materialize_to_parquet(cells)

    factors = {
        "j": cells.select(node_keys["j"]).distinct().withColumn("j_factor", F.lit(1.0))
    }
    for _ in range(ITERATIONS):
        for side, other_side in (("i", "j"), ("j", "i")):
            marginal_total = F.sum(
                F.col("previous_value") * F.col(f"{other_side}_factor")
            )
            factors[side] = materialize_to_parquet(
                cells.join(factors[other_side], node_keys[other_side])
                .groupBy(node_keys[side])
                .agg((F.max(f"{side}_target") / marginal_total).alias(f"{side}_factor"))
            )
    projected = F.col("previous_value") * F.col("i_factor") * F.col("j_factor")
    return (
        cells.join(factors["i"], node_keys["i"])
        .join(factors["j"], node_keys["j"])
        .select(
            *NETWORK_KEYS,
            "i",
            "j",
            "previous_value",
            projected.alias("projected_value"),
        )
    )
