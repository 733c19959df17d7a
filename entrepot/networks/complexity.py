"""Economic complexity by the method of reflections (Hidalgo and Hausmann, 2009)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrepot.analytics.specialisation import with_rca
from entrepot.functions.codes import heading
from entrepot.networks.batches import MAX_EDGES_PER_TASK, NetworkBatch, NetworkAlgorithm
from entrepot.operators.selections import filter_positive_product_flows, sum_value_by
from entrepot.storage.workspace import materialize_to_parquet

ITERATIONS = 10
SCORE_DECIMALS = 8

# A standard deviation below this threshold is treated as floating-point noise.
MIN_DEVIATION = 1e-9


def export_complexity(
    flows: DataFrame, max_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Compute ``diversity`` and standardised ``complexity`` per year and exporter.

    Diversity is the number of headings in which the exporter has a comparative advantage. Scores
    are initialised to diversity, then alternately averaged per heading and per exporter.
    """
    exports = sum_value_by(filter_positive_product_flows(flows), "t", "i", heading())
    edges = (
        with_rca(exports, "heading", ["t"])
        .filter("advantage")
        .select("t", "i", "heading")
    )
    ddl = "i long, diversity long, complexity double"
    scores = NetworkAlgorithm(["t"], ddl, _compute_with_numpy, _compute_with_joins).run(
        edges, max_edges
    )
    return scores.withColumn("complexity", F.round("complexity", SCORE_DECIMALS))


def _compute_with_numpy(batch: NetworkBatch) -> pa.Table:
    exporters, exporter_idx = batch.nodes("i")
    headings, heading_idx = batch.nodes("heading")
    diversity = exporters.sum(exporter_idx)
    ubiquity = headings.sum(heading_idx)
    exporter_count = exporters.network_sum()
    score = diversity.astype(float)
    for _ in range(ITERATIONS):
        heading_score = headings.sum(heading_idx, score[exporter_idx]) / ubiquity
        score = exporters.sum(exporter_idx, heading_score[heading_idx]) / diversity
        score -= exporters.network_sum(score) / exporter_count
        stddev = np.sqrt(exporters.network_sum(score**2) / exporter_count)
        score /= np.where(stddev < MIN_DEVIATION, np.inf, stddev)
    return batch.result(
        exporters.network, i=exporters.label, diversity=diversity, complexity=score
    )


def _compute_with_joins(edges: DataFrame) -> DataFrame:
    exporter_key = ["t", "i"]
    heading_key = ["t", "heading"]
    score = F.col("complexity")
    diversity = F.count("*").alias("diversity")
    mean_score = F.avg(score).alias("complexity")
    scores = (
        edges.groupBy(exporter_key)
        .agg(diversity)
        .withColumn("complexity", F.col("diversity"))
    )
    for _ in range(ITERATIONS):
        heading_scores = (
            edges.join(scores, exporter_key).groupBy(heading_key).agg(mean_score)
        )
        raw_scores = materialize_to_parquet(
            edges.join(heading_scores, heading_key)
            .groupBy(exporter_key)
            .agg(diversity, mean_score)
        )
        yearly_stats = raw_scores.groupBy("t").agg(
            F.avg(score).alias("mean"), F.stddev_pop(score).alias("sd")
        )
        standardised = F.when(
            F.col("sd") >= MIN_DEVIATION, (score - F.col("mean")) / F.col("sd")
        )
        scores = raw_scores.join(yearly_stats, "t").select(
            *exporter_key, "diversity", standardised.otherwise(0.0).alias("complexity")
        )
    return scores
