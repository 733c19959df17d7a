"""Trade potential: compare each route with a model of yearly exporter and importer fixed effects.

The least-squares effects are fitted by conjugate gradients, preconditioned by each country's route
count. This needs only sums over routes and handles rank-deficient systems.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from entrepot.networks.batches import MAX_EDGES_PER_TASK, NetworkBatch, NetworkAlgorithm
from entrepot.operators.selections import (
    filter_cross_border,
    filter_positive_flows,
    sum_value_by,
)
from entrepot.storage.workspace import materialize_to_parquet

# The fit has converged when no country's mean log residual exceeds this in absolute value.
TOLERANCE = 1e-11

# Iteration limit per effect. Exact arithmetic needs at most one, so reaching this indicates a stall.
STEPS_PER_EFFECT = 20


def route_trade_potential(
    flows: DataFrame, max_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each route's actual and expected yearly value, and their ratio."""
    routes = sum_value_by(
        filter_cross_border(filter_positive_flows(flows)), "t", "i", "j"
    )
    ddl = "i long, j long, value double, fitted double"
    fitted_df = NetworkAlgorithm(
        ["t"], ddl, _compute_with_numpy, _compute_with_joins
    ).run(routes, max_edges)
    return fitted_df.select(
        *("t", "i", "j"),
        F.col("value").alias("route_value"),
        F.exp("fitted").alias("expected_value"),
        (F.col("value") / F.exp("fitted")).alias("trade_ratio"),
    )


def _has_converged(max_residual: float, iteration: int, effect_count: int) -> bool:
    if max_residual <= TOLERANCE:
        return True
    if not np.isfinite(max_residual) or iteration >= STEPS_PER_EFFECT * effect_count:
        raise ArithmeticError(
            f"The fit did not converge: {max_residual} off after {iteration} steps"
        )
    return False


def _compute_with_numpy(batch: NetworkBatch) -> pa.Table:
    countries, exporter_idx, importer_idx = batch.nodes("i", "j")

    def sum_by_effect(values: np.ndarray | None) -> np.ndarray:
        return np.stack(
            [countries.sum(exporter_idx, values), countries.sum(importer_idx, values)]
        )

    route_counts = np.maximum(sum_by_effect(None), 1)
    fitted = np.zeros(len(exporter_idx))
    residual = sum_by_effect(np.log(batch["value"]))
    direction = residual / route_counts
    iterations = count()
    while not _has_converged(
        np.abs(residual / route_counts).max(), next(iterations), route_counts.size
    ):
        residual_norm_sq = (residual**2 / route_counts).sum()
        route_direction = direction[0, exporter_idx] + direction[1, importer_idx]
        step_size = residual_norm_sq / (route_direction @ route_direction)
        fitted += step_size * route_direction
        residual -= step_size * sum_by_effect(route_direction)
        direction = (
            residual / route_counts
            + (residual**2 / route_counts).sum() / residual_norm_sq * direction
        )
    columns = {name: batch[name] for name in ("i", "j", "value")}
    return batch.result(batch.network, **columns, fitted=fitted)


def _compute_with_joins(routes: DataFrame) -> DataFrame:
    effect_key = ["t", "side", "country"]

    def join_to_routes(effects: DataFrame, column: str) -> DataFrame:
        """Add ``amount`` to each route: the sum of ``column`` for its exporter and importer."""
        result = routes
        for side in ("i", "j"):
            entries = effects.filter(F.col("side") == side).select(
                "t", "country", column
            )
            result = result.join(entries.toDF("t", side, f"{side}_entry"), ["t", side])
        return result.withColumn("amount", F.col("i_entry") + F.col("j_entry"))

    def group_by_effect(amounts: DataFrame) -> GroupedData:
        unpivoted_df = amounts.selectExpr(
            "t", "amount", "stack(2, 'i', i, 'j', j) AS (side, country)"
        )
        return unpivoted_df.groupBy(effect_key)

    residual = F.col("residual")
    direction = F.col("direction")
    mean_residual = residual / F.col("routes")
    convergence_metrics = [F.sum(residual * mean_residual), F.max(F.abs(mean_residual))]
    effects = materialize_to_parquet(
        group_by_effect(routes.withColumn("amount", F.log("value")))
        .agg(F.count("*").alias("routes"), F.sum("amount").alias("residual"))
        .withColumns({"effect": F.lit(0.0), "direction": mean_residual})
    )
    residual_norm_sq, max_residual = effects.agg(*convergence_metrics).first()
    iterations = count()
    effect_count = effects.count()
    while not _has_converged(max_residual, next(iterations), effect_count):
        matvec_df = group_by_effect(join_to_routes(effects, "direction")).agg(
            F.sum("amount").alias("pull")
        )
        effects = materialize_to_parquet(effects.join(matvec_df, effect_key))
        step_size = (
            residual_norm_sq / effects.agg(F.sum(direction * F.col("pull"))).first()[0]
        )
        effects = effects.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * F.col("pull"),
            }
        ).drop("pull")
        previous_norm_sq, (residual_norm_sq, max_residual) = (
            residual_norm_sq,
            effects.agg(*convergence_metrics).first(),
        )
        effects = effects.withColumn(
            "direction", mean_residual + residual_norm_sq / previous_norm_sq * direction
        )
    return join_to_routes(effects, "effect").selectExpr(
        "t", "i", "j", "value", "amount AS fitted"
    )
