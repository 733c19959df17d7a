"""Flow filters and base aggregations shared by the trade indicators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrepot.functions.measures import is_positive
from entrepot.scaling.joins import join_null_safe
from entrepot.scaling.partitions import repartition_by_keys
from entrepot.scaling.skew import Probe, find_skewed_groups


def filter_positive_flows(flows: DataFrame) -> DataFrame:
    """Return flows with a positive value."""
    return flows.filter(is_positive("v"))


def filter_positive_product_flows(flows: DataFrame) -> DataFrame:
    """Return flows with a positive value and a non-null product code."""
    return flows.filter(is_positive("v") & F.col("k").isNotNull())


def filter_cross_border(flows: DataFrame) -> DataFrame:
    """Return flows whose exporter and importer differ."""
    return flows.filter(F.col("i") != F.col("j"))


def with_unit_values(flows: DataFrame) -> DataFrame:
    """Filter to product flows with positive value and quantity, and add ``unit_value`` per ton."""
    valid_flows = filter_positive_product_flows(flows).filter(is_positive("q"))
    return valid_flows.withColumn("unit_value", F.try_divide("v", "q"))


def sum_value_by(flows: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum pre-filtered flows into one ``value`` per group.

    This is the first step of an indicator. Partial aggregation runs before the shuffle, and
    downstream windows and joins see one row per key, however skewed the input is.
    """
    return flows.groupBy(*keys).agg(F.sum("v").alias("value"))


def unpivot_trade_directions(routes: DataFrame) -> DataFrame:
    """Unpivot each route's yearly ``value`` into an exporter row and an importer row."""
    stack_expr = "stack(2, i, j, value, 0D, j, i, 0D, value) AS (country, partner, exports, imports)"
    return routes.selectExpr("t", stack_expr)


def sum_with_previous_year(flows: DataFrame, *keys: str) -> DataFrame:
    """Return the total ``value`` and the prior year's ``previous_value`` per year and group.

    Either is null if that year has no rows. Each flow is emitted for its own year and the next,
    which takes one shuffle where a self-join would take more. Rows are expanded and aggregated
    after the shuffle, in tasks of bounded size. Only skewed groups that are too large for one task
    are pre-aggregated.
    """
    flow_values = flows.select("t", *keys, "v")
    probe = Probe.of(flow_values)
    if skewed_groups := find_skewed_groups(flow_values, keys, probe=probe):
        skewed_totals = sum_value_by(
            join_null_safe(flow_values, skewed_groups.table, keys, "left_semi"),
            "t",
            *keys,
        )
        flow_values = join_null_safe(
            flow_values, skewed_groups.table, keys, "left_anti"
        ).union(skewed_totals)
    stack_expr = "stack(2, t, v, NULL, t + 1, NULL, v) AS (t, value, previous_value)"
    return (
        repartition_by_keys(flow_values, keys, probe.row_count)
        .selectExpr(*keys, stack_expr)
        .groupBy("t", *keys)
        .agg(
            F.sum("value").alias("value"),
            F.sum("previous_value").alias("previous_value"),
        )
    )
