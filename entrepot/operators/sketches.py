"""Sketch-based aggregations whose state does not grow with the input size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrepot.functions.measures import total
from entrepot.operators.selections import (
    filter_positive_product_flows,
    sum_value_by,
    with_unit_values,
)
from entrepot.storage.workspace import checkpoint_df

# 2**14 registers take 16 KB and give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500

# With N hash buckets per possible heavy hitter, at most 1 in N buckets reaches the threshold.
BUCKETS_PER_HEAVY_HITTER = 64

DISTINCT_COUNT_METRICS = ("products", "routes", "links")


def build_yearly_sketches(flows: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of products, routes and links per year."""
    has_product = F.col("k").isNotNull()
    key_hashes = {
        "products": F.when(has_product, F.xxhash64("k")),
        "routes": F.xxhash64("i", "j"),
        "links": F.when(has_product, F.xxhash64("i", "j", "k")),
    }
    sketches = [
        F.hll_sketch_agg(key_hashes[name], SKETCH_PRECISION).alias(name)
        for name in DISTINCT_COUNT_METRICS
    ]
    return flows.groupBy("t").agg(F.count("*").alias("flow_rows"), *sketches)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from the output of :func:`build_yearly_sketches`.

    The result has one row per year, plus a grand total row with a null ``t``.
    """
    overall = sketches.agg(
        F.coalesce(F.sum("flow_rows"), F.lit(0)).alias("flow_rows"),
        *(F.hll_union_agg(name).alias(name) for name in DISTINCT_COUNT_METRICS),
    )
    estimates = [
        F.coalesce(F.hll_sketch_estimate(name), F.lit(0)).alias(name)
        for name in DISTINCT_COUNT_METRICS
    ]
    combined = sketches.unionByName(overall, allowMissingColumns=True)
    return combined.select("t", "flow_rows", *estimates)


def estimate_unit_value_quantiles(flows: DataFrame) -> DataFrame:
    """Return each product's approximate p10, p50 and p90 value per ton, without interpolation."""
    quantiles = F.percentile_approx("unit_value", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        with_unit_values(flows)
        .groupBy("k")
        .agg(
            F.count("*").alias("flow_rows"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p10", "p50", "p90"))
            ),
        )
    )


def find_export_heavy_hitters(flows: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the exporter-product pairs that account for at least ``min_share`` of world trade.

    The first pass sums value into a fixed number of hash buckets. A pair can reach the threshold
    only if its bucket does, and at most ``1 / min_share`` buckets can. The second pass aggregates
    only the pairs in those buckets (the iceberg query of Fang et al., 1998).
    """
    product_flows = filter_positive_product_flows(flows)
    bucket = F.pmod(F.xxhash64("i", "k"), int(BUCKETS_PER_HEAVY_HITTER / min_share))
    bucket_totals = checkpoint_df(sum_value_by(product_flows, bucket.alias("bucket")))
    world_value = bucket_totals.agg(total("value")).first()[0]
    # Allow for floating-point error so that a pair exactly at the threshold is not dropped.
    meets_threshold = F.col("value") >= world_value * min_share * (1 - 1e-9)
    candidate_buckets = F.broadcast(
        bucket_totals.filter(meets_threshold).select("bucket")
    )
    candidates = product_flows.join(
        candidate_buckets, bucket == F.col("bucket"), "left_semi"
    )
    return (
        sum_value_by(candidates, "i", "k")
        .filter(meets_threshold)
        .withColumnRenamed("value", "estimated_value")
        .withColumn("world_value", F.lit(world_value))
    )
