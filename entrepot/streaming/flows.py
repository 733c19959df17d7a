"""Streaming aggregations and sampling over trade flows.

Data for any year may arrive at any time, so there is no watermark. State is stored per code or
stratum rather than per row, so it is bounded by the number of distinct keys.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from entrepot.functions.measures import total
from entrepot.operators.cleaning import fill_missing_measures
from entrepot.operators.enrichment import build_product_lookup
from entrepot.operators.ranking import top_n_per_group
from entrepot.operators.sampling import DEFAULT_SEED
from entrepot.operators.summary import RANKING_LENGTH
from entrepot.schemas import STRATUM_KEY
from entrepot.storage.workspace import checkpoint_df
from entrepot.streaming.runner import StreamTarget

# Each year of the sample is partitioned by exporter hash, since a batch rarely has all exporters.
SAMPLE_PARTS_PER_YEAR = 4


def yearly_metrics(flows: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Publish each year's row count, total value and exact distinct country and product counts.

    Streaming does not support distinct aggregations, so the state holds one row per year and code,
    and the counts are computed at publish time.
    """
    unpivot_expr = "stack(3, 'i', string(i), 'j', string(j), 'k', k) AS (role, code)"
    grouped = flows.selectExpr("t", "v", unpivot_expr).groupBy("t", "role", "code")
    state_df = grouped.agg(F.count("*").alias("rows"), total("v").alias("value"))
    return target.publish(state_df, _count_codes)


def top_products(
    flows: DataFrame,
    products: DataFrame,
    target: StreamTarget,
    count: int = RANKING_LENGTH,
) -> StreamingQuery:
    """Publish each year's top products. Descriptions are joined last to keep them out of state."""
    state_df = flows.groupBy("t", "k").agg(total("v").alias("v"))
    return target.publish(
        state_df, partial(_rank_top_products, products=products, count=count)
    )


def stratum_sample(
    flows: DataFrame, target: StreamTarget, size: int = 5, seed: int = DEFAULT_SEED
) -> StreamingQuery:
    """Maintain a reservoir sample of ``size`` rows per stratum, and each stratum's row count.

    Each row gets a random sort key and those with the lowest keys are retained, so the sample is
    uniform regardless of arrival order. The published table is the only state, and a batch
    rewrites only the partitions that contain its years and exporters.
    """
    partition_key = F.concat_ws(
        "_", "t", F.pmod(F.xxhash64("i"), F.lit(SAMPLE_PARTS_PER_YEAR))
    )

    def update_sample(batch_df: DataFrame, batch_id: int) -> None:
        table = target.table(batch_df.sparkSession)
        version = table.latest()
        if version and version.batch_id >= batch_id:
            return
        random_key = F.xxhash64(
            F.lit(seed), F.lit(batch_id), F.monotonically_increasing_id()
        )
        candidates = fill_missing_measures(batch_df).withColumn("ticket", random_key)
        counts = batch_df.select(*STRATUM_KEY, F.lit(1).alias("stratum_rows"))
        affected_partitions = [
            name for (name,) in batch_df.select(partition_key).distinct().collect()
        ]
        if version:
            existing_df = table.read(affected_partitions)
            candidates = candidates.unionByName(
                existing_df.drop("slot", "stratum_rows")
            )
            counts = counts.union(
                existing_df.filter(F.col("slot") == 1).select(
                    *STRATUM_KEY, "stratum_rows"
                )
            )
        sample = _select_reservoir_sample(candidates, counts, size).withColumn(
            "part", partition_key
        )
        table.replace_parts(
            sample.hint("rebalance", "part").drop("part"),
            partition_key,
            affected_partitions,
            batch_id,
        )

    return target.start(flows.writeStream.foreachBatch(update_sample))


def _count_codes(state_df: DataFrame) -> DataFrame:
    role = F.col("role")
    return state_df.groupBy("t").agg(
        F.sum(F.when(role == "i", F.col("rows"))).alias("flow_rows"),
        total("value", where=role == "i").alias("total_value"),
        F.count_if(role != "k").alias("unique_countries"),
        F.count(F.when(role == "k", F.col("code"))).alias("unique_products"),
    )


def _rank_top_products(
    state_df: DataFrame, products: DataFrame, count: int
) -> DataFrame:
    # State is committed only when read, and a join with an empty lookup may skip reading it.
    totals = (
        build_product_lookup(products)
        .attach(checkpoint_df(state_df))
        .filter(F.col("description").isNotNull())
        .groupBy("t", "k", "description")
        .agg(F.sum("v").alias("total_value"))
    )
    top_df = top_n_per_group(
        totals, count, "total_value", ties=["k", "description"], within=["t"]
    )
    return top_df.select("t", "pos", "k", "description", "total_value")


def _select_reservoir_sample(
    candidates: DataFrame, counts: DataFrame, size: int
) -> DataFrame:
    # Counting in the same window would stop Spark from limiting each stratum before the shuffle.
    row_number = F.row_number().over(Window.partitionBy(*STRATUM_KEY).orderBy("ticket"))
    stratum_counts = counts.groupBy(*STRATUM_KEY).agg(
        F.sum("stratum_rows").alias("stratum_rows")
    )
    sample = candidates.withColumn("slot", row_number).filter(F.col("slot") <= size)
    return sample.join(stratum_counts, list(STRATUM_KEY))
