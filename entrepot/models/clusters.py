"""Cluster exporters by each chapter's share of their exports."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrepot.functions.codes import chapter_code
from entrepot.operators.ranking import add_position
from entrepot.operators.sampling import DEFAULT_SEED
from entrepot.operators.selections import filter_positive_product_flows, sum_value_by
from entrepot.storage.workspace import checkpoint_df

# Round shares so that profiles differing only by floating-point noise compare equal.
SHARE_DECIMALS = 13

MAX_ITERATIONS = 200
MAX_STARTS = 20


def cluster_export_profiles(
    flows: DataFrame, n_clusters: int = 6, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster exporter-years using k-means on their chapter shares.

    ``distance`` is the Euclidean distance to the cluster centroid. No cluster is empty; if there are
    too few distinct profiles, each gets its own cluster.
    """
    profiles = checkpoint_df(_build_export_profiles(flows))
    assignments = checkpoint_df(_assign_clusters(profiles, n_clusters, seed))
    centroids = (
        assignments.select("cluster_id", F.posexplode("shares"))
        .groupBy("cluster_id", "pos")
        .agg(F.avg("col").alias("share"))
        .groupBy("cluster_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "share")))["share"].alias(
                "mean"
            )
        )
    )
    squared_diffs = F.zip_with(
        "shares", "mean", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one centroid per cluster.
    return assignments.join(F.broadcast(centroids), "cluster_id").select(
        "t", "i", "total_value", "cluster_id", distance.alias("distance")
    )


def _build_export_profiles(flows: DataFrame) -> DataFrame:
    """Build each exporter-year's ``shares`` array, with one element per chapter in the data."""
    chapter_totals = checkpoint_df(
        sum_value_by(filter_positive_product_flows(flows), "t", "i", chapter_code())
    )
    chapters = chapter_totals.agg(F.sort_array(F.collect_set("chapter"))).scalar()

    def compute_share(code: Column) -> Column:
        raw_share = F.try_element_at("by_chapter", code) / F.col("total_value")
        return F.coalesce(F.round(raw_share, SHARE_DECIMALS), F.lit(0.0))

    return (
        chapter_totals.groupBy("t", "i")
        .agg(
            F.sum("value").alias("total_value"),
            F.map_from_entries(F.collect_list(F.struct("chapter", "value"))).alias(
                "by_chapter"
            ),
        )
        .withColumn("chapters", chapters)
        .select(
            "t",
            "i",
            "total_value",
            F.transform("chapters", compute_share).alias("shares"),
        )
    )


def _assign_clusters(profiles: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    distinct_profiles = profiles.select("shares").distinct()
    if distinct_profiles.count() <= n_clusters:
        cluster_ids = add_position(distinct_profiles, "shares").select(
            "shares", (F.col("pos") - 1).alias("cluster_id")
        )
        return profiles.join(cluster_ids, "shares")
    vectors = profiles.withColumn("features", array_to_vector(F.col("shares")))
    kmeans = KMeans(k=n_clusters, maxIter=MAX_ITERATIONS, predictionCol="cluster_id")
    # A poor initialization can leave a cluster empty. Each retry uses more initialization steps.
    for attempt in range(MAX_STARTS):
        model = kmeans.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model.transform(vectors).drop("features")
    raise RuntimeError(
        f"K-means found no {n_clusters} non-empty clusters in {MAX_STARTS} starts"
    )
