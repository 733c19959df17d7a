"""Recommend headings that a country is likely to start exporting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entrepot.functions.codes import chapter_code, heading
from entrepot.models.fitting import get_latest_year
from entrepot.operators.selections import filter_positive_product_flows
from entrepot.storage.workspace import checkpoint_df

# Scope covering all headings. It is longer than any chapter code, so it cannot collide with one.
WORLD_SCOPE = "world"

# Smoothing prior: an exporter needs about this many headings in a chapter for affinity to matter.
AFFINITY_PRIOR = 2.0


def recommend_new_exports(flows: DataFrame, count: int = 10) -> DataFrame:
    """Return the top new headings per exporter, flagging those ``exported`` in the latest year.

    A heading's score is its exporter count in earlier years, boosted when the country already
    exports more headings in that chapter than expected for its size.

    This avoids a cross join of exporters and headings. Within a scope (a chapter or the world), all
    exporters share one ranking, so an exporter with ``n`` existing headings in that scope only
    needs the top ``n + count`` as candidates.
    """
    is_test_year = F.col("t") == get_latest_year(flows)
    export_history = checkpoint_df(
        filter_positive_product_flows(flows)
        .groupBy("i", heading())
        .agg(
            F.bool_or(~is_test_year).alias("established"),
            F.bool_or(is_test_year).alias("exported"),
        )
    )
    scope = F.explode(F.array(chapter_code("heading"), F.lit(WORLD_SCOPE))).alias(
        "scope"
    )
    existing_exports = export_history.filter("established").select(
        "i", "heading", scope
    )
    score_window = Window.partitionBy("i").orderBy(F.desc("score"), "heading")
    return (
        _compute_affinities(existing_exports)
        .withColumn("rank", F.explode(F.sequence(F.lit(1), F.col("held") + count)))
        .join(_rank_by_popularity(existing_exports), ["scope", "rank"])
        .groupBy("i", "heading")
        .agg(F.max(F.col("affinity") * F.col("exporters")).alias("score"))
        .join(export_history, ["i", "heading"], "left")
        .fillna(False, ["established", "exported"])
        .filter(~F.col("established"))
        .withColumn("pos", F.row_number().over(score_window))
        .filter(F.col("pos") <= count)
        .select("i", "pos", "heading", "exported")
    )


def _rank_by_popularity(existing_exports: DataFrame) -> DataFrame:
    popularity_window = Window.partitionBy("scope").orderBy(
        F.desc("exporters"), "heading"
    )
    headings = existing_exports.groupBy("scope", "heading").agg(
        F.count("*").alias("exporters")
    )
    return headings.withColumn("rank", F.row_number().over(popularity_window))


def _compute_affinities(existing_exports: DataFrame) -> DataFrame:
    """Compute the smoothed ratio of actual to expected heading counts per exporter and scope.

    ``held`` is the actual count. The ratio is 1 for the world scope.
    """
    heading_count = F.col("held")
    world_count = (
        existing_exports.filter(F.col("scope") == WORLD_SCOPE)
        .agg(F.count("*"))
        .scalar()
    )
    return (
        existing_exports.groupBy("i", "scope")
        .agg(F.count("*").alias("held"))
        .withColumn(
            "scope_share",
            F.sum(heading_count).over(Window.partitionBy("scope")) / world_count,
        )
        .withColumn(
            "expected",
            F.max(heading_count).over(Window.partitionBy("i")) * F.col("scope_share"),
        )
        .withColumn(
            "affinity",
            (heading_count + AFFINITY_PRIOR) / (F.col("expected") + AFFINITY_PRIOR),
        )
    )
