"""Indicators of export specialisation and import dependence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entrepot.functions.measures import round_amount, round_ratio, total
from entrepot.operators.selections import (
    filter_cross_border,
    filter_positive_product_flows,
    sum_value_by,
)


def export_concentration(flows: DataFrame) -> DataFrame:
    """Compute product and market Herfindahl-Hirschman indices (HHI) per exporter and year."""
    value = F.col("value")
    totals = (
        filter_positive_product_flows(flows)
        .groupingSets([["t", "i", "k"], ["t", "i", "j"]], "t", "i", "k", "j")
        .agg(F.sum("v").alias("value"))
    )

    def compute_hhi(dimension: str) -> Column:
        amount = F.when(F.col(dimension).isNotNull(), value)
        return F.least(
            F.sum(amount * amount) / (F.sum(amount) * F.sum(amount)), F.lit(1.0)
        )

    return totals.groupBy("t", "i").agg(
        total(value, where=F.col("k").isNotNull()).alias("total_value"),
        F.count("k").alias("products"),
        F.count("j").alias("markets"),
        compute_hhi("k").alias("product_hhi"),
        compute_hhi("j").alias("market_hhi"),
    )


def import_dependence(flows: DataFrame) -> DataFrame:
    """Aggregate products where a supplier has a majority share, by year, importer and supplier."""
    markets = (
        sum_value_by(
            filter_cross_border(filter_positive_product_flows(flows)),
            "t",
            "j",
            "k",
            "i",
        )
        .groupBy("t", "j", "k")
        .agg(
            F.sum("value").alias("market_value"),
            F.max("value").alias("top_value"),
            F.max_by("i", "value").alias("top_supplier"),
            (F.count("*") == 1).alias("sole"),
        )
    )
    other_suppliers_value = F.col("market_value") - F.col("top_value")
    is_dominant = F.col("sole") | (
        round_amount("top_value") > round_amount(other_suppliers_value)
    )
    # Keep markets with no dominant supplier under a null key so they count towards total imports.
    total_imports = F.sum("market_value").over(Window.partitionBy("t", "j"))
    return (
        markets.groupBy("t", "j", F.when(is_dominant, F.col("top_supplier")).alias("i"))
        .agg(
            F.count("*").alias("products"),
            F.count_if("sole").alias("sole_products"),
            F.sum("top_value").alias("dominated_value"),
            F.sum("market_value").alias("market_value"),
        )
        .withColumn("import_share", F.col("dominated_value") / total_imports)
        .filter(F.col("i").isNotNull())
        .drop("market_value")
    )


def with_export_shares(baskets: DataFrame, within: Sequence[str]) -> DataFrame:
    """Add each row's ``share`` of its exporter's value, and the ``world_value`` of all exporters.

    ``baskets`` must have one ``value`` per exporter ``i`` and product in each ``within`` group.
    """
    join_keys = [*within, "i"]
    # Filter null keys up front so both sides of the join share a subplan and reuse one shuffle.
    baskets = baskets.filter(" AND ".join(f"{key} IS NOT NULL" for key in join_keys))
    totals = baskets.groupBy(join_keys).agg(F.sum("value").alias("exporter_value"))
    if within:
        world_value = F.sum("exporter_value").over(Window.partitionBy(*within))
    else:
        world_value = totals.agg(F.sum("exporter_value")).scalar()
    joined = baskets.join(totals.withColumn("world_value", world_value), join_keys)
    return joined.withColumn("share", F.col("value") / F.col("exporter_value"))


def with_rca(baskets: DataFrame, product_col: str, within: Sequence[str]) -> DataFrame:
    """Add the Balassa index ``rca`` and an ``advantage`` flag that is true when it is at least 1.

    The index is a product's share of the exporter's trade divided by its share of world trade.
    """
    world_share = F.sum("value").over(Window.partitionBy(*within, product_col)) / F.col(
        "world_value"
    )
    rca = F.col("rca")
    return (
        with_export_shares(baskets, within)
        .select(*baskets.columns, (F.col("share") / world_share).alias("rca"))
        .withColumn("advantage", (rca >= 1) | (round_ratio(rca) >= 1))
    )


def comparative_advantage(flows: DataFrame) -> DataFrame:
    """Compute revealed comparative advantage (RCA) per exporter, product and year."""
    baskets = sum_value_by(filter_positive_product_flows(flows), "t", "i", "k")
    return with_rca(baskets, "k", within=["t"]).withColumnRenamed(
        "value", "export_value"
    )


def intra_industry_trade(flows: DataFrame) -> DataFrame:
    """Compute the Grubel-Lloyd index (intra-industry trade share) per country pair and year."""
    is_a_to_b = F.col("i") < F.col("j")
    pair_cols = [
        F.least("i", "j").alias("country_a"),
        F.greatest("i", "j").alias("country_b"),
    ]
    matched_value = F.least("there", "back")
    total_value = F.sum(F.col("there") + F.col("back"))
    return (
        filter_cross_border(filter_positive_product_flows(flows))
        .groupBy("t", *pair_cols, "k")
        .agg(
            total("v", where=is_a_to_b).alias("there"),
            total("v", where=~is_a_to_b).alias("back"),
        )
        .groupBy("t", "country_a", "country_b")
        .agg(
            total_value.alias("total_value"),
            F.count_if(matched_value > 0).alias("two_way_products"),
            F.least(2 * F.sum(matched_value) / total_value, F.lit(1.0)).alias(
                "two_way_share"
            ),
        )
    )
